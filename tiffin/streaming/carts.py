"""Open carts kept current as button presses stream in.

The state is a table of the events that a later replay still needs: each cart's last checkout,
each line's last remove, and the presses since. A press that arrives late is thus applied where
it belongs. Each micro-batch joins its events to the state of the batch before and stores the new
state once, under its own number, so restarts resume where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.carts import cart_state, live_events
from tiffin.schemas import CART_EVENTS
from tiffin.sources.store import OwnVersions, committed_batches, read_folders, write_batch_once
from tiffin.streaming.sources import start

LIVE_EVENTS = T.StructType([CART_EVENTS[name] for name in ("cart_id", "seq", "action", "name", "price")])


def start_cart_state(events: DataFrame, snapshots: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep what every cart holds current; the state is stored once per batch."""
    spark = events.sparkSession
    kept = OwnVersions(spark)

    def store(batch: DataFrame, batch_id: int) -> None:
        done = committed_batches(spark, snapshots)
        before = [path for name, path in done.items() if int(name) < batch_id][-1:]
        known = read_folders(spark, snapshots, before, LIVE_EVENTS).unionByName(batch.select(*LIVE_EVENTS.names))
        if write_batch_once(live_events(known), snapshots, batch_id):
            kept.add(committed_batches(spark, snapshots)[f"{batch_id:012d}"])

    return start(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store), trigger)


def current_carts(spark: SparkSession, snapshots: str) -> DataFrame:
    """What every open cart holds after the last stored batch, one row per line."""
    newest = list(committed_batches(spark, snapshots).values())[-1:]
    return cart_state(read_folders(spark, snapshots, newest, LIVE_EVENTS))
