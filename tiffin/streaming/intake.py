"""Registration forms and chat messages handled as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.chat import route_chat_messages
from tiffin.operators.intake import new_accounts, register_signups
from tiffin.schemas import ACCOUNTS
from tiffin.sources.store import read_batches, write_batch_once
from tiffin.streaming.sources import start

STATUSES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
])


def start_signup_validation(signups: DataFrame, accounts: DataFrame, statuses_dir: str,
                            accepted_dir: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Check each batch of forms against the accounts plus every user accepted before.

    Users accepted by earlier batches are kept as stored batches (the
    stream's state), so a name accepted once blocks the same name, in any
    case, in every later batch; within a batch the first valid form wins.
    Both writes are keyed by batch id and happen once, also on retry.
    """
    def decide(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_batches(spark, accepted_dir, ACCOUNTS).select("username")
        known = accounts.select("username").unionByName(earlier)
        decided = register_signups(batch, known)
        write_batch_once(decided.select(*[f.name for f in STATUSES.fields]), statuses_dir, batch_id)
        write_batch_once(new_accounts(decided), accepted_dir, batch_id)

    return start(signups.writeStream.option("checkpointLocation", checkpoint).foreachBatch(decide),
                 trigger)


def start_chat_routing(messages: DataFrame, routed_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Route each message as it is typed into a Parquet file sink (exactly once).

    The stream is stateless: the message table promises one row per
    (conv_id, turn), so no ever-growing deduplication state is kept.
    """
    routed = route_chat_messages(messages, dedupe=False)
    return start(routed.drop("sent_at").writeStream.format("parquet")
                 .option("checkpointLocation", checkpoint).option("path", routed_dir), trigger)
