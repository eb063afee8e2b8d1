"""The feedback dashboard kept current as feedback arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.feedback import feedback_dashboard
from tiffin.sources.store import OwnVersions, write_version
from tiffin.streaming.sources import start

REFRESH = {"processingTime": "30 seconds"}


def start_feedback_stats(feedback: DataFrame, results_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """A global streaming aggregate of the dashboard figures.

    Its state (counts, sums and the latest row) is one row in the
    checkpoint, so a restart neither loses nor double counts feedback.
    Run it with ``trigger=REFRESH`` to refresh every thirty seconds.
    """
    written: list[OwnVersions] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not written:
            written.append(OwnVersions(batch.sparkSession))
        written[0].add(write_version(batch.coalesce(1), results_dir))

    return start(feedback_dashboard(feedback).writeStream.outputMode("complete")
                 .option("checkpointLocation", checkpoint).foreachBatch(publish), trigger)
