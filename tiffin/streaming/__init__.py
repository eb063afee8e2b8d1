"""Structured Streaming jobs.

Each ``start_*`` function wires a streaming DataFrame to its sink and
returns the running query (a list where one stream feeds several sinks);
the trigger defaults to an on-demand run
(process everything pending, then stop) and can be a processing-time
trigger for continuous refresh.  The ``*_job`` functions below run the
streams on demand over a stored table and return the resulting table,
with sinks and checkpoints in a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import lines, sales
from tiffin.operators.feedback import feedback_dashboard
from tiffin.schemas import ORDER_LINES
from tiffin.session import fresh_work_path
from tiffin.sources.reports import read_report
from tiffin.sources.store import latest_version, read_batches
from tiffin.sources.tables import read_table
from tiffin.streaming.alerts import ALERTS, start_low_ratings
from tiffin.streaming.carts import current_carts, start_cart_state
from tiffin.streaming.feedback import start_feedback_stats
from tiffin.streaming.intake import STATUSES, start_chat_routing, start_signup_validation

REPORT_CLOCK = "2026-12-30 12:00:00"


def _latest(spark: SparkSession, root: str, schema) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)

