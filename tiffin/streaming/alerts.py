"""Alerts about bad ratings, with the order behind each, as soon as both have arrived.

Either may come first, and an order from an offline device may follow its rating weeks later,
so the join keeps both sides for good. Only what an alert needs is kept of them: the low
ratings, and of each order its bill, guest, table, dishes and arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tiffin.schemas import ORDER_DOCS
from tiffin.sources.store import write_batch_once
from tiffin.streaming.sources import start

LOW_RATINGS = (1, 2)

ALERTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("billNo", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("userName", T.StringType()),
    T.StructField("tableNo", T.StringType()),
    T.StructField("items", ORDER_DOCS["items"].dataType),
    T.StructField("ordered_at", T.TimestampType()),
])


def low_rating_alerts(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct low rating and order of the same bill; works on streams and tables.

    Ratings without a bill number, or whose bill names no order, give none.
    """
    rated = feedback.filter(F.col("rating").isin(*LOW_RATINGS) & (F.col("billNo") != "")).select(
        "id", "billNo", "rating", "feedback", F.col("received_at").alias("rated_at"))
    ordered = orders.filter(F.col("billNo") != "").select(
        F.col("billNo").alias("order_bill"), "userName", "tableNo", "items", F.col("received_at").alias("ordered_at"))
    joined = rated.join(ordered, F.col("billNo") == F.col("order_bill"))
    return joined.select(*ALERTS.fieldNames()).dropDuplicates()


def start_low_ratings(feedback: DataFrame, orders: DataFrame, alerts: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Store every alert once, also when a batch is retried or the stream restarts."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, alerts, batch_id)

    return start(low_rating_alerts(feedback, orders).writeStream.outputMode("append")
                 .option("checkpointLocation", checkpoint).foreachBatch(store), trigger)
