"""Ingest of posted orders and feedback: server stamps, then an append to the store.

Each posted row keeps its arrival instant (``received_at``), so stamps are
per row even within one batch: the bill number is ``SB`` followed by the
arrival epoch milliseconds (rows arriving in the same millisecond share
it), and ``date`` becomes the local arrival time as text.  A posted
feedback id wins over the default ``FB`` + milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import LOCAL_OFFSET, epoch_millis, local_date_text
from tiffin.schemas import FEEDBACK_DOCS, ORDER_DOCS
from tiffin.sources.store import append_rows

ORDER_COLUMNS = [f.name for f in ORDER_DOCS.fields]
FEEDBACK_COLUMNS = [f.name for f in FEEDBACK_DOCS.fields]


def _millis_id(prefix: str) -> F.Column:
    return F.concat(F.lit(prefix), epoch_millis(F.col("received_at")).cast("string"))


def stamp_orders(batch: DataFrame, offset: str = LOCAL_OFFSET, extra: tuple[str, ...] = ()) -> DataFrame:
    """billNo becomes 'SB' + arrival epoch ms; date becomes the local arrival time text.

    Columns named in ``extra`` are kept beside those of an order document.
    """
    return batch.select(*extra, *[
        _millis_id("SB").alias(c) if c == "billNo"
        else local_date_text(F.col("received_at"), offset).alias(c) if c == "date"
        else F.col(c) for c in ORDER_COLUMNS])


def stamp_feedback(batch: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """A missing id becomes 'FB' + arrival epoch ms; date becomes the local arrival time text."""
    return batch.select(*[
        F.coalesce(F.col("id"), _millis_id("FB")).alias(c) if c == "id"
        else local_date_text(F.col("received_at"), offset).alias(c) if c == "date"
        else F.col(c) for c in FEEDBACK_COLUMNS])


def ingest_orders(batch: DataFrame, store: str, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Stamp a batch of posted orders and append it to the order store; returns the stamped batch."""
    stamped = stamp_orders(batch, offset)
    append_rows(stamped, store, ORDER_DOCS)
    return stamped


def ingest_feedback(batch: DataFrame, store: str, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Stamp a batch of posted feedback and append it to the feedback store."""
    stamped = stamp_feedback(batch, offset)
    append_rows(stamped, store, FEEDBACK_DOCS)
    return stamped
