"""The stored line table, partitioned by calendar year and ISO week number.

Week-scoped reports filter on ``week_number``; on a table partitioned by
it, the filter becomes a partition filter and whole weeks of history are
never read (the weekly report reads two week folders per year).  The
rebalance hint lets adaptive execution split a busy week over several
writers and merge quiet ones, so each partition gets evenly sized files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.schemas import ORDER_LINES
from tiffin.sources.store import committed_batches, read_folders, write_batch_once, write_version

LINE_PARTITIONS = ["year", "week_number"]


def write_line_table(lines: DataFrame, root: str) -> str:
    """Write the line table as a new version under root; returns its folder."""
    return write_version(lines.hint("rebalance", *LINE_PARTITIONS), root, partition_by=LINE_PARTITIONS)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A written line table with the declared schema and column order."""
    df = spark.read.schema(ORDER_LINES).parquet(path)
    return df.select(*[F.col(f.name) for f in ORDER_LINES.fields])


def append_lines(lines: DataFrame, root: str, batch: str) -> None:
    """Add a named batch of lines to the table at root, once; only its own weeks get new files."""
    write_batch_once(lines.hint("rebalance", *LINE_PARTITIONS), root, batch, LINE_PARTITIONS)


def read_lines(spark: SparkSession, root: str, only: str | None = None, without: str | None = None) -> DataFrame:
    """The lines of all appended batches, of one of them, or of all but one."""
    paths = [path for name, path in committed_batches(spark, root).items() if only in (None, name) and name != without]
    return read_folders(spark, root, paths, ORDER_LINES)
