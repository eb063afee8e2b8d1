"""CSV exports for use outside the system, which give back exactly what was written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.sources.store import latest_version, write_version

#: Nothing between two commas is null, "" is empty text; quotes are doubled and instants carry their offset.
FORMAT = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n", "timeZone": "UTC",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_csv(rows: DataFrame, folder: str) -> str:
    """Write flat rows as CSV with a header line, replacing the export before; returns its folder."""
    return write_version(rows, folder, fmt="csv", **FORMAT)


def read_export(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of the last export; line breaks within values are read as they are."""
    # Spark reads empty text as null unless it has a name of its own, which no value can have.
    empty = uuid.uuid4().hex
    rows = (spark.read.schema(schema).options(**FORMAT, emptyValue=empty, multiLine="true", mode="FAILFAST", maxCharsPerColumn="-1")
            .csv(latest_version(spark, folder)))
    return rows.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])
