"""Import of a store kept as JSON Lines: one document a line, broken lines set aside.

Unlike one large JSON array, such a store is split over tasks at any line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BROKEN = "_broken"


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per line that is not blank: ``line`` as written, and its ``document`` (null if it is broken).

    A line is broken if it is no complete JSON object or holds a value that its field cannot take.
    """
    # A line that ends in anything but its one document is no element of a list.
    alone = F.size(F.from_json(F.concat(F.lit("["), "line", F.lit("]")), T.ArrayType(T.StructType(schema.fields[:1])))) == 1
    wide = T.StructType([*schema.fields, T.StructField(_BROKEN, T.StringType())])
    parsed = F.from_json("line", wide, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})
    lines = spark.read.text(path).select(F.col("value").alias("line")).filter(F.col("line").rlike(r"\S"))
    whole = alone & F.ltrim("line").startswith("{") & F.col("parsed").isNotNull() & F.col(f"parsed.{_BROKEN}").isNull()
    fields = F.struct(*[F.col(f"parsed.{f.name}").alias(f.name) for f in schema.fields])
    return lines.withColumn("parsed", parsed).select("line", F.when(whole, fields).alias("document"))


def import_json_lines(spark: SparkSession, path: str, schema: T.StructType, store: str, quarantine: str) -> DataFrame:
    """Append a JSON Lines store's documents to a Parquet store, and its broken lines to a quarantine.

    Returns the grown store. Repeated lines stay repeated.
    """
    lines = scan_json_lines(spark, path, schema)
    lines.filter(F.col("document").isNull()).select("line").write.mode("append").parquet(quarantine)
    lines.filter(F.col("document").isNotNull()).select("document.*").write.mode("append").parquet(store)
    return spark.read.schema(schema).parquet(store)
