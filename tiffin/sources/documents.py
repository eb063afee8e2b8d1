"""Scans of the order and feedback stores.

A store is a folder of columnar files, a file or folder of JSON Lines (one document
a line, split across tasks), or UTF-8 JSON text as the application writes it: arrays of
documents, or documents one after another.  JSON text cannot be split, so each such file is
read by one task; convert large stores once (``import_order_store``).
"""

from __future__ import annotations

import json
import re

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.schemas import FEEDBACK_DOCS, ORDER_DOCS

JSON_LINES = (".jsonl", ".ndjson")
_GAP = re.compile(r"\s*")


def _format(path: str, fmt: str | None) -> str:
    name = path.rstrip("/").lower()
    return fmt or ("jsonl" if name.endswith(JSON_LINES) else "json" if name.endswith(".json") else "parquet")


def json_documents(text: str) -> list[str]:
    """The JSON text of every document in a file: array elements, and values outside arrays.

    Raises ValueError if anything in the text is not part of a document.
    """
    decoder, found = json.JSONDecoder(), []

    def value(at: int) -> int:
        _, end = decoder.raw_decode(text, at)
        found.append(text[at:end])
        return _GAP.match(text, end).end()

    at = _GAP.match(text, text.startswith("\ufeff")).end()
    while at < len(text):
        if text[at] != "[":
            at = value(at)
            continue
        at = _GAP.match(text, at + 1).end()
        while text[at:at + 1] != "]":
            at = value(at)
            if text[at:at + 1] == ",":
                at = _GAP.match(text, at + 1).end()
                if text[at:at + 1] == "]":
                    raise ValueError("an array ends with a comma")
            elif text[at:at + 1] != "]":
                raise ValueError("an array is not closed or lacks a comma")
        at = _GAP.match(text, at + 1).end()
    return found


def _json_text(spark: SparkSession, path: str, schema: T.StructType, by_line: bool = False) -> DataFrame:
    """One row (doc, broken) for every document of a store of JSON text; a broken file (or line) has one without document."""

    def split(batches):
        for batch in batches:
            for text in batch["value"]:
                try:
                    yield pd.DataFrame({"document": json_documents(text)}, dtype=object)
                except (ValueError, RecursionError):
                    yield pd.DataFrame({"document": [None]}, dtype=object)

    corrupt = "_corrupt_record"
    wide = T.StructType(schema.fields + [T.StructField(corrupt, T.StringType())])
    documents = spark.read.text(path, wholetext=not by_line).mapInPandas(split, "document string")
    parsed = F.from_json("document", wide, {"columnNameOfCorruptRecord": corrupt})
    return documents.select(parsed.alias("doc")).select(
        "doc", (F.col("doc").isNull() | F.col(f"doc.{corrupt}").isNotNull()).alias("broken"))


def scan_documents(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: str | None = None) -> DataFrame:
    """All documents of a store with the declared schema, unfiltered.

    ``fmt`` is parquet, json or jsonl; by default the path's ending tells. Broken JSON is an error.
    """
    fmt = _format(path, fmt)
    if fmt == "jsonl":
        return spark.read.schema(schema).option("mode", "FAILFAST").option("encoding", "UTF-8").json(path)
    if fmt == "json":
        checked = F.when(F.col("broken"), F.raise_error(F.lit(f"broken JSON in {path}"))).otherwise(F.col("doc"))
        return _json_text(spark, path, schema).select(checked.alias("doc")).select(*[f"doc.{f.name}" for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def scan_order_docs(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The order store: nested items and feedback, numeric leaves kept as text."""
    return scan_documents(spark, path, ORDER_DOCS, fmt)


def scan_feedback_docs(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The feedback store with its flat declared schema."""
    return scan_documents(spark, path, FEEDBACK_DOCS, fmt)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def tolerant_scan(spark: SparkSession, path: str, schema: T.StructType = ORDER_DOCS,
                  fmt: str | None = None) -> DataFrame:
    """Scan a store so that a missing, empty or broken one gives an empty typed table.

    A store that is broken anywhere cannot be trusted in part: text after a JSON array,
    a malformed document or a damaged Parquet file makes the whole result empty.
    JSON is checked by a one-row aggregate joined back lazily; Parquet files are decoded
    once, by a distributed job, before the scan, as damage may lie in any page. Reading
    never creates or changes a file.
    """
    fmt = _format(path, fmt)
    try:
        if fmt == "parquet":
            spark.read.option("mergeSchema", True).parquet(path)
            docs = spark.read.schema(schema).option("parquet.page.verify-checksum.enabled", True).parquet(path)
            docs.agg(F.bit_xor(F.xxhash64(*schema.fieldNames()))).collect()
            return docs
        rows = _json_text(spark, path, schema, by_line=fmt == "jsonl")
    except (PySparkException, Py4JJavaError):
        return empty_frame(spark, schema)
    broken = rows.agg(F.coalesce(F.max("broken"), F.lit(False)).alias("any_broken"))
    return (rows.crossJoin(F.broadcast(broken)).where("NOT any_broken")
            .select(*[f"doc.{f.name}" for f in schema.fields]))
