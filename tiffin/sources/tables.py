"""Readers for the stored tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table by name, read with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
