"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, documents that
hold benchmark passages go, and what remains is packed. Every stage is written as Parquet
and read again by the next, so a failed run loses no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tiffin.llm.contamination import find_leaks
from tiffin.llm.near_duplicates import near_duplicates
from tiffin.llm.packing import measured, pack_sequences
from tiffin.llm.queries import TOXIC_FROM, read
from tiffin.llm.toxicity import fit_toxicity
from tiffin.session import fresh_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score is below the limit."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    scored = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id all stay."""
    known = docs.where("doc_id IS NOT NULL")
    dropped = near_duplicates(known).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    leaks = find_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_sequences(measured(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, "pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
