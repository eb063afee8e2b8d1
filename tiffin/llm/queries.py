"""The text jobs over stored tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tiffin.llm.chat_format import format_chats
from tiffin.llm.contamination import find_leaks
from tiffin.llm.infilling import fill_in_middle, store_frames, with_digests
from tiffin.llm.language_model import score_texts
from tiffin.llm.near_duplicates import near_duplicates
from tiffin.llm.packing import in_groups, pack_sequences
from tiffin.llm.repeated_spans import remove_repeats
from tiffin.llm.toxicity import fit_toxicity
from tiffin.llm.page_text import extract_texts
from tiffin.llm.token_codes import read_documents, write_tokens
from tiffin.llm.top_k import exact_top_k, integer_vectors
from tiffin.llm.url_rules import Rule, judge_urls
from tiffin.llm.whitening import whitened_components
from tiffin.session import fresh_work_path, materialize

#: Documents with at least this score count as toxic.
TOXIC_FROM = 0.3

URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule that fits its url and the rule's verdict."""
    return judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def crc_remainder(doc_id: Column | str, parts: int) -> Column:
    """The CRC-32 of an id's decimal text, modulo ``parts``; it deals documents into fixed folds."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of every conversation, repaired and written in the chat format."""
    return format_chats(read(spark, tables_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it comes from."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones."""
    documents = read(spark, tables_dir, "documents")
    held_out = crc_remainder("doc_id", 4) == 2
    model = fit_toxicity(documents, read(spark, tables_dir, "labels"), ~held_out)
    return model.score(documents.select(F.col("doc_id").alias("row"), "text")).select(
        F.col("row").alias("doc_id"), crc_remainder("row", 4).eqNullSafe(2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    return score_texts(read(spark, tables_dir, "documents"), crc_remainder("doc_id", 10) != 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = integer_vectors(read(spark, tables_dir, "embeddings"))
    return exact_top_k(vectors.where("vec_id % 100 = 0"), vectors)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_sequences(in_groups(read(spark, tables_dir, "documents")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    return extract_texts(read(spark, tables_dir, "pages"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, store their ids, and return what the stored codes hold."""
    path = fresh_work_path(spark, "tokens")
    write_tokens(read(spark, tables_dir, "documents"), path)
    return read_documents(spark, path)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding."""
    return whitened_components(read(spark, tables_dir, "embeddings"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests that prove the round trip."""
    stored = materialize(store_frames(read(spark, tables_dir, "documents")), "text_frames")
    return with_digests(fill_in_middle(stored))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur twice, as counts and a digest."""
    cleaned = remove_repeats(read(spark, tables_dir, "documents"))
    gone = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
