"""What guests' comments say: the words that go with bad ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.schemas import FEEDBACK_DOCS
from tiffin.session import materialize

#: A longest run of letters and combining marks of any script.
WORD = r"[\p{L}\p{M}]+"
LOW = 2


def feedback_words(feedback: DataFrame) -> DataFrame:
    """Per word of the comments: how many hold it, how they rate, and how much worse than usual.

    Exact repeats of a feedback row count once, and so does a word within a comment. Only rows
    rated 1 to 5 whose comment has a word take part. ``low_lift`` is the share of low ratings
    (1 or 2) among the word's comments beside that among all of them.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("feedback"), F.lit(WORD), 0))
    rated = (feedback.select(*FEEDBACK_DOCS.fieldNames()).distinct().filter(F.col("rating").between(1, 5))
             .select("rating", words.alias("words")).filter(F.size("words") > 0))
    # The null word stands for all comments, so that one pass counts both.
    every = F.concat("words", F.array(F.lit(None).cast("string")))
    counted = materialize(
        rated.select("rating", F.explode(every).alias("word")).groupBy("word").agg(
            F.count(F.lit(1)).alias("comments"), F.count_if(F.col("rating") <= LOW).alias("low_ratings"),
            F.avg("rating").alias("avg_rating")), "feedback_words")
    usual = counted.filter(F.col("word").isNull()).select((F.col("low_ratings") / F.col("comments")).alias("usual"))
    lift = F.when(F.col("usual") > 0, F.col("low_ratings") / F.col("comments") / F.col("usual")).otherwise(F.lit(0.0))
    return (counted.filter(F.col("word").isNotNull()).crossJoin(F.broadcast(usual))
            .select("word", "comments", "low_ratings", "avg_rating", lift.alias("low_lift")))
