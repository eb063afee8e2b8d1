"""Feedback: the admin listing and statistics, orphans, and merging ratings into orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.dates import (EPOCH_NTZ, LOCAL_OFFSET, collapse_space, local_wall_clock,
                                    offset_micros, parse_day_first)
from tiffin.functions.numbers import round_even, round_up
from tiffin.functions.text import is_blank
from tiffin.operators.lines import DOC_COLUMNS
from tiffin.schemas import FEEDBACK_DOCS, ORDER_FEEDBACK

FEEDBACK_COLUMNS = [f.name for f in FEEDBACK_DOCS.fields]
FULL_STAR, EMPTY_STAR = "★", "☆"


def _default(col: str, value: str) -> Column:
    return F.when(is_blank(F.col(col)), F.lit(value)).otherwise(F.col(col)).alias(col)


def feedback_listing(feedback: DataFrame) -> DataFrame:
    """The admin table: display defaults, a five-star bar and an ``n/5`` score."""
    rating = F.col("rating")
    in_range = rating.between(0, 5)
    return feedback.select(
        _default("id", "N/A"), _default("userName", "Guest"), _default("tableNo", "-"),
        _default("billNo", "-"), rating,
        F.when(in_range, F.concat(F.repeat(F.lit(FULL_STAR), rating),
                                  F.repeat(F.lit(EMPTY_STAR), 5 - rating))).alias("stars"),
        F.when(in_range, F.concat(rating.cast("string"), F.lit("/5"))).alias("score"),
        _default("feedback", "No comment"), _default("date", "-"),
    )


def feedback_instant_micros(feedback: DataFrame) -> Column:
    """Epoch microseconds of a feedback row: its timestamp, else its local date text."""
    local = parse_day_first(collapse_space(F.col("date")))
    from_text = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"),
                                 local) - F.lit(offset_micros(LOCAL_OFFSET))
    return F.coalesce(F.unix_micros(F.col("timestamp")), from_text)


def feedback_dashboard(feedback: DataFrame) -> DataFrame:
    """Count, mean rating (missing counts as 0), five-star count, stars and latest date."""
    instant = feedback_instant_micros(feedback)
    order = F.when(instant > 0, F.struct((-instant).alias("t"), F.col("id").isNull().alias("n"),
                                         F.col("id").alias("id")))
    stats = feedback.agg(
        F.count(F.lit(1)).alias("total_feedback"),
        F.sum(F.coalesce(F.col("rating"), F.lit(0)).cast("long")).alias("_sum"),
        F.count_if(F.col("rating") == 5).alias("five_star"),
        F.min_by(F.col("date"), order).alias("_latest"),
        F.count_if(instant > 0).alias("_dated"),
    )
    avg = F.when(F.col("total_feedback") > 0,
                 round_up(F.col("_sum").cast("decimal(20,0)") / F.col("total_feedback"), 2)) \
        .otherwise(F.lit(0).cast("decimal(20,2)"))
    latest = F.col("_latest")
    return stats.select(
        F.col("total_feedback").cast("long"),
        avg.cast("double").alias("avg_rating"),
        F.col("five_star").cast("long"),
        round_up(avg, 0).cast("int").alias("avg_stars"),
        F.when((F.col("_dated") == 0) | is_blank(latest), F.lit("-"))
        .otherwise(F.substring_index(latest, ",", 1)).alias("latest_date"),
    )


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """The date text (up to the first comma) of the newest feedback, or '-'."""
    return feedback_dashboard(feedback).select("latest_date")


def orphan_feedback(feedback: DataFrame, docs: DataFrame) -> DataFrame:
    """Feedback whose bill number is blank or names no stored order.

    The order side is reduced to distinct non-empty bill numbers first, so
    repeated bills never multiply the anti join's build side.
    """
    bills = (docs.select(F.col("billNo").alias("_bill"))
             .filter(F.col("_bill").isNotNull() & (F.col("_bill") != "")).distinct())
    return (feedback.join(bills, (F.col("billNo") == F.col("_bill")) & (F.col("billNo") != ""),
                          "left_anti")
            .select(*FEEDBACK_COLUMNS))


def _nulls_last(a: Column, b: Column) -> Column:
    return (F.when(a.isNull() & b.isNull(), 0).when(a.isNull(), 1).when(b.isNull(), -1)
            .when(a < b, -1).when(a > b, 1).otherwise(0))


def _entry_order(left: Column, right: Column) -> Column:
    by_id = _nulls_last(left["feedbackId"], right["feedbackId"])
    by_rating = _nulls_last(left["rating"], right["rating"])
    by_date = _nulls_last(left["date"], right["date"])
    return F.when(by_id != 0, by_id).when(by_rating != 0, by_rating).otherwise(by_date)


def attach_feedback(docs: DataFrame, feedback: DataFrame) -> DataFrame:
    """Nest each bill's ratings under its order documents.

    Ratings are reduced to distinct entries per bill before the join, so a
    document meets each of its bill's entries once; entries already on the
    document (by id) are not added again.
    """
    entries = (feedback.filter(F.col("billNo").isNotNull() & (F.col("billNo") != ""))
               .select(F.col("billNo").alias("_bill"),
                       F.struct(F.col("id").alias("feedbackId"), F.col("rating"),
                                F.col("date")).alias("entry"))
               .distinct()
               .groupBy("_bill").agg(F.collect_list("entry").alias("_new")))
    joined = docs.join(entries, (F.col("billNo") == F.col("_bill")), "left")
    existing = F.coalesce(F.col("feedback"), F.array().cast(T.ArrayType(ORDER_FEEDBACK)))
    fresh = F.filter(F.coalesce(F.col("_new"), F.array().cast(T.ArrayType(ORDER_FEEDBACK))),
                     lambda e: ~F.exists(existing, lambda x: x["feedbackId"].eqNullSafe(e["feedbackId"])))
    merged = F.array_sort(F.concat(existing, fresh), _entry_order)
    feedback_col = F.when(F.size(merged) > 0, merged).otherwise(F.col("feedback"))
    return joined.select(*[feedback_col.alias(c) if c == "feedback" else F.col(c) for c in DOC_COLUMNS])


def table_rating_stats(feedback: DataFrame) -> DataFrame:
    """Feedback count, rated count, mean rating and five-star count per table text."""
    rated = F.col("rating").between(1, 5)
    stats = feedback.groupBy("tableNo").agg(
        F.count(F.lit(1)).alias("feedback"),
        F.count_if(rated).alias("rated"),
        F.sum(F.when(rated, F.col("rating"))).alias("_sum"),
        F.count_if(F.col("rating") == 5).alias("five_star"),
    )
    return stats.select(
        "tableNo", "feedback", "rated",
        F.when(F.col("rated") > 0,
               round_even(F.col("_sum").cast("decimal(20,0)") / F.col("rated"))).alias("avg_rating"),
        "five_star",
    )


def item_rating_stats(lines: DataFrame, feedback: DataFrame) -> DataFrame:
    """Mean guest rating per menu item, from ratings of the bills that contained it.

    Every (dish, rating) pair on the same bill is one vote.  Instead of
    forming those pairs, ratings are summed per bill first and each
    distinct dish of the bill takes the bill's count and sum: the join is
    one row per bill on the rating side, whatever the bill's size.
    """
    ratings = (feedback.filter(F.col("rating").between(1, 5) & F.col("billNo").isNotNull()
                               & (F.col("billNo") != ""))
               .select("billNo", "id", "rating").distinct()
               .groupBy("billNo").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum("rating").alias("s"),
                                      F.count_if(F.col("rating") == 5).alias("n5")))
    dishes = lines.select("bill_no", "item_name").distinct()
    votes = dishes.join(ratings, dishes["bill_no"] == ratings["billNo"])
    return votes.groupBy("item_name").agg(
        F.sum("n").cast("long").alias("votes"),
        F.sum("s").alias("_sum"),
        F.sum("n5").cast("long").alias("five_star"),
    ).select("item_name", "votes",
             round_even(F.col("_sum").cast("decimal(20,0)") / F.col("votes")).alias("avg_rating"),
             "five_star")


def rating_trend(feedback: DataFrame) -> DataFrame:
    """Feedback per ISO week of arrival (local time): count, rated count, mean and five-star share."""
    day = F.to_date(local_wall_clock(F.col("received_at")))
    rated = F.col("rating").between(1, 5)
    weekly = (feedback.select(F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"),
                              F.weekofyear(day).alias("week"), "rating")
              .groupBy("iso_year", "week").agg(
                  F.count(F.lit(1)).alias("feedback"),
                  F.count_if(rated).alias("rated"),
                  F.sum(F.when(rated, F.col("rating"))).alias("_sum"),
                  F.count_if(F.col("rating") == 5).alias("five_star")))
    return weekly.select(
        "iso_year", "week", "feedback", "rated",
        F.when(F.col("rated") > 0,
               round_even(F.col("_sum").cast("decimal(20,0)") / F.col("rated"))).alias("avg_rating"),
        F.when(F.col("rated") > 0,
               round_even(F.col("five_star").cast("decimal(20,0)") * 100 / F.col("rated"), 1))
        .alias("five_star_share"))
