"""From stored order documents to the cleaned line table every report reads.

Order documents arrive with nested items whose numbers are text.  The line
builder quarantines documents with unreadable amounts, fills missing
values with defaults, groups spelling
variants of item names, parses the local order time (falling back to the
reporting clock) and derives the calendar columns.

All of it is per-document column expressions plus one ``posexplode``: no
shuffle, so the line table is built at scan speed and partitioned like
its input.  Dates are parsed once per document, before the explode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import (as_of_datetime, as_of_literal, collapse_space, date_fields,
                                    local_wall_clock, parse_day_first, parse_year_first,
                                    ntz_literal, weekday_name)
from tiffin.functions.numbers import is_bad_count, is_bad_money, read_count, read_money
from tiffin.functions.text import clean_item_name
from tiffin.schemas import ORDER_DOCS, ORDER_LINES

DOC_COLUMNS = [f.name for f in ORDER_DOCS.fields]
LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]


def explode_order_items(docs: DataFrame) -> DataFrame:
    """One raw row per item, repeating the document's fields, before any cleaning.

    Documents whose items are null or empty give no row.
    """
    return docs.select(
        "billNo", "userName", "tableNo", "total", "paymentMode", "date", "received_at",
        F.posexplode("items").alias("line_pos", "item"),
    ).select(
        "billNo", "userName", "tableNo", "total", "paymentMode", "date", "received_at",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.col("item.name").alias("name"),
        F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.totalPrice").alias("totalPrice"),
    )


def reject_reason(total: str = "total", items: str = "items") -> Column:
    """'bad_total', 'bad_item' or null for a document."""
    total, items = F.col(total), F.col(items)
    bad_item = F.coalesce(F.exists(items, lambda x: (
        is_bad_money(x["price"]) | is_bad_count(x["quantity"]) | is_bad_money(x["totalPrice"])
    )), F.lit(False))
    return (F.when(is_bad_money(total), F.lit("bad_total"))
            .when(bad_item, F.lit("bad_item")))


def order_rejects(docs: DataFrame) -> DataFrame:
    """Documents whose amounts are no numbers or too large for the line table, with the reason.

    A bad total outranks a bad item; documents without items are rejected
    only for a bad total.  Every document is either here or a source of
    the line table.
    """
    return (docs.withColumn("reject_reason", reject_reason())
            .filter(F.col("reject_reason").isNotNull())
            .select(*DOC_COLUMNS, "reject_reason"))


def accepted_docs(docs: DataFrame) -> DataFrame:
    return docs.filter(reject_reason().isNull())


def with_order_dates(docs: DataFrame, as_of, raw: str = "date") -> DataFrame:
    """Adds ``order_date`` (local wall clock) and ``date_imputed`` to documents.

    The collapsed text and its fields are separate projections, so each is
    computed once per document and shared by both layouts.
    """
    text, fields = F.col("_dtext"), F.col("_dfields")
    parsed = F.coalesce(parse_day_first(text, fields), parse_year_first(text, fields))
    return (docs.withColumn("_dtext", collapse_space(F.col(raw)))
            .withColumn("_dfields", date_fields(F.col("_dtext")))
            .withColumn("_parsed", parsed)
            .withColumn("date_imputed", F.col("_parsed").isNull())
            .withColumn("order_date", F.coalesce(F.col("_parsed"), as_of_literal(as_of)))
            .drop("_dtext", "_dfields", "_parsed"))


def calendar_columns(date: Column) -> list[Column]:
    """day, hour, day_of_week, ISO week_number, month and calendar year."""
    return [
        F.to_date(date).alias("day"),
        F.hour(date).alias("hour"),
        weekday_name(date).alias("day_of_week"),
        F.weekofyear(date).alias("week_number"),
        F.month(date).alias("month"),
        F.year(date).alias("year"),
    ]


def order_lines(docs: DataFrame, as_of) -> DataFrame:
    """The cleaned line table (rejected documents excluded).

    Defaults: bill and table '', customer
    'Guest', item name '', price 0, quantity 1, line total 0 (never price
    times quantity), order total 0 and payment 'Cash'.
    """
    dated = with_order_dates(accepted_docs(docs), as_of)
    exploded = dated.select(
        "billNo", "tableNo", "userName", "total", "paymentMode", "order_date", "date_imputed",
        F.posexplode("items").alias("line_pos", "item"),
    )
    date = F.col("order_date")
    return exploded.select(
        F.coalesce(F.col("billNo"), F.lit("")).alias("bill_no"),
        F.coalesce(F.col("tableNo"), F.lit("")).alias("table_no"),
        F.coalesce(F.col("userName"), F.lit("Guest")).alias("customer"),
        clean_item_name(F.col("item.name")).alias("item_name"),
        F.coalesce(read_money(F.col("item.price")), F.lit(0).cast("decimal(18,4)")).alias("item_price"),
        F.coalesce(read_count(F.col("item.quantity")), F.lit(1)).alias("quantity"),
        F.coalesce(read_money(F.col("item.totalPrice")), F.lit(0).cast("decimal(18,4)")).alias("item_total"),
        F.coalesce(read_money(F.col("total")), F.lit(0).cast("decimal(18,4)")).alias("order_total"),
        F.coalesce(F.col("paymentMode"), F.lit("Cash")).alias("payment_mode"),
        date.alias("date"),
        *calendar_columns(date),
        F.col("date_imputed"),
        F.col("line_pos").cast("int").alias("line_pos"),
    )


def parse_order_dates(docs: DataFrame, as_of) -> DataFrame:
    """Each document's date text, the parsed local time and whether it was imputed."""
    return (with_order_dates(docs, as_of)
            .select("billNo", "received_at", F.col("date").alias("raw_date"),
                    F.col("order_date").alias("date"), "date_imputed"))


def normalize_item_names(docs: DataFrame) -> DataFrame:
    """Every distinct raw item spelling and the cleaned name it groups under."""
    raw = (docs.select(F.explode("items").alias("item"))
           .select(F.col("item.name").alias("raw_name")).distinct())
    return raw.select("raw_name", clean_item_name(F.col("raw_name")).alias("item_name"))


def item_name_variants(docs: DataFrame) -> DataFrame:
    """Cleaned names reached by two or more raw spellings, with item counts.

    Items are first counted per raw spelling (a partial aggregate), so the
    second grouping sees one row per spelling, not per item.
    """
    per_raw = (docs.select(F.explode("items").alias("item"))
               .select(F.col("item.name").alias("raw_name"))
               .filter(F.col("raw_name").isNotNull())
               .groupBy("raw_name").agg(F.count(F.lit(1)).alias("n")))
    return (per_raw.withColumn("item_name", clean_item_name(F.col("raw_name")))
            .groupBy("item_name")
            .agg(F.sort_array(F.collect_list("raw_name")).alias("variants"),
                 F.sum("n").alias("items"),
                 F.count(F.lit(1)).alias("_spellings"))
            .filter(F.col("_spellings") >= 2)
            .select("item_name", "variants", F.col("items").cast("long")))


def current_iso_week(as_of) -> tuple[int, int]:
    """(current, previous) ISO week numbers of the clock; week 1 follows 52."""
    week = as_of_datetime(as_of).isocalendar()[1]
    return week, (week - 1 if week > 1 else 52)


def rolling_period_lines(lines: DataFrame, as_of) -> DataFrame:
    """Lines of the last fourteen days labelled 'current' or 'previous'.

    The current period has no upper bound, so lines after the clock count
    as current.
    """
    clock = as_of_datetime(as_of)
    return (lines.filter(F.col("date") >= ntz_literal(clock - dt.timedelta(days=14)))
            .withColumn("period", F.when(F.col("date") >= ntz_literal(clock - dt.timedelta(days=7)),
                                         F.lit("current")).otherwise(F.lit("previous"))))



def iso_week_lines(lines: DataFrame, as_of) -> DataFrame:
    """Lines of the clock's ISO week number or the one before, every year pooled."""
    current, previous = current_iso_week(as_of)
    return (lines.filter(F.col("week_number").isin(current, previous))
            .withColumn("period", F.when(F.col("week_number") == current, F.lit("current"))
                        .otherwise(F.lit("previous"))))


def dedupe_order_docs(docs: DataFrame) -> DataFrame:
    """One row per distinct document: exact repeats (client retries) collapse.

    All fields take part, nested lists included; the hash aggregate removes
    repeats within each partition before the shuffle.
    """
    return docs.select(*DOC_COLUMNS).distinct()


def duplicate_bills(docs: DataFrame) -> DataFrame:
    """Bill numbers held by two or more documents, with how many copies differ.

    Only the bills that repeat are shuffled as whole documents: a cheap
    count per bill finds them first, and the semi join keeps their rows.
    """
    billed = docs.filter(F.col("billNo").isNotNull() & (F.col("billNo") != ""))
    repeated = (billed.groupBy("billNo").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= 2).select("billNo"))
    copies = (billed.join(repeated, "billNo", "left_semi")
              .groupBy(*DOC_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return (copies.groupBy("billNo").agg(
        F.sum("copies").cast("long").alias("docs"),
        F.count(F.lit(1)).alias("distinct_docs"),
        (F.count_distinct("total") + F.max(F.col("total").isNull().cast("int"))).cast("long")
        .alias("distinct_totals"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ))


def late_arrivals(docs: DataFrame, as_of, late_after_hours: int = 1,
                  very_late_after_days: int = 1) -> DataFrame:
    """Per local arrival day: documents, and how many reached the store late.

    Delay is the arrival instant minus the order's local time (read at
    +05:30); documents whose date could not be read have no delay and
    count only in ``documents``.  Late documents are why reports over
    past days change after the fact.
    """
    dated = with_order_dates(docs, as_of)
    arrived = local_wall_clock(F.col("received_at"))
    delay = F.when(~F.col("date_imputed"),
                   F.timestamp_diff("SECOND", F.col("order_date"), arrived))
    return (dated.select(F.to_date(arrived).alias("day"), delay.alias("delay"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("documents"),
                F.count("delay").alias("dated"),
                F.count_if(F.col("delay") > late_after_hours * 3600).alias("late"),
                F.count_if(F.col("delay") > very_late_after_days * 86400).alias("very_late"),
                F.max("delay").alias("max_delay_seconds")))
