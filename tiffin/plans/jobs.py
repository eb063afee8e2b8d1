"""Runnable batch jobs: each reads the stored tables in ``tables_dir`` and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults a scheduled run uses.  Jobs that must leave something behind (the
line table, the quarantine, a rewritten store, a report snapshot) write it
under the session's shared checkpoint folder (``spark.checkpoint.dir``)
and return what they wrote, read back, so the returned plan starts from
the written table instead of repeating the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators import accounts as acct
from tiffin.operators import (approx, audits, baskets, carts, chat, comments, customers, feedback, forecast, intake,
                              lines, sales)
from tiffin.plans import reports
from tiffin.schemas import ACCOUNTS, FEEDBACK_DOCS, ORDER_DOCS, SUMMARY_REPORT, WEEKLY_REPORT
from tiffin.session import fresh_work_path, materialize, work_path
from tiffin.sources import documents, ingest
from tiffin.sources.exports import export_csv, read_export
from tiffin.sources.line_table import read_line_table, write_line_table
from tiffin.sources.reports import publish_report, read_report
from tiffin.sources.store import append_rows, with_stored_rows, write_version
from tiffin.sources.tables import read_table, table_path

# The reporting clock of a scheduled run over the stored history.
REPORT_CLOCK = "2026-12-30 12:00:00"
# The first day that the kitchen's demand is forecast for.
FORECAST_FROM = dt.date(2026, 12, 1)


def _docs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    docs = documents.scan_order_docs(spark, table_path(tables_dir, "order_docs"))
    return with_stored_rows(docs, store, ORDER_DOCS)


def _feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.scan_feedback_docs(spark, table_path(tables_dir, "feedback_docs"))


def _lines(spark: SparkSession, tables_dir: str, as_of, store: str | None = None) -> DataFrame:
    return lines.order_lines(_docs(spark, tables_dir, store), as_of)


def _store(spark: SparkSession, name: str) -> str:
    return work_path(spark, "stores", name)


def _new_store(spark: SparkSession, name: str) -> str:
    """A store for a run that names none, so that repeated runs leave no copies in one place."""
    return fresh_work_path(spark, "stores", name)


def _reread(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(path)


# ---- scans and stores -------------------------------------------------------

def scan_order_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order store with its declared nested schema, unfiltered."""
    return _docs(spark, tables_dir)


def scan_feedback_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feedback store with its declared flat schema, unfiltered."""
    return _feedback(spark, tables_dir)


def tolerant_scan_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The order store, or an empty typed table when it is missing or broken."""
    return documents.tolerant_scan(spark, path or table_path(tables_dir, "order_docs"), ORDER_DOCS)


def dedupe_order_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the order store without exact repeats (a new store version)."""
    path = write_version(lines.dedupe_order_docs(_docs(spark, tables_dir)),
                         _store(spark, "orders_deduplicated"))
    return _reread(spark, path, ORDER_DOCS)


IMPORTED = T.StructType(ORDER_DOCS.fields + [T.StructField("year", T.IntegerType()),
                                             T.StructField("week", T.IntegerType())])


def import_order_store_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK,
                           source: str | None = None) -> DataFrame:
    """Copy the order store into Parquet partitioned by ISO year and week of the order date.

    The rebalance hint lets adaptive execution split a busy week over
    several writers and merge quiet weeks, so partition folders get
    evenly sized files.  A rerun writes a new version.
    """
    docs = documents.scan_order_docs(spark, source or table_path(tables_dir, "order_docs"))
    dated = lines.with_order_dates(docs, as_of).select(
        *lines.DOC_COLUMNS,
        sales.iso_year(F.col("order_date")).alias("year"),
        F.weekofyear("order_date").alias("week"))
    path = write_version(dated.hint("rebalance", "year", "week"),
                         _store(spark, "orders_by_week"), partition_by=["year", "week"])
    return _reread(spark, path, IMPORTED)


def ingest_orders_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stamp posted orders with server bill numbers and local times; append to the store."""
    return ingest.ingest_orders(_docs(spark, tables_dir), store or _new_store(spark, "orders"))


def ingest_feedback_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Default feedback ids and local submit times; append to the feedback store."""
    return ingest.ingest_feedback(_feedback(spark, tables_dir), store or _new_store(spark, "feedback"))


# ---- the line table -----------------------------------------------------------

def order_lines_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    """Build the line table and the quarantine of rejected documents; return the lines."""
    docs = _docs(spark, tables_dir)
    write_version(lines.order_rejects(docs), _store(spark, "order_rejects"))
    path = write_line_table(lines.order_lines(docs, as_of), _store(spark, "order_lines"))
    return read_line_table(spark, path)


def weekly_insights_over_line_table(spark: SparkSession, line_table: str, as_of=REPORT_CLOCK) -> DataFrame:
    """The weekly report from a written line table (built at the same clock).

    The report's week filter prunes the table's week partitions, so only
    the reporting week and the one before are read, in every year.
    """
    return reports.weekly_insights(read_line_table(spark, line_table), as_of)


REJECTS = T.StructType(ORDER_DOCS.fields + [T.StructField("reject_reason", T.StringType())])


def order_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine documents with unreadable amounts; return the quarantine."""
    path = write_version(lines.order_rejects(_docs(spark, tables_dir)), _store(spark, "order_rejects"))
    return _reread(spark, path, REJECTS)


def explode_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.explode_order_items(_docs(spark, tables_dir))


def normalize_item_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.normalize_item_names(_docs(spark, tables_dir))


def parse_order_dates_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return lines.parse_order_dates(_docs(spark, tables_dir), as_of)


def rolling_period_lines_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return lines.rolling_period_lines(_lines(spark, tables_dir, as_of), as_of)


def iso_week_lines_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return lines.iso_week_lines(_lines(spark, tables_dir, as_of), as_of)


def duplicate_bills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.duplicate_bills(_docs(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    """Documents per local arrival day and how many arrived late."""
    return lines.late_arrivals(_docs(spark, tables_dir), as_of)


def item_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.item_name_variants(_docs(spark, tables_dir))


# ---- sales --------------------------------------------------------------------

def _over_lines(fn):
    def job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, **kwargs) -> DataFrame:
        return fn(_lines(spark, tables_dir, as_of), **kwargs)
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


distinct_orders_job = _over_lines(sales.distinct_orders)
item_sales_job = _over_lines(sales.item_sales)
hourly_sales_job = _over_lines(sales.hourly_sales)
item_leaderboard_job = _over_lines(sales.item_leaderboard)
slow_hours_job = _over_lines(sales.slow_hours)
table_performance_job = _over_lines(sales.table_performance)
daily_sales_job = _over_lines(sales.daily_sales)
monthly_sales_job = _over_lines(sales.monthly_sales)
weekly_item_sales_job = _over_lines(sales.weekly_item_sales)
weekday_hour_sales_job = _over_lines(sales.weekday_hour_sales)
table_turnover_job = _over_lines(sales.table_turnover)
item_price_history_job = _over_lines(sales.item_price_history)
payment_mode_mix_job = _over_lines(sales.payment_mode_mix)
payment_mode_trend_job = _over_lines(sales.payment_mode_trend)
repeat_customers_job = _over_lines(customers.repeat_customers)
weekly_revenue_history_job = _over_lines(sales.weekly_revenue_history)
weekly_insights_backfill_job = _over_lines(reports.weekly_insights_backfill)
approx_order_count_job = _over_lines(approx.approx_order_count)
approx_unique_items_job = _over_lines(approx.approx_unique_items)
approx_top_items_job = _over_lines(approx.approx_top_items)


def snapshots_dir(spark: SparkSession) -> str:
    return work_path(spark, "snapshots")


def sales_summary_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK,
                      publish_to: str | None = None, store: str | None = None) -> DataFrame:
    """Compute the summary report, with orders posted to ``store``, and replace its published snapshot."""
    report = reports.sales_summary(_lines(spark, tables_dir, as_of, store), as_of)
    path = publish_report(report, publish_to or snapshots_dir(spark), "summary")
    return _reread(spark, path, SUMMARY_REPORT, fmt="json")


def weekly_insights_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK,
                        publish_to: str | None = None, store: str | None = None) -> DataFrame:
    """Compute the weekly report, with orders posted to ``store``, and replace its published snapshot."""
    report = reports.weekly_insights(_lines(spark, tables_dir, as_of, store), as_of)
    path = publish_report(report, publish_to or snapshots_dir(spark), "weekly")
    return _reread(spark, path, WEEKLY_REPORT, fmt="json")


def read_report_job(spark: SparkSession, tables_dir: str, name: str = "summary",
                    as_of=REPORT_CLOCK) -> DataFrame:
    """Publish the named report over the order store, then serve the snapshot."""
    target = work_path(spark, "served_snapshots")
    if name == "summary":
        sales_summary_job(spark, tables_dir, as_of, publish_to=target)
    else:
        weekly_insights_job(spark, tables_dir, as_of, publish_to=target)
    return read_report(spark, target, name)


def account_order_totals_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    """Refresh account counters from the order history; store the refreshed accounts."""
    accounts = read_table(spark, tables_dir, "accounts")
    order_lines = _lines(spark, tables_dir, as_of)
    write_version(acct.refreshed_accounts(accounts, order_lines), _store(spark, "accounts_refreshed"))
    return acct.account_order_totals(accounts, order_lines)


# ---- feedback -----------------------------------------------------------------

def feedback_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.feedback_listing(_feedback(spark, tables_dir))


def feedback_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.feedback_dashboard(_feedback(spark, tables_dir))


def orphan_feedback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.orphan_feedback(_feedback(spark, tables_dir), _docs(spark, tables_dir))


def attach_feedback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the order store with each bill's ratings nested under it."""
    merged = feedback.attach_feedback(_docs(spark, tables_dir), _feedback(spark, tables_dir))
    path = write_version(merged, _store(spark, "orders_with_feedback"))
    return _reread(spark, path, ORDER_DOCS)


def feedback_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comments.feedback_words(_feedback(spark, tables_dir))


def export_feedback_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export all feedback to CSV, replacing the last export, and return what the export holds."""
    folder = folder or _store(spark, "feedback_export")
    export_csv(_feedback(spark, tables_dir), folder)
    return read_export(spark, folder, FEEDBACK_DOCS)


def rating_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly feedback volume and ratings."""
    return feedback.rating_trend(_feedback(spark, tables_dir))


def table_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.table_rating_stats(_feedback(spark, tables_dir))


def item_rating_stats_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return feedback.item_rating_stats(_lines(spark, tables_dir, as_of), _feedback(spark, tables_dir))


# ---- carts --------------------------------------------------------------------

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cart_events")


def cart_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_lines(_events(spark, tables_dir))


def cart_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_totals(carts.cart_lines(_events(spark, tables_dir)))


def cart_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_state(_events(spark, tables_dir))


def open_cart_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return carts.open_cart_totals(carts.cart_state(events), events)


def cart_abandonment_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK,
                         idle_hours: int = 2) -> DataFrame:
    """Open carts left idle for at least ``idle_hours`` at the reporting clock."""
    events = _events(spark, tables_dir)
    return carts.cart_abandonment(carts.cart_state(events), events, as_of, idle_hours)


def validate_checkouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.validate_checkouts(read_table(spark, tables_dir, "checkouts"),
                                    _events(spark, tables_dir))


def checkout_orders_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Accepted checkouts as order documents, stamped and appended to the order store."""
    orders = carts.checkout_orders(read_table(spark, tables_dir, "checkouts"),
                                   _events(spark, tables_dir))
    ingest.ingest_orders(carts.as_order_docs(orders), store or _new_store(spark, "orders"))
    return orders


# ---- intake and chat ---------------------------------------------------------

def bill_total_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.bill_total_audit(_docs(spark, tables_dir))


def dishes_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.dishes_bought_together(_docs(spark, tables_dir))


def cart_suggestions_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return baskets.cart_suggestions(carts.cart_state(_events(spark, tables_dir)), _docs(spark, tables_dir), k)


def dish_demand_forecast_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK,
                             first_day: dt.date = FORECAST_FROM) -> DataFrame:
    """Expected units of every dish on each of the 28 days from ``first_day`` on."""
    return forecast.dish_demand_forecast(_lines(spark, tables_dir, as_of), first_day)


def register_signups_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Check registration forms and append the accepted users to the accounts store.

    Names in ``store``, which earlier batches were accepted into, are taken too. Without a
    store the accepted users go to a new one, so that a repeated run decides the same. The
    decisions are written before the append, which would otherwise change them.
    """
    accounts = with_stored_rows(read_table(spark, tables_dir, "accounts"), store, ACCOUNTS)
    decided = materialize(intake.register_signups(read_table(spark, tables_dir, "signups"), accounts), "signups")
    append_rows(intake.new_accounts(decided), store or _new_store(spark, "accounts"), ACCOUNTS)
    return decided.select("seq", "username", "email", "status")


def available_usernames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.available_usernames(read_table(spark, tables_dir, "signups"),
                                      read_table(spark, tables_dir, "accounts"))


def book_reservations_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Check booking requests and store the accepted ones."""
    decided = intake.book_reservations(read_table(spark, tables_dir, "reservations"))
    append_rows(decided.filter(F.col("accepted")), store or _new_store(spark, "bookings"), decided.schema)
    return decided


def reservation_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.reservation_demand(
        intake.book_reservations(read_table(spark, tables_dir, "reservations")))


def route_chat_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.route_chat_messages(read_table(spark, tables_dir, "chat_messages")).drop("sent_at")


def chat_intent_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.chat_intent_mix(chat.route_chat_messages(read_table(spark, tables_dir, "chat_messages")))
