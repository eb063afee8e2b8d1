"""Jobs that keep stores current: new orders, placed checkouts, accounts, and the reports over them.

Each takes ``(spark, tables_dir)`` like the jobs of ``tiffin.plans.jobs``, and the stores that
it grows. Without a store it starts a fresh one under the shared work folder, so that repeated
runs give the same result. A run that failed half-way can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import html

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators import accounts as acct
from tiffin.operators import audits, carts, intake, lines, sales
from tiffin.plans import reports
from tiffin.plans.jobs import REPORT_CLOCK
from tiffin.schemas import ACCOUNTS, ORDER_DOCS
from tiffin.session import fresh_work_path
from tiffin.sources import documents, ingest
from tiffin.sources.line_table import append_lines, read_line_table, read_lines, write_line_table
from tiffin.sources.reports import publish_reports, read_report
from tiffin.sources.store import (append_new, filesystem, latest_version, read_batches, write_batch_once, write_version)
from tiffin.sources.tables import read_table, table_path

#: Local midnight of 1 December 2026: documents received from then on are the batch to load.
LOADED_BEFORE = dt.datetime(2026, 11, 30, 18, 30, tzinfo=dt.timezone.utc)


def _order_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.scan_order_docs(spark, table_path(tables_dir, "order_docs"))


# ---- loading new orders into the line table -----------------------------------

def load_orders(docs: DataFrame, home: str, batch: str, as_of) -> DataFrame:
    """Add a named batch of order documents to the line table at ``home`` and show what it changes.

    Rejected documents go to the quarantine beside it. Loading a batch again changes nothing.
    Returns the reported weeks that the batch's lines fall in, late ones included, with their
    figures before and after; only these weeks' folders are read.
    """
    spark = docs.sparkSession
    table = f"{home}/order_lines"
    write_batch_once(lines.order_rejects(docs), f"{home}/order_rejects", batch)
    append_lines(lines.order_lines(docs, as_of), table, batch)
    new = read_lines(spark, table, only=batch)
    weeks = [r[0] for r in new.select(sales.week_start(F.col("date"))).distinct().collect()]
    years = {(day.year, monday.isocalendar()[1]) for monday in weeks for day in (monday, monday + dt.timedelta(days=6))}
    touched = F.lit(False)
    for year in sorted({y for y, _ in years}):
        touched |= (F.col("year") == year) & F.col("week_number").isin([w for y, w in sorted(years) if y == year])
    return sales.changed_weeks(read_lines(spark, table, without=batch).filter(touched), new)


def load_new_orders_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, received_from: dt.datetime = LOADED_BEFORE,
                        home: str | None = None) -> DataFrame:
    """Load the orders received from a moment on into a line table that holds all earlier ones."""
    home = home or fresh_work_path(spark, "stores", "lines")
    docs = _order_docs(spark, tables_dir)
    is_new = F.unix_micros("received_at") >= int(received_from.timestamp()) * 1_000_000
    load_orders(docs.filter(~is_new), home, "history", as_of)
    return load_orders(docs.filter(is_new), home, f"received-from-{received_from:%Y%m%dT%H%M%S}", as_of)


# ---- reports from orders cleaned once -------------------------------------------

def clean_and_publish(docs: DataFrame, home: str, as_of) -> DataFrame:
    """Clean orders once and publish the summary and the weekly report from them.

    Writes the line table, the quarantine and both snapshots under ``home``; returns the lines
    as written, so that whatever else is made of them describes the same orders.
    """
    write_version(lines.order_rejects(docs), f"{home}/order_rejects")
    cleaned = read_line_table(docs.sparkSession, write_line_table(lines.order_lines(docs, as_of), f"{home}/order_lines"))
    publish_reports(reports.sales_summary(cleaned, as_of), reports.weekly_insights(cleaned, as_of), f"{home}/snapshots")
    return cleaned


PLACED = T.StructType([T.StructField("checkout", T.LongType()), *ORDER_DOCS.fields])


def place_orders(orders: DataFrame, store: str) -> None:
    """Add the orders of accepted checkouts to the order store, stamped on arrival.

    A checkout that the store already holds is not placed again, so a retry is harmless.
    """
    stamped = ingest.stamp_orders(orders.withColumn("checkout", F.col("seq")), extra=("checkout",))
    append_new(stamped, store, PLACED, "checkout")


def place_orders_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, home: str | None = None) -> DataFrame:
    """Place the accepted counter checkouts and refresh both reports over all orders; returns the summary."""
    home = home or fresh_work_path(spark, "stores", "placed")
    checkouts, events = (read_table(spark, tables_dir, name) for name in ("checkouts", "cart_events"))
    place_orders(carts.as_order_docs(carts.checkout_orders(checkouts, events)), f"{home}/orders")
    placed = read_batches(spark, f"{home}/orders", PLACED).drop("checkout")
    clean_and_publish(_order_docs(spark, tables_dir).unionByName(placed), home, as_of)
    return read_report(spark, f"{home}/snapshots", "summary")


# ---- the manager's report ---------------------------------------------------------

def manager_report(cleaned: DataFrame, summary: DataFrame) -> DataFrame:
    """Key figures, top items, slow hours and the best and worst table, in one row."""
    top = sales.item_leaderboard(cleaned)
    items = top.agg(F.array_sort(F.collect_list(F.struct("rank", "item_name", "quantity", "revenue", "share"))).alias("top_items"))
    hours = sales.slow_hours(cleaned).agg(F.array_sort(F.collect_list(F.struct("rank", "hour"))).alias("ranked"))
    tables = sales.table_performance(cleaned).agg(
        F.max(F.when(F.col("is_best"), F.col("table_no"))).alias("best_table"),
        F.max(F.when(F.col("is_worst"), F.col("table_no"))).alias("worst_table"))
    return (summary.crossJoin(items).crossJoin(hours).crossJoin(tables)
            .select("total_revenue", "total_orders", "average_order_value", "total_items_sold", "top_items",
                    F.col("ranked.hour").alias("slow_hours"), "best_table", "worst_table", "data_range"))


def report_page(report) -> str:
    """The manager's report, one row, as an HTML page."""

    def cell(value) -> str:
        return html.escape("-" if value is None else f"{value:,.2f}" if isinstance(value, float) else str(value))

    def table(rows) -> str:
        return "<table>" + "".join(f"<tr>{''.join(f'<td>{cell(v)}</td>' for v in row)}</tr>" for row in rows) + "</table>"

    days = report["data_range"]
    figures = [("Revenue", report["total_revenue"]), ("Orders", report["total_orders"]),
               ("Average order", report["average_order_value"]), ("Items sold", report["total_items_sold"]),
               ("Slow hours", ", ".join(f"{h}:00" for h in report["slow_hours"]) or None),
               ("Best table", report["best_table"]), ("Worst table", report["worst_table"]),
               ("Days", days and f"{days['start']} to {days['end']}")]
    return (f"<!DOCTYPE html><html><head><meta charset='utf-8'><title>Management report</title></head><body>"
            f"<h1>Management report</h1>{table(figures)}<h2>Top items</h2>{table(report['top_items'])}</body></html>")


def manager_report_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, home: str | None = None) -> DataFrame:
    """The whole management report from orders cleaned once, also written as ``report.html``."""
    home = home or fresh_work_path(spark, "stores", "management")
    cleaned = clean_and_publish(_order_docs(spark, tables_dir), home, as_of)
    report = manager_report(cleaned, read_report(spark, f"{home}/snapshots", "summary"))
    path = write_version(report, f"{home}/manager_report")
    report = spark.read.schema(report.schema).parquet(path)
    fs, page = filesystem(spark, f"{home}/report.html")
    out = fs.create(page, True)
    try:
        out.write(bytearray(report_page(report.first()).encode()))
    finally:
        out.close()
    return report


# ---- accounts -----------------------------------------------------------------------

def current_accounts(spark: SparkSession, tables_dir: str, store: str | None) -> DataFrame:
    """The accounts as last refreshed in ``store``, or the stored table before the first refresh."""
    path = latest_version(spark, store) if store else None
    return spark.read.schema(ACCOUNTS).parquet(path) if path else read_table(spark, tables_dir, "accounts")


def refresh_accounts_job(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, store: str | None = None) -> DataFrame:
    """Add accepted signups to the accounts and bring every account's order figures up to date.

    The refreshed table replaces the one before it as a new version; names accepted now are
    taken in the next run, so repeating a run adds nobody twice.
    """
    store = store or fresh_work_path(spark, "stores", "accounts")
    accounts = current_accounts(spark, tables_dir, store)
    decided = intake.register_signups(read_table(spark, tables_dir, "signups"), accounts)
    history = lines.order_lines(_order_docs(spark, tables_dir), as_of)
    write_version(acct.refreshed_accounts(accounts.unionByName(intake.new_accounts(decided)), history), store)
    return current_accounts(spark, tables_dir, store)


def reconcile_checkouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts whose order was lost, stored twice or stored with a wrong total."""
    checkouts, events, receipts = (read_table(spark, tables_dir, n) for n in ("checkouts", "cart_events", "checkout_receipts"))
    return audits.reconcile_checkouts(carts.checkout_orders(checkouts, events), checkouts, receipts)
