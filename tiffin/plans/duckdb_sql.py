"""DuckDB statements of what the report jobs return, at the default clock.

Each constant is a standalone statement over the stored tables registered
as views under their own names; it builds the line table as
``tiffin.operators.duckdb_sql`` states it.
"""

from __future__ import annotations

from tiffin.operators.duckdb_sql import REPORT_CLOCK_SQL, over_lines

CLOCK = REPORT_CLOCK_SQL
STAMP = "'2026-12-30T12:00:00'"

SALES_SUMMARY_SQL = over_lines(f"""
SELECT
  o.total_orders,
  CAST(round_even(o.revenue, 2) AS DOUBLE) AS total_revenue,
  CASE WHEN o.total_orders > 0
       THEN CAST(round_even(CAST(o.revenue AS DECIMAL(38,10)) / o.total_orders, 2) AS DOUBLE)
       ELSE 0.0 END AS average_order_value,
  l.items AS total_items_sold,
  l.unique_items,
  CASE WHEN l.n_lines > 0 THEN t.top_item END AS top_item,
  CASE WHEN l.n_lines > 0 THEN
    CASE WHEN o.revenue > 0 THEN CAST(round_even(CAST(t.top_rev * 100 AS DECIMAL(38,10)) / o.revenue, 2) AS DOUBLE)
         ELSE 0.0 END END AS top_item_revenue,
  CASE WHEN l.n_lines > 0 THEN CAST(round_even(l.cur, 2) AS DOUBLE) END AS current_week_revenue,
  CASE WHEN l.n_lines > 0 THEN
    CASE WHEN l.prev > 0 THEN CAST(round_even(CAST((l.cur - l.prev) * 100 AS DECIMAL(38,10)) / l.prev, 2) AS DOUBLE)
         ELSE 0.0 END END AS revenue_growth,
  CAST(nullif(p.peak, 0) AS INTEGER) AS peak_hour,
  CASE WHEN l.n_lines > 0 THEN {STAMP} END AS last_updated,
  CASE WHEN l.n_lines > 0 THEN struct_pack(
    start := strftime(l.first, '%Y-%m-%d'), "end" := strftime(l.last, '%Y-%m-%d'),
    days := CAST(date_sub('day', l.first, l.last) + 1 AS INTEGER)) END AS data_range,
  CASE WHEN l.n_lines = 0 THEN 'No data available for analytics' END AS message
FROM (SELECT count(*) AS total_orders, coalesce(sum(order_total), 0) AS revenue
      FROM (SELECT DISTINCT bill_no, order_total FROM order_lines)) o
CROSS JOIN (SELECT count(*) AS n_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items,
                   count(DISTINCT item_name) AS unique_items,
                   coalesce(sum(order_total) FILTER (WHERE date >= {CLOCK} - INTERVAL 7 DAYS), 0) AS cur,
                   coalesce(sum(order_total) FILTER (WHERE date >= {CLOCK} - INTERVAL 14 DAYS
                                                      AND date < {CLOCK} - INTERVAL 7 DAYS), 0) AS prev,
                   min(date) AS first, max(date) AS last
            FROM order_lines) l
LEFT JOIN (SELECT item_name AS top_item, rev AS top_rev
           FROM (SELECT item_name, sum(item_total) AS rev FROM order_lines GROUP BY 1)
           ORDER BY rev DESC, item_name LIMIT 1) t ON TRUE
LEFT JOIN (SELECT hour AS peak FROM (SELECT hour, sum(order_total) AS s FROM order_lines GROUP BY 1)
           ORDER BY s DESC, hour LIMIT 1) p ON TRUE
""")

_WEEK = f"weekofyear({CLOCK})"
_PREV = f"CASE WHEN {_WEEK} > 1 THEN {_WEEK} - 1 ELSE 52 END"
_TOP = "list(struct_pack(name := item_name, quantity := q, revenue := CAST(round_even(r, 2) AS DOUBLE)) ORDER BY r DESC, item_name)"
_NO_ITEMS = "CAST([] AS STRUCT(name VARCHAR, quantity BIGINT, revenue DOUBLE)[])"

WEEKLY_INSIGHTS_SQL = over_lines(f"""
SELECT
  CASE WHEN a.n > 0 THEN CAST({_WEEK} AS INTEGER) END AS current_week,
  CASE WHEN a.n > 0 THEN CAST(round_even(r.cur, 2) AS DOUBLE) END AS current_week_revenue,
  CASE WHEN a.n > 0 THEN CAST(round_even(r.prev, 2) AS DOUBLE) END AS previous_week_revenue,
  CASE WHEN a.n > 0 THEN
    CASE WHEN r.prev > 0 THEN CAST(round_even(CAST((r.cur - r.prev) * 100 AS DECIMAL(38,10)) / r.prev, 2) AS DOUBLE)
         ELSE 0.0 END END AS growth_percent,
  CASE WHEN a.n > 0 THEN b.best_day END AS best_day,
  CASE WHEN a.n > 0 THEN CAST(h.peak_hour AS INTEGER) END AS peak_hour,
  CASE WHEN a.n > 0 THEN coalesce(ti.top_items, {_NO_ITEMS}) END AS top_items,
  {STAMP} AS last_updated,
  CASE WHEN a.n = 0 THEN 'No data available for weekly insights' END AS message
FROM (SELECT count(*) AS n FROM order_lines) a
CROSS JOIN (SELECT coalesce(sum(order_total) FILTER (WHERE week_number = {_WEEK}), 0) AS cur,
                   coalesce(sum(order_total) FILTER (WHERE week_number = {_PREV}), 0) AS prev
            FROM (SELECT DISTINCT week_number, bill_no, order_total FROM order_lines
                  WHERE week_number IN ({_WEEK}, {_PREV}))) r
LEFT JOIN (SELECT day_of_week AS best_day FROM (SELECT day_of_week, sum(order_total) AS s FROM order_lines
           WHERE week_number = {_WEEK} GROUP BY 1) ORDER BY s DESC, day_of_week LIMIT 1) b ON TRUE
LEFT JOIN (SELECT hour AS peak_hour FROM (SELECT hour, sum(order_total) AS s FROM order_lines
           WHERE week_number = {_WEEK} GROUP BY 1) ORDER BY s DESC, hour LIMIT 1) h ON TRUE
LEFT JOIN (SELECT {_TOP} AS top_items
           FROM (SELECT item_name, CAST(sum(quantity) AS BIGINT) AS q, sum(item_total) AS r FROM order_lines
                 WHERE week_number = {_WEEK} GROUP BY 1 ORDER BY r DESC, item_name LIMIT 5)) ti ON TRUE
""")

WEEKLY_INSIGHTS_BACKFILL_SQL = over_lines(f"""
SELECT CAST(isoyear(w.ws) AS INTEGER) AS iso_year, CAST(weekofyear(w.ws) AS INTEGER) AS week,
  CAST(round_even(w.rev, 2) AS DOUBLE) AS current_week_revenue,
  CAST(round_even(coalesce(p.rev, 0), 2) AS DOUBLE) AS previous_week_revenue,
  CASE WHEN coalesce(p.rev, 0) > 0
       THEN CAST(round_even(CAST((w.rev - p.rev) * 100 AS DECIMAL(38,10)) / p.rev, 2) AS DOUBLE)
       ELSE 0.0 END AS growth_percent,
  b.best_day, CAST(h.peak_hour AS INTEGER) AS peak_hour, coalesce(ti.top_items, {_NO_ITEMS}) AS top_items
FROM (SELECT ws, sum(order_total) AS rev
      FROM (SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS ws, bill_no, order_total FROM order_lines)
      GROUP BY ws) w
LEFT JOIN (SELECT ws, sum(order_total) AS rev
           FROM (SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS ws, bill_no, order_total FROM order_lines)
           GROUP BY ws) p ON p.ws = w.ws - INTERVAL 7 DAYS
LEFT JOIN (SELECT ws, day_of_week AS best_day FROM (
             SELECT ws, day_of_week, row_number() OVER (PARTITION BY ws ORDER BY s DESC, day_of_week) AS k
             FROM (SELECT CAST(date_trunc('week', date) AS DATE) AS ws, day_of_week, sum(order_total) AS s
                   FROM order_lines GROUP BY 1, 2)) WHERE k = 1) b ON b.ws = w.ws
LEFT JOIN (SELECT ws, hour AS peak_hour FROM (
             SELECT ws, hour, row_number() OVER (PARTITION BY ws ORDER BY s DESC, hour) AS k
             FROM (SELECT CAST(date_trunc('week', date) AS DATE) AS ws, hour, sum(order_total) AS s
                   FROM order_lines GROUP BY 1, 2)) WHERE k = 1) h ON h.ws = w.ws
LEFT JOIN (SELECT ws, {_TOP} AS top_items FROM (
             SELECT *, row_number() OVER (PARTITION BY ws ORDER BY r DESC, item_name) AS k
             FROM (SELECT CAST(date_trunc('week', date) AS DATE) AS ws, item_name,
                          CAST(sum(quantity) AS BIGINT) AS q, sum(item_total) AS r
                   FROM order_lines GROUP BY 1, 2)) WHERE k <= 5 GROUP BY ws) ti ON ti.ws = w.ws
""")
