"""DuckDB statements of what each query returns, gathered from the modules that hold them.

Each statement runs over the stored tables registered as views under
their own names and states what the matching job returns; the tests
compare the two.
"""

from __future__ import annotations

from tiffin.operators import duckdb_sql as sql
from tiffin.plans import duckdb_sql as report_sql


def duckdb_statements() -> dict[str, str]:
    return {
        "order_lines": sql.ORDER_LINES_SQL,
        "order_rejects": sql.ORDER_REJECTS_SQL,
        "parse_order_dates": sql.PARSE_ORDER_DATES_SQL,
        "explode_order_items": sql.EXPLODE_ORDER_ITEMS_SQL,
        "normalize_item_names": sql.NORMALIZE_ITEM_NAMES_SQL,
        "item_name_variants": sql.ITEM_NAME_VARIANTS_SQL,
        "dedupe_order_docs": sql.DEDUPE_ORDER_DOCS_SQL,
        "duplicate_bills": sql.DUPLICATE_BILLS_SQL,
        "rolling_period_lines": sql.ROLLING_PERIOD_LINES_SQL,
        "iso_week_lines": sql.ISO_WEEK_LINES_SQL,
        "distinct_orders": sql.DISTINCT_ORDERS_SQL,
        "item_sales": sql.ITEM_SALES_SQL,
        "hourly_sales": sql.HOURLY_SALES_SQL,
        "daily_sales": sql.DAILY_SALES_SQL,
        "monthly_sales": sql.MONTHLY_SALES_SQL,
        "payment_mode_mix": sql.PAYMENT_MODE_MIX_SQL,
        "weekday_hour_sales": sql.WEEKDAY_HOUR_SALES_SQL,
        "weekly_item_sales": sql.WEEKLY_ITEM_SALES_SQL,
        "item_leaderboard": sql.ITEM_LEADERBOARD_SQL,
        "slow_hours": sql.SLOW_HOURS_SQL,
        "table_performance": sql.TABLE_PERFORMANCE_SQL,
        "weekly_revenue_history": sql.WEEKLY_REVENUE_HISTORY_SQL,
        "feedback_listing": sql.FEEDBACK_LISTING_SQL,
        "orphan_feedback": sql.ORPHAN_FEEDBACK_SQL,
        "table_rating_stats": sql.TABLE_RATING_STATS_SQL,
        "item_rating_stats": sql.ITEM_RATING_STATS_SQL,
        "cart_lines": sql.CART_LINES_SQL,
        "cart_totals": sql.CART_TOTALS_SQL,
        "available_usernames": sql.AVAILABLE_USERNAMES_SQL,
        "book_reservations": sql.BOOK_RESERVATIONS_SQL,
        "reservation_demand": sql.RESERVATION_DEMAND_SQL,
        "route_chat_messages": sql.ROUTE_CHAT_MESSAGES_SQL,
        "chat_intent_mix": sql.CHAT_INTENT_MIX_SQL,
        "account_order_totals": sql.ACCOUNT_ORDER_TOTALS_SQL,
        "register_signups": sql.REGISTER_SIGNUPS_SQL,
        "late_arrivals": sql.LATE_ARRIVALS_SQL,
        "table_turnover": sql.TABLE_TURNOVER_SQL,
        "item_price_history": sql.ITEM_PRICE_HISTORY_SQL,
        "cart_abandonment": sql.CART_ABANDONMENT_SQL,
        "sales_summary": report_sql.SALES_SUMMARY_SQL,
        "read_report": report_sql.SALES_SUMMARY_SQL,
        "stream_reports": report_sql.SALES_SUMMARY_SQL,
        "weekly_insights": report_sql.WEEKLY_INSIGHTS_SQL,
        "weekly_insights_backfill": report_sql.WEEKLY_INSIGHTS_BACKFILL_SQL,
        "scan_order_docs": sql.SCAN_ORDER_DOCS_SQL,
        "scan_feedback_docs": sql.SCAN_FEEDBACK_DOCS_SQL,
        "tolerant_scan": sql.SCAN_ORDER_DOCS_SQL,
        "ingest_orders": sql.INGEST_ORDERS_SQL,
        "ingest_feedback": sql.INGEST_FEEDBACK_SQL,
        "import_order_store": sql.IMPORT_ORDER_STORE_SQL,
        "feedback_dashboard": sql.FEEDBACK_DASHBOARD_SQL,
        "validate_checkouts": sql.VALIDATE_CHECKOUTS_SQL,
        "checkout_orders": sql.CHECKOUT_ORDERS_SQL,
        "cart_state": sql.CART_STATE_SQL,
        "open_cart_totals": sql.OPEN_CART_TOTALS_SQL,
        "stream_order_lines": sql.ORDER_LINES_SQL,
        "stream_hourly_sales": sql.HOURLY_SALES_SQL,
        "stream_item_sales": sql.ITEM_SALES_SQL,
        "stream_chat_routing": sql.ROUTE_CHAT_MESSAGES_SQL,
        "stream_signup_validation": sql.REGISTER_SIGNUPS_SQL,
        "stream_cart_state": sql.CART_STATE_SQL,
        "stream_feedback_stats": sql.FEEDBACK_DASHBOARD_SQL,
        "rating_trend": sql.RATING_TREND_SQL,
        "feedback_words": sql.FEEDBACK_WORDS_SQL,
        "export_feedback": sql.SCAN_FEEDBACK_DOCS_SQL,
        "stream_low_ratings": sql.LOW_RATING_ALERTS_SQL,
        "dishes_bought_together": sql.DISHES_BOUGHT_TOGETHER_SQL,
        "cart_suggestions": sql.CART_SUGGESTIONS_SQL,
        "repeat_customers": sql.REPEAT_CUSTOMERS_SQL,
        "payment_mode_trend": sql.PAYMENT_MODE_TREND_SQL,
        "bill_total_audit": sql.BILL_TOTAL_AUDIT_SQL,
        "load_new_orders": sql.LOAD_NEW_ORDERS_SQL,
        "reconcile_checkouts": sql.RECONCILE_CHECKOUTS_SQL,
        "refresh_accounts": sql.REFRESH_ACCOUNTS_SQL,
    }
