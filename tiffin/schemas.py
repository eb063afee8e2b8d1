"""Declared schemas of every stored table and report.

Schemas are always declared, never inferred.  Numbers inside order
documents are kept as text on read, as JSON leaves arrive, and cast by the
line builder; one mistyped leaf then never spoils a whole file.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)

ORDER_ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("totalPrice", T.StringType()),
])

ORDER_FEEDBACK = T.StructType([
    T.StructField("feedbackId", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("date", T.StringType()),
])

ORDER_DOCS = T.StructType([
    T.StructField("billNo", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("tableNo", T.StringType()),
    T.StructField("items", T.ArrayType(ORDER_ITEM)),
    T.StructField("total", T.StringType()),
    T.StructField("paymentMode", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("feedback", T.ArrayType(ORDER_FEEDBACK)),
    T.StructField("received_at", T.TimestampType()),
])

FEEDBACK_DOCS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("tableNo", T.StringType()),
    T.StructField("billNo", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CART_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("cart_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
])

CHECKOUTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("cart_id", T.StringType()),
    T.StructField("tableNo", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CHECKOUT_RECEIPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("billNo", T.StringType()),
    T.StructField("total", MONEY),
    T.StructField("stored_at", T.TimestampType()),
])

ACCOUNTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("lastLogin", T.TimestampType()),
    T.StructField("orderCount", T.IntegerType()),
    T.StructField("totalSpent", MONEY),
])

SIGNUPS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("has_password", T.BooleanType()),
    T.StructField("has_confirm", T.BooleanType()),
    T.StructField("passwords_match", T.BooleanType()),
])

RESERVATIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("guests", T.StringType()),
    T.StructField("table", T.StringType()),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

TABLES = {
    "order_docs": ORDER_DOCS,
    "feedback_docs": FEEDBACK_DOCS,
    "cart_events": CART_EVENTS,
    "checkouts": CHECKOUTS,
    "checkout_receipts": CHECKOUT_RECEIPTS,
    "accounts": ACCOUNTS,
    "signups": SIGNUPS,
    "reservations": RESERVATIONS,
    "chat_messages": CHAT_MESSAGES,
}

ORDER_LINES = T.StructType([
    T.StructField("bill_no", T.StringType()),
    T.StructField("table_no", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_price", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("item_total", MONEY),
    T.StructField("order_total", MONEY),
    T.StructField("payment_mode", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("week_number", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("date_imputed", T.BooleanType()),
    T.StructField("line_pos", T.IntegerType()),
])

TOP_ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])

SUMMARY_REPORT = T.StructType([
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("average_order_value", T.DoubleType()),
    T.StructField("total_items_sold", T.LongType()),
    T.StructField("unique_items", T.LongType()),
    T.StructField("top_item", T.StringType()),
    T.StructField("top_item_revenue", T.DoubleType()),
    T.StructField("current_week_revenue", T.DoubleType()),
    T.StructField("revenue_growth", T.DoubleType()),
    T.StructField("peak_hour", T.IntegerType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("data_range", T.StructType([
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("days", T.IntegerType()),
    ])),
    T.StructField("message", T.StringType()),
])

WEEKLY_REPORT = T.StructType([
    T.StructField("current_week", T.IntegerType()),
    T.StructField("current_week_revenue", T.DoubleType()),
    T.StructField("previous_week_revenue", T.DoubleType()),
    T.StructField("growth_percent", T.DoubleType()),
    T.StructField("best_day", T.StringType()),
    T.StructField("peak_hour", T.IntegerType()),
    T.StructField("top_items", T.ArrayType(TOP_ITEM)),
    T.StructField("last_updated", T.StringType()),
    T.StructField("message", T.StringType()),
])

REPORTS = {"summary": SUMMARY_REPORT, "weekly": WEEKLY_REPORT}
