"""Small row builders for tests: every row here is made up for the test."""

from __future__ import annotations

import datetime as dt

from tiffin.schemas import CART_EVENTS, FEEDBACK_DOCS, ORDER_DOCS

ARRIVAL = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def item(name, price=None, quantity=None, total=None):
    """An order line as stored: numbers as text."""
    return (name, _text(price), _text(quantity), _text(total))


def _text(value):
    return None if value is None else str(value)


def doc(bill, table, date, items, total, pay="Cash", user="Guest", feedback=None, received=None):
    return (bill, user, table, items, None if total is None else str(total), pay, date, feedback,
            received or ARRIVAL)


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_DOCS)


def feedback_frame(spark, rows):
    return spark.createDataFrame(rows, FEEDBACK_DOCS)


def events_frame(spark, rows):
    return spark.createDataFrame(rows, CART_EVENTS)


def sample_docs(spark):
    """Five orders of a made-up restaurant; the fourth was posted twice and has a discount."""
    tart, soup, bread = ("Onion Tart", 90), ("Pea Soup", 65), ("Rye Bread", 20)
    cake, tea = ("Plum Cake", 70), ("Apple Tea", 30)

    def order(bill, table, date, total, pay, *lines):
        return doc(bill, table, date, [item(name, price, n, price * n) for (name, price), n in lines], total, pay)

    discounted = order("K4", "5", "6/3/2026, 1:20:00 pm", 80, "Cash", (tart, 1))
    return docs_frame(spark, [
        order("K5", "8", "20/2/2026, 7:30:00 pm", 135, "UPI", (soup, 1), (cake, 1)),
        order("K3", "3", "4/3/2026, 7:05:00 pm", 200, "UPI", (cake, 2), (tea, 2)),
        discounted, discounted,
        order("K1", "3", "9/3/2026, 1:10:00 pm", 210, "Card", (tart, 2), (tea, 1)),
        order("K2", "8", "11/3/2026, 1:40:00 pm", 255, "Cash", (soup, 3), (bread, 3)),
    ])
