"""Words of comments and the feedback export, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.builders import ARRIVAL, feedback_frame
from tiffin.operators.comments import feedback_words
from tiffin.schemas import FEEDBACK_DOCS
from tiffin.sources.exports import export_csv, read_export


def said(rating, comment, id_="f"):
    return (id_, "u", "1", "b", rating, comment, None, None, ARRIVAL)


def test_feedback_words(spark):
    rows = [said(1, "Cold soup, COLD!"), said(1, "Cold soup, COLD!"), said(5, "soup"), said(2, "Café's naïve"), said(5, "नमस्ते soup 5"),
            said(0, "cold"), said(None, "cold"), said(3, " 12 😀"), said(4, None)]
    found = {r["word"]: tuple(r)[1:] for r in feedback_words(feedback_frame(spark, rows)).collect()}
    # Four comments count, two of them rated low.
    assert found == {"cold": (1, 1, 1.0, 2.0), "soup": (3, 1, 11 / 3, 1 / 3 / 0.5), "café": (1, 1, 2.0, 2.0), "s": (1, 1, 2.0, 2.0),
                     "naïve": (1, 1, 2.0, 2.0), "नमस्ते": (1, 0, 5.0, 0.0)}
    happy = feedback_words(feedback_frame(spark, [said(5, "good")])).collect()
    assert [tuple(r) for r in happy] == [("good", 1, 0, 5.0, 0.0)]
    assert feedback_words(feedback_frame(spark, [])).count() == 0


def test_export_gives_back_every_text(spark, tmp_path):
    texts = [None, "", " ", "a,b", 'say "hi"', '"', '""', "back\\slash\\", '\\"', "two\nlines", "two\r\nlines", "cr\ronly", "\n", " edge\t", "\t",
             "#comment", "नमस्ते 😀", "null", "x" * 9000, " ", ",", "\\N", "'"]
    late = dt.datetime(2026, 3, 29, 1, 30, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [(t, t, None, "b", i, t, "", late if i % 2 else None, late) for i, t in enumerate(texts)] * 2
    docs = feedback_frame(spark, rows)
    export_csv(docs.limit(1), str(tmp_path))
    export_csv(docs, str(tmp_path))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        found = read_export(spark, str(tmp_path), FEEDBACK_DOCS).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(repr, found)) == sorted(map(repr, docs.collect()))
