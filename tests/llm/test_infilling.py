"""Fill-in-the-middle texts against a plain cut of the whole text; all rows are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tiffin.llm.infilling import fill_in_middle, store_frames, unpack_texts, with_digests


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1, 7, 1 << 16])
def test_texts_equal_a_plain_cut(spark, frame_bytes):
    rng = random.Random(frame_bytes)
    texts = ["".join(rng.choice(["ab", "Z", " ", "\n", "é", "日", "😀", "<", "P>", "1"]) for _ in range(rng.randrange(60)))
             for _ in range(300)]
    texts += [None, "", "<P>", "a<M>b", "a" * 5000, "9" * 200, "<M", ">"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    out = fill_in_middle(store_frames(docs, frame_bytes))
    found = {r["doc_id"]: tuple(r)[1:] for r in unpack_texts(out).collect()}
    assert found == {i: expected(i, t) for i, t in enumerate(texts)}
    for r in with_digests(out).collect():
        assert r["output_sha256"] == hashlib.sha256(found[r["doc_id"]][-1].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "x"), (5, "x")], "doc_id long, text string")
    rows = with_digests(fill_in_middle(store_frames(docs))).collect()
    assert len(rows) == 3 and len({r["output_sha256"] for r in rows if r["doc_id"] == 5}) == 1
    assert with_digests(fill_in_middle(store_frames(docs.where(F.lit(False))))).count() == 0
