"""Removal of repeated passages against brute force over all positions; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tiffin.llm import repeated_spans as spans
from tiffin.llm.suffix_sort import repeated


def test_repeated_suffixes_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(40):
        length = int(rng.integers(1, 12))
        data = rng.integers(0, 2, int(rng.integers(30, 300))).astype(np.uint8)
        starts = rng.permutation(len(data) - length + 1)
        groups = rng.integers(0, 3, len(starts))
        keys = [(int(g), data[s:s + length].tobytes()) for g, s in zip(groups, starts)]
        held = Counter(keys)
        assert repeated(data, starts, groups, length).tolist() == [held[k] > 1 for k in keys]


def brute_force(texts, length):
    held = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if held[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(text) + 1) if (i < len(text) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return out


def made_up_texts(rng):
    """Passages that texts share in part, with other words before and after, and texts of one letter."""
    passages = ["".join(rng.choice("ab é日") for _ in range(rng.choice([30, 80, 300]))) for _ in range(8)]
    texts = []
    for _ in range(150):
        text = ""
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            text += passage[rng.randrange(20):len(passage) - rng.randrange(20)] + "".join(rng.choice("xyz") for _ in range(rng.randrange(60)))
        texts.append(text)
    return [*texts, *texts[:5], None, "", "a" * 500, "ab" * 300, "a" * 39, "short"]


@pytest.mark.parametrize("length, together", [(40, 4096), (40, 2), (7, 50)])
def test_removal_equals_brute_force(spark, monkeypatch, length, together):
    # Small blocks, so that long texts are read in several.
    monkeypatch.setattr(spans, "_BLOCK_BITS", 9)
    texts = made_up_texts(random.Random(length + together))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, anchor string"), length, together)
    got = [(r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in sorted(found.collect())]
    assert got == brute_force([(t or "").encode() for t in texts], length)


def test_rows_without_an_id_of_their_own(spark):
    text = "".join(random.Random(3).choice("abcdef ") for _ in range(300))
    rows = [(None, text), (7, text), (7, text), (None, None), (8, "f" + text[:199])]
    found = spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["n_bytes"], len(r["kept"])) for r in found.collect()) == [(0, 0), (200, 200), (300, 0), (300, 0), (300, 0)]
    assert spans.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
