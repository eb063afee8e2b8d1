"""The whole corpus pipeline over small tables; every text is made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"


def sentence(rng, n):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % 4000}" for _ in range(n))


@pytest.fixture
def tables(spark, tmp_path):
    """Writes documents, labels and benchmark as tables and returns their folder."""

    def write(texts, labels, benchmark):
        rows = [(i, t, "en", f"s{i % 5 if i is not None else 0}", len(t or ""), 0.5) for i, t in texts]
        for name, data, schema in (("documents", rows, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                                   ("benchmark", benchmark, "item_id long, text string")):
            spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_pipeline_drops_what_it_should_and_packs_the_rest(spark, tables):
    rng = random.Random(23)
    clean = [(i, sentence(rng, 80)) for i in range(300)]
    toxic = [(1000 + i, f"{sentence(rng, 50)} you {rng.choice(['grobble', 'snarkish'])} {sentence(rng, 9)}") for i in range(150)]
    copies = [(2000 + i, f"{clean[i][1]} more") for i in range(10)]
    passage = sentence(rng, 60)
    leaks = [(3000, f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}")]
    odd = [(4000, None), (4001, ""), (None, sentence(rng, 30)), (4002, sentence(rng, 3000))]
    labels = [(i, 1, int(i >= 1000)) for i, _ in clean + toxic]
    folder = tables(clean + toxic + copies + leaks + odd, labels, [(1, passage), (2, None)])
    pieces = corpus_pipeline.run(spark, folder).collect()
    left = {r["doc_id"] for r in pieces}
    assert len(left & {i for i, _ in clean}) >= 285 and len(left & {i for i, _ in toxic}) <= 8
    assert not left & {i for i, _ in copies} and 3000 not in left and {4000, 4001, 4002, None} <= left
    sequences = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["position"], r["length"]))
    for held in sequences.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(n for _, n in held) <= 2048


def test_stages_keep_the_columns_of_documents_and_accept_empty_tables(spark, tables):
    folder = tables([], [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema == docs.schema
    assert corpus_pipeline.run(spark, folder).count() == 0
