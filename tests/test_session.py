"""The shared work folder comes from the session, and written tables read back whole."""

from __future__ import annotations

from tests.builders import doc, docs_frame, item
from tiffin.session import checkpoint_root, fresh_work_path, materialize, work_path


def test_work_paths_live_under_the_sessions_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    assert work_path(spark, "stores", "x") == f"{root.rstrip('/')}/tiffin/stores/x"
    first, second = fresh_work_path(spark, "runs"), fresh_work_path(spark, "runs")
    assert first != second and first.startswith(work_path(spark, "runs"))


def test_materialize_reads_back_the_same_rows(spark):
    docs = docs_frame(spark, [doc("A", "1", "d", [item("x", "1", "1", "1")], "1"),
                              doc(None, None, None, None, None)])
    copy = materialize(docs, "session_test")
    assert copy.schema == docs.schema
    assert sorted(map(str, copy.collect())) == sorted(map(str, docs.collect()))
