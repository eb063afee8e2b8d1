"""Stores and snapshots: JSON array scans, tolerant reads, stamping, versions and reports."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.builders import doc, docs_frame, feedback_frame, item
from tiffin.operators import lines
from tiffin.plans import jobs, reports
from tiffin.schemas import ORDER_DOCS
from tiffin.sources import documents, ingest
from tiffin.sources.documents import tolerant_scan
from tiffin.sources.line_table import read_line_table, write_line_table
from tiffin.sources.reports import publish_report, read_report
from tiffin.sources.store import (OwnVersions, append_rows, latest_version, read_batches, write_batch_once,
                                  write_version)
from tiffin.sources.tables import read_table

UTC = dt.timezone.utc


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_array_scan_reads_numbers_as_text(spark, tmp_path):
    path = tmp_path / "orders.json"
    _write(path, json.dumps([
        {"billNo": "SB1", "userName": "Zoë", "tableNo": "5",
         "items": [{"name": "Tea", "price": 12.5, "quantity": 2, "totalPrice": 25}],
         "total": 25, "date": "2/1/2026, 10:33:20 pm", "received_at": "2026-01-02T17:03:20Z"},
        {"billNo": "SB2", "items": [{"name": "Dal", "price": "40"}], "total": "40",
         "feedback": [{"feedbackId": "FB1", "rating": 4, "date": "x"}]},
    ], ensure_ascii=False))
    rows = documents.scan_order_docs(spark, str(path)).orderBy("billNo").collect()
    assert rows[0]["items"][0].asDict() == {"name": "Tea", "price": "12.5", "quantity": "2", "totalPrice": "25"}
    assert rows[0]["total"] == "25" and rows[0]["userName"] == "Zoë" and rows[0]["paymentMode"] is None
    assert rows[1]["feedback"][0]["rating"] == 4 and rows[1]["items"][0]["quantity"] is None


def test_tolerant_scan_gives_empty_typed_tables(spark, tmp_path):
    good = tmp_path / "good.json"
    _write(good, json.dumps([{"billNo": "A", "total": "1"}, {"billNo": "B"}]))
    assert documents.tolerant_scan(spark, str(good)).count() == 2
    cases = {"empty.json": "", "array.json": "[]", "truncated.json": '[{"billNo": "A"}, {"bill',
             "broken.json": '[{"billNo": "A"}, nonsense]', "tail.json": '[{"billNo": "A"}] junk'}
    for name, text in cases.items():
        _write(tmp_path / name, text)
        df = documents.tolerant_scan(spark, str(tmp_path / name))
        assert df.schema == ORDER_DOCS and df.count() == 0, name
    missing = tmp_path / "nowhere.json"
    df = documents.tolerant_scan(spark, str(missing))
    assert df.schema == ORDER_DOCS and df.count() == 0
    assert not missing.exists()


def test_tolerant_scan_of_a_missing_columnar_store(spark, tmp_path):
    missing = tmp_path / "no_store"
    df = documents.tolerant_scan(spark, str(missing))
    assert df.schema == ORDER_DOCS and df.count() == 0
    assert not missing.exists()


def test_every_json_value_of_a_file_is_read(spark, tmp_path):
    _write(tmp_path / "two.json", '[{"billNo": "A"}, {"billNo": "B"}]\n[{"billNo": "C"}]')
    _write(tmp_path / "loose.json", '{"billNo": "A"}\n{"billNo": "B", "total": 2.50}\n{"billNo": "C"}\n')
    _write(tmp_path / "lines.jsonl", '{"billNo": "A"}\n{"billNo": "B", "total": 2.50}\n{"billNo": "C"}\n')
    for name in ("two.json", "loose.json", "lines.jsonl"):
        rows = documents.scan_order_docs(spark, str(tmp_path / name)).collect()
        assert sorted(r["billNo"] for r in rows) == ["A", "B", "C"], name
        assert documents.tolerant_scan(spark, str(tmp_path / name)).count() == 3
    _write(tmp_path / "tail.json", '[{"billNo": "A"}] junk')
    with pytest.raises(Exception, match="broken JSON"):
        documents.scan_order_docs(spark, str(tmp_path / "tail.json")).collect()


def test_tolerant_scan_of_broken_parquet(spark, tmp_path):
    store = tmp_path / "store"
    docs_frame(spark, [doc("A", "1", "d", [item("x")], "2")]).coalesce(1).write.parquet(str(store))
    assert documents.tolerant_scan(spark, str(store)).count() == 1
    part = next(store.glob("part-*")).read_bytes()
    for name, data in (("cut", part[:-20]), ("junk", b"not a table")):  # deliberately broken copies
        os.mkdir(tmp_path / name)
        (tmp_path / name / "part-0.parquet").write_bytes(data)
        df = documents.tolerant_scan(spark, str(tmp_path / name))
        assert df.schema == ORDER_DOCS and df.count() == 0, name


def test_json_and_parquet_stores_give_the_same_rows(spark, tmp_path):
    docs = docs_frame(spark, [doc("A", "1", "d", [item("x", "1", "2", "2")], "2"),
                              doc("A", "1", "d", [item("x", "1", "2", "2")], "2"),
                              doc(None, None, None, None, None)])
    docs.write.json(str(tmp_path / "as_json"))
    docs.write.parquet(str(tmp_path / "as_parquet"))
    from_json = spark.read.schema(ORDER_DOCS).json(str(tmp_path / "as_json"))
    from_parquet = documents.scan_order_docs(spark, str(tmp_path / "as_parquet"))
    assert sorted(map(str, from_json.collect())) == sorted(map(str, from_parquet.collect()))


def test_stamping_orders_and_feedback(spark):
    arrived = dt.datetime(2026, 6, 2, 18, 37, 5, 123456, tzinfo=UTC)
    docs = docs_frame(spark, [doc("mine", "1", "old", [item("a")], "1", received=arrived)])
    row = ingest.stamp_orders(docs).collect()[0]
    assert row["billNo"] == f"SB{int(arrived.timestamp() * 1000)}"
    assert row["date"] == "3/6/2026, 12:07:05 am"
    fb = feedback_frame(spark, [("own", "u", "1", "b", 5, "", "x", None, arrived),
                                (None, "u", "1", "b", 5, "", "x", None, arrived)])
    ids = [r["id"] for r in ingest.stamp_feedback(fb).collect()]
    assert ids == ["own", f"FB{int(arrived.timestamp() * 1000)}"]


def test_versions_and_appends_never_delete(spark, tmp_path):
    docs = docs_frame(spark, [doc("A", "1", "d", [item("x")], "1")])
    root = str(tmp_path / "store")
    first = write_version(docs, root)
    second = write_version(docs, root)
    assert latest_version(spark, root) == second and os.path.isdir(first)
    append_rows(docs, str(tmp_path / "appended"), ORDER_DOCS)
    append_rows(docs, str(tmp_path / "appended"), ORDER_DOCS)
    assert spark.read.schema(ORDER_DOCS).parquet(str(tmp_path / "appended")).count() == 2
    assert write_batch_once(docs, str(tmp_path / "batches"), 0)
    assert not write_batch_once(docs, str(tmp_path / "batches"), 0)
    assert write_batch_once(docs, str(tmp_path / "batches"), 1)
    assert read_batches(spark, str(tmp_path / "batches"), ORDER_DOCS).count() == 2


def test_report_snapshots(spark, tmp_path):
    snapshots = str(tmp_path / "snapshots")
    not_ready = read_report(spark, snapshots, "summary").collect()[0]
    assert not_ready["message"] == "Analytics not ready" and not_ready["total_orders"] is None
    assert read_report(spark, snapshots, "weekly").collect()[0]["message"] == "Weekly analytics not ready"
    assert not os.path.exists(snapshots)
    order_lines = lines.order_lines(docs_frame(spark, [doc("A", "1", "1/1/2026, 1:00:00 pm",
                                                           [item("x", "1", "1", "1")], "1")]),
                                    "2026-01-02 00:00:00")
    report = reports.weekly_insights(order_lines, "2026-01-02 00:00:00")
    publish_report(report, snapshots, "weekly")
    assert read_report(spark, snapshots, "weekly").collect() == report.collect()


def test_line_table_prunes_weeks_for_the_weekly_report(spark, tiny_dir):
    clock = "2026-12-30 12:00:00"
    docs = documents.scan_order_docs(spark, f"{tiny_dir}/order_docs.parquet")
    order_lines = lines.order_lines(docs, clock)
    path = write_line_table(order_lines, spark.conf.get("spark.checkpoint.dir") + "/line_table_test")
    stored = read_line_table(spark, path)
    assert stored.columns == order_lines.columns
    assert sorted(map(str, stored.collect())) == sorted(map(str, order_lines.collect()))
    pruned = stored.filter(stored["week_number"].isin(53, 52))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "week_number" in plan.split("PartitionFilters: [")[1][:200]
    assert (jobs.weekly_insights_over_line_table(spark, path, clock).collect()
            == reports.weekly_insights(order_lines, clock).collect())


def test_columnar_import_round_trips_and_prunes_weeks(spark, tiny_dir):
    docs = documents.scan_order_docs(spark, f"{tiny_dir}/order_docs.parquet")
    imported = jobs.import_order_store_job(spark, tiny_dir)
    assert imported.columns == docs.columns + ["year", "week"]
    assert sorted(map(str, imported.drop("year", "week").collect())) == sorted(map(str, docs.collect()))
    pruned = imported.filter(imported["week"] == 1)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "week" in plan.split("PartitionFilters: [")[1][:120]


def test_own_versions_keep_only_the_newest(spark, tmp_path):
    docs = docs_frame(spark, [doc("A", "1", "d", [item("x")], "1")])
    root = str(tmp_path / "snap")
    keeper = OwnVersions(spark, keep=2)
    paths = [write_version(docs, root) for _ in range(4)]
    for path in paths:
        keeper.add(path)
    assert [os.path.isdir(p) for p in paths] == [False, False, True, True]
    assert latest_version(spark, root) == paths[-1]


@pytest.mark.parametrize("at", [0.2, 0.5, 0.8])
def test_tolerant_scan_of_a_damaged_page(spark, tiny_dir, tmp_path, at):
    read_table(spark, tiny_dir, "order_docs").coalesce(1).write.parquet(str(tmp_path / "store"))
    (part,) = (tmp_path / "store").glob("*.parquet")
    # Deliberately corrupted in the middle of the data; the footer stays whole.
    data = bytearray(part.read_bytes())
    start = int(len(data) * at)
    data[start:start + 64] = bytes(64)
    part.write_bytes(data)
    (tmp_path / "store" / f".{part.name}.crc").unlink()
    assert tolerant_scan(spark, str(tmp_path / "store")).collect() == []


def test_tolerant_scan_of_deeply_nested_json(spark, tmp_path):
    (tmp_path / "deep.json").write_text("[" * 200_000)
    assert tolerant_scan(spark, str(tmp_path / "deep.json")).count() == 0
