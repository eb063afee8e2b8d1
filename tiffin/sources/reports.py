"""Report snapshots: publishing the summary and weekly reports, and serving them.

A snapshot is a one-row JSON file that keeps null fields, replaced as a
whole by each publish (a new version folder; see ``tiffin.sources.store``).
Serving a report that was never published gives one row with a not-ready
message and every other field null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.schemas import REPORTS
from tiffin.sources.store import latest_version, write_version

NOT_READY = {
    "summary": "Analytics not ready",
    "weekly": "Weekly analytics not ready",
}


def publish_report(report: DataFrame, snapshots_dir: str, name: str) -> str:
    """Replace the named snapshot with the one-row report; returns its folder."""
    schema = REPORTS[name]
    row = report.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return write_version(row.coalesce(1), f"{snapshots_dir.rstrip('/')}/{name}", fmt="json",
                         ignoreNullFields="false")


def publish_reports(summary: DataFrame, weekly: DataFrame, snapshots_dir: str) -> dict[str, str]:
    return {
        "summary": publish_report(summary, snapshots_dir, "summary"),
        "weekly": publish_report(weekly, snapshots_dir, "weekly"),
    }


def read_report(spark: SparkSession, snapshots_dir: str, name: str) -> DataFrame:
    """The last published snapshot, or a one-row not-ready message."""
    schema = REPORTS[name]
    path = latest_version(spark, f"{snapshots_dir.rstrip('/')}/{name}")
    if path is None:
        values = {f.name: None for f in schema.fields}
        values["message"] = NOT_READY[name]
        return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)
    return spark.read.schema(schema).json(path)
