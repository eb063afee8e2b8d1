"""Each job equals its DuckDB statement, run over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from tiffin import streaming
from tiffin.plans import jobs, upkeep
from tiffin.plans.sql_catalog import duckdb_statements
from tiffin.schemas import TABLES

duckdb = pytest.importorskip("duckdb")

JOBS = {name: next(getattr(module, f"{name}_job") for module in (jobs, upkeep, streaming) if hasattr(module, f"{name}_job"))
        for name in duckdb_statements()}


def canon(value):
    """A comparable form: exact decimals, UTC-naive instants, doubles to 9 digits."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple((k, canon(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def connect(folder: str):
    c = duckdb.connect()
    c.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        c.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return c


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = str(data_dir / request.param)
    return folder, connect(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_duckdb_statement(spark, tables, name):
    small_dir, con = tables
    result = con.sql(duckdb_statements()[name])
    columns = result.columns
    expect = sorted((tuple(canon(v) for v in row) for row in result.fetchall()), key=repr)
    got_df = JOBS[name](spark, small_dir)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in columns]
    got = sorted((tuple(canon(v) for v in row) for row in got_df.collect()), key=repr)
    assert len(got) == len(expect)
    assert got == expect
