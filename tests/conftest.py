"""Shared fixtures: one local Spark session and helpers to compare results.

The landed tables are read from ``$TEST_DATA_DIR/<scale>``; the variable must be
set (it names the folder holding sf0.001, sf0.01 and sf0.1).
"""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from leadlens.session import build_session


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadlens-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return data_dir("sf0.001")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every landed table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    """The DataFrame and the SQL return the same multiset of rows, columns matched by name."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    g, e = normalized(got), normalized(expected)
    missing, extra = e - g, g - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} ({len(got)} vs {len(expected)} rows)"


def plan_of(df) -> str:
    """The physical plan that Spark makes for a DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()
