"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from marketframe.session import build_session


# The made-up key that the test request logs are signed with.
GATEWAY_KEY = "synthetic-gateway-secret-7f3a"


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return path


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marketframe-tests-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = build_session("local[8]", "marketframe-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "marketframe.gateway.key": GATEWAY_KEY,
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, Decimal):
        return float(value)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if hasattr(value, "item"):
        return value.item()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, ignore: tuple[str, ...] = ()) -> int:
    """Spark result equals the DuckDB result as a multiset of rows, column names included."""
    got_rows = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    con = duck(tables_dir)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_rows = [tuple(_canon(v) for v in r) for r in cur.fetchall()]
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    keep = [i for i, c in enumerate(want_cols) if c not in ignore]
    got = sorted((tuple(r[i] for i in keep) for r in got_rows), key=_key)
    want = sorted((tuple(r[i] for i in keep) for r in want_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"
    return len(got)
