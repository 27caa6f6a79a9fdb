"""Shared fixtures: one local session per test run, the data folders, and a
DuckDB comparison of a Spark result against a plain-SQL statement."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from rivulet.session import build_session

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "rivulet-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-tests-"))
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(base_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{file}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def rows_of(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, con, sql, digits=6):
    """Order-insensitive comparison of a Spark result with a DuckDB query."""
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=10 ** -digits), (g, w)
            else:
                assert a == b, (g, w)
