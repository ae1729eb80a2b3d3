"""Shared fixtures: a local Spark session, the test tables and a DuckDB
connection over the same Parquet files for reference-SQL comparisons.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from writerscope.session import build_session

COMPARE_SF = "sf0.01"


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return os.path.join(data_root, COMPARE_SF)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="writerscope-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[*]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.writerscope.output.dir": os.path.join(scratch, "out"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    return duck_connection(data_dir)


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, duck, sql: str, sort_cols=None):
    """Compare a Spark result with DuckDB's answer to ``sql`` as multisets of
    rows over the Spark result's columns."""
    got = spark_df.toPandas()
    want = duck.execute(sql).df()
    assert list(want.columns) == list(got.columns), (list(got.columns), list(want.columns))
    got_rows = [tuple(_norm(v) for v in row) for row in got.itertuples(index=False, name=None)]
    want_rows = [tuple(_norm(v) for v in row) for row in want.itertuples(index=False, name=None)]
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if sort_cols:
        idx = [list(got.columns).index(c) for c in sort_cols]
        key = lambda r: _sort_key([r[i] for i in idx])
    else:
        key = _sort_key
    got_rows.sort(key=key)
    want_rows.sort(key=key)
    for g, w in zip(got_rows, want_rows):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


@pytest.fixture(scope="session")
def same_rows(duck):
    def check(spark_df, sql, sort_cols=None):
        assert_same_rows(spark_df, duck, sql, sort_cols)
    return check


@pytest.fixture(scope="session")
def pandas_frame():
    return pd.DataFrame
