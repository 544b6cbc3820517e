"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

STORE_TABLES = (
    "genre", "media_type", "playlist", "employee", "artist", "album", "track",
    "playlist_track", "store_customer", "invoice", "invoice_line", "landing_line",
    "price_change", "invoice_change", "invoice_feed",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="encore-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("encore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="encore-scratch-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in STORE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(data_dir())


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def values_close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_match(got: list[tuple], want: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key([_norm(x) for x in r]))
        want = sorted(want, key=lambda r: _key([_norm(x) for x in r]))
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(values_close(x, y) for x, y in zip(g, w)):
            return False, f"row {i}: {g} != {w}"
    return True, ""


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    got = [tuple(r) for r in df.collect()]
    want = [tuple(r) for r in con.execute(sql).fetchall()]
    ok, msg = rows_match(got, want, ordered)
    assert ok, msg
