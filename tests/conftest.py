"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test data sets")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("chartlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="chartlytics-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def medium() -> str:
    return f"{data_root()}/sf0.01"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("chart_credits", "track_releases", "holdout_scores", "chart_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v, digits: int = 6):
    """Comparable form of a value: rounded floats, naive timestamps, tuples."""
    return _norm(v, digits)


def exact(v):
    """Comparable form of a value keeping full float precision."""
    if isinstance(v, float) and math.isnan(v):
        return None
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(exact(x) for x in v)
    return v


def _norm(v, digits: int = 6):
    """Comparable form of a value: rounded floats, naive timestamps, tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(values, digits: int = 6) -> list:
    return sorted((tuple(norm(x, digits) for x in r) for r in values), key=repr)


def _exact_part(row) -> tuple:
    return tuple(None if isinstance(v, float) else v for v in row)


def same_rows(got, expected, rel: float = 1e-9) -> bool:
    """Row multisets equal, floats within a relative tolerance (summation order differs)."""
    if len(got) != len(expected):
        return False
    key = lambda r: repr(_exact_part(r)) + repr([round(v, 4) for v in r if isinstance(v, float)])
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True
