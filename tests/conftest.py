"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from clinic_analytics.schema import LOAD_ORDER
from clinic_analytics.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="clinic-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clinic-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    """The mid-sized test tables."""
    return data_dir("sf0.01")


def views(root: str):
    """An embedded SQL connection with one view per table under ``root``."""
    import duckdb

    con = duckdb.connect()
    for name in (*LOAD_ORDER, "doctor_qualifications", "nurse_qualifications", "mail", "payment"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    con = views(root)
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_rows, expected_rows):
    assert len(spark_rows) == len(expected_rows), (len(spark_rows), len(expected_rows))
    for a, b in zip(spark_rows, expected_rows):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
