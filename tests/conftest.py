"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest

from strata.session import build_session

# Python turns collected timestamps into local time; pin it to UTC like the session.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["patients", "encounters", "conditions", "paciente", "medico", "clinica", "consulta",
          "agenda", "faturamento", "log_messages", "flight_changes"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, oracle_rows, columns=None):
    """Order-insensitive multiset comparison with float tolerance."""
    got = spark_df.collect()
    if columns is not None:
        assert spark_df.columns == columns
    got_n = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    exp_n = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    assert len(got_n) == len(exp_n), f"{len(got_n)} rows, expected {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)), f"{g} != {e}"
