"""Shared fixtures: one local Spark session and a DuckDB connection over the
same Parquet tables, for comparing each job with its reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from crankset.session import build_session
from crankset.sources.tables import RETAIL_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "crankset-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RETAIL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    """Order-insensitive multiset comparison; floats compared with a tolerance."""
    ca, ce = Counter(actual), Counter(expected)
    if ca == ce:
        return
    if len(actual) == len(expected):
        pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
        if all(len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)) for a, e in pairs):
            return
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    raise AssertionError(
        f"rows: got {len(actual)}, expected {len(expected)}; "
        f"missing {missing}; unexpected {extra}")


def check_against_sql(spark, duck, folder, query, sql, allow_empty=False):
    actual = rows_of(query(spark, folder))
    expected = sql_rows(duck, sql)
    if not allow_empty:
        assert len(expected) > 0
    assert_same_rows(actual, expected)


def roots_of(nodes, links):
    """The smallest node that each node reaches over the links, by plain search."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}
