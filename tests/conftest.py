"""Shared fixtures: one local Spark session, test-data folders, and a
comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from dockwise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="dockwise-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockwise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        return os.path.join(root, "odd")
    if os.path.isdir(odd):
        return odd
    pytest.skip("no odd-rows folder beside the test data")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_match(spark_rows, duck_rows, rel=1e-9):
    """Multiset comparison with a relative tolerance on doubles."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def run_duckdb(sql: str, base_dir: str, tables=("readings", "reading_batches", "feed_payloads",
                                                 "catalogue_snapshots")):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return rel.fetchall()


def assert_matches_sql(df, sql, base_dir):
    import datetime as dt
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = run_duckdb(sql, base_dir)
    duck_rows = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo
                       else v for v in r) for r in duck_rows]
    ok, why = rows_match(spark_rows, duck_rows)
    assert ok, why
