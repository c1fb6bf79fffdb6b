"""Shared fixtures: one local Spark session, the test tables, and a DuckDB
comparison of job results with reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from dockyard.session import local_session

INTAKE_TABLES = ("landed_files", "file_sheets", "arrival_events", "product_rows", "order_rows", "order_item_rows")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str = "sf0.01") -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockyard-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return scale_folder("sf0.01")


def normalize(v, digits: int = 12):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x, digits)) for k, x in v.items()))
    return v


def close(a, b) -> bool:
    """Values equal, floats up to a relative 1e-9."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INTAKE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(spark_df, folder: str, sql: str, columns_json=()):
    """The job's rows equal the reference SQL's rows, as multisets, column by column."""
    import json

    names = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(folder, sql)
    assert list(d_cols) == list(names), (d_cols, names)
    idx = [names.index(c) for c in columns_json]

    def canon(row):
        row = list(row)
        for i in idx:
            row[i] = json.dumps(json.loads(row[i]), sort_keys=True) if row[i] is not None else None
        return normalize(tuple(row))

    left = sorted((canon(r) for r in s_rows), key=lambda r: repr(normalize(r, 6)) + repr(r))
    right = sorted((canon(r) for r in d_rows), key=lambda r: repr(normalize(r, 6)) + repr(r))
    assert len(left) == len(right), f"{len(left)} rows from the job, {len(right)} from SQL"
    bad = [(a, b) for a, b in zip(left, right) if not close(a, b)]
    if bad:
        lc, rc = Counter(normalize(r, 8) for r in left), Counter(normalize(r, 8) for r in right)
        only_job = list((lc - rc).elements())[:5]
        only_sql = list((rc - lc).elements())[:5]
        raise AssertionError(f"{len(bad)} rows differ; only in job: {only_job}; only in SQL: {only_sql}")
