"""Shared fixtures: one local Spark session for the run, the data folders
named by ``TEST_DATA_DIR``, and DuckDB connections with a view per table."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from marketlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.marketlens.output.dir": f"{scratch}/out",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value == value.to_integral() else value)
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    if isinstance(value, (dt.datetime, dt.date)):
        return ("t", value.isoformat())
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("d", Decimal(value))
    return ("s", value)


def row_key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(norm(v) if v is not None else None for v in r) for r in rows]
    return sorted(out, key=row_key)


def assert_same_rows(spark_rows, duck_rows, columns=None):
    left, right = normalized_rows(spark_rows), normalized_rows(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}\n columns {columns}"
