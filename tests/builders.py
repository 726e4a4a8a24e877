"""Build small source tables in the declared schemas from partial rows; the
rows in the tests are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import FrameTables


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def frame(spark, table: str, columns: list[str], rows: list[tuple]):
    schema = SCHEMAS[table]
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def tables(spark, **parts) -> FrameTables:
    """``parts`` maps table name to ``(columns, rows)``; missing tables are empty."""
    frames = {}
    for name in SCHEMAS:
        columns, rows = parts.get(name, ([], []))
        frames[name] = frame(spark, name, columns, rows)
    return FrameTables(spark, frames)
