"""Expressions and helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab and the four line breaks.
#: ``bytes.split()`` cuts at exactly these.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

ROW = "_row"


def utf8(text: str | Column) -> Column:
    """The text as UTF-8 bytes; null becomes the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def id_fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written in decimal, modulo ``folds``.
    Rows without an id belong to no fold and get -1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def output(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows, so that matrices built for one
    slice stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def broadcast_if_small(stored: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Mark ``stored`` for sending to all tasks if it has at most ``most`` rows;
    Spark shuffles larger ones. Meant for stored tables of narrow rows."""
    return F.broadcast(stored) if stored.count() <= most else stored
