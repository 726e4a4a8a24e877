"""Exact deduplication with radix trees.

Each task first collapses the equal texts of its own rows in a radix tree.
The distinct texts are then dealt out by length and content hash, and one
tree per partition finds the smallest identifier of every text from its full
bytes; hashes only route rows, they never decide equality. A text that most
rows share reaches its partition at most once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.radix import RadixTree
from marketlens.llm.text import ROW, broadcast_if_small, output, utf8
from marketlens.session import materialize

DOCUMENT = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("sha256", pa.string()), ("first", pa.int64()),
                      ("text", pa.binary()), ("size", pa.int64())])
OWNER = pa.schema([("first", pa.int64()), ("owner", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def normalise(text: bytes) -> bytes:
    """Every run of white space becomes one space; leading and trailing runs too."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def _owner(doc_id: int | None, row: int) -> tuple:
    """Sort key of the row that stays: smallest id first, rows without an id last."""
    return (doc_id is None, doc_id or 0, row)


def _distinct_texts(tree: RadixTree) -> pa.RecordBatch:
    out: dict[str, list] = {f.name: [] for f in DOCUMENT}
    for text, terminal in tree.strings():
        no_id, doc_id, row = terminal.owner
        for name, value in ((ROW, row), ("doc_id", None if no_id else doc_id), ("sha256", None),
                            ("first", terminal.members[0]), ("text", text), ("size", terminal.size)):
            out[name].append(value)
    return output(out, DOCUMENT)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, pointing to the ``first`` row with its text in this
    task, and one row per distinct text with its smallest id so far. When the
    tree passes its budget it is handed on and a new one begins."""
    tree = RadixTree(budget=1 << 60)
    for batch in batches:
        out: dict[str, list] = {f.name: [] for f in DOCUMENT}
        for row, doc_id, scalar in zip(batch[ROW].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
            text = normalise(scalar.as_py())
            terminal = tree.add(text, _owner(doc_id, row), 1, row)
            del terminal.members[1:]
            for name, value in ((ROW, row), ("doc_id", doc_id), ("sha256", hashlib.sha256(text).hexdigest()),
                                ("first", terminal.members[0]), ("text", None), ("size", None)):
                out[name].append(value)
            if tree.bytes > 32 << 20:
                yield _distinct_texts(tree)
                tree = RadixTree(budget=1 << 60)
        yield output(out, DOCUMENT)
    yield _distinct_texts(tree)


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert the texts of a partition into one tree; per inserted text, the row
    that stays and how many rows share it."""
    tree = RadixTree()
    for batch in batches:
        ids, rows, sizes, firsts = (batch[c].to_pylist() for c in ("doc_id", ROW, "size", "first"))
        for doc_id, row, size, first, text in zip(ids, rows, sizes, firsts, batch["text"]):
            tree.add(text.as_py(), _owner(doc_id, row), size, first)
    out: dict[str, list] = {f.name: [] for f in OWNER}
    for terminal in tree.terminals():
        no_id, doc_id, row = terminal.owner
        for first in terminal.members:
            for name, value in (("first", first), ("owner", row), ("keep_id", None if no_id else doc_id),
                                ("group_size", terminal.size)):
                out[name].append(value)
        if len(out["first"]) >= 10_000:
            yield output(out, OWNER)
            out = {f.name: [] for f in OWNER}
    yield output(out, OWNER)


def _owned(rows: DataFrame) -> DataFrame:
    """For rows of a row number, doc_id and text: the row that stays for each
    (``owner``), its id, the group's size and the text's digest."""
    texts = rows.select(ROW, F.col("doc_id").cast("long"), utf8("text").alias("text"))
    stored = materialize(texts.mapInArrow(
        _collapse, f"{ROW} long, doc_id long, sha256 string, first long, text binary, size long"))
    owners = (stored.filter(F.col("text").isNotNull()).drop("sha256")
              .repartition(F.length("text"), F.xxhash64("text"))
              .mapInArrow(_owners, "first long, owner long, keep_id long, group_size long"))
    return stored.filter(F.col("text").isNull()).select(ROW, "doc_id", "sha256", "first").join(owners, "first")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which document of each group of equal texts stays.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. Texts are equal when they match after every run of white space
    has become one space; null equals the empty text. Of equal texts the row
    with the smallest id stays, a row without an id only if no other has one,
    and of rows that repeat an id exactly one stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256 (of the normalised text).
    """
    return _owned(docs.select(F.monotonically_increasing_id().alias(ROW), "doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", (F.col(ROW) == F.col("owner")).alias("kept"), F.col("sha256").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all columns as
    they are. Rows that repeat both id and text are one document and leave one row.

    Documents are stored once with a row number, by which those that stay are
    then picked, so no text is moved for it.
    """
    stored = materialize(docs.select(F.monotonically_increasing_id().alias(ROW), F.struct(*docs.columns).alias("document")))
    kept = materialize(_owned(stored.select(ROW, "document.doc_id", "document.text"))
                       .filter(F.col(ROW) == F.col("owner")).select(ROW))
    return stored.join(broadcast_if_small(kept), ROW, "left_semi").select("document.*")
