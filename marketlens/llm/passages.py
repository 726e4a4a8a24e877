"""Removal of passages that stand in an earlier document, with suffix arrays.

Every window of ``LENGTH`` bytes is filed under the smallest hash of the
shorter strings inside it, so equal windows always meet, wherever they stand,
and neighbouring windows mostly share a key and form one segment. Keys that only
one document has are dropped. A key with too many bytes for one task is divided
by the smallest hash of longer strings, down to single windows if need be. The
distinct segments of a key are sorted by suffix; equal windows are neighbours in
that order, and the smallest document of each is its owner.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.suffixes import prefix_ranks
from marketlens.llm.text import ROW, output, slices, utf8
from marketlens.session import discard, materialize

LENGTH = 50
PART = 20
#: Lengths of the strings by which large keys are divided, one after the other.
FINER = (35, 43, 47, LENGTH)
NOBODY = (1 << 63) - 1
#: Texts that numpy works on at once.
SLICE = 32

OWNED = pa.schema([(name, pa.int64()) for name in ("key", "digest", "owner", "first", "last")])


def string_hashes(text: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes in ``text``, which must
    not be shorter."""
    count = len(text) - length + 1

    def eight(at: int) -> np.ndarray:
        return np.ndarray(count, "<u8", text, at, (1,))

    mixed = eight(0) * np.uint64(0x9E3779B97F4A7C15) + eight(8) * np.uint64(0xC2B2AE3D27D4EB4F)
    for at in (*range(16, length - 8, 8), length - 8):
        mixed ^= mixed >> np.uint64(29)
        mixed = (mixed + eight(at)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def window_keys(text: bytes, part: int = PART) -> np.ndarray:
    """For each window of ``LENGTH`` bytes, the smallest hash of its strings of
    ``part`` bytes; empty for a shorter text."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64)
    least = string_hashes(text, part)
    width, wanted = 1, LENGTH - part + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least.view(np.int64)


def segments(texts: list[bytes], part: int = PART) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of one text with one key, cut at ``LENGTH`` windows: keys,
    numbers of the texts, first windows (in the joined texts), numbers of windows."""
    ends = np.cumsum([len(t) for t in texts])
    keys = window_keys(b"".join(texts), part)
    if not len(keys):
        return keys, keys, keys, keys
    new = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    starts = np.concatenate([[0], ends[:-1]])
    # Windows that reach into the next text are runs of their own, left out below.
    for cut in (starts, np.maximum(starts, ends - LENGTH + 1)):
        new[cut[cut < len(keys)]] = True
    first = np.flatnonzero(new)
    first, count = first[:-1], np.diff(first)
    text = np.searchsorted(ends, first, "right")
    whole = first + LENGTH <= ends[text]
    first, count, text = first[whole], count[whole], text[whole]
    pieces = -(-count // LENGTH)
    run = np.repeat(np.arange(len(first)), pieces)
    skipped = LENGTH * (np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    first = first[run] + skipped
    return keys[first], text[run], first, np.minimum(count[run] - skipped, LENGTH)


def _document_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("keys", pa.list_(pa.int64()))])
    for batch in slices(batches, SLICE):
        keys, text, _, _ = segments(batch["text"].to_pylist())
        order = np.lexsort((keys, text))
        keys, text = keys[order], text[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        ends = np.cumsum(np.bincount(text[new], minlength=batch.num_rows))
        lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(keys[new]))
        yield output({ROW: batch[ROW], "doc_id": batch["doc_id"], "keys": lists}, schema)


def _shared_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()),
                        ("segment", pa.binary())])
    for batch in slices(batches, SLICE):
        texts = batch["text"].to_pylist()
        keys, text, first, count = segments(texts)
        # A key that one document shares is shared by all that have it.
        shared = np.isin(keys, batch["shared"].flatten().to_numpy())
        keys, text, first, count = keys[shared], text[shared], first[shared], count[shared]
        joined, starts = b"".join(texts), np.cumsum([0, *map(len, texts)])
        parts = [joined[a:b] for a, b in zip(first.tolist(), (first + count + LENGTH - 1).tolist())]
        yield output({ROW: batch[ROW].to_numpy()[text], "doc_id": batch["doc_id"].to_numpy()[text], "key": keys,
                      "start": first - starts[text], "segment": parts}, schema)


def _cut(part: int):
    """Cut segments into segments with keys from strings of ``part`` bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["segment"].to_pylist()
            keys, parent, first, count = segments(parts, part)
            joined, starts = b"".join(parts), np.cumsum([0, *map(len, parts)])
            cuts = [joined[a:b] for a, b in zip(first.tolist(), (first + count + LENGTH - 1).tolist())]
            yield output({ROW: batch[ROW].to_numpy()[parent], "doc_id": batch["doc_id"].to_numpy()[parent], "key": keys,
                          "start": batch["start"].to_numpy()[parent] + first - starts[parent], "segment": cuts}, batch.schema)

    return cut


def distinct_segments(found: DataFrame, key_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Cut the segments of every key whose distinct segments have more than
    ``key_bytes`` bytes into segments with finer keys, so that Spark can spread
    them. Equal windows keep equal keys. Returns the segments, and the distinct ones
    with the smallest and the largest document that hold each."""
    settled = []
    for part in (*FINER, None):
        # Stored, so that the files of this shuffle go before the next.
        distinct = materialize(found.groupBy("key", "segment").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most")))
        large = materialize(distinct.groupBy(F.col("key").alias("_key")).agg(F.sum(F.length("segment")).alias("n"))
                            .filter(F.col("n") > key_bytes).select("_key"))
        if part is None or large.isEmpty():
            settled.append((found, distinct))
            break
        same = F.col("key") == F.col("_key")
        settled.append((found.join(large, same, "left_anti"), materialize(distinct.join(large, same, "left_anti"))))
        discard(distinct)
        found = materialize(found.join(large, same, "left_semi").mapInArrow(_cut(part), found.schema))
    every, different = zip(*settled)
    return reduce(DataFrame.union, every), reduce(DataFrame.union, different)


def divide_keys(found: DataFrame, key_bytes: int) -> DataFrame:
    """The segments of :func:`distinct_segments`, repeated ones too."""
    return distinct_segments(found, key_bytes)[0]


def with_repeats(parts: list[bytes]) -> np.ndarray:
    """Numbers of the segments that hold a window which the list holds again."""
    size = np.array([len(p) for p in parts])
    hashes = string_hashes(b"".join(parts), LENGTH)
    part_of = np.repeat(np.arange(len(parts)), size)[:len(hashes)]
    whole = np.arange(len(hashes)) + LENGTH <= np.cumsum(size)[part_of]
    hashes, part_of = hashes[whole], part_of[whole]
    order = np.argsort(hashes)
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    return np.unique(part_of[order[np.concatenate([again, again + 1])]])


def earlier_windows(parts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments with a window that a segment of a smaller owner holds too, and
    the first and the last such window of each."""
    size = np.array([len(p) for p in parts])
    ends = np.cumsum(size)
    part_of = np.repeat(np.arange(len(parts)), size)
    whole = np.flatnonzero(np.arange(len(part_of)) + LENGTH <= ends[part_of])
    ranks = prefix_ranks(b"".join(parts), LENGTH)[whole]
    order = np.argsort(ranks)
    ordered, own = ranks[order], owners[part_of[whole]]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.repeat(np.minimum.reduceat(own[order], first), np.diff(np.concatenate([first, [len(order)]])))
    late = np.sort(whole[order[least < own[order]]])
    held, at = np.unique(part_of[late], return_index=True)
    last = late[np.concatenate([at[1:], [len(late)]]).astype(np.int64) - 1] if len(late) else late
    return held, late[at] - (ends - size)[held], last - (ends - size)[held]


def _settle(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Of the segments of whole keys, those with a window that is repeated: its
    ``owner`` (the smallest document that holds the segment), and the first and
    last window that stand in a still smaller document. Only segments that share
    a window with another one are sorted."""
    keys, owners = batch["key"].to_numpy(), batch["owner"].to_numpy()
    first = np.full(len(keys), -1)
    last = first.copy()
    same = keys[1:] == keys[:-1]
    mixed = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
    for narrow in (with_repeats, None):
        if len(mixed):
            parts = batch["segment"].take(pa.array(mixed)).to_pylist()
            if narrow:
                mixed = mixed[narrow(parts)]
            else:
                held, begin, end = earlier_windows(parts, owners[mixed])
                first[mixed[held]], last[mixed[held]] = begin, end
    kept = np.flatnonzero((first >= 0) | (batch["most"].to_numpy() > owners))
    early = first[kept] < 0
    return output({"key": keys[kept], "digest": batch["digest"].to_numpy()[kept], "owner": owners[kept],
                   "first": pa.array(first[kept], mask=early), "last": pa.array(last[kept], mask=early)}, OWNED)


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the segments of whole keys, about a batch at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["key"].to_numpy()
        if waiting and keys[0] != waiting[-1]["key"][-1].as_py():
            yield _settle(pa.concat_batches(waiting))
            waiting = []
        others = np.flatnonzero(keys != keys[-1])
        if len(others):
            yield _settle(pa.concat_batches([*waiting, batch.slice(0, others[-1] + 1)]))
            waiting, batch = [], batch.slice(others[-1] + 1)
        waiting.append(batch)
    if waiting:
        yield _settle(pa.concat_batches(waiting))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])
    for batch in slices(batches, SLICE):
        texts = batch["text"].to_pylist()
        # One byte between texts, never removed, keeps their runs apart.
        joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        size = np.array([len(t) for t in texts])
        starts = np.cumsum(size + 1) - size - 1
        offset = np.repeat(starts, batch["runs"].value_lengths().fill_null(0).to_numpy())
        runs = batch["runs"].flatten()
        change = np.bincount(offset + runs.field("first").to_numpy(), minlength=len(joined) + 1)
        change -= np.bincount(offset + runs.field("last").to_numpy() + LENGTH, minlength=len(joined) + 1)
        removed = np.cumsum(change)[:-1] > 0
        begins = removed & ~np.concatenate([[False], removed[:-1]])
        n_removed, n_spans = (np.add.reduceat(x, starts, dtype=np.int64) for x in (removed, begins))
        left = joined[~removed].tobytes()
        ends = np.cumsum(size + 1 - n_removed)
        kept = [left[a:b] for a, b in zip([0, *ends[:-1].tolist()], (ends - 1).tolist())]
        yield output({"doc_id": batch["doc_id"], "n_bytes": size, "n_removed": n_removed, "n_spans": n_spans, "kept": kept}, schema)


def remove_repeats(docs: DataFrame, key_bytes: int = 1 << 20) -> DataFrame:
    """Remove every byte covered by a string of 50 bytes that also starts in a
    document with a smaller id; strings are judged on the texts as given.

    Needs an integer ``doc_id`` and ``text``; other columns are ignored. A null
    text is empty. Rows that repeat an id don't count as smaller than each other;
    rows without an id come after all that have one. Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and ``kept``, the bytes left. Keys
    with more than ``key_bytes`` bytes of distinct segments are divided.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias(ROW), F.col("doc_id").cast("long"),
                                   utf8("text").alias("text")))
    keys = (rows.mapInArrow(_document_keys, f"{ROW} long, doc_id long, keys array<long>")
            .select(ROW, F.coalesce("doc_id", F.lit(NOBODY)).alias("owner"), F.explode("keys").alias("key")))
    # Keys are cheaper to compute twice than to store.
    shared = materialize(keys.groupBy("key").agg(F.min("owner").alias("least"), F.max("owner").alias("most"))
                         .filter("least < most").select(F.col("key").alias("_key")))
    wanted = materialize(keys.select(ROW, "key").join(shared, F.col("key") == F.col("_key"))
                         .groupBy(F.col(ROW).alias("_row_shared")).agg(F.collect_list("key").alias("shared")))
    discard(shared)
    found = materialize(rows.join(wanted, F.col(ROW) == F.col("_row_shared"))
                        .select(ROW, F.coalesce("doc_id", F.lit(NOBODY)).alias("doc_id"), "text", "shared")
                        .mapInArrow(_shared_segments, f"{ROW} long, doc_id long, key long, start long, segment binary"))
    discard(wanted)
    found, distinct = distinct_segments(found, key_bytes)
    digest = F.xxhash64("segment").alias("digest")
    owned = materialize(distinct.select("key", "segment", "owner", "most").repartition("key").sortWithinPartitions("key")
                        .withColumn("digest", digest)
                        .mapInArrow(_owned, "key long, digest long, owner long, first long, last long"))
    discard(distinct)
    # A key and a hash, 128 bits together, stand for a segment. Every window of a segment is repeated where its owner is
    # another document. A segment has no more windows than a window has bytes, so its first and last repeated windows
    # cover all between them.
    later = F.col("doc_id") > F.col("owner")
    windows = (found.select(ROW, "start", "doc_id", F.length("segment").alias("size"), "key", digest)
               .join(owned, ["key", "digest"]).filter(later | F.col("first").isNotNull())
               .select(ROW, (F.col("start") + F.when(later, 0).otherwise(F.col("first"))).alias("first"),
                       (F.col("start") + F.when(later, F.col("size") - LENGTH).otherwise(F.col("last"))).alias("last")))
    runs = materialize(windows.groupBy(F.col(ROW).alias("_row_runs"))
                       .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    discard(found)
    discard(owned)
    return (rows.join(runs, F.col(ROW) == F.col("_row_runs"), "left").select("doc_id", "text", "runs")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """:func:`remove_repeats` with the SHA-256 of the bytes left instead of them."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
