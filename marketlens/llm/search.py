"""Ranked search with bit-sliced Bloom signatures.

The index holds, for blocks of documents of similar size, one bitmap for each
bit of their Bloom signatures, with one bit a document. A term is present where
its bitmaps agree; it may seem present where it isn't, but never the other way
round. Terms that repeat are entered once more for 2, 4, 8 ... occurrences, so
the signatures also limit how often a term can occur. Weighted sums of those
bitmaps are upper bounds of all scores. Documents whose bound is below a score
that enough others are known to reach are excluded; all others are scored from
their text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import broadcast_if_small, output, utf8
from marketlens.session import materialize

#: Keeps digits, letters in lower case and bytes above 127; all else separates terms.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bits of a signature for each of its entries, and how many of them an entry sets.
BITS, HASHES = 12, 3
_SPREAD = np.random.default_rng(12).integers(0, 1 << 62, (64, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

INDEX = pa.schema([("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("height", pa.int64()),
                   ("slices", pa.binary())])
BOUND = pa.schema([("item", pa.int32()), ("key", pa.int64()), ("bound", pa.int64())])
SCORE = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def _slots(hashes: np.ndarray, level: int, height: int) -> np.ndarray:
    """The bits of each entry: a term that occurs 2 ** ``level`` times or more."""
    return ((hashes.astype(np.uint64)[:, None] + np.uint64(1)) * _SPREAD[level] >> np.uint64(20)) % np.uint64(height)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of all documents that have terms, in blocks of similar size."""
    for batch in batches:
        counts = [Counter(terms(t.as_py())) for t in batch["text"]]
        distinct = np.fromiter(map(len, counts), np.int64, len(counts))
        times = np.fromiter((n for c in counts for n in c.values()), np.int64, distinct.sum())
        hashes = np.fromiter((h for c in counts for h in map(crc32, c)), np.uint64, len(times))
        owner = np.repeat(np.arange(len(counts)), distinct)
        levels = np.log2(np.maximum(times, 1)).astype(np.int64) + 1
        entries = np.bincount(owner, levels, len(counts)).astype(np.int64)
        sizes = np.bincount(owner, times, len(counts)).astype(np.int64)
        keys, order = batch["key"].to_numpy(), np.argsort(entries, kind="stable")
        starts = np.cumsum(distinct) - distinct
        start = int(np.searchsorted(entries[order], 1))
        while start < len(order):
            least = int(entries[order[start]])
            end = int(np.searchsorted(entries[order], least + least // 2, "right"))
            end = min(end, start + max(8, (1 << 26) // (2 * BITS * least)))
            block = order[start:end]
            height = int(BITS * entries[block[-1]])
            bits = np.zeros((height, len(block)), bool)
            rows = np.concatenate([np.arange(starts[d], starts[d] + distinct[d]) for d in block])
            column = np.repeat(np.arange(len(block)), distinct[block])
            for level in range(int(levels[rows].max())):
                held = levels[rows] > level
                bits[_slots(hashes[rows[held]], level, height), column[held][:, None]] = True
            yield output({"keys": [keys[block]], "sizes": [sizes[block]], "height": [height],
                          "slices": [np.packbits(bits, axis=1).tobytes()]}, INDEX)
            start = end


@dataclass
class Ranking:
    """Items to search for, and what their scores depend on."""
    ids: list[int | None]
    terms: list[set[bytes]]
    documents: int = 0
    length: int = 0
    weights: dict[bytes, int] | None = None

    def norm(self, size):
        """The part that a document's length has in its scores."""
        return 10 + 90 * size * self.documents // self.length

    def score(self, item: int, counts: Counter, norm: int) -> int:
        return sum(self.weights[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * norm))
                   for t in self.terms[item] if t in counts)


def _with_statistics(ranking: Ranking, texts: DataFrame) -> Ranking:
    """Count documents, terms, and the documents that hold each term of an item."""
    wanted = texts.sparkSession.sparkContext.broadcast(frozenset().union(*ranking.terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                documents, length = documents + bool(found), length + len(found)
                held.update(wanted.value.intersection(found))
        names = [None, *(t.decode() for t in held)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([documents, *held.values()], pa.int64()),
                                          pa.array([length, *[0] * len(held)], pa.int64())], ["term", "n", "length"])

    rows = (texts.select("text").mapInArrow(count, "term string, n long, length long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("length").alias("length")).collect())
    total = next((r for r in rows if r["term"] is None), {"n": 0, "length": 0})
    weights = {r["term"].encode(): math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * r["n"] + 1)))
               for r in rows if r["term"] is not None}
    return Ranking(ranking.ids, ranking.terms, total["n"], total["length"], weights)


def _upper_bounds(ranking: Ranking, holders: dict[bytes, list[int]], sizes: np.ndarray, height: int,
                  slices: np.ndarray) -> np.ndarray:
    """Items x documents of a block: no score can be higher."""
    norms = ranking.norm(sizes)
    bounds = np.zeros((len(ranking.ids), len(sizes)), np.int64)
    for term, items in holders.items():
        seen, best = np.full(slices.shape[1], 255, np.uint8), None
        for level in range(64):
            seen &= np.bitwise_and.reduce(slices[_slots(np.array([crc32(term)]), level, height)[0]], axis=0)
            at = np.flatnonzero(np.unpackbits(seen, count=len(sizes)))
            if not len(at):
                break
            most = (2 << level) - 1
            part = ranking.weights[term] * (1_000_000_000 * most // (1000 * most + 8 * norms[at]))
            if best is None:
                first, best = at, np.zeros(len(sizes), np.int64)
            best[at] = part
        if best is not None:
            for item in items:
                bounds[item, first] += best[first]
    return bounds


def _bounded(ranking, least: dict[int, int] | None, top: int):
    """Documents whose bound reaches the item's score in ``least``; without
    it, the ``top`` highest bounds of each task for every item."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Ranking = ranking.value
        holders: dict[bytes, list[int]] = {}
        for item, held in enumerate(model.terms):
            for term in held & model.weights.keys():
                holders.setdefault(term, []).append(item)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(model.ids)
        for batch in batches:
            for keys, sizes, height, packed in zip(*(batch[c] for c in INDEX.names)):
                keys, sizes, height = keys.values.to_numpy(), sizes.values.to_numpy(), height.as_py()
                slices = np.frombuffer(packed.as_py(), np.uint8).reshape(height, -1)
                bounds = _upper_bounds(model, holders, sizes, height, slices)
                if least is None:
                    for item, row in enumerate(bounds):
                        all_keys, all_bounds = np.append(best[item][0], keys), np.append(best[item][1], row)
                        high = np.argsort(-all_bounds, kind="stable")[:top] if len(all_keys) > top else slice(None)
                        best[item] = all_keys[high], all_bounds[high]
                else:
                    items, docs = np.nonzero(bounds >= np.array([least.get(i, 1) for i in range(len(bounds))])[:, None])
                    yield output({"item": items, "key": keys[docs], "bound": bounds[items, docs]}, BOUND)
        if least is None:
            for item, (keys, bounds) in enumerate(best):
                some = bounds > 0
                yield output({"item": np.full(some.sum(), item), "key": keys[some], "bound": bounds[some]}, BOUND)

    return find


def _scored(texts: DataFrame, wanted: DataFrame, ranking) -> DataFrame:
    """Exact scores of the ``wanted`` pairs of item and document key."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Ranking = ranking.value
        for batch in batches:
            out: dict[str, list] = {name: [] for name in SCORE.names}
            for doc_id, text, items in zip(batch["doc_id"].to_pylist(), batch["text"], batch["items"].to_pylist()):
                found = terms(text.as_py())
                counts, norm = Counter(found), model.norm(len(found))
                out["item"] += items
                out["doc_id"] += [doc_id] * len(items)
                out["score"] += [model.score(item, counts, norm) for item in items]
            yield output(out, SCORE)

    by_document = materialize(wanted.groupBy("key").agg(F.collect_set("item").alias("items")))
    return (texts.join(broadcast_if_small(by_document), "key").select("doc_id", "text", "items")
            .mapInArrow(score, "item int, doc_id long, score long"))


def _first(scores: DataFrame, top: int, *order) -> DataFrame:
    return (scores.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
            .filter(F.col("rank") <= top))


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_items: int = 1000) -> DataFrame:
    """The ``top`` documents for every item by the weight of the terms they share.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z in
    lower case. Rare terms weigh more, repeats count ever less, and less in long
    documents. ``docs`` needs an integer ``doc_id`` and ``text``, ``items`` an
    integer ``item_id`` and ``text``; other columns are ignored.

    Returns item_id, rank (from 1), doc_id and score, highest first, equal scores
    by doc_id, those without an id last. Documents that share no term with an
    item are left out, so null and empty texts are neither found nor find
    anything. Repeated documents are ranked one by one, repeated items once.

    Items are searched in blocks of about ``block_items``, each over the same index.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), utf8("text").alias("text"))
    index = materialize(texts.select("key", "text").mapInArrow(
        _index, "keys array<long>, sizes array<long>, height long, slices binary"))
    wanted = materialize(items.select(F.col("item_id").cast("long"), utf8("text").alias("text")).distinct())
    blocks = max(1, -(-wanted.count() // block_items))
    parts = []
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ranking = spark.sparkContext.broadcast(_with_statistics(
            Ranking([r["item_id"] for r in rows], [set(terms(bytes(r["text"]))) for r in rows]), texts))
        likely = _first(index.mapInArrow(_bounded(ranking, None, top), "item int, key long, bound long"),
                        2 * top, F.desc("bound"), "key")
        reached = (_first(_scored(texts, likely, ranking), top, F.desc("score"), "doc_id")
                   .filter(F.col("rank") == top).select("item", "score").collect())
        least = {r["item"]: max(1, r["score"]) for r in reached}
        left = materialize(index.mapInArrow(_bounded(ranking, least, top), "item int, key long, bound long"))
        best = _first(_scored(texts, left, ranking).filter("score > 0"), top, F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item int, item_id long")
        parts.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, parts)
