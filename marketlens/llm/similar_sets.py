"""Exact similarity join of documents by the word shingles they share.

With the shingles of every document in one order, rarest first, two documents
that share enough of them share one of their first few, so only those are
joined. Where two documents meet, their sizes, the place of the shingle in
both and a bound on how many of all their shingles differ discard nearly all
pairs that aren't similar. What is left is verified once per pair on the whole
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.components import Forest, components
from marketlens.llm.text import ROW, broadcast_if_small, output, utf8
from marketlens.session import materialize

#: Slots in which shingles are counted to tell common ones from rare ones.
SLOTS = 1 << 17
#: 64-bit words of the parity mask that goes wherever a document meets others.
MASK_WORDS = 4
MASKS = [f"mask{i}" for i in range(MASK_WORDS)]

SETS = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("size", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                  *[(m, pa.int64()) for m in MASKS], ("wide", pa.list_(pa.int64())), ("prefix", pa.list_(pa.int64()))])
PAIRS = pa.schema([("u", pa.int64()), ("v", pa.int64())])


def _mixed(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


def shingles(text: bytes, length: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of the distinct runs of ``length`` words of a text, or of all its
    words together if it has fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter((hashes[w] for w in words), np.uint64, len(words))
    count = max(1, len(values) - length + 1)
    runs = np.full(count, min(length, len(values)), np.uint64)
    for i in range(min(length, len(values))):
        runs = _mixed(runs, 0x9E3779B97F4A7C15) + values[i:i + count]
    return np.unique(_mixed(runs, 0xD6E8FEB86659FD93))


def _slot(values: np.ndarray) -> np.ndarray:
    return (_mixed(values, 0xA0761D6478BD642F) >> np.uint64(40)).astype(np.int64) % SLOTS


def _commonness(texts: DataFrame, length: int) -> np.ndarray:
    """How many documents have a shingle in each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, hashes = np.zeros(SLOTS, np.int64), WordHashes()
        for batch in batches:
            sets = [shingles(text.as_py(), length, hashes) for text in batch["text"]]
            found += np.bincount(_slot(np.concatenate(sets)), minlength=SLOTS)
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[slots])], ["slot", "n"])

    total = np.zeros(SLOTS, np.int64)
    counted = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return total


def needed(size: int | np.ndarray, percent: int):
    """Shingles that a set of ``size`` must share with any similar one."""
    return -(-percent * size // 100)


def parity(values: np.ndarray, words: int) -> np.ndarray:
    """A mask of 64 * ``words`` bits, each telling whether an odd number of the
    values falls on it. Two sets differ in at least as many values as their
    masks do in bits."""
    odd = np.bincount((values >> np.uint64(7)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(common, length: int, percent: int):
    """Per document: size and fingerprint of its set, a short parity mask and one
    as wide as its size asks for, and its rarest shingles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out: dict[str, list] = {name: [] for name in SETS.names}
            out |= {name: batch[name] for name in SETS.names[:3]}
            for text in batch["text"]:
                found = shingles(text.as_py(), length, hashes)
                masks, wide = parity(found, MASK_WORDS), parity(found, 1 << max(0, len(found) // 64).bit_length())
                first = len(found) - needed(len(found), percent) + 1 if len(found) else 0
                rare = np.lexsort((found, common.value[_slot(found)]))[:first]
                sums = [_mixed(found, f).sum(dtype=np.uint64).astype(np.int64) for f in (0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]
                for name, value in zip(SETS.names[3:], (len(found), *sums, *masks.tolist(), wide, found[rare].view(np.int64))):
                    out[name].append(value)
            yield output(out, SETS)

    return describe


def _similar_pairs(cells: np.ndarray, columns: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of the same cell that may be similar: (left, right, least number of
    shingles that differ). Needs rows sorted by cell and size."""
    size, place = columns["size"], columns["place"]
    masks = [columns[m].view(np.uint64) for m in MASKS]
    left = np.arange(len(cells))
    for offset in range(1, len(cells)):
        left = left[left + offset < len(cells)]
        right = left + offset
        near = (cells[left] == cells[right]) & (100 * size[left] >= percent * size[right])
        left, right = left[near], right[near]
        if not len(left):
            return
        both = size[left] + size[right]
        share = -(-percent * both // (100 + percent))
        # Sets that first meet here share at most this shingle and all after it.
        after = np.minimum(size[left] - place[left], size[right] - place[right])
        a, b, room = left[after >= share], right[after >= share], (both - 2 * share)[after >= share]
        apart = sum(np.bitwise_count(m[a] ^ m[b]).astype(np.int64) for m in masks)
        close = (apart <= room) & (columns["root"][a] != columns["root"][b])
        yield a[close], b[close], apart[close]


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """As few of the pairs as connect whatever all of them connect, earlier ones first."""
    forest, left, chosen = Forest(size), np.arange(len(a)), [np.zeros(0, np.int64)]
    while len(left):
        ends = np.stack([forest.parent[a[left]], forest.parent[b[left]]], axis=1)
        left = left[ends[:, 0] != ends[:, 1]]
        _, first = np.unique(ends[ends[:, 0] != ends[:, 1]], return_index=True)
        chosen.append(left[np.unique(first // 2)])
        forest.merge(a[chosen[-1]], b[chosen[-1]])
    return np.concatenate(chosen)


def _whole_cells(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no ``cell`` is cut, at about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            cut = int(np.searchsorted(table["cell"].to_numpy(), table["cell"][-1].as_py()))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _candidates(entries: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs (u, v) of sets with different ``root`` that meet in a cell and may
    be similar: all of them, or only as many as connect the same sets."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches, 100_000):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            nodes, index = np.unique(columns["node"], return_inverse=True)
            held: list[tuple[np.ndarray, ...]] = []

            def settle() -> pa.RecordBatch:
                a, b, apart = (np.concatenate(part) for part in zip(*held))
                if not every:
                    order = np.argsort(apart, kind="stable")
                    kept = order[_spanning(a[order], b[order], len(nodes))]
                    a, b, apart = a[kept], b[kept], apart[kept]
                held[:] = [] if every else [(a, b, apart)]
                return output({"u": nodes[np.minimum(a, b)], "v": nodes[np.maximum(a, b)]}, PAIRS)

            for a, b, apart in _similar_pairs(columns["cell"], columns, percent):
                held.append((index[a], index[b], apart))
                if sum(len(h[0]) for h in held) > 1_000_000 + len(nodes):
                    pairs = settle()
                    if every:
                        yield pairs
            if held:
                yield settle()

    return (entries.select("cell", "node", "root", "size", "place", *MASKS).repartition("cell")
            .sortWithinPartitions("cell", "size").mapInArrow(find, "u long, v long").distinct())


def _cells(sets: DataFrame, cell_rows: int) -> DataFrame:
    """The places where sets meet: one cell for each shingle that several have
    among their rarest. Of more than ``cell_rows`` sets, parts meet two by two."""
    keyed = sets.select("node", F.posexplode("prefix").alias("place", "key"))
    shared = (keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
              .select("key", F.ceil(F.col("n") / cell_rows).alias("parts")))
    part = F.pmod(F.xxhash64("node", "key"), F.col("parts"))
    return (keyed.join(shared, "key")
            .select("node", "place", "key", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
            .select("node", "place", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
            .join(sets.select("node", F.col("node").alias("root"), "size", *MASKS), "node"))


def _not_apart(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that the wide masks don't show to differ too much."""
    def end(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("wide").alias(f"wide_{name}"))

    both = F.col("size_u") + F.col("size_v")
    apart = F.aggregate(F.zip_with("wide_u", "wide_v", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    room = both - 2 * F.ceil(percent * both / (100 + percent))
    return (pairs.join(end("u"), "u").join(end("v"), "v")
            .filter((F.size("wide_u") != F.size("wide_v")) | (apart <= room)).select("u", "v"))


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` whose whole sets are similar. Every text goes
    to the pairs it is part of, and nowhere else."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(t.as_py(), length, hashes).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["u"], batch["v"], pa.array(found, pa.list_(pa.int64()))], ["u", "v", "shingles"])

    close = materialize(_not_apart(pairs, sets, percent))
    ends = materialize(close.select("u", "v", F.explode(F.array("u", "v")).alias("node")).join(
        sets.select("node", F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")), "node").drop("node"))
    met = (texts.join(broadcast_if_small(ends), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text")))
           .select("u", "v", "text").mapInArrow(read, "u long, v long, shingles array<long>")
           .groupBy("u", "v").agg(F.collect_set("shingles").alias("sets")))
    a, b = F.get("sets", F.lit(0)), F.get("sets", F.lit(1))
    common = F.size(F.array_intersect(a, b))
    return met.filter(100 * common >= percent * (F.size(a) + F.size(b) - common)).select("u", "v")


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, cell_rows: int = 4096) -> DataFrame:
    """Groups of documents connected by similarity.

    A document is the set of its runs of ``shingle`` words (A-Z in lower case,
    split at white space), or all its words as one run if it has fewer. Two
    documents are linked when they share at least ``percent`` percent of all
    runs that either has. Needs an integer ``doc_id`` and ``text``; other
    columns are ignored.

    Returns one row per document: doc_id, n_shingles (size of the set) and
    component_id, the smallest doc_id that links reach. Documents without words
    are linked with nothing. Documents without an id take part, and name a
    component only when nobody in it has one. Repeated rows share their component.

    Equal sets are joined as one. Where many sets meet, pairs are first verified
    only as far as needed to connect them; pairs that this leaves apart are then
    verified one by one, so no link between components is lost.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), utf8("text").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_commonness(texts, shingle))
    found = materialize(texts.withColumn(ROW, F.monotonically_increasing_id()).mapInArrow(
        _describe(common, shingle, percent),
        f"{ROW} long, doc_id long, text_key long, size long, low long, high long, {' long, '.join(MASKS)} long, wide array<long>, prefix array<long>"))
    same = ["low", "high", "size"]
    sets = materialize(found.filter("size > 0").groupBy(*same).agg(
        F.min(ROW).alias("node"), F.min("doc_id").alias("least_id"),
        F.min_by(F.struct("doc_id", "text_key", *MASKS, "wide", "prefix"), ROW).alias("one")).select(*same, "node", "least_id", "one.*"))
    cells = materialize(_cells(sets, cell_rows))
    pairs = materialize(_candidates(cells, percent, every=False))
    links = materialize(_verified(pairs, sets, texts, shingle, percent))
    roots = components(links)
    if links.count() < pairs.count():
        apart = (cells.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        more = materialize(_candidates(apart, percent, every=True).join(pairs, ["u", "v"], "left_anti"))
        roots = components(links.union(_verified(more, sets, texts, shingle, percent)))
    labelled = materialize(sets.select(*same, "node", "least_id").join(roots, "node", "left")
                           .select(*same, "least_id", F.coalesce("root", "node").alias("root")))
    named = labelled.join(labelled.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return (found.join(named.select(*same, "component_id"), same, "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
