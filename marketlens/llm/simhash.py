"""Near-duplicate detection with SimHash fingerprints and pivot distances.

Fingerprints that differ in few bits agree on most of the blocks they are cut
into, so those that share the value of some blocks meet in one group. Within a
group, a table of Hamming distances to reference fingerprints discards pairs:
two fingerprints cannot be closer than the difference of their distances to
any reference. Only the pairs that survive are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.components import Forest, components
from marketlens.llm.text import output, utf8
from marketlens.session import materialize

SEED = 42
#: The eight bits of every byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Reference fingerprints whose distances make up the pivot table.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash: a bit is set when more than half of the hashed word
    shingles, repeats included, have it set. Fewer words than ``shingle`` make
    one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    pairs = zip(starts[:count].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in pairs), np.uint64, count)
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = (np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and its ``fingerprint`` as a signed 64-bit integer."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield output({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)}, schema)

    return (docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
            .mapInArrow(digest, "doc_id long, fingerprint long"))


def _masks(distance: int, blocks: int) -> list[int]:
    """Bit masks of all choices of ``blocks`` - ``distance`` blocks: fingerprints
    within ``distance`` bits agree under at least one of them."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(groups: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of the same group that differ in at most ``distance``
    bits, in batches. Needs rows sorted by group and distance to the first pivot."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(len(prints))
    for offset in range(1, len(prints)):
        left = left[left + offset < len(prints)]
        right = left + offset
        # In sorted order, later partners of a row are at least as far apart.
        near = (groups[left] == groups[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        if not len(left):
            return
        a, b = left, right
        for pivot in range(1, len(PIVOTS)):
            alive = np.abs(table[a, pivot] - table[b, pivot]) <= distance
            a, b = a[alive], b[alive]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        yield a[same], b[same]


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no ``cell`` is cut, at about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            cells = table["cell"].to_numpy()
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def near_links(prints: DataFrame, distance: int, blocks: int | None = None, cell_rows: int = 4096) -> DataFrame:
    """Links (u, v) that connect all ``fingerprint`` values within ``distance``
    bits of each other, directly or through others.

    Groups of more than ``cell_rows`` values are cut into parts, and every two
    parts meet in a cell of their own, so no task holds a large group.
    """
    masks = _masks(distance, blocks or distance + 2)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])))
    keyed = keyed.select("fingerprint", F.col("col").alias("key"))
    sizes = (keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
             .select(F.col("key").alias("_key"), F.ceil(F.col("n") / cell_rows).alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint", "key"), F.col("parts"))
    cells = (keyed.join(sizes, keyed["key"] == sizes["_key"])
             .select("fingerprint", "key", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell")))
    first = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(PIVOTS[:1].view(np.int64)[0]))))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])
        for table in _whole_groups(batches, 200_000):
            values, index = np.unique(table["fingerprint"].to_numpy(), return_inverse=True)
            forest = Forest(len(values))
            for a, b in close_pairs(table["cell"].to_numpy(), values[index].view(np.uint64), distance):
                forest.merge(index[a], index[b])
            linked = np.flatnonzero(forest.parent != np.arange(len(values)))
            yield output({"u": values[linked], "v": values[forest.parent[linked]]}, schema)

    return (cells.repartition("cell").sortWithinPartitions("cell", first).select("cell", "fingerprint")
            .mapInArrow(link, "u long, v long"))


def near_copies(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Fingerprint and component of every document: doc_id, fingerprint (16 hex
    digits) and component_id, the smallest id reachable over fingerprints that
    differ in at most ``distance`` bits.

    Needs an integer ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts have fingerprint 0 and are linked like any other. Rows
    without an id take part and never name a component that has an id;
    repeated rows share their component.
    """
    found = materialize(fingerprints(docs, shingle))
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = components(near_links(distinct.select("fingerprint"), distance))
    labelled = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    labelled = materialize(labelled)
    names = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = labelled.join(names, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return (found.join(named, found["fingerprint"] == named["_print"])
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The rows of ``docs`` whose id names their component, so one document of
    each group stays. Rows that repeat such an id all stay; of rows without an
    id only those without a near copy that has one."""
    kept = near_copies(docs, shingle, distance).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
