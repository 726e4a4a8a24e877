"""Benchmark decontamination with spaced seeds.

A spaced seed hashes some of the words in a window and ignores the others, so
a passage is found even where ignored words were changed. Hashes of all
windows of the corpus are joined with those of the benchmark; around each hit
the two texts are laid side by side and their words compared in place. Items
shorter than such a window are found where they stand word for word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Words that a window spans. The seeds select the words at 0, 1, 3, 5, 6, at
#: 0, 1, 3, 4, 6 and at 0, 1, 4, 5, 6 of it. Together they hit every run of 13
#: words of which at most two were changed.
SPAN = 7
#: Runs of small letters, digits and characters outside ASCII. The class names
#: what a word holds, letters first, as that is several times faster to match
#: than the complement.
WORDS = r"[a-z\x{80}-\x{10FFFF}0-9]+"


def words(text: str | Column) -> Column:
    """Lower-case words without punctuation; none for a null text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(0))


def _beside(left: str | Column, right: str, distance: int) -> Column:
    """Hash every entry of ``left`` with the one ``distance`` later in ``right``."""
    later = F.slice(right, F.lit(distance + 1), F.size(right))
    return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))


def _seeded(texts: DataFrame, key: str) -> DataFrame:
    """The hashes of all full windows of ``words``, three seeds each: ``key``,
    ``length`` in words, ``hash`` and ``at``, the window's first word. The seeds
    are put together from pairs and triples of neighbours, hashed once."""
    hashed = (texts.select(key, F.size("words").alias("length"), F.transform("words", lambda w: F.xxhash64(w)).alias("_one"))
              .withColumn("_pair", _beside("_one", "_one", 1))
              .withColumn("_triple", _beside("_pair", "_one", 3)))
    windows = F.greatest(F.col("length") - (SPAN - 1), F.lit(0))
    seeds = F.concat(F.slice(_beside("_triple", "_pair", 5), F.lit(1), windows),
                     F.slice(_beside("_pair", "_triple", 3), F.lit(1), windows),
                     F.slice(_beside(_beside("_pair", "_pair", 4), "_one", 6), F.lit(1), windows))
    spread = hashed.select(key, "length", F.posexplode(seeds).alias("_at", "hash"))
    return spread.select(key, "length", "hash", (F.col("_at") % (F.col("length") - (SPAN - 1))).alias("at"))


def _in_blocks(rows: DataFrame, block_rows: int, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Join stored ``rows`` in blocks small enough to send to every task, and
    unite the results."""
    blocks = max(1, -(-rows.count() // block_rows))
    parts = [join(F.broadcast(rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)) == block)))
             for block in range(blocks)]
    return reduce(DataFrame.union, parts)


def _whole_items(docs: DataFrame, items: DataFrame, block_rows: int) -> DataFrame | None:
    """The first place where each of ``items`` stands word for word in each
    document, with the columns of :func:`overlaps`; None without any item."""
    lengths = [r["length"] for r in items.select(F.size("words").alias("length")).distinct().collect()]
    if not lengths:
        return None
    runs = docs.select("doc_id", words("text").alias("_run1"))
    for n in range(2, max(lengths) + 1):
        runs = runs.withColumn(f"_run{n}", F.zip_with(f"_run{n - 1}", F.slice("_run1", F.lit(n), F.size("_run1")),
                                                      lambda run, word: F.concat(run, F.lit(" "), word)))
    placed = [F.transform(f"_run{n}", lambda run, at: F.struct(at.alias("first_word"), run.alias("run"))) for n in lengths]
    spread = runs.select("doc_id", F.inline(F.concat(*placed)))
    wanted = items.select("item_id", F.array_join("words", " ").alias("run"), F.size("words").alias("item_words"))
    return (_in_blocks(wanted, block_rows, lambda part: spread.join(part, "run"))
            .groupBy("doc_id", "item_id", "item_words").agg(F.min("first_word").alias("first_word"))
            .select("doc_id", "item_id", "first_word", F.col("item_words").alias("matching_words"), "item_words"))


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, similarity: float = 0.8,
             block_rows: int = 500_000) -> DataFrame:
    """Benchmark items found in documents.

    An item is found where some ``window`` consecutive words of it (all of a
    shorter one) stand in the document with at least ``similarity`` of them
    equal in place, and a seed hits. Items of two words up to a seed's window
    must stand there unchanged; a single word is no passage and is found nowhere,
    like null and empty texts. ``docs`` needs doc_id and text, ``benchmark``
    item_id and text; other columns are ignored. Repeated rows give one result.

    Returns doc_id, item_id, first_word (where the item's first word would
    stand in the document), matching_words and item_words. The benchmark's
    hashes, and then the places they hit, are joined in blocks of at most about
    ``block_rows`` rows.
    """
    passages = materialize(benchmark.select("item_id", words("text").alias("words"))
                           .filter(F.size("words") > 1).distinct())
    short = _whole_items(docs, passages.filter(F.size("words") < SPAN), block_rows)
    items = passages.filter(F.size("words") >= SPAN)
    seeds = materialize(_seeded(items, "item_id").withColumnRenamed("at", "item_at").distinct())
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    spread = _seeded(keyed.select("_key", words("text").alias("words")), "_key").drop("length")
    hits = materialize(_in_blocks(seeds, block_rows, lambda part: spread.join(part, "hash")).select(
        "_key", "item_id", "length", (F.col("at") - F.col("item_at")).alias("first_word")).distinct())
    found = _in_blocks(hits, block_rows, lambda part: keyed.join(part, "_key")).withColumn("words", words("text"))
    beside = F.transform(F.sequence(F.lit(0), F.col("length") - 1), lambda i: F.when(
        F.col("first_word") + i >= 0, F.get("words", F.greatest(F.col("first_word") + i, F.lit(0)))))
    aligned = found.select("doc_id", "item_id", "first_word", beside.alias("beside")).distinct()
    same = F.zip_with("beside", "words", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    span = F.least(F.lit(window), F.size("same"))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("same") - span + 1), lambda i: F.aggregate(
        F.slice("same", i, span), F.lit(0), lambda total, x: total + x)))
    long = (aligned.join(items, "item_id").withColumn("same", same).filter(best >= F.ceil(span * similarity))
            .groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("first_word", F.aggregate("same", F.lit(0), lambda t, x: t + x).alias("n"),
                                   F.size("same").alias("length")),
                          F.struct(F.aggregate("same", F.lit(0), lambda t, x: t + x), -F.col("first_word"))).alias("best"))
            .select("doc_id", "item_id", F.col("best.first_word").alias("first_word"),
                    F.col("best.n").alias("matching_words"), F.col("best.length").alias("item_words")))
    return long if short is None else long.union(short)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = SPAN, **options) -> DataFrame:
    """The rows of ``docs`` in which :func:`overlaps` finds no benchmark item of
    at least ``least_words`` words. Shorter items are too often plain phrases, such
    as the name of a city, to drop a document for. Rows without an id are judged
    together: all go if one holds an item."""
    found = (overlaps(docs, benchmark, **options).filter(F.col("item_words") >= least_words)
             .select(F.col("doc_id").alias("_found_id")).distinct())
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found_id")), "left_anti")
