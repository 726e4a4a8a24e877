"""Mixing sources to target weights by repeating documents.

Every source gets a share of the mix by weight, bounded by how often its
documents may repeat. The share divided by the source's own size is its
repetition rate: each document appears as often as the whole part of the rate
says, and once more with a probability equal to the fraction, drawn from a
hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import WORD
from marketlens.session import materialize

RESOLUTION = 1 << 40


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted of each source, from columns ``source`` and ``source_size``.

    Sources take the ``weights`` in turn, ordered by code point, null last.
    They divide ``share`` times all words by weight; none gets more than
    ``most`` times its own, and what it can't use goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    capped = weighted.withColumn("most", F.col("source_size") * float(most))
    # With the sources ordered by how soon they are full, the level at which
    # the rest is filled is the largest one that any cut of the order gives.
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(every) * float(share) - full) / rest
    return (capped.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _draw(seed: int | Column, key: str) -> Column:
    """A number from 0 to 1 that depends on the seed and the document alone."""
    seeded = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(seeded.cast("long"), F.col(key)), F.lit(RESOLUTION)) / float(RESOLUTION)


def repetition_rates(rows: DataFrame, weights: Sequence[float], share: float, most: float, seeds: int) -> DataFrame:
    """Per source: its size, target, rate and the seed of its draws.

    Of ``seeds`` seeds each source takes the one whose draws bring its words
    closest to the target, which matters for sources with few documents.
    """
    targets = materialize(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights, share, most))
    rates = targets.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rated = rows.join(rates.select(F.col("source").alias("_source"), "rate"),
                      F.col("source").eqNullSafe(F.col("_source")))
    fraction = F.col("rate") - F.floor("rate")
    drawn = rated.groupBy("source").agg(*[
        F.sum(F.when(_draw(seed, "key") < fraction, F.col("size")).otherwise(0)).alias(f"_{seed}") for seed in range(seeds)])
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{seed}") - wanted), F.lit(seed).alias("seed"))
                                 for seed in range(seeds)]))
    return (rates.join(drawn.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("source").alias("_source"), "source_size", "target", "rate", best["seed"].alias("seed")))


def with_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seeds: int = 32) -> tuple[DataFrame, DataFrame]:
    """The documents' measures and the rates of their sources.

    Returns (rows, rates). ``rows`` has doc_id, source, size (words) and the key
    of the document's draws; join it to ``rates`` with :func:`copies`.
    """
    rows = materialize(docs.select("doc_id", "source", _size().alias("size"), _key().alias("key")))
    return rows, materialize(repetition_rates(rows, weights, share, most, seeds))


def _size() -> Column:
    return F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the columns of ``rates`` and ``copies``, how often each row is taken."""
    extra = (_draw(F.col("seed"), "key") < F.col("rate") - F.floor("rate")).cast("int")
    return (rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (F.floor("rate") + extra).cast("int")))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """What a mix takes of every document: doc_id, size, source_size, target and
    taken, in words. Options as in :func:`with_copies`.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored. A
    null text has no words; rows without a source form a source of their own;
    rows repeated whole are drawn alike. A source without words takes nothing.
    """
    rows, rates = with_copies(docs, **options)
    return copies(rows, rates).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs``, all columns, as often as the mix
    takes it. See :func:`mix_report` for odd rows."""
    _, rates = with_copies(docs, **options)
    own = docs.columns
    taken = copies(docs.select(F.struct(*own).alias("_document"), "source", _key().alias("key")), rates)
    return (taken.filter("copies > 0").select("_document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col("_document")[c].alias(c) for c in own]))
