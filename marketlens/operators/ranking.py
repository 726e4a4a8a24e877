"""Exact global orderings without a single-partition window.

``F.ntile(k).over(Window.orderBy(...))`` and friends move every row into one
task. The operators here produce the same numbers while the work stays spread
over the cluster:

1. The input is stored and counted, and Spark's range partitioner cuts its
   order into ranges of about ``rows_per_range`` rows. The sort keys end with a
   unique tie-breaker, so one hot value (say, one purchase for most persons)
   spreads over several ranges. The range numbers are stored with the rows, so
   every later reading sees the same ranges.
2. Rows (or weights) are summed per range; a running sum over the ranges gives
   each its starting offset, which is broadcast back (one row per range).
3. Inside a range, a window partitioned by the range adds the local position
   or running sum to the offset.

The plan is the same for every size; a small input has a single range.

Equal-count tiles need less: only the rows at the tiles' ends are looked for,
and every row is then compared with those.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cmp_to_key, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

RANGE_COL = "_range"


@dataclass(frozen=True)
class SortKey:
    """One ordering column. ``nulls_first`` defaults to Spark's rule: NULLs
    first when ascending, last when descending."""

    column: str
    ascending: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_lead(self) -> bool:
        return self.ascending if self.nulls_first is None else self.nulls_first

    def order(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_lead else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_lead else c.desc_nulls_last()


def asc(column: str, nulls_first: bool | None = None) -> SortKey:
    return SortKey(column, True, nulls_first)


def desc(column: str, nulls_first: bool | None = None) -> SortKey:
    return SortKey(column, False, nulls_first)


def assign_ranges(src: DataFrame, keys: Sequence[SortKey], range_col: str,
                  rows_per_range: int = 2_000_000) -> tuple[DataFrame, int]:
    """Add ``range_col``: the index of the contiguous slice of the order of
    ``keys`` that holds each row, stored with the rows. ``src`` should be
    materialised; returns the frame and its count."""
    n = src.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    ranged = src.repartitionByRange(ranges, *[k.order() for k in keys])
    return materialize(ranged.withColumn(range_col, F.spark_partition_id())), n


@dataclass(frozen=True)
class PositionSpec:
    """Output column, ordering and optional weight of one global numbering."""

    column: str
    keys: tuple[SortKey, ...]
    weight: str | None = None


def add_positions_multi(df: DataFrame, specs: Sequence[PositionSpec], rows_per_range: int = 2_000_000,
                        materialized: bool = False) -> tuple[DataFrame, int]:
    """Add one global numbering per spec (see :func:`add_positions`). Each
    ordering costs one shuffle by its ranges, however many specs share it."""
    out = df if materialized else materialize(df)
    n = 0
    for keys in dict.fromkeys(spec.keys for spec in specs):
        own = [spec for spec in specs if spec.keys == keys]
        amounts = [F.col(spec.weight) if spec.weight else F.lit(1) for spec in own]
        starts = [f"_start_{i}" for i in range(len(own))]
        ranged, n = assign_ranges(out, keys, RANGE_COL, rows_per_range)
        so_far = (Window.partitionBy(RANGE_COL).orderBy(*[k.order() for k in keys])
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = ranged.join(F.broadcast(_offsets(ranged, dict(zip(starts, amounts)))), RANGE_COL)
        out = out.select(*ranged.columns, *[(F.col(start) + F.sum(amount).over(so_far)).alias(spec.column)
                                            for spec, start, amount in zip(own, starts, amounts)]).drop(RANGE_COL)
    return out, n


def _offsets(ranged: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    """For every range, what all earlier ranges sum up to."""
    totals = ranged.groupBy(RANGE_COL).agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    earlier = Window.orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(RANGE_COL, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in amounts])


def add_positions(df: DataFrame, keys: Sequence[SortKey], position_col: str = "position",
                  weight: str | None = None, materialized: bool = False,
                  **options) -> tuple[DataFrame, int]:
    """Add the 1-based global position of each row in the order of ``keys``.

    With ``weight`` the column instead holds the running sum of that column up
    to and including the row. Rows whose keys are all equal get consecutive
    positions in an unspecified order, so pass a unique tie-breaker as the
    last key whenever the numbering must be deterministic.

    Returns the DataFrame and the row count.
    """
    return add_positions_multi(df, [PositionSpec(position_col, tuple(keys), weight)],
                               materialized=materialized, **options)


def _order_of(keys: Sequence[SortKey], a: Sequence, b: Sequence) -> int:
    """-1, 0 or 1 as ``a`` sorts before, with or after ``b``; NaN is the largest number."""
    for key, x, y in zip(keys, a, b):
        if x != x or y != y:
            x, y = x if x is None else x != x, y if y is None else y != y
        if x is None or y is None:
            if (x is None) != (y is None):
                return -1 if (x is None) == key.nulls_lead else 1
        elif x != y:
            return -1 if (x < y) == key.ascending else 1
    return 0


def _sorts_after(keys: Sequence[SortKey], types: dict, values: Sequence) -> Column:
    """Whether a row comes after ``values`` in the order of ``keys``."""
    after = F.lit(False)
    for key, value in reversed(list(zip(keys, values))):
        column, given = F.col(key.column), F.lit(value).cast(types[key.column])
        if value is None:
            ahead = column.isNotNull() if key.nulls_lead else F.lit(False)
        else:
            ahead = F.coalesce(column > given if key.ascending else column < given, F.lit(not key.nulls_lead))
        after = ahead | (column.eqNullSafe(given) & after)
    return after


@dataclass
class _Cut:
    """The search for the row at ``position`` in the order of ``keys``: it comes
    after ``low`` and not after ``high``; ``before`` rows are not after ``low``."""

    keys: tuple[SortKey, ...]
    position: int
    rows: int
    low: tuple | None = None
    high: tuple | None = None
    before: int = 0

    def inside(self, types: dict) -> Column:
        low = F.lit(True) if self.low is None else _sorts_after(self.keys, types, self.low)
        return low if self.high is None else low & ~_sorts_after(self.keys, types, self.high)

    def narrowed(self, sample: Sequence[Row]) -> _Cut:
        """Bounds around the place where the sample expects the row."""
        rows = sorted(({k.column: None for k in self.keys} | r.asDict() for r in sample),
                      key=cmp_to_key(lambda a, b: _order_of(self.keys, self._key(a), self._key(b))))
        held = [k for k in map(self._key, rows)
                if (self.low is None or _order_of(self.keys, k, self.low) > 0)
                and (self.high is None or _order_of(self.keys, k, self.high) <= 0)]
        middle, spread = (self.position - self.before) * len(held) // self.rows, 2 + 2 * math.isqrt(len(held))
        low, high = middle - spread, middle + spread
        return replace(self, low=held[low] if low >= 0 else self.low, high=held[high] if high < len(held) else self.high)

    def _key(self, row: dict) -> tuple:
        return tuple(row[k.column] for k in self.keys)


def cut_keys(src: DataFrame, cuts: Sequence[tuple[Sequence[SortKey], int]], n: int,
             most: int = 200_000, sample_rows: int = 4000) -> list[tuple]:
    """The keys of the rows at given positions of given orders, exactly.

    A sample brackets every position and one pass counts the rows before and
    inside each bracket; brackets that hold more than ``most`` rows are sampled
    again. Only what is left in them is sorted, each bracket in a task of its own.
    ``src`` should be stored and have ``n`` rows.
    """
    types = dict(zip(src.columns, (f.dataType for f in src.schema)))
    found = [_Cut(tuple(keys), position, n) for keys, position in cuts]
    columns = list(dict.fromkeys(k.column for c in found for k in c.keys))
    wide = [i for i, c in enumerate(found) if c.rows > most]
    while wide:
        held = reduce(lambda a, b: a | b, [found[i].inside(types) for i in wide])
        share = min(1.0, len(wide) * sample_rows / sum(found[i].rows for i in wide))
        sample = src.filter(held).select(*columns).sample(share, seed=len(wide)).collect()
        tried = [found[i].narrowed(sample) for i in wide]
        counts = src.agg(*[F.count_if(~_sorts_after(c.keys, types, c.low)) if c.low else F.lit(0) for c in tried],
                         *[F.count_if(c.inside(types)) for c in tried]).first()
        left = []
        for i, cut, before, rows in zip(wide, tried, counts, counts[len(tried):]):
            old = found[i]
            if before >= cut.position:  # the sample misled: the row lies before the bracket
                cut, before, rows = replace(cut, low=old.low, high=cut.low), old.before, before - old.before
            elif before + rows < cut.position:  # or after it
                cut, before, rows = replace(cut, low=cut.high, high=old.high), before + rows, old.before + old.rows - before - rows
            found[i] = replace(cut, before=before, rows=rows)
            if most < rows < old.rows:
                left.append(i)
        wide = left
    brackets = {(c.keys, c.low, c.high): c for c in found}
    parts = []
    for keys in dict.fromkeys(c.keys for c in found):
        own = [(i, c) for i, c in enumerate(brackets.values()) if c.keys == keys]
        wanted = [(i, [x.position - c.before for x in found if (x.keys, x.low, x.high) == (c.keys, c.low, c.high)]) for i, c in own]
        inside = F.array(*[F.when(c.inside(types), F.lit(i)) for i, c in own])
        place = F.row_number().over(Window.partitionBy("bracket").orderBy(*[k.order() for k in keys]))
        chosen = reduce(lambda a, b: a | b, [(F.col("bracket") == i) & F.col("place").isin(places) for i, places in wanted])
        parts.append(src.select(*columns, F.explode(F.array_compact(inside)).alias("bracket"))
                     .withColumn("place", place).filter(chosen))
    rows = {(r["bracket"], r["place"]): r for r in reduce(DataFrame.union, parts).collect()} if parts else {}
    numbers = {bracket: i for i, bracket in enumerate(brackets)}
    chosen = [rows[numbers[c.keys, c.low, c.high], c.position - c.before] for c in found]
    return [tuple(row[k.column] for k in c.keys) for row, c in zip(chosen, found)]


def add_tiles(df: DataFrame, specs: Sequence[tuple[str, int, Sequence[SortKey]]],
              materialized: bool = False, rows_per_range: int = 200_000) -> DataFrame:
    """Add ``NTILE(tiles)`` columns, one per ``(tile_col, tiles, keys)`` spec.

    Finds the last row of every tile (see :func:`cut_keys`) and compares all rows
    with those, so rows are neither sorted nor moved. End each ``keys`` with a
    unique column so tiles never depend on chance. No task sorts more than about
    ``rows_per_range`` rows.
    """
    src = df if materialized else materialize(df)
    n = src.count()
    types = dict(zip(src.columns, (f.dataType for f in src.schema)))
    # Tile sizes differ by one at most, and the first tiles are the larger ones.
    ends = {col: [n // tiles * t + min(t, n % tiles) for t in range(1, tiles)] for col, tiles, _ in specs}
    cuts = [(col, tuple(keys), end) for col, _, keys in specs for end in ends[col] if 0 < end < n]
    found = cut_keys(src, [(keys, end) for _, keys, end in cuts], n, rows_per_range)
    for col, _, keys in specs:
        later = [_sorts_after(keys, types, values).cast("int") for (name, _, _), values in zip(cuts, found) if name == col]
        src = src.withColumn(col, reduce(lambda a, b: a + b, later, F.lit(1)).cast("int"))
    return src


def add_value_ranks(df: DataFrame, value: str, descending: bool = True,
                    rank_col: str | None = None, dense_col: str | None = None,
                    lower_col: str | None = None, rows_col: str | None = None,
                    nulls_first: bool | None = None, **options) -> DataFrame:
    """Ranks of ``value`` with ties kept tied, computed without a global window.

    ``rank_col``: competition rank (1 + rows ahead); ``dense_col``: 1 + distinct
    values ahead; ``lower_col``: rows with a strictly lower value (NULL rows
    count as lowest only when they sort first); ``rows_col``: all rows. The
    percent rank over ascending values is ``lower / (rows - 1)``.
    The distinct values and their counts are numbered once and joined back
    on the value (NULL-safe).
    """
    key = SortKey(value, not descending, nulls_first)
    hist = materialize(df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt")))
    ranked, _ = add_positions_multi(
        hist, [PositionSpec("_cum", (key,), "_cnt"), PositionSpec("_dense", (key,))],
        materialized=True, **options)
    stats = ranked.withColumn("_rows", hist.agg(F.sum("_cnt")).scalar())
    cols = [F.col(value).alias("_rank_value")]
    if rank_col:
        cols.append((F.col("_cum") - F.col("_cnt") + 1).cast("long").alias(rank_col))
    if dense_col:
        cols.append(F.col("_dense").cast("long").alias(dense_col))
    if lower_col:
        lower = (F.col("_rows") - F.col("_cum")) if descending else (F.col("_cum") - F.col("_cnt"))
        cols.append(lower.cast("long").alias(lower_col))
    if rows_col:
        cols.append(F.col("_rows").cast("long").alias(rows_col))
    stats = stats.select(*cols)
    return (df.join(stats, df[value].eqNullSafe(stats["_rank_value"]), "left")
            .drop("_rank_value"))


def exact_percentile(df: DataFrame, value: str, fraction: float) -> Column:
    """The interpolated percentile (``percentile_cont``) of ``value``, NULLs
    ignored, as a scalar column computed once from distributed positions:
    the distinct values are numbered by their running counts, and the two
    values around the wanted position are read off that numbering."""
    vals = df.select(value).filter(F.col(value).isNotNull())
    hist = materialize(vals.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt")))
    cum, _ = add_positions(hist, [asc(value)], "_cum", weight="_cnt", materialized=True)
    n = hist.agg(F.sum("_cnt")).scalar()
    h = F.lit(fraction) * (n - 1) + 1
    start = F.col("_cum") - F.col("_cnt") + 1

    def value_at(position: Column) -> Column:
        # the value whose running count first reaches the position
        return cum.filter((start <= position) & (F.col("_cum") >= position)).agg(
            F.max(F.col(value).cast("double"))).scalar()

    lo = value_at(F.floor(h))
    hi = value_at(F.ceil(h))
    return lo + (h - F.floor(h)) * (hi - lo)
