"""Measures for every combination of dimensions, with all subtotals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dimension_cube(rows: DataFrame, dimensions: Sequence[str], distinct: Mapping[str, str],
                   sums: Mapping[str, Column]) -> DataFrame:
    """Aggregate ``rows`` over every subset of ``dimensions``, from none to all.

    ``distinct`` maps output names to columns whose different non-null values are
    counted, ``sums`` maps them to expressions that are summed. Returns one row for
    each combination of values present: ``subset`` (the dimensions kept, as a bit
    mask, the first dimension lowest), the dimensions, null where left out, and the
    measures; a sum without any value is null.

    Distinct counts can't be added up, but no row is copied for every subset
    either: each counted value first gathers the combinations it stands in, whose
    number the dimensions bound, and then counts once in each of their subtotals.
    Dimensions that are the same in all its combinations (an order has one date and
    one customer) only multiply these; their subtotals are added up after counting.
    """
    subsets = [kept for size in range(len(dimensions) + 1) for kept in combinations(range(len(dimensions)), size)]
    types = dict(zip(rows.columns, (f.dataType for f in rows.schema)))

    def subtotal(kept: tuple[int, ...]) -> Callable[[Column], Column]:
        def of(cell: Column) -> Column:
            values = [(cell[d] if i in kept else F.lit(None)).cast(types[d]).alias(d) for i, d in enumerate(dimensions)]
            return F.struct(F.lit(sum(1 << i for i in kept)).alias("subset"), *values)

        return of

    every = ["subset", *dimensions]
    cells = rows.groupBy(*dimensions).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    parts = [cells.select(*sums, F.struct(*dimensions).alias("cell"))
             .select(*sums, F.inline(F.array(*[subtotal(kept)(F.col("cell")) for kept in subsets])))]
    for name, column in distinct.items():
        found = (rows.filter(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.collect_set(F.struct(*dimensions)).alias("cells")))
        found = found.select("cells", _varying(dimensions).alias("varying"))
        reached = F.flatten(F.array_compact(F.array(*[_reached(dimensions, types, sum(1 << i for i in kept)) for kept in subsets])))
        counts = found.select(F.inline(reached)).groupBy("varying", "chosen", *dimensions).agg(F.count(F.lit(1)).alias(name))
        fits = [F.when(F.col("varying").bitwiseAND(sum(1 << i for i in kept)) == F.col("chosen"), subtotal(kept)(F.col("cell")))
                for kept in subsets]
        parts.append(counts.select("varying", "chosen", name, F.struct(*dimensions).alias("cell"))
                     .select(name, F.inline(F.array_compact(F.array(*fits)))))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return whole.groupBy(*every).agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in distinct],
                                     *[F.sum(name).alias(name) for name in sums])


def _varying(dimensions: Sequence[str]) -> Column:
    """Bit mask of the dimensions in which the ``cells`` of a value differ."""
    def differs(d: str) -> Column:
        return F.exists("cells", lambda cell: ~cell[d].eqNullSafe(F.col("cells")[0][d]))

    return reduce(lambda a, b: a + b, [F.when(differs(d), 1 << i).otherwise(0) for i, d in enumerate(dimensions)], F.lit(0))


def _reached(dimensions: Sequence[str], types: Mapping, chosen: int) -> Column:
    """The different ``cells`` of a value by the ``chosen`` of its varying dimensions
    and all others; null if it has a chosen dimension that doesn't vary."""
    varying = F.col("varying")

    def of(cell: Column) -> Column:
        values = [(cell[d] if chosen >> i & 1 else F.when(varying.bitwiseAND(1 << i) == 0, cell[d])).cast(types[d]).alias(d)
                  for i, d in enumerate(dimensions)]
        return F.struct(varying.alias("varying"), F.lit(chosen).alias("chosen"), *values)

    cells = F.transform("cells", of)
    return (F.when(varying == chosen, cells)
            .when(varying.bitwiseAND(chosen) == chosen, F.array_distinct(cells)))
