"""Numbering each entity's events in time order, safe for very busy entities.

A window partitioned by the entity would send all events of one entity to
one task; if a single person held a third of all orders, that task would
hold a third of the data. Instead the events are cut into contiguous slices
of the global order (entity, time, tie-breaker) with literal boundaries
(see :mod:`marketlens.operators.ranking`). Inside a slice a window over
(slice, entity) numbers the events; a small per-(entity, slice) table of
counts and last times, prefix-summed over the slices of each entity, gives
the numbers and previous times that carry across slice boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import whole_days
from marketlens.operators.ranking import asc, assign_ranges
from marketlens.session import materialize

SLICE = "_slice"


def sequence_events(df: DataFrame, entity: str, ts: str, tiebreak: str,
                    number_col: str = "event_number", prev_col: str = "previous_time",
                    **options) -> DataFrame:
    """Add ``number_col`` (1, 2, ... per entity by ``ts``, ties by
    ``tiebreak``) and ``prev_col`` (the entity's previous event time, NULL for
    its first event)."""
    src = materialize(df)
    sliced, _ = assign_ranges(src, [asc(entity), asc(ts), asc(tiebreak)], SLICE, **options)
    local = Window.partitionBy(SLICE, entity).orderBy(ts, tiebreak)
    numbered = (sliced.withColumn("_local", F.row_number().over(local))
                .withColumn("_local_prev", F.lag(ts).over(local)))
    per_slice = sliced.groupBy(entity, SLICE).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct(ts, tiebreak))[ts].alias("_last"))
    across = Window.partitionBy(entity).orderBy(SLICE)
    carried = per_slice.select(
        entity, SLICE,
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lag("_last").over(across).alias("_carried_prev"))
    return (numbered.join(carried, [entity, SLICE])
            .withColumn(number_col, (F.col("_before") + F.col("_local")).cast("int"))
            .withColumn(prev_col, F.when(F.col("_local") == 1, F.col("_carried_prev"))
                        .otherwise(F.col("_local_prev")))
            .drop(SLICE, "_local", "_local_prev", "_before", "_carried_prev"))


def days_since_previous(df: DataFrame, ts: str, prev_col: str, out_col: str = "days_since_previous") -> DataFrame:
    """Whole days from the previous event to this one (NULL for the first)."""
    return df.withColumn(out_col, whole_days(F.col(ts), F.col(prev_col)).cast("int"))
