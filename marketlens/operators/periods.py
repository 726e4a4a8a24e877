"""Calendar-period totals and period-over-period growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import pct
from marketlens.functions.time import day_of, month_start, week_start

GRAINS = {"month": month_start, "week": week_start, "day": day_of}


def period_key(ts: Column, grain: str = "month") -> Column:
    """Start date of the calendar period holding ``ts``."""
    return GRAINS[grain](ts)


def period_growth(df: DataFrame, period: str, value: str, prev_col: str, growth_col: str,
                  running_col: str, value_scale: int = 2, growth_scale: int = 1,
                  growth_type: DecimalType = DecimalType(12, 1)) -> DataFrame:
    """Previous row's value, growth percentage and running total in period order.

    "Previous" is the previous row, so an absent period is skipped. Growth is
    ``100 * (value - prev) / prev`` rounded half away from zero; NULL on the
    first row and when the previous value is zero. The window holds one row
    per calendar period, a bounded number, so a single ordered partition is
    the right plan.
    """
    w = Window.orderBy(period)
    prev = F.lag(value).over(w)
    return (df.withColumn(prev_col, prev)
            .withColumn(growth_col, pct(F.col(value) - F.col(prev_col), F.col(prev_col),
                                        growth_scale, value_scale, value_scale, growth_type))
            .withColumn(running_col, F.sum(value).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def running_steps(cells: DataFrame, key: str, step: str, value: str, running_col: str, last: Column) -> DataFrame:
    """One row per ``key`` and every step from 0 to ``last``, an aggregate over the
    key's cells; a step without a cell has value 0. ``running_col`` adds up the
    value so far. ``cells`` has one row per key and step, both calendar periods,
    so a key's steps fit in one row."""
    per_key = cells.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(step, value))).alias("_cells"), last.cast("int").alias("_last"))
    steps = per_key.select(key, "_cells", F.explode(F.sequence(F.lit(0), "_last")).alias(step))
    so_far = Window.partitionBy(key).orderBy(step).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (steps.select(key, step, F.coalesce(F.try_element_at("_cells", F.col(step)), F.lit(0)).alias(value))
            .withColumn(running_col, F.sum(value).over(so_far)))
