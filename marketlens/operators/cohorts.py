"""Cohorts: first active month per entity, activity by month offset and
retention rates relative to the cohort's size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import pct
from marketlens.functions.time import month_offset, month_start


def cohort_activity(df: DataFrame, entity: str, ts: str, active_col: str = "active") -> DataFrame:
    """Distinct active entities per (cohort_month, period_number).

    Activity is first reduced to distinct (entity, month) pairs, so the
    per-entity window that finds the cohort sees at most one row per calendar
    month even for the busiest entity.
    """
    months = df.select(entity, month_start(F.col(ts)).alias("active_month")).distinct()
    first = F.min("active_month").over(Window.partitionBy(entity))
    return (months.withColumn("cohort_month", first)
            .withColumn("period_number", month_offset(F.col("active_month"), F.col("cohort_month")))
            .groupBy("cohort_month", "period_number")
            .agg(F.count(F.lit(1)).alias(active_col)))


def retention_rates(activity: DataFrame, active_col: str, size_col: str = "cohort_size",
                    pct_col: str = "retention_pct") -> DataFrame:
    """Divide each period's active count by the cohort's period-0 count."""
    size = F.max(F.when(F.col("period_number") == 0, F.col(active_col))).over(
        Window.partitionBy("cohort_month"))
    return (activity.withColumn(size_col, size)
            .withColumn(pct_col, pct(F.col(active_col), F.col(size_col), 2, dtype=DecimalType(5, 2))))
