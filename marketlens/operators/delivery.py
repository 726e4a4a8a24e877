"""Delivery timing against the promise, and review-score profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import exact_mean, pct
from marketlens.functions.rules import label_by_rules
from marketlens.functions.time import whole_days

EARLY_3 = "3+ days early"
EARLY_1_2 = "1-2 days early"
ON_TIME = "Exactly on time"
LATE_1_3 = "1-3 days late"
LATE_4_7 = "4-7 days late"
LATE_8 = "Over a week late"
FALLBACK = "On time"


def delay_bucket(early: Column) -> Column:
    """Three buckets by whole days early; a late delivery has none and so counts
    as on time."""
    return F.when(early > 2, EARLY_3).when(early > 0, EARLY_1_2).otherwise(ON_TIME)


def split_late_bucket(delay: Column) -> Column:
    """Six buckets on the signed delay, so late deliveries are separated."""
    return label_by_rules([
        (delay <= -3, EARLY_3),
        (delay.between(-2, -1), EARLY_1_2),
        (delay == 0, ON_TIME),
        (delay.between(1, 3), LATE_1_3),
        (delay.between(4, 7), LATE_4_7),
        (delay >= 8, LATE_8),
    ], FALLBACK)


def delivery_delays(df: DataFrame, actual: str = "order_delivered_customer_date",
                    promised: str = "order_estimated_delivery_date") -> DataFrame:
    """Add ``delay_days`` (signed whole days late), ``delivered_early_days``
    (whole days early, floored at 0), ``bucket`` (the original rule) and
    ``bucket_split`` (the six-bucket rule)."""
    delay = whole_days(F.col(actual), F.col(promised))
    early = F.greatest(F.lit(0), whole_days(F.col(promised), F.col(actual)))
    return (df.withColumn("delay_days", delay.cast("int"))
            .withColumn("delivered_early_days", early.cast("int"))
            .withColumn("bucket", delay_bucket(F.col("delivered_early_days")))
            .withColumn("bucket_split", split_late_bucket(F.col("delay_days"))))


def rating_profile_aggs(rows: str = "rev_rows", scored: str = "rev_scored",
                        score_sum: str = "rev_score_sum", low: str = "rev_low",
                        high: str = "rev_high", rows_col: str = "orders") -> list[Column]:
    """Aggregates over order-grain review stats that equal those over the
    order-by-review rows: row count, mean of non-NULL scores (2 decimals) and
    the positive (>= 4) and negative (<= 2) shares of all rows, NULL scores
    included in the denominator (1 decimal)."""
    n = F.sum(rows)
    return [
        n.cast("long").alias(rows_col),
        exact_mean(F.sum(score_sum), F.sum(scored), 2, dtype=DecimalType(5, 2)).alias("avg_review_score"),
        pct(F.sum(high), n, 1, dtype=DecimalType(5, 1)).alias("positive_review_pct"),
        pct(F.sum(low), n, 1, dtype=DecimalType(5, 1)).alias("negative_review_pct"),
    ]
