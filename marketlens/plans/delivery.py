"""Delivery and review reports: review outcomes by delivery timing, per-order
delays, outcomes per delay day, promise accuracy, monthly rating profile and
survey response times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import exact_mean, pct
from marketlens.functions.time import elapsed_seconds, month_start, whole_days
from marketlens.operators.delivery import delivery_delays, rating_profile_aggs
from marketlens.operators.facts import delivered_orders, review_stats, with_person
from marketlens.sources.tables import ShopTables


def order_delivery_delays(t: ShopTables) -> DataFrame:
    """Per delivered order with both dates: signed delay, early days, and the
    bucket under the original rule and under the split-late rule."""
    orders = delivered_orders(t, with_delivery_date=True, with_estimate=True)
    return delivery_delays(orders).select("order_id", "delay_days", "delivered_early_days", "bucket",
                                          "bucket_split")


def _timed_reviews(t: ShopTables) -> DataFrame:
    orders = delivered_orders(t, with_delivery_date=True, with_estimate=True).select(
        "order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    return delivery_delays(orders).join(review_stats(t), "order_id")


def delivery_impact(t: ShopTables, split_late: bool = False) -> DataFrame:
    """Review outcomes by delivery timing bucket, best mean score first.

    The default keeps the original rule, under which every late delivery
    lands in 'Exactly on time' (early days are floored at 0 and the on-time
    test precedes the late tests). Pass ``split_late=True`` for the six
    buckets that separate late deliveries, which answers how lateness
    affects reviews.
    """
    bucket = "bucket_split" if split_late else "bucket"
    out = _timed_reviews(t).groupBy(F.col(bucket).alias("delivery_bucket")).agg(*rating_profile_aggs())
    return out.orderBy(F.col("avg_review_score").desc_nulls_last(), "delivery_bucket")


def delivery_impact_split_late(t: ShopTables) -> DataFrame:
    """:func:`delivery_impact` with the six split-late buckets."""
    return delivery_impact(t, split_late=True)


def review_score_by_delay_days(t: ShopTables) -> DataFrame:
    """Review outcomes for each whole number of days late (negative: early)."""
    out = _timed_reviews(t).groupBy("delay_days").agg(
        F.sum("rev_rows").cast("long").alias("orders"),
        exact_mean(F.sum("rev_score_sum"), F.sum("rev_scored"), 2, 0, DecimalType(5, 2)).alias("avg_review_score"),
        pct(F.sum("rev_low"), F.sum("rev_rows"), 1, dtype=DecimalType(5, 1)).alias("negative_review_pct"))
    return out.select(F.col("delay_days").cast("int"), "orders", "avg_review_score",
                      "negative_review_pct").orderBy("delay_days")


def delivery_estimate_accuracy(t: ShopTables) -> DataFrame:
    """Per purchase month: delivered orders, mean promised days, share
    delivered a whole day or more late and mean days late of those."""
    orders = delivered_orders(t, with_delivery_date=True, with_estimate=True).select(
        month_start(F.col("order_purchase_timestamp")).alias("month"),
        whole_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("d"),
        whole_days(F.col("order_estimated_delivery_date"), F.col("order_purchase_timestamp")).alias("promised"))
    late = F.col("d") >= 1
    out = orders.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        exact_mean(F.sum("promised"), F.count("promised"), 1, 0, DecimalType(8, 1)).alias("avg_promised_days"),
        pct(F.count_if(late), F.count(F.lit(1)), 2, dtype=DecimalType(5, 2)).alias("late_pct"),
        exact_mean(F.sum(F.when(late, F.col("d"))), F.count_if(late), 1, 0,
                   DecimalType(8, 1)).alias("avg_days_late"))
    return out.orderBy("month")


def monthly_rating_profile(t: ShopTables) -> DataFrame:
    """Review rows, mean score and positive and negative shares of delivered
    orders by purchase month (orders without a review drop)."""
    rows = delivered_orders(t).select("order_id", "order_purchase_timestamp").join(review_stats(t), "order_id")
    out = rows.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month")).agg(
        *rating_profile_aggs(rows_col="reviews"))
    return out.orderBy("month")


def review_response_times(t: ShopTables) -> DataFrame:
    """Per month of survey creation: reviews, share answered within 24 hours,
    mean response hours and share with a written comment."""
    r = t.reviews
    seconds = elapsed_seconds(F.col("review_answer_timestamp"), F.col("review_creation_date"))
    within = seconds < 86400
    commented = F.coalesce(F.col("review_comment_message").rlike(r"(?U)\S"), F.lit(False))
    out = r.groupBy(month_start(F.col("review_creation_date")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        pct(F.count_if(within), F.count(F.lit(1)), 2, dtype=DecimalType(5, 2)).alias("answered_within_day_pct"),
        exact_mean(F.sum(seconds), F.count(seconds) * 3600, 2, 6, DecimalType(12, 2)).alias("avg_response_hours"),
        pct(F.count_if(commented), F.count(F.lit(1)), 2, dtype=DecimalType(5, 2)).alias("with_comment_pct"))
    return out.orderBy("month")


def review_response_by_state(t: ShopTables) -> DataFrame:
    """Per customer state, for review rows of delivered orders (with a
    delivery date and a customer record): reviews, whole days from delivery
    to the survey, share answered within 24 hours and mean response hours."""
    orders = with_person(delivered_orders(t, with_delivery_date=True).select(
        "order_id", "customer_id", "order_delivered_customer_date"), t, "customer_state")
    rows = t.reviews.join(orders, "order_id")
    seconds = elapsed_seconds(F.col("review_answer_timestamp"), F.col("review_creation_date"))
    survey_days = whole_days(F.col("review_creation_date"), F.col("order_delivered_customer_date"))
    return rows.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        exact_mean(F.sum(survey_days), F.count(survey_days), 1, 0, DecimalType(8, 1)).alias("avg_days_to_survey"),
        pct(F.count_if(seconds < 86400), F.count(F.lit(1)), 2, dtype=DecimalType(5, 2)).alias("answered_within_day_pct"),
        exact_mean(F.sum(seconds), F.count(seconds) * 3600, 2, 6, DecimalType(12, 2)).alias("avg_response_hours"))
