"""Seller reports: measures, scorecard with ranks and tiers, quadrants,
late deliveries, revenue concentration and interstate flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import exact_mean, pct, round_div
from marketlens.functions.rules import label_by_rules
from marketlens.functions.time import whole_days
from marketlens.operators.facts import delivered_orders, item_value, review_stats
from marketlens.operators.ranking import (PositionSpec, add_positions_multi, add_value_ranks, asc,
                                          desc, exact_percentile)
from marketlens.plans.catalog import quadrant_label
from marketlens.session import materialize
from marketlens.sources.tables import ShopTables

# Seller tiers in rule order: (minimum score, minimum revenue, label); then
# scores under AT_RISK_BELOW are 'At Risk' and the rest 'Standard'.
TIER_RULES = ((4.5, 10000, "Elite Seller"), (4.0, 5000, "Top Performer"), (3.5, None, "Solid Seller"))
AT_RISK_BELOW = 3.0


def seller_metrics(t: ShopTables) -> DataFrame:
    """Every seller's measures over delivered items (with a delivery date)
    joined to every review row of their order.

    Reviews are reduced per order and carried as weights (see
    :mod:`marketlens.operators.facts`); rows are grouped by (seller, order)
    and then by seller, so a seller holding a large share of all items is
    split by order before its final, partially aggregated, group.
    """
    orders = delivered_orders(t, with_delivery_date=True).select(
        "order_id", "customer_id",
        whole_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("days"))
    rows = (t.items.select("order_id", "seller_id", "price").join(orders, "order_id")
            .join(review_stats(t), "order_id"))
    per_order = rows.groupBy("seller_id", "order_id", "customer_id", "days").agg(
        F.sum(F.col("price") * F.col("rev_rows")).alias("w_price"),
        F.sum("rev_rows").alias("w_rows"),
        F.sum("rev_score_sum").alias("score_sum"),
        F.sum("rev_scored").alias("scored"),
        F.sum("rev_low").alias("low"),
    )
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        F.sum("w_price").cast(DecimalType(18, 2)).alias("total_revenue"),
        round_div(F.sum("w_price"), F.sum("w_rows"), 2, 2, 0, DecimalType(18, 2)).alias("avg_item_price"),
        exact_mean(F.sum("score_sum"), F.sum("scored"), 2, 0, DecimalType(5, 2)).alias("avg_review_score"),
        round_div(F.sum(F.col("days") * F.col("w_rows")), F.sum("w_rows"), 1, 0, 0,
                  DecimalType(8, 1)).alias("avg_delivery_days"),
        F.sum("low").cast("long").alias("negative_reviews"),
    )


def seller_tier(score, revenue):
    rules = []
    for min_score, min_revenue, label in TIER_RULES:
        cond = score >= min_score
        if min_revenue is not None:
            cond = cond & (revenue >= min_revenue)
        rules.append((cond, label))
    rules.append((score < AT_RISK_BELOW, "At Risk"))
    return label_by_rules(rules, "Standard")


def seller_scorecard(t: ShopTables, min_orders: int = 20) -> DataFrame:
    """Sellers with at least ``min_orders`` delivered orders: dense ranks by
    revenue and score, ascending revenue percentile and tier, by revenue.

    Ranks come from the distributed value ranking, so the number of sellers
    is not limited by one task.
    """
    kept = materialize(seller_metrics(t).filter(F.col("total_orders") >= min_orders)
                       .select("seller_id", "total_orders", "total_revenue", "avg_review_score", "avg_delivery_days",
                               "negative_reviews"))
    ranked = add_value_ranks(kept, "total_revenue", descending=True, dense_col="revenue_rank",
                             lower_col="_lower", rows_col="_rows")
    ranked = add_value_ranks(ranked, "avg_review_score", descending=True,
                             dense_col="satisfaction_rank")
    percentile = F.when(F.col("_rows") > 1, pct(F.col("_lower"), F.col("_rows") - 1, 1)).otherwise(F.lit(0))
    return ranked.select(
        "seller_id", "total_orders", "total_revenue", "avg_review_score", "avg_delivery_days",
        "negative_reviews", F.col("revenue_rank").cast("int"), F.col("satisfaction_rank").cast("int"),
        percentile.cast(DecimalType(4, 1)).alias("revenue_percentile"),
        seller_tier(F.col("avg_review_score"), F.col("total_revenue")).alias("seller_tier"),
    ).orderBy(F.col("total_revenue").desc(), "seller_id")


def seller_quadrants(t: ShopTables, min_orders: int = 20) -> DataFrame:
    """Scorecard sellers split at the interpolated medians of revenue and score.

    The medians come from distributed positions over the distinct values, so
    no task gathers every seller.
    """
    kept = materialize(seller_metrics(t).filter(F.col("total_orders") >= min_orders)
                       .select("seller_id", "total_revenue", "avg_review_score"))
    return (kept.withColumn("med_rev", exact_percentile(kept, "total_revenue", 0.5))
            .withColumn("med_sat", exact_percentile(kept, "avg_review_score", 0.5))
            .withColumn("quadrant", quadrant_label("total_revenue", "avg_review_score", "med_rev", "med_sat"))
            .select("seller_id", "total_revenue", "avg_review_score", "med_rev", "med_sat", "quadrant"))


def late_delivery_by_seller(t: ShopTables) -> DataFrame:
    """Per seller: delivered orders with an estimate, those a whole day or
    more late, the late share and the largest delay in days."""
    orders = delivered_orders(t, with_delivery_date=True, with_estimate=True).select(
        "order_id", whole_days(F.col("order_delivered_customer_date"),
                               F.col("order_estimated_delivery_date")).alias("delay"))
    pairs = t.items.select("order_id", "seller_id").join(orders, "order_id").groupBy(
        "seller_id", "order_id").agg(F.max("delay").alias("delay"))
    per = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("delay") >= 1).cast("long").alias("late_orders"),
        F.max("delay").cast("int").alias("max_delay_days"))
    return per.select("seller_id", "orders", "late_orders",
                      pct(F.col("late_orders"), F.col("orders"), 2, dtype=DecimalType(5, 2)).alias("late_pct"),
                      "max_delay_days")


def seller_revenue_concentration(t: ShopTables) -> DataFrame:
    """Sellers by delivered item revenue (descending, ties by id) with their
    position, cumulative revenue and cumulative share of all revenue.

    Position and running sum come from the distributed ordered numbering.
    """
    orders = delivered_orders(t).select("order_id")
    per = materialize(t.items.select("order_id", "seller_id", "price").join(orders, "order_id")
                      .groupBy("seller_id").agg(F.sum("price").cast(DecimalType(18, 2)).alias("revenue")))
    keys = (desc("revenue"), asc("seller_id"))
    numbered, _ = add_positions_multi(per, [PositionSpec("position", keys),
                                            PositionSpec("cumulative_revenue", keys, "revenue")],
                                      materialized=True)
    total = per.agg(F.sum("revenue")).scalar()
    return numbered.select(
        "seller_id", F.col("position").cast("long"), "revenue",
        F.col("cumulative_revenue").cast(DecimalType(20, 2)),
        pct(F.col("cumulative_revenue"), total, 2, 2, 2, DecimalType(5, 2)).alias("cumulative_pct"))


def seller_state_flows(t: ShopTables) -> DataFrame:
    """Delivered item flows from seller state to customer state: items,
    orders, revenue and mean delivery days, flagged when the states match."""
    orders = delivered_orders(t).select(
        "order_id", "customer_id",
        whole_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("days"))
    customers = t.customers.select("customer_id", "customer_state")
    sellers = t.sellers.select("seller_id", "seller_state")
    rows = (t.items.select("order_id", "seller_id", "price", "freight_value")
            .join(orders, "order_id").join(customers, "customer_id").join(sellers, "seller_id"))
    per_order = rows.groupBy("seller_state", "customer_state", "order_id", "days").agg(
        F.count(F.lit(1)).alias("n"), F.sum(item_value()).alias("value"))
    per = per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("n").cast("long").alias("items"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("value").cast(DecimalType(18, 2)).alias("revenue"),
        exact_mean(F.sum(F.col("days") * F.col("n")), F.sum(F.when(F.col("days").isNotNull(), F.col("n"))),
                   1, 0, DecimalType(8, 1)).alias("avg_delivery_days"))
    return per.withColumn("same_state", F.col("seller_state") == F.col("customer_state"))
