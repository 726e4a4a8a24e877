"""Person-level measures: purchases per person, RFM raw measures, lifetime
spend and velocity, and summaries of person tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import exact_mean, pct, round_div
from marketlens.functions.time import whole_days
from marketlens.operators.facts import (DELIVERED, delivered_orders, order_item_totals,
                                        with_person)
from marketlens.sources.tables import ShopTables


def purchases(t: ShopTables, status: str = DELIVERED) -> DataFrame:
    """Delivered orders with a customer record, one row per order, carrying the
    person, state, times and item totals; the totals are null without items.

    Items are summed per order before the join, so the largest table is
    reduced to order grain before it meets orders and customers.
    """
    if t.purchases is not None and status == DELIVERED:
        return t.purchases
    orders = with_person(delivered_orders(t, status).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"), t, "customer_state")
    return orders.join(order_item_totals(t), "order_id", "left")


def person_orders(t: ShopTables, require_items: bool = True, status: str = DELIVERED) -> DataFrame:
    """The :func:`purchases`, without those that have no items if ``require_items``."""
    orders = purchases(t, status)
    return orders.filter(F.col("item_rows").isNotNull()) if require_items else orders


def rfm_anchor(t: ShopTables, status: str = DELIVERED) -> DataFrame:
    """One row: latest delivered purchase (items or not) plus one day."""
    return delivered_orders(t, status).agg(
        (F.max("order_purchase_timestamp") + F.make_dt_interval(F.lit(1))).alias("ref_date"))


def rfm_metrics(t: ShopTables, status: str = DELIVERED) -> DataFrame:
    """Recency, frequency and spend of every person with delivered items.

    ``recency`` is whole days from the person's last purchase to the anchor
    (so at least 1), ``frequency`` distinct orders and ``monetary`` the sum
    of price + freight (NULL freight ignored). The anchor is a scalar
    subquery over the orders, computed once.
    """
    per_person = person_orders(t, status=status).groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("value_total").cast(DecimalType(18, 2)).alias("monetary"),
    )
    return (per_person.withColumn("ref_date", rfm_anchor(t, status).scalar())
            .select("customer_unique_id", "ref_date", "last_purchase",
                    whole_days(F.col("ref_date"), F.col("last_purchase")).cast("int").alias("recency"),
                    F.col("frequency").cast("long"), "monetary"))


def customer_lifetime(t: ShopTables, status: str = DELIVERED) -> DataFrame:
    """Per person: delivered orders with items, spend, first and last purchase,
    lifespan in whole days, average order value and orders per year (a
    lifespan under one day counts as one day, so a one-time buyer gets 365)."""
    per_person = person_orders(t, status=status).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("value_total").cast(DecimalType(18, 2)).alias("total_spend"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    lifespan = whole_days(F.col("last_purchase"), F.col("first_purchase")).cast("int")
    return per_person.select(
        "customer_unique_id", F.col("order_count").cast("long"), "total_spend",
        "first_purchase", "last_purchase", lifespan.alias("customer_lifespan_days"),
    ).transform(purchase_velocity)


def purchase_velocity(lifetime: DataFrame) -> DataFrame:
    """Add ``avg_order_value`` (spend / orders) and ``orders_per_year``
    (orders / max(lifespan, 1) * 365), both rounded half away from zero."""
    return (lifetime
            .withColumn("avg_order_value", round_div(F.col("total_spend"), F.col("order_count"), 2,
                                                     2, 0, DecimalType(18, 2)))
            .withColumn("orders_per_year", round_div(
                F.col("order_count") * 365,
                F.greatest(F.col("customer_lifespan_days"), F.lit(1)), 2, 0, 0, DecimalType(10, 2))))


def tier_summary(df: DataFrame, tier: str, spend: str = "total_spend") -> DataFrame:
    """Size, mean spend, mean order value, mean orders, mean lifespan, total
    and share of total spend for each tier; the tiers are few, so the grand
    total is a window over the tier rows."""
    from pyspark.sql import Window
    out = df.groupBy(tier).agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean(F.sum(spend), F.count(spend), 2, 2, DecimalType(18, 2)).alias("avg_lifetime_spend"),
        exact_mean(F.sum("avg_order_value"), F.count("avg_order_value"), 2, 2,
                   DecimalType(18, 2)).alias("avg_order_value"),
        exact_mean(F.sum("order_count"), F.count("order_count"), 2, 0,
                   DecimalType(10, 2)).alias("avg_orders"),
        exact_mean(F.sum("customer_lifespan_days"), F.count("customer_lifespan_days"), 0, 0,
                   DecimalType(10, 0)).alias("avg_lifespan_days"),
        F.sum(spend).cast(DecimalType(20, 2)).alias("segment_total_revenue"),
    )
    return out.withColumn("pct_of_total_revenue", pct(
        F.col("segment_total_revenue"), F.sum("segment_total_revenue").over(Window.partitionBy()),
        1, 2, 2, DecimalType(5, 1)))
