"""Regional reports: state scorecard, monthly state ranks, state by category
rollup, freight share, city matching, persons in several states, and
approximate delivery-time quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import pct, round_div
from marketlens.functions.rules import label_by_rules
from marketlens.functions.text import name_key
from marketlens.functions.time import month_start, whole_days
from marketlens.operators.customers import person_orders
from marketlens.operators.facts import (category_labels, delivered_orders, item_value,
                                        order_item_totals, review_stats, with_person)
from marketlens.sources.tables import ShopTables

FULFILMENT_RISK = "Fulfilment Risk"
HIGH_SATISFACTION = "High Satisfaction"
STANDARD = "Standard"


def state_flag(days, score):
    return label_by_rules([((days > 20) & (score < 4.0), FULFILMENT_RISK),
                           (score >= 4.3, HIGH_SATISFACTION)], STANDARD)


def state_scorecard(t: ShopTables) -> DataFrame:
    """Customer states by persons, orders, revenue, mean item value, review
    score and delivery days over delivered items (with a delivery date and a
    customer record) joined to every review row of their order.

    Items and reviews are both reduced to order grain before the join; the
    item-by-review row measures are recovered exactly as products of the
    per-order counts. States are few, so ranks and the revenue share use
    windows over the state rows.
    """
    days = whole_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
    rows = (person_orders(t).filter(F.col("order_delivered_customer_date").isNotNull())
            .withColumn("days", days).join(review_stats(t), "order_id"))
    w_rows = F.col("item_rows") * F.col("rev_rows")
    per = rows.groupBy(F.col("customer_state").alias("state")).agg(
        F.count_distinct("customer_unique_id").cast("long").alias("customers"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(F.col("value_total") * F.col("rev_rows")).cast(DecimalType(18, 2)).alias("revenue"),
        round_div(F.sum(F.col("value_total") * F.col("rev_rows")),
                  F.sum(F.col("value_rows") * F.col("rev_rows")), 2, 2, 0,
                  DecimalType(18, 2)).alias("avg_order_value"),
        round_div(F.sum(F.col("item_rows") * F.col("rev_score_sum")),
                  F.sum(F.col("item_rows") * F.col("rev_scored")), 2, 0, 0,
                  DecimalType(5, 2)).alias("avg_review_score"),
        round_div(F.sum(F.col("days") * w_rows), F.sum(w_rows), 1, 0, 0,
                  DecimalType(8, 1)).alias("avg_delivery_days"),
    )
    return per.select(
        "state", "customers", "orders", "revenue", "avg_order_value", "avg_review_score",
        "avg_delivery_days",
        F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())).cast("int").alias("revenue_rank"),
        F.rank().over(Window.orderBy(F.col("avg_review_score").desc_nulls_last())).cast("int").alias("satisfaction_rank"),
        pct(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()), 2, 2, 2,
            DecimalType(5, 2)).alias("pct_of_total_revenue"),
        state_flag(F.col("avg_delivery_days"), F.col("avg_review_score")).alias("state_flag"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "state")


def _state_orders(t: ShopTables) -> DataFrame:
    orders = delivered_orders(t).select("order_id", "customer_id", "order_purchase_timestamp")
    return with_person(orders, t, "customer_state").join(order_item_totals(t), "order_id")


def monthly_state_revenue_rank(t: ShopTables) -> DataFrame:
    """Revenue of each customer state per purchase month, ranked within the month."""
    per = _state_orders(t).groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"),
                                   F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("value_total").cast(DecimalType(18, 2)).alias("revenue"))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last()))
    return per.withColumn("state_rank", rank.cast("int"))


def state_category_rollup(t: ShopTables) -> DataFrame:
    """Delivered item revenue by (state, category), with state subtotals and a
    grand total; ``level`` tells subtotals from a NULL state."""
    orders = with_person(delivered_orders(t).select("order_id", "customer_id"), t, "customer_state")
    labels = category_labels(t).select("product_id", "category")
    rows = (t.items.select("order_id", "product_id", "price", "freight_value")
            .join(orders, "order_id").join(labels, "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("Unknown"))))
    per_order = rows.groupBy("customer_state", "category", "order_id").agg(
        F.sum(item_value()).alias("value"))
    rolled = per_order.rollup("customer_state", "category").agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("value").cast(DecimalType(20, 2)).alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = label_by_rules([(F.col("_gid") == 0, "detail"), (F.col("_gid") == 1, "state")], "total")
    return rolled.select(level.alias("level"), F.col("customer_state").alias("state"), "category",
                         "orders", "revenue")


def freight_share_by_state(t: ShopTables) -> DataFrame:
    """Freight relative to item price for delivered items, per customer state."""
    per = _state_orders(t).groupBy(F.col("customer_state").alias("state")).agg(
        F.sum("item_rows").cast("long").alias("items"),
        F.sum("price_total").cast(DecimalType(20, 2)).alias("price_total"),
        F.sum("freight_total").cast(DecimalType(20, 2)).alias("freight_total"),
        F.sum("zero_freight_rows").cast("long").alias("zero_freight_items"),
        F.sum("null_freight_rows").cast("long").alias("missing_freight_items"))
    return per.select("state", "items", "price_total", "freight_total",
                      pct(F.col("freight_total"), F.col("price_total"), 2, 2, 2,
                          DecimalType(8, 2)).alias("freight_share_pct"),
                      "zero_freight_items", "missing_freight_items")


def customers_by_city(t: ShopTables) -> DataFrame:
    """Persons, customer records and delivered orders per (state, city key).

    The key ignores case, accents and spacing. It is computed once per
    distinct stored spelling in a pandas UDF and joined back, so Python sees
    each spelling once however many records share it. Spellings are counted
    from the distinct (state, spelling) pairs, which leaves a single distinct
    count (persons) over the customer rows.
    """
    keys = t.customers.select("customer_city").distinct().withColumn(
        "city_key", name_key(F.col("customer_city")))
    spellings = (t.customers.select("customer_state", "customer_city").distinct()
                 .join(keys, "customer_city")
                 .groupBy("customer_state", "city_key").agg(F.count(F.lit(1)).cast("long").alias("spellings")))
    orders = delivered_orders(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders"))
    rows = (t.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
            .join(keys, "customer_city").join(orders, "customer_id", "left"))
    per = rows.groupBy("customer_state", "city_key").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("customer_unique_id").cast("long").alias("persons"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("long").alias("delivered_orders"))
    return (per.join(spellings, ["customer_state", "city_key"])
            .select(F.col("customer_state").alias("state"), "city_key", "records", "persons",
                    "delivered_orders", "spellings"))


def person_state_conflicts(t: ShopTables) -> DataFrame:
    """Persons whose customer records hold two or more distinct states.

    The state set per person is bounded by the number of state codes, so
    collecting it is safe even for a person with very many records.
    """
    per = t.customers.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("customer_state").cast("long").alias("states"),
        F.array_join(F.array_sort(F.collect_set("customer_state")), ",").alias("state_list"))
    return per.filter(F.col("states") >= 2)


def approx_delivery_days_quantiles_by_state(t: ShopTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state.

    ``percentile_approx`` keeps a bounded, mergeable summary per group; its
    rank error is at most ``orders / accuracy``.
    """
    orders = delivered_orders(t, with_delivery_date=True).select(
        "order_id", "customer_id",
        whole_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("days"))
    rows = with_person(orders, t, "customer_state")
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    per = rows.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"), q.alias("q"))
    return per.select("state", "orders", F.col("q")[0].cast("int").alias("p50_days"),
                      F.col("q")[1].cast("int").alias("p90_days"))


def approx_distinct_persons_by_month(t: ShopTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per purchase month (HyperLogLog++ with
    relative standard deviation ``rsd``) and the exact order count."""
    orders = with_person(delivered_orders(t).select("order_id", "customer_id", "order_purchase_timestamp"), t)
    return orders.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_persons"),
        F.count(F.lit(1)).cast("long").alias("orders"))
