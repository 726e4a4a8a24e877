"""Retention and repeat-purchase reports over persons and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import pct
from marketlens.functions.time import month_start
from marketlens.operators.cohorts import cohort_activity, retention_rates
from marketlens.operators.facts import category_labels, delivered_orders, with_person
from marketlens.operators.sequence import days_since_previous, sequence_events
from marketlens.sources.tables import ShopTables


def person_purchases(t: ShopTables) -> DataFrame:
    """Delivered orders with a customer record: person, order and time."""
    orders = t.purchases if t.purchases is not None else with_person(
        delivered_orders(t).select("order_id", "customer_id", "order_purchase_timestamp"), t)
    return orders.select("customer_unique_id", "order_id", "order_purchase_timestamp")


def cohort_retention(t: ShopTables) -> DataFrame:
    """Share of each first-purchase month's persons active N calendar months later.

    One row per (cohort_month, period_number) with activity; retention is
    100 * active / cohort size, 2 decimals. Orders are reduced to distinct
    (person, month) pairs first, so no step handles more than one row per
    person and month.
    """
    activity = cohort_activity(person_purchases(t), "customer_unique_id",
                               "order_purchase_timestamp", "retained_customers")
    return retention_rates(activity, "retained_customers").select(
        "cohort_month", F.col("period_number").cast("int"),
        F.col("retained_customers").cast("long"), F.col("cohort_size").cast("long"),
        "retention_pct").orderBy("cohort_month", "period_number")


def customer_cohorts(t: ShopTables) -> DataFrame:
    """Per person: first delivered purchase, its month and delivered orders."""
    return person_purchases(t).groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.count_distinct("order_id").alias("delivered_orders"),
    ).select("customer_unique_id", "first_purchase",
             month_start(F.col("first_purchase")).alias("cohort_month"),
             F.col("delivered_orders").cast("long"))


def repeat_funnel(t: ShopTables, max_step: int = 10) -> DataFrame:
    """How many persons reach their 1st to ``max_step``-th delivered order.

    A person reaches step k when they have at least k delivered orders, so the
    plan counts orders per person (partial aggregation copes with very busy
    persons), builds the small histogram of those counts, and expands each
    count into the steps it reaches. Reach is relative to step 1 and
    drop-off to the previous step, both 2 decimals.
    """
    per_person = person_purchases(t).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("n"))
    histogram = per_person.groupBy("n").agg(F.count(F.lit(1)).alias("persons"))
    steps = (histogram
             .select(F.explode(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(max_step))))
                     .alias("order_number"), "persons")
             .groupBy("order_number").agg(F.sum("persons").alias("customers_at_this_order")))
    w = Window.orderBy("order_number")
    first = F.first("customers_at_this_order").over(w)
    prev = F.lag("customers_at_this_order").over(w)
    return steps.select(
        F.col("order_number").cast("int"),
        F.col("customers_at_this_order").cast("long"),
        pct(F.col("customers_at_this_order"), first, 2, dtype=DecimalType(5, 2)).alias("pct_of_all_customers"),
        pct(prev - F.col("customers_at_this_order"), prev, 2, dtype=DecimalType(5, 2)).alias("step_dropoff_pct"),
    ).orderBy("order_number")


def seller_cohort_retention(t: ShopTables) -> DataFrame:
    """Share of each first-sale month's sellers that sell again N months later.

    A seller is active in a month when one of its items belongs to a
    delivered order purchased in that month.
    """
    orders = delivered_orders(t).select("order_id", "order_purchase_timestamp")
    sales = t.items.select("order_id", "seller_id").join(orders, "order_id")
    activity = cohort_activity(sales, "seller_id", "order_purchase_timestamp", "active_sellers")
    return retention_rates(activity, "active_sellers").select(
        "cohort_month", F.col("period_number").cast("int"), F.col("active_sellers").cast("long"),
        F.col("cohort_size").cast("long"), "retention_pct").orderBy("cohort_month", "period_number")


def order_sequence(t: ShopTables) -> DataFrame:
    """Each person's delivered orders numbered in time order (ties by order
    id), with whole days since the person's previous delivered order.

    Numbering uses :func:`sequence_events`, which splits a very busy person
    across tasks instead of sending all their orders to one.
    """
    seq = sequence_events(person_purchases(t), "customer_unique_id", "order_purchase_timestamp",
                          "order_id", number_col="order_number", prev_col="_prev")
    return days_since_previous(seq, "order_purchase_timestamp", "_prev").select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "order_number",
        "days_since_previous")


def time_to_second_order(t: ShopTables) -> DataFrame:
    """Per first-purchase month: persons, repeat buyers, their share and the
    interpolated median of whole days from first to second order.

    The median's aggregate keeps one counter per distinct day value, which is
    bounded by the calendar, so even a very large cohort fits one task.
    """
    seq = order_sequence(t).filter(F.col("order_number") <= 2)
    per_person = seq.groupBy("customer_unique_id").agg(
        F.min(F.when(F.col("order_number") == 1, F.col("order_purchase_timestamp"))).alias("first"),
        F.max(F.when(F.col("order_number") == 2, F.col("days_since_previous"))).alias("d2"))
    out = per_person.groupBy(month_start(F.col("first")).alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("long").alias("cohort_size"),
        F.count("d2").cast("long").alias("repeat_buyers"),
        F.percentile(F.col("d2"), 0.5).alias("_median"))
    return out.select(
        "cohort_month", "cohort_size", "repeat_buyers",
        pct(F.col("repeat_buyers"), F.col("cohort_size"), 2, dtype=DecimalType(5, 2)).alias("repeat_pct"),
        F.round(F.col("_median"), 1).cast(DecimalType(8, 1)).alias("median_days_to_second"),
    ).orderBy("cohort_month")


def category_repeat_rate(t: ShopTables) -> DataFrame:
    """Per category of a person's first delivered order: persons whose first
    order holds the category, those of them with a second delivered order,
    and those whose second order holds the same category again.

    Orders are numbered per person with the skew-safe sequencing (ties by
    order id); categories are display labels ('Unknown' without a product
    row), counted once per order.
    """
    seq = sequence_events(person_purchases(t), "customer_unique_id", "order_purchase_timestamp",
                          "order_id", number_col="n", prev_col="_prev").filter(F.col("n") <= 2)
    labels = category_labels(t).select("product_id", "category")
    cats = (t.items.select("order_id", "product_id").join(labels, "product_id", "left")
            .select("order_id", F.coalesce("category", F.lit("Unknown")).alias("category")).distinct())
    per_order = seq.select("customer_unique_id", "order_id", "n").join(cats, "order_id")
    first = per_order.filter(F.col("n") == 1).select("customer_unique_id", "category")
    second_persons = seq.filter(F.col("n") == 2).select("customer_unique_id")
    second = per_order.filter(F.col("n") == 2).select("customer_unique_id", "category",
                                                       F.lit(True).alias("again"))
    rows = (first.join(second_persons.withColumn("repeat", F.lit(True)), "customer_unique_id", "left")
            .join(second, ["customer_unique_id", "category"], "left"))
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("first_order_persons"),
        F.count_if(F.col("repeat")).cast("long").alias("repeat_persons"),
        F.count_if(F.col("again")).cast("long").alias("same_category_persons"))
    return out.withColumn("same_category_pct", pct(F.col("same_category_persons"), F.col("repeat_persons"), 2,
                                                   dtype=DecimalType(5, 2)))
