"""Fulfilment reports on the order life cycle: how long approval and carrier
hand-off take, how often sellers miss their hand-over deadline, and how
freight grows with parcel weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import exact_mean, pct
from marketlens.functions.rules import band_values
from marketlens.functions.time import elapsed_seconds, month_start, whole_days
from marketlens.operators.funnel import funnel
from marketlens.operators.facts import delivered_orders, item_value
from marketlens.sources.tables import ShopTables

# Parcel weight bands in grams: (operator, upper bound, label), first match.
WEIGHT_BANDS = (("<", 500, "under 0.5 kg"), ("<", 2000, "0.5-2 kg"), ("<", 5000, "2-5 kg"),
                ("<", 10000, "5-10 kg"))
TOP_WEIGHT_BAND = "10 kg+"
UNKNOWN_WEIGHT = "unknown"

OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


def fulfilment_latency_by_month(t: ShopTables) -> DataFrame:
    """Per purchase month over all orders: orders, approved orders, mean hours
    from purchase to approval, orders handed to a carrier, mean whole days
    from approval to carrier hand-off, and the share of handed-over orders
    that reached the customer."""
    o = t.orders
    approval_secs = elapsed_seconds(F.col("order_approved_at"), F.col("order_purchase_timestamp"))
    handoff_days = whole_days(F.col("order_delivered_carrier_date"), F.col("order_approved_at"))
    carried = F.col("order_delivered_carrier_date").isNotNull()
    out = o.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count("order_approved_at").cast("long").alias("approved_orders"),
        exact_mean(F.sum(approval_secs), F.count(approval_secs) * 3600, 2, 6,
                   DecimalType(12, 2)).alias("avg_hours_to_approval"),
        F.count_if(carried).cast("long").alias("carrier_orders"),
        exact_mean(F.sum(handoff_days), F.count(handoff_days), 1, 0,
                   DecimalType(8, 1)).alias("avg_days_to_carrier"),
        pct(F.count_if(carried & F.col("order_delivered_customer_date").isNotNull()), F.count_if(carried),
            2, dtype=DecimalType(5, 2)).alias("carrier_delivered_pct"))
    return out.orderBy("month")


def seller_shipping_compliance(t: ShopTables) -> DataFrame:
    """Per seller over items of delivered orders handed to a carrier: items,
    items handed over after the seller's shipping deadline, their share, and
    the mean review score of orders with and without a late hand-over."""
    orders = delivered_orders(t).filter(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date")
    rows = t.items.select("order_id", "seller_id", "shipping_limit_date").join(orders, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = rows.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(late).alias("late_items"))
    scores = t.reviews.groupBy("order_id").agg(F.sum("review_score").alias("ss"),
                                               F.count("review_score").alias("sc"))
    joined = per_order.join(scores, "order_id", "left")
    is_late = F.col("late_items") > 0
    return joined.groupBy("seller_id").agg(
        F.sum("items").cast("long").alias("items"),
        F.sum("late_items").cast("long").alias("late_items"),
        pct(F.sum("late_items"), F.sum("items"), 2, dtype=DecimalType(5, 2)).alias("late_item_pct"),
        exact_mean(F.sum(F.when(is_late, F.col("ss"))), F.sum(F.when(is_late, F.col("sc"))), 2, 0,
                   DecimalType(5, 2)).alias("avg_score_late_orders"),
        exact_mean(F.sum(F.when(~is_late, F.col("ss"))), F.sum(F.when(~is_late, F.col("sc"))), 2, 0,
                   DecimalType(5, 2)).alias("avg_score_on_time_orders"))


def freight_by_weight_band(t: ShopTables) -> DataFrame:
    """Delivered items by product weight band: items, mean price, mean
    freight (non-NULL) and freight as a share of price."""
    products = t.products.select("product_id", "product_weight_g")
    rows = (t.items.select("order_id", "product_id", "price", "freight_value")
            .join(delivered_orders(t).select("order_id"), "order_id")
            .join(products, "product_id", "left"))
    band = F.when(F.col("product_weight_g").isNull(), F.lit(UNKNOWN_WEIGHT)).otherwise(
        band_values(F.col("product_weight_g"), WEIGHT_BANDS, TOP_WEIGHT_BAND))
    return rows.groupBy(band.alias("weight_band")).agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        exact_mean(F.sum("price"), F.count("price"), 2, 2, DecimalType(18, 2)).alias("avg_price"),
        exact_mean(F.sum("freight_value"), F.count("freight_value"), 2, 2, DecimalType(18, 2)).alias("avg_freight"),
        pct(F.sum("freight_value"), F.sum(F.when(F.col("freight_value").isNotNull(), F.col("price"))), 2, 2, 2,
            DecimalType(8, 2)).alias("freight_pct_of_price"))


def overdue_open_orders(t: ShopTables, as_of: str | None = None) -> DataFrame:
    """Orders not delivered by their promised date, the longest overdue first,
    with where they are stuck and what they are worth. ``as_of`` is a time; by
    default the latest purchase."""
    now = F.lit(as_of).cast("timestamp_ntz") if as_of else t.orders.agg(F.max("order_purchase_timestamp")).scalar()
    promised = F.col("order_estimated_delivery_date")
    stage = (F.when(F.col("order_delivered_carrier_date").isNotNull(), "with carrier")
             .when(F.col("order_approved_at").isNotNull(), "with seller").otherwise("awaiting approval"))
    overdue = (t.orders.filter(F.col("order_status").isin(*OPEN_STATUSES) & F.col("order_delivered_customer_date").isNull())
               .withColumn("now", now).filter(promised < F.col("now"))
               .select("order_id", "order_status", stage.alias("stage"),
                       whole_days(F.col("now"), promised).cast("int").alias("days_overdue")))
    items = t.items.select("order_id", "seller_id", item_value().alias("value"))
    return (overdue.join(items, "order_id", "left").groupBy(*overdue.columns)
            .agg(F.count_distinct("seller_id").alias("sellers"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast(DecimalType(18, 2)).alias("order_value"))
            .orderBy(F.desc("days_overdue"), "order_id"))


def fulfilment_funnel(t: ShopTables, within_days: int = 14) -> DataFrame:
    """How many orders are paid, shipped and delivered one after the other within
    ``within_days`` of purchase, where they get stuck and the median time taken."""
    times = {"purchased": "order_purchase_timestamp", "approved": "order_approved_at",
             "shipped": "order_delivered_carrier_date", "delivered": "order_delivered_customer_date"}
    events = t.orders.select("order_id", F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), F.col(time).alias("at")) for step, time in times.items()])))
    return funnel(events, "order_id", "at", "step", list(times), 24 * within_days).withColumnRenamed("users", "orders")
