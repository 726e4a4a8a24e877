"""Shared fact tables of the reports.

Every report starts from delivered orders (status exactly ``'delivered'``:
case and blanks matter). Several reports join each item to every review row
of its order, which multiplies rows. Instead of materialising that product,
reviews are first reduced to one row per order (:func:`review_stats`) and
each item carries its order's review counts as weights. Sums over the
item-by-review rows then become exact weighted sums over items, and the
largest table is joined once, on ``order_id``, to order-grain inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import ShopTables

DELIVERED = "delivered"


def item_value(price: Column | None = None, freight: Column | None = None) -> Column:
    """Gross item value, price + freight; NULL when freight is NULL."""
    return (price if price is not None else F.col("price")) + (
        freight if freight is not None else F.col("freight_value"))


def delivered_orders(t: ShopTables, status: str = DELIVERED, with_delivery_date: bool = False,
                     with_estimate: bool = False) -> DataFrame:
    """Orders whose status equals ``status`` exactly, optionally requiring a
    delivery date and a promised date."""
    cond = F.col("order_status") == F.lit(status)
    if with_delivery_date:
        cond = cond & F.col("order_delivered_customer_date").isNotNull()
    if with_estimate:
        cond = cond & F.col("order_estimated_delivery_date").isNotNull()
    return t.orders.filter(cond)


def with_person(orders: DataFrame, t: ShopTables, *extra: str) -> DataFrame:
    """Inner-join orders to their customer record, adding the person
    (``customer_unique_id``) and any ``extra`` customer columns."""
    people = t.customers.select("customer_id", "customer_unique_id", *extra)
    return orders.join(people, "customer_id")


def order_item_totals(t: ShopTables) -> DataFrame:
    """One row per order with items: item rows, price sum, gross value sum
    (NULL freight ignored; NULL when every freight is NULL), rows with a
    gross value, freight sum and rows with zero or NULL freight. Catalyst
    drops the sums a report does not read."""
    freight = F.col("freight_value")
    return t.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").alias("price_total"),
        F.sum(item_value()).alias("value_total"),
        F.count(item_value()).alias("value_rows"),
        F.sum(freight).alias("freight_total"),
        F.count_if(freight == 0).alias("zero_freight_rows"),
        F.count_if(freight.isNull()).alias("null_freight_rows"),
    )


def review_stats(t: ShopTables, reviews: DataFrame | None = None) -> DataFrame:
    """One row per reviewed order: review rows (repeats included), rows with
    a score, score sum, rows scoring <= 2 and rows scoring >= 4."""
    r = reviews if reviews is not None else t.reviews
    score = F.col("review_score")
    return r.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rev_rows"),
        F.count(score).alias("rev_scored"),
        F.sum(score).alias("rev_score_sum"),
        F.count_if(score <= 2).alias("rev_low"),
        F.count_if(score >= 4).alias("rev_high"),
    )


def order_lines(t: ShopTables, status: str = DELIVERED) -> DataFrame:
    """Item-grain facts of delivered orders whose customer record exists.

    Columns: the item's ids, price and freight; the order's customer and
    purchase time; the person and state of the customer record; and
    ``gross_value`` = price + freight (NULL with NULL freight).
    """
    orders = with_person(
        delivered_orders(t, status).select("order_id", "customer_id", "order_purchase_timestamp"),
        t, "customer_state")
    items = t.items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                           "freight_value")
    return items.join(orders, "order_id").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "customer_id", "order_purchase_timestamp", "customer_unique_id", "customer_state",
        item_value().cast("decimal(19,2)").alias("gross_value"))


def category_labels(t: ShopTables) -> DataFrame:
    """Each product with its display category: the English name of its code,
    else the code, else ``'Unknown'``. The translation is a lookup with one
    row per category code; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise."""
    tr = t.translation.select("product_category_name", "product_category_name_english")
    return (t.products.select("product_id", "product_category_name")
            .join(tr, "product_category_name", "left")
            .select("product_id", "product_category_name",
                    F.coalesce("product_category_name_english", "product_category_name",
                               F.lit("Unknown")).alias("category")))
