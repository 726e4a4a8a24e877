"""Product and category reports: category measures and quadrants, display
labels, product leaderboard, monthly category shares, price bands, top
products per category and frequent products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import exact_mean, pct, round_div
from marketlens.functions.rules import band_values, label_by_rules
from marketlens.functions.time import month_start
from marketlens.operators.facts import category_labels, delivered_orders, review_stats
from marketlens.operators.ranking import add_value_ranks
from marketlens.session import materialize
from marketlens.sources.tables import ShopTables

STAR = "Star (High Revenue, High Satisfaction)"
PROBLEM = "Problem (High Revenue, Low Satisfaction)"
NICHE = "Niche (Low Revenue, High Satisfaction)"
LAGGARD = "Laggard (Low Revenue, Low Satisfaction)"

# Item price bands: (operator, upper bound, label), first match; the rest is "500+".
PRICE_BANDS = (("<", 50, "under 50"), ("<", 100, "50-100"), ("<", 200, "100-200"),
               ("<", 500, "200-500"))
TOP_PRICE_BAND = "500+"


def product_category_labels(t: ShopTables) -> DataFrame:
    """Each product with its category code and display label: the English
    translation of the exact code, else the code, else 'Unknown'."""
    return category_labels(t)


def _delivered_items(t: ShopTables, *order_cols: str) -> DataFrame:
    orders = delivered_orders(t).select("order_id", *order_cols)
    return t.items.join(orders, "order_id")


def category_metrics(t: ShopTables) -> DataFrame:
    """Every category's measures over delivered items joined to every review
    row of their order and to their product row (inner joins).

    Reviews are reduced to one row per order first; each item carries its
    order's review counts as weights, so the item-by-review product is never
    built. Rows are then grouped by (category, order) and by category, which
    leaves one distinct count per level.
    """
    rows = (t.items.select("order_id", "product_id", "price")
            .join(delivered_orders(t).select("order_id", "customer_id"), "order_id")
            .join(review_stats(t), "order_id")
            .join(category_labels(t).select("product_id", "category"), "product_id"))
    per_order = rows.groupBy("category", "order_id", "customer_id").agg(
        F.sum(F.col("price") * F.col("rev_rows")).alias("w_price"),
        F.sum("rev_rows").alias("w_rows"),
        F.sum("rev_score_sum").alias("score_sum"),
        F.sum("rev_scored").alias("scored"),
        F.sum("rev_low").alias("low"),
    )
    return per_order.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        F.sum("w_price").cast(DecimalType(18, 2)).alias("total_revenue"),
        round_div(F.sum("w_price"), F.sum("w_rows"), 2, 2, 0, DecimalType(18, 2)).alias("avg_item_price"),
        exact_mean(F.sum("score_sum"), F.sum("scored"), 2, 0, DecimalType(5, 2)).alias("avg_review_score"),
        F.sum("low").cast("long").alias("low_score_count"),
        pct(F.sum("low"), F.sum("scored"), 1, dtype=DecimalType(5, 1)).alias("low_score_pct"),
    )


def median_quadrants(df: DataFrame, x: str, y: str, labels=(STAR, PROBLEM, NICHE, LAGGARD),
                     med_x: str = "med_x", med_y: str = "med_y") -> DataFrame:
    """Split rows into a 2 x 2 grid at the interpolated medians of ``x`` and
    ``y`` (NULLs ignored). High means at or above the median. A NULL ``y``
    matches neither the high nor the low test and lands in the last label.

    Both medians come from one scalar subquery over ``df``, computed once.
    Use it on frames with one row per category or similar bounded keys.
    """
    medians = df.agg(F.struct(F.percentile(F.col(x).cast("double"), 0.5).alias("mx"),
                              F.percentile(F.col(y).cast("double"), 0.5).alias("my"))).scalar()
    return (df.withColumn(med_x, medians.getField("mx")).withColumn(med_y, medians.getField("my"))
            .withColumn("quadrant", quadrant_label(x, y, med_x, med_y, labels)))


def quadrant_label(x: str, y: str, med_x: str, med_y: str, labels=(STAR, PROBLEM, NICHE, LAGGARD)):
    hx, hy = F.col(x) >= F.col(med_x), F.col(y) >= F.col(med_y)
    lx, ly = F.col(x) < F.col(med_x), F.col(y) < F.col(med_y)
    return label_by_rules([(hx & hy, labels[0]), (hx & ly, labels[1]), (lx & hy, labels[2])],
                          labels[3])


def category_quadrants(t: ShopTables, orders_above: int = 100) -> DataFrame:
    """Categories with more than ``orders_above`` orders ranked by revenue and
    review score and split into quadrants at the two medians.

    The kept categories form a small table (one row per category), stored
    once so the medians and the ranks read it without recomputing the joins;
    the ranks are plain ordered windows.
    """
    kept = materialize(category_metrics(t).filter(F.col("total_orders") > orders_above)
                       .select("category", "total_orders", "total_revenue", "avg_review_score", "low_score_pct"))
    quads = median_quadrants(kept, "total_revenue", "avg_review_score")
    return quads.select(
        "category", "total_orders", "total_revenue", "avg_review_score", "low_score_pct",
        F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())).cast("int").alias("revenue_rank"),
        F.rank().over(Window.orderBy(F.col("avg_review_score").desc_nulls_last())).cast("int").alias("satisfaction_rank"),
        "quadrant").orderBy(F.col("total_revenue").desc_nulls_last(), "category")


def product_leaderboard(t: ShopTables) -> DataFrame:
    """Every product sold in delivered orders ranked by item revenue.

    Competition rank, dense rank and ascending percentile come from the
    distributed value ranking, so the leaderboard scales with the number of
    products without a single-partition window. Ties are never broken.
    """
    per_product = materialize(_delivered_items(t).groupBy("product_id").agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum("price").cast(DecimalType(18, 2)).alias("revenue"),
    ))
    ranked = add_value_ranks(per_product, "revenue", descending=True, rank_col="revenue_rank",
                             dense_col="revenue_dense_rank", lower_col="_lower", rows_col="_rows")
    percentile = F.when(F.col("_rows") > 1, pct(F.col("_lower"), F.col("_rows") - 1, 1)).otherwise(F.lit(0))
    return ranked.select("product_id", "orders", "items", "revenue", "revenue_rank",
                         "revenue_dense_rank", percentile.cast(DecimalType(4, 1)).alias("revenue_percentile"))


def category_revenue_share_by_month(t: ShopTables) -> DataFrame:
    """Item revenue per (purchase month, category) and its share of the month.

    Items without a product row count as 'Unknown'. The month total is a
    window over the month's category rows, a bounded set.
    """
    labels = category_labels(t).select("product_id", "category")
    rows = (_delivered_items(t, "order_purchase_timestamp")
            .join(labels, "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("Unknown"))))
    per = rows.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"), "category").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum("price").cast(DecimalType(18, 2)).alias("revenue"))
    return per.withColumn("share_of_month_pct", pct(
        F.col("revenue"), F.sum("revenue").over(Window.partitionBy("month")), 2, 2, 2,
        DecimalType(5, 2))).select("month", "category", "items", "revenue", "share_of_month_pct")


def price_band_mix(t: ShopTables, bands=PRICE_BANDS, top_band: str = TOP_PRICE_BAND) -> DataFrame:
    """Delivered item rows, orders, revenue and mean freight per price band,
    with each band's share of revenue."""
    rows = _delivered_items(t).withColumn("price_band", band_values(F.col("price"), bands, top_band))
    per = rows.groupBy("price_band").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("price").cast(DecimalType(18, 2)).alias("revenue"),
        exact_mean(F.sum("freight_value"), F.count("freight_value"), 2, 2,
                   DecimalType(18, 2)).alias("avg_freight"))
    return per.withColumn("pct_of_revenue", pct(
        F.col("revenue"), F.sum("revenue").over(Window.partitionBy()), 2, 2, 2, DecimalType(5, 2)))


def top_products_per_category(t: ShopTables, n: int = 3) -> DataFrame:
    """The ``n`` products with the highest delivered item revenue per category
    (ties by product id). Filtering on the row number lets Spark keep only
    the top ``n`` per category within each task before the shuffle."""
    labels = category_labels(t).select("product_id", "category")
    per = (_delivered_items(t).join(labels, "product_id")
           .groupBy("category", "product_id").agg(
               F.sum("price").cast(DecimalType(18, 2)).alias("revenue"),
               F.count(F.lit(1)).cast("long").alias("items")))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
    return (per.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select("category", F.col("position").cast("int"), "product_id", "revenue", "items"))


def approx_top_products(t: ShopTables, support: float = 0.01, slack: float = 0.5) -> DataFrame:
    """Products holding at least ``support`` of delivered item rows.

    Candidates come from Spark's frequent-items sketch, which keeps a
    bounded counter map per partition (at most ``1 / (support * slack)``
    entries) and may return false positives but never misses an item above
    its threshold. The candidate list is therefore bounded, so it is
    broadcast into one exact recount; products are reported when their exact
    count reaches the midpoint of ``support * slack`` and ``support``.
    """
    items = _delivered_items(t).select("product_id")
    sketch_support = support * slack
    candidates = items.stat.freqItems(["product_id"], sketch_support).collect()[0][0]
    spark = t.spark
    cand = spark.createDataFrame([(c,) for c in candidates if c is not None], "product_id string")
    total = items.agg(F.count(F.lit(1))).scalar()
    counts = (items.join(F.broadcast(cand), "product_id")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_items")))
    threshold = (support + sketch_support) / 2
    return (counts.filter(F.col("approx_items") >= total * F.lit(threshold))
            .select("product_id", F.col("approx_items").cast("long")))
