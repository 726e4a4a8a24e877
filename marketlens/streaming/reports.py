"""Streaming reports: daily delivered revenue from the item stream, daily
review scores, first-purchase months of persons and hourly orders.

Each job reads its table as a file stream, joins slowly changing tables as
static lookups, and maintains a result table partitioned by period through
:mod:`marketlens.streaming.ledger`; the streaming checkpoint and the ledger
both live in the job's output folder, so a restarted job resumes where it
stopped and counts each input row exactly once. No watermark is set: late
rows are never dropped, they update their own period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from marketlens.functions.numeric import exact_mean
from marketlens.functions.time import hour_start, month_start
from marketlens.operators.facts import DELIVERED, item_value
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.sinks import path_exists
from marketlens.sources.tables import load_tables, table_path
from marketlens.streaming.ledger import (BATCH, PART, default_folder, ledger_batch, overwrite_partitions,
                                          read_stream)

RESULT = "result"
LEDGER = "ledger"
CHECKPOINT = "_checkpoint"


def _run(stream: DataFrame, folder: str, apply, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(apply)
             .option("checkpointLocation", f"{folder}/{CHECKPOINT}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _result(spark: SparkSession, folder: str, schema: StructType, columns: list[str]) -> DataFrame:
    full = StructType(schema.fields + StructType.fromDDL(f"{PART} date").fields)
    if not path_exists(spark, f"{folder}/{RESULT}"):  # no row has matched so far
        return spark.createDataFrame([], full).select(*columns)
    return spark.read.schema(full).parquet(f"{folder}/{RESULT}").select(*columns)


def daily_revenue(spark: SparkSession, source_dir: str, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily items, distinct orders and revenue of delivered orders (with a
    customer record), maintained from ``order_items`` read as a stream.

    The ledger keeps per (day, order) partials of each batch, so the distinct
    order count stays exact when an order's items arrive in several batches.
    """
    folder = folder or default_folder(spark, "daily_revenue", source_dir)
    t = load_tables(spark, source_dir)
    orders = (t.orders.filter(F.col("order_status") == DELIVERED)
              .select("order_id", "customer_id", "order_purchase_timestamp")
              .join(t.customers.select("customer_id"), "customer_id"))
    items = read_stream(spark, table_path(source_dir, "order_items"), SCHEMAS["order_items"],
                        max_files_per_trigger)
    joined = items.join(orders, "order_id").select(
        F.col("order_purchase_timestamp").cast("date").alias("day"), "order_id",
        item_value().alias("value"))

    def partial(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "order_id").agg(F.count(F.lit(1)).alias("items"),
                                                 F.sum("value").alias("revenue"))

    def summarize(ledger: DataFrame) -> DataFrame:
        per_order = ledger.groupBy("day", "order_id").agg(F.sum("items").alias("items"),
                                                          F.sum("revenue").alias("revenue"))
        return per_order.groupBy("day").agg(
            F.sum("items").cast("long").alias("items"), F.count(F.lit(1)).cast("long").alias("orders"),
            F.sum("revenue").cast(DecimalType(18, 2)).alias("revenue"))

    _run(joined, folder, lambda df, bid: ledger_batch(
        df, bid, f"{folder}/{LEDGER}", f"{folder}/{RESULT}", "day", partial, summarize))
    return _result(spark, folder, StructType.fromDDL(
        "day date, items bigint, orders bigint, revenue decimal(18,2)"),
        ["day", "items", "orders", "revenue"]).orderBy("day")


def review_scores_by_day(spark: SparkSession, source_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily reviews, scored reviews, mean score and low scores from
    ``order_reviews`` read as a stream (exact repeats count again)."""
    folder = folder or default_folder(spark, "review_scores_by_day", source_dir)
    reviews = read_stream(spark, table_path(source_dir, "order_reviews"), SCHEMAS["order_reviews"],
                          max_files_per_trigger).select(
        F.col("review_creation_date").cast("date").alias("day"), "review_score")

    def partial(df: DataFrame) -> DataFrame:
        s = F.col("review_score")
        return df.groupBy("day").agg(F.count(F.lit(1)).alias("reviews"), F.count(s).alias("scored"),
                                     F.sum(s).alias("score_sum"), F.count_if(s <= 2).alias("low"))

    def summarize(ledger: DataFrame) -> DataFrame:
        return ledger.groupBy("day").agg(
            F.sum("reviews").cast("long").alias("reviews"), F.sum("scored").cast("long").alias("scored"),
            exact_mean(F.sum("score_sum"), F.sum("scored"), 2, 0, DecimalType(5, 2)).alias("avg_review_score"),
            F.sum("low").cast("long").alias("low_scores"))

    _run(reviews, folder, lambda df, bid: ledger_batch(
        df, bid, f"{folder}/{LEDGER}", f"{folder}/{RESULT}", "day", partial, summarize))
    return _result(spark, folder, StructType.fromDDL(
        "day date, reviews bigint, scored bigint, avg_review_score decimal(5,2), low_scores bigint"),
        ["day", "reviews", "scored", "avg_review_score", "low_scores"]).orderBy("day")


def hourly_orders(spark: SparkSession, source_dir: str, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders, delivered orders and item value per one-hour window of
    purchase time, from ``shop_orders`` read as a stream with the item totals
    of each batch's orders looked up (0 without items)."""
    folder = folder or default_folder(spark, "hourly_orders", source_dir)
    items = load_tables(spark, source_dir).items.select("order_id", "price")
    orders = read_stream(spark, table_path(source_dir, "shop_orders"), SCHEMAS["shop_orders"],
                         max_files_per_trigger)
    rows = orders.select("order_id", hour_start(F.col("order_purchase_timestamp")).alias("window_start"),
                         (F.col("order_status") == DELIVERED).alias("delivered"))

    def partial(df: DataFrame) -> DataFrame:
        totals = (items.join(df.select("order_id"), "order_id", "left_semi")
                  .groupBy("order_id").agg(F.sum("price").alias("order_value")))
        valued = df.join(totals, "order_id", "left").withColumn("order_value", F.coalesce("order_value", F.lit(0)))
        return valued.groupBy(F.col("window_start").cast("date").alias("day"), "window_start").agg(
            F.count(F.lit(1)).alias("orders"), F.count_if("delivered").alias("delivered_orders"),
            F.sum("order_value").alias("item_value"))

    def summarize(ledger: DataFrame) -> DataFrame:
        return ledger.groupBy("day", "window_start").agg(
            F.sum("orders").cast("long").alias("orders"),
            F.sum("delivered_orders").cast("long").alias("delivered_orders"),
            F.sum("item_value").cast(DecimalType(20, 2)).alias("item_value"))

    _run(rows, folder, lambda df, bid: ledger_batch(
        df, bid, f"{folder}/{LEDGER}", f"{folder}/{RESULT}", "day", partial, summarize))
    return _result(spark, folder, StructType.fromDDL(
        "day date, window_start timestamp_ntz, orders bigint, delivered_orders bigint, item_value decimal(20,2)"),
        ["window_start", "orders", "delivered_orders", "item_value"]).orderBy("window_start")


def new_persons_by_month(spark: SparkSession, source_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Persons per first delivered purchase month, from ``shop_orders`` read
    as a stream with customers looked up.

    A streaming minimum keeps each person's earliest month across batches. Every
    batch records it for the persons it touched, under its own batch id, so a
    replayed batch replaces its records; the earliest record of a person counts,
    so a late order moves its person to the earlier month.
    """
    folder = folder or default_folder(spark, "new_persons_by_month", source_dir)
    people = load_tables(spark, source_dir).customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    orders = read_stream(spark, table_path(source_dir, "shop_orders"), SCHEMAS["shop_orders"],
                         max_files_per_trigger)
    firsts = (orders.filter(F.col("order_status") == DELIVERED).join(people, "customer_id")
              .groupBy("person").agg(F.min(month_start(F.col("order_purchase_timestamp"))).alias("month")))
    ledger = f"{folder}/{LEDGER}"
    _run(firsts, folder, lambda df, bid: overwrite_partitions(df.withColumn(BATCH, F.lit(bid)), ledger, [BATCH]),
         mode="update")
    schema = StructType.fromDDL(f"person string, month date, {BATCH} bigint")
    records = spark.read.schema(schema).parquet(ledger) if path_exists(spark, ledger) else \
        spark.createDataFrame([], schema)
    return (records.groupBy("person").agg(F.min("month").alias("month")).filter("month IS NOT NULL")
            .groupBy("month").agg(F.count(F.lit(1)).alias("new_persons")).orderBy("month"))
