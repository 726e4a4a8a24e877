"""Active persons by day and by month, kept current as batches of orders arrive
in any order.

A day is stored as its number of orders and a small sketch of its persons; the
sketches of neighbouring days merge into any longer period without a look at the
orders. For monthly growth, each person is stored with the months in which they
bought. Batches are delivered orders with ``customer_unique_id`` and
``order_purchase_timestamp``; applying one again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import month_start
from marketlens.session import discard, materialize
from marketlens.sources.sinks import path_exists
from marketlens.streaming.ledger import ledger_batch, overwrite_partitions

#: Base-2 logarithm of a sketch's registers: a standard error of 0.8 %, 8 KB at most.
SKETCH_SIZE = 14
DAYS = "day date, orders bigint, persons binary"
MONTHS = "customer_unique_id string, months array<date>, bucket int"


def _summaries(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.col("order_purchase_timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("persons"))


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day").agg(F.sum("orders").alias("orders"), F.hll_union_agg("persons").alias("persons"))


def add_to_days(orders: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch to the daily summaries under ``root``. Only months in which the
    batch has orders are written."""
    ledger_batch(orders, batch_id, f"{root}/ledger", f"{root}/days", "day", _summaries, _merged)


def _trailing(*parts: tuple[DataFrame, Iterable[int]]) -> DataFrame:
    """Per day, the merged sketches that stand the given numbers of days before it."""
    moved = [days.select(F.explode(F.array(*[F.date_add("day", n) for n in before])).alias("day"), "persons")
             for days, before in parts]
    return materialize(reduce(DataFrame.union, moved).groupBy("day").agg(F.hll_union_agg("persons").alias("persons")))


def trailing_active_persons(spark: SparkSession, root: str) -> DataFrame:
    """For every day from the first to the last with an order: its orders, and
    about how many persons bought within the 7, 28 and 90 days that end with it."""
    path = f"{root}/days"
    days = spark.read.schema(DAYS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DAYS)
    week = _trailing((days, range(7)))
    four_weeks = _trailing((week, range(0, 28, 7)))
    # Three times 28 days and the week before them; the one day that both hold counts once.
    quarter = _trailing((four_weeks, range(0, 84, 28)), (week, [83]))
    found = (days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
             .select(F.explode(F.sequence("first", "last")).alias("day")).join(days.select("day", "orders"), "day", "left"))
    for name, sketches in (("persons_7d", week), ("persons_28d", four_weeks), ("persons_90d", quarter)):
        found = found.join(sketches.select("day", F.hll_sketch_estimate("persons").cast("double").alias(name)), "day", "left")
    return found.na.fill(0).orderBy("day")


def add_to_months(orders: DataFrame, root: str, buckets: int = 16) -> None:
    """Merge a batch into the active months of its persons under ``root``. Persons
    are spread over ``buckets`` folders, of which those with a person of the batch are
    rewritten; the number must stay the same for one ``root``."""
    spark, path = orders.sparkSession, f"{root}/months"
    fresh = materialize(
        orders.groupBy("customer_unique_id").agg(F.collect_set(month_start(F.col("order_purchase_timestamp"))).alias("months"))
        .withColumn("bucket", F.pmod(F.xxhash64("customer_unique_id"), F.lit(buckets)).cast("int")))
    touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
    rows = fresh
    if path_exists(spark, path):
        rows = fresh.unionByName(spark.read.schema(MONTHS).parquet(path).filter(F.col("bucket").isin(touched)))
    months = F.array_sort(F.array_distinct(F.flatten(F.collect_list("months"))))
    merged = materialize(rows.groupBy("customer_unique_id", "bucket").agg(months.alias("months")))
    if touched:
        overwrite_partitions(merged.hint("rebalance", F.col("bucket")), path, ["bucket"])
    discard(fresh)
    discard(merged)


def monthly_customer_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per month from the first to the last with a buyer: active persons, those of
    them who are new, were active the month before (retained) or only earlier
    (reactivated), and those active the month before but no more (lapsed)."""
    path = f"{root}/months"
    people = spark.read.schema(MONTHS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], MONTHS)
    kinds = F.transform("months", lambda month, i: F.struct(
        month.alias("month"),
        F.when(i == 0, "new").when(F.get("months", i - 1) == F.add_months(month, -1), "retained")
        .otherwise("reactivated").alias("kind")))
    left = F.transform(F.filter("months", lambda month: ~F.array_contains("months", F.add_months(month, 1))),
                       lambda month: F.struct(F.add_months(month, 1).alias("month"), F.lit("lapsed").alias("kind")))
    names = ("new", "retained", "reactivated", "lapsed")
    counts = materialize(people.select(F.inline(F.concat(kinds, left))).groupBy("month").agg(
        F.count_if(F.col("kind") != "lapsed").alias("active_persons"),
        *[F.count_if(F.col("kind") == name).alias(f"{name}_persons") for name in names]))
    months = (counts.filter("active_persons > 0").agg(F.min("month").alias("first"), F.max("month").alias("last"))
              .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return months.join(counts, "month", "left").na.fill(0).orderBy("month")
