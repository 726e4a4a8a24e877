"""Streaming jobs: the final tables equal the batch computation over all
rows, late rows update old periods, and a restart counts nothing twice."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.operators.facts import order_lines
from marketlens.sources.tables import load_tables
from marketlens.streaming import reports as streams
from tests.conftest import data_root

TABLES = ["shop_orders", "customers", "order_items", "order_reviews", "products",
          "product_category_name_translation", "sellers", "order_payments"]


@pytest.fixture(scope="module")
def split_source(spark):
    """The sf0.001 tables with the streamed ones cut into four files, newest
    rows first, so later files carry older (late) rows."""
    src = f"{data_root()}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name in ("shop_orders", "order_items", "order_reviews"):
            key = F.xxhash64(*df.columns) % 4
            for part in range(4):
                df.filter(key == part).coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
        else:
            df.write.parquet(f"{out}/{name}.parquet")
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stream_twice(job, spark, source):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(job(spark, source, folder, max_files_per_trigger=1))
    again = _rows(job(spark, source, folder, max_files_per_trigger=1))
    assert first == again
    return first


def test_daily_revenue(spark, split_source):
    got = _stream_twice(streams.daily_revenue, spark, split_source)
    lines = order_lines(load_tables(spark, split_source))
    want = lines.groupBy(F.col("order_purchase_timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
        F.sum("gross_value").cast("decimal(18,2)").alias("revenue"))
    assert got == _rows(want)


def test_review_scores_by_day(spark, split_source):
    got = _stream_twice(streams.review_scores_by_day, spark, split_source)
    r = load_tables(spark, split_source).reviews
    s = F.col("review_score")
    want = r.groupBy(F.col("review_creation_date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count(s).alias("scored"),
        F.round(F.avg(s).cast("decimal(20,6)"), 2).cast("decimal(5,2)").alias("avg"),
        F.count_if(s <= 2).alias("low"))
    assert got == _rows(want)


def test_new_persons_by_month(spark, split_source):
    got = _stream_twice(streams.new_persons_by_month, spark, split_source)
    from marketlens.plans.retention import customer_cohorts
    want = customer_cohorts(load_tables(spark, split_source)).groupBy("cohort_month").count()
    assert got == _rows(want)


def test_hourly_orders(spark, split_source):
    got = _stream_twice(streams.hourly_orders, spark, split_source)
    t = load_tables(spark, split_source)
    totals = t.items.groupBy("order_id").agg(F.sum("price").alias("v"))
    want = (t.orders.join(totals, "order_id", "left")
            .groupBy(F.date_trunc("hour", F.col("order_purchase_timestamp")).cast("timestamp_ntz").alias("w"))
            .agg(F.count(F.lit(1)), F.count_if(F.col("order_status") == "delivered"),
                 F.coalesce(F.sum("v"), F.lit(0)).cast("decimal(20,2)")))
    assert got == _rows(want)


def test_restart_after_new_file_counts_each_row_once(spark, split_source):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reviews = spark.read.parquet(f"{split_source}/order_reviews.parquet")
    half = F.xxhash64("review_id", "order_id") % 2 == 0
    reviews.filter(half).write.parquet(f"{source}/order_reviews.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.review_scores_by_day(spark, source, folder).collect()
    reviews.filter(~half).write.mode("append").parquet(f"{source}/order_reviews.parquet")
    got = streams.review_scores_by_day(spark, source, folder)
    total = got.agg(F.sum("reviews")).first()[0]
    assert total == reviews.count()


@pytest.mark.parametrize("job", [streams.daily_revenue, streams.review_scores_by_day, streams.new_persons_by_month,
                                 streams.hourly_orders])
def test_empty_stream_has_no_rows(spark, split_source, job):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        spark.read.parquet(f"{split_source}/{name}.parquet").limit(0).write.parquet(f"{source}/{name}.parquet")
    got = job(spark, source, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert got.collect() == [] and got.columns
