"""Stored tables: by name in later sessions, apart by source, joined without a shuffle."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import sellers
from marketlens.sources.catalog import open_database, store_tables
from marketlens.sources.sinks import export_frame
from marketlens.sources.tables import load_tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def source(spark):
    return load_tables(spark, f"{data_root()}/sf0.001")


def test_a_later_session_reads_the_same_rows_by_name(spark, source):
    store_tables(source, "first_shop", buckets=3)
    spark.sql("DROP DATABASE first_shop CASCADE")  # as if the catalog had ended with its session
    later = spark.newSession()
    open_database(later, "first_shop")
    for name, rows in source.by_name().items():
        stored = later.sql(f"SELECT * FROM first_shop.{name}")
        assert stored.schema.simpleString() == rows.schema.simpleString()
        assert rows.exceptAll(spark.table(f"first_shop.{name}")).isEmpty() and stored.count() == rows.count()


def test_sources_stay_apart_and_a_reload_follows_its_source(spark, source):
    few = type(source)(spark, source.folder)
    few.table = lambda name: source.table(name).limit(3)
    store_tables(source, "whole_shop", buckets=2)
    assert store_tables(few, "small_shop", buckets=2).orders.count() == 3
    assert spark.table("whole_shop.shop_orders").count() == source.orders.count()
    assert store_tables(source, "small_shop", buckets=2).orders.count() == source.orders.count()


def test_orders_and_items_join_without_a_shuffle(spark, source):
    stored = store_tables(source, "joined_shop", buckets=4)
    joined = stored.orders.hint("merge").join(stored.items, "order_id").groupBy("order_id").count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_unknown_and_unsafe_databases_are_refused(spark):
    with pytest.raises(ValueError, match="no tables"):
        open_database(spark, "never_stored")
    with pytest.raises(ValueError, match="letters"):
        open_database(spark, "a/../b")


def test_a_table_of_the_users_own_is_kept(spark, source):
    spark.sql("CREATE DATABASE own_shop")
    spark.range(3).write.saveAsTable("own_shop.customers")
    with pytest.raises(ValueError, match="would be lost"):
        store_tables(source, "own_shop", buckets=2)
    assert spark.table("own_shop.customers").count() == 3


def test_report_from_csv_exports_equals_the_report_on_the_tables(spark, source, scratch_dir):
    exports = f"{scratch_dir}/exports"
    for name, rows in source.by_name().items():
        export_frame(rows, f"{exports}/{name}.csv", "csv")
    got = jobs.csv_exports_to_report(spark, exports, min_orders=2)
    want = sellers.seller_scorecard(source, min_orders=2)
    assert got.count() and got.schema.simpleString() == want.schema.simpleString() and got.collect() == want.collect()
