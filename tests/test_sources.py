"""Loading, exporting and publishing: CSV and Parquet round trips in fresh
folders, binding by name, failing on a missing column, and the report
suite's completion markers."""

from __future__ import annotations

import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import customers
from marketlens.sources import sinks
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import MissingColumnError, read_table, source_version, table_path
from tests.conftest import data_root


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_load_source_tables_keeps_every_row(spark):
    src = f"{data_root()}/odd"
    out = jobs.load_source_tables(spark, src, f"{fresh()}/tables")
    got = {r["table_name"]: (r["rows"], r["columns"]) for r in out.collect()}
    assert {k: v[1] for k, v in got.items()} == {
        "shop_orders": 8, "customers": 5, "order_items": 7, "order_reviews": 7, "order_payments": 5,
        "products": 9, "sellers": 4, "product_category_name_translation": 2}
    for name in SCHEMAS:
        raw = spark.read.parquet(f"{src}/{name}.parquet")
        assert got[name][0] == raw.count()
        assert spark.table(name).exceptAll(raw.select(*SCHEMAS[name].names)).count() == 0


def test_csv_binds_by_name_and_reads_quoted_newlines(spark):
    folder = fresh()
    path = os.path.join(folder, "order_reviews.csv")
    # made-up review rows: columns in a shuffled order, an extra column,
    # a quoted comment with a comma and a line break, and empty fields
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("order_id,extra,review_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n")
        fh.write('o1,x,r1,5,,"great, fast\nthanks",2017-01-02 00:00:00,2017-01-03 10:00:00\n')
        fh.write("o2,y,r2,,,,2017-01-05 00:00:00,2017-01-05 08:00:00\n")
    df = read_table(spark, path, SCHEMAS["order_reviews"], "csv")
    rows = sorted(df.collect())
    assert df.columns == SCHEMAS["order_reviews"].names
    assert rows[0]["review_comment_message"] == "great, fast\nthanks"
    assert rows[0]["review_score"] == 5 and rows[1]["review_score"] is None
    assert rows[1]["review_comment_message"] is None


def test_missing_declared_column_fails(spark):
    folder = fresh()
    spark.createDataFrame([("s1", 1, "x")], "seller_id string, seller_zip_code_prefix int, seller_city string") \
        .write.parquet(f"{folder}/sellers.parquet")
    with pytest.raises(MissingColumnError):
        read_table(spark, f"{folder}/sellers.parquet", SCHEMAS["sellers"])


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_round_trip(spark, fmt):
    src = f"{data_root()}/sf0.01"
    folder = f"{fresh()}/export"
    first = jobs.export_report(spark, src, folder, fmt)
    first_rows = first.collect()
    again = jobs.export_report(spark, src, folder, fmt)
    direct = jobs.monthly_revenue(spark, src)
    assert first.schema == direct.schema
    assert first_rows == direct.collect() == again.collect()


def test_csv_export_text(spark):
    folder = f"{fresh()}/export"
    jobs.export_report(spark, f"{data_root()}/sf0.01", folder, "csv")
    part = [f for f in os.listdir(folder) if f.endswith(".csv")]
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(part))
    lines = text.splitlines()
    assert lines[0] == "month,orders,customers,revenue,prev_month_revenue,revenue_growth_pct,running_total"
    first = lines[1].split(",")
    assert first[4] == "" and first[5] == "" and len(first[0]) == 10


def test_report_suite_resumes(spark):
    src = f"{data_root()}/sf0.001"
    out = f"{fresh()}/suite"
    # a stop after the first report: only its output and marker exist
    plan, sort = jobs.CORE_REPORTS["monthly_revenue"]
    from marketlens.sources.tables import load_tables
    sinks.publish_complete(plan(load_tables(spark, src)).orderBy(*sort()), f"{out}/monthly_revenue",
                           {"report": "monthly_revenue", "source": source_version(spark, src)})
    # a half-written report without a marker is redone
    spark.range(3).write.parquet(f"{out}/cohort_retention")
    marker = f"{out}/monthly_revenue/{sinks.MARKER}"
    before = os.path.getmtime(marker)
    result = {r["report"]: r["rows"] for r in jobs.run_report_suite(spark, src, out).collect()}
    assert os.path.getmtime(marker) == before
    assert set(result) == set(jobs.CORE_REPORTS)
    for name, (plan, _) in jobs.CORE_REPORTS.items():
        assert result[name] == plan(load_tables(spark, src)).count()
        assert spark.read.parquet(f"{out}/{name}").count() == result[name]
    rerun = {r["report"]: r["rows"] for r in jobs.run_report_suite(spark, src, out).collect()}
    assert rerun == result
    revenue = spark.read.parquet(f"{out}/monthly_revenue").agg(F.sum("revenue")).first()[0]
    monetary = spark.read.parquet(f"{out}/rfm_segments").agg(F.sum("monetary")).first()[0]
    assert revenue == monetary


def test_report_suite_joins_orders_to_items_once(spark, monkeypatch):
    src, built = f"{data_root()}/sf0.001", []
    totals = customers.order_item_totals
    monkeypatch.setattr(customers, "order_item_totals", lambda t: built.append(1) or totals(t))
    assert jobs.run_report_suite(spark, src, f"{fresh()}/suite").count() == len(jobs.CORE_REPORTS)
    assert len(built) == 1


def test_report_suite_follows_changed_tables(spark):
    src, folder = f"{data_root()}/sf0.001", fresh()
    for name in SCHEMAS:
        shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    out = f"{fresh()}/suite"
    before = dict(jobs.run_report_suite(spark, folder, out).collect())
    orders = pq.read_table(f"{folder}/shop_orders.parquet")
    os.chmod(f"{folder}/shop_orders.parquet", 0o644)
    pq.write_table(orders.slice(0, len(orders) // 3), f"{folder}/shop_orders.parquet")
    after = dict(jobs.run_report_suite(spark, folder, out).collect())
    assert 0 < after["rfm_segments"] < before["rfm_segments"]
    assert after["rfm_segments"] == jobs.rfm_segments(spark, folder).count()


def test_reports_read_csv_and_tables_loaded_from_it(spark):
    src, folder, loaded = f"{data_root()}/sf0.001", fresh(), f"{fresh()}/tables"
    for name, schema in SCHEMAS.items():
        sinks.export_frame(read_table(spark, table_path(src, name), schema), table_path(folder, name, "csv"), "csv")
    want = jobs.seller_scorecard(spark, src, min_orders=5).collect()
    assert len(want) > len(jobs.seller_scorecard(spark, src).collect())
    assert jobs.seller_scorecard(spark, folder, min_orders=5).collect() == want
    jobs.load_source_tables(spark, folder, loaded)
    assert jobs.seller_scorecard(spark, loaded, min_orders=5).collect() == want
    for name, schema in SCHEMAS.items():
        given, back = (read_table(spark, table_path(f, name), schema) for f in (src, loaded))
        assert given.exceptAll(back).count() == back.exceptAll(given).count() == 0


def test_publish_table_registers_view(spark):
    df = spark.createDataFrame([(2, Decimal("1.50")), (1, Decimal("2.00"))], "k int, v decimal(18,2)")
    back = sinks.publish_table(df, "tiny_table", root=fresh(), sort=("k",))
    assert [r["k"] for r in back.collect()] == [1, 2]
    assert spark.table("tiny_table").count() == 2
