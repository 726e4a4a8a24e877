"""Reports without a single SQL answer, or with cross-report laws: checked
against exact brute-force counts and against each other."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.text import normalize_name
from marketlens.operators.facts import order_lines
from marketlens.plans import catalog, geography, revenue
from marketlens.plans.customer_value import rfm_segments
from marketlens.sources.tables import FrameTables, load_tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(spark, request):
    return load_tables(spark, f"{data_root()}/{request.param}")


def test_revenue_totals_agree(shop):
    running = revenue.monthly_revenue(shop).collect()[-1]["running_total"]
    assert rfm_segments(shop).agg(F.sum("monetary")).first()[0] == running
    assert order_lines(shop).agg(F.sum("gross_value")).first()[0] == running
    rollup = geography.state_category_rollup(shop).filter(F.col("level") == "total").first()
    assert rollup["revenue"] == running
    weekly = revenue.weekly_revenue_growth(shop).collect()[-1]["running_total"]
    assert weekly == running


def test_approx_distinct_persons_within_five_percent(shop):
    from marketlens.plans.retention import person_purchases
    exact = {r["m"]: (r["p"], r["o"]) for r in person_purchases(shop).groupBy(
        F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("m")).agg(
        F.count_distinct("customer_unique_id").alias("p"), F.count(F.lit(1)).alias("o")).collect()}
    got = {r["month"]: (r["approx_persons"], r["orders"]) for r in
           geography.approx_distinct_persons_by_month(shop).collect()}
    assert set(got) == set(exact)
    for month, (approx, orders) in got.items():
        assert orders == exact[month][1]
        assert abs(approx - exact[month][0]) <= 0.05 * exact[month][0]


def test_approx_quantiles_rank_within_one_percent(shop):
    from marketlens.functions.time import whole_days
    from marketlens.operators.facts import delivered_orders, with_person
    days = with_person(delivered_orders(shop, with_delivery_date=True), shop, "customer_state").select(
        F.col("customer_state").alias("state"),
        whole_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("d"))
    values: dict = {}
    for r in days.collect():
        values.setdefault(r["state"], []).append(r["d"])
    for row in geography.approx_delivery_days_quantiles_by_state(shop).collect():
        vals = sorted(values[row["state"]])
        n = len(vals)
        assert row["orders"] == n and row["p50_days"] <= row["p90_days"]
        for q, got in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_top_products_bounds(shop):
    from marketlens.operators.facts import delivered_orders
    items = shop.items.join(delivered_orders(shop).select("order_id"), "order_id")
    n = items.count()
    exact = {r["product_id"]: r["c"] for r in items.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["product_id"]: r["approx_items"] for r in catalog.approx_top_products(shop).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_city_keys_ignore_case_accents_and_spacing(spark, shop):
    base = sorted(tuple(r) for r in geography.customers_by_city(shop).collect())
    assert sum(r[2] for r in base) == shop.customers.count()
    messy = shop.customers.withColumn(
        "customer_city", F.concat(F.lit("  "), F.upper(F.regexp_replace("customer_city", " ", "   ")), F.lit(" ")))
    frames = {n: shop.table(n) for n in ("shop_orders", "order_items", "order_reviews", "order_payments",
                                         "products", "sellers", "product_category_name_translation")}
    frames["customers"] = messy
    changed = sorted(tuple(r) for r in geography.customers_by_city(FrameTables(spark, frames)).collect())
    assert [r[:5] for r in changed] == [r[:5] for r in base]
    assert normalize_name("  São  PAULO ") == "sao paulo"
    assert normalize_name("ﬁgueira") == "figueira"


def test_quarantine_and_review_folders(spark, shop):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r["rule"]: r["bad_rows"] for r in
              jobs.validate_source_tables(spark, shop.folder, f"{out}/q").collect()}
    assert len(counts) == 9
    for rule, n in counts.items():
        assert spark.read.parquet(f"{out}/q/{rule}").count() == n
    result = jobs.payment_reconciliation(spark, shop.folder, f"{out}/review")
    mismatched = result.filter(F.col("result") == "mismatch").count()
    assert spark.read.parquet(f"{out}/review").count() == mismatched
    dedup = jobs.distinct_reviews(spark, shop.folder, f"{out}/dedup")
    surplus = spark.read.parquet(f"{out}/dedup/quarantine").count()
    assert dedup.count() + surplus == shop.reviews.count()


def test_run_user_sql(spark, shop):
    out = jobs.run_user_sql(spark, shop.folder, "SELECT COUNT(*) AS n FROM order_items")
    assert out.first()["n"] == shop.items.count()


def test_retention_funnel_and_tile_properties(shop):
    retention_rows = retention_plan(shop)
    assert all(r["retention_pct"] == 100 for r in retention_rows if r["period_number"] == 0)
    assert all(r["retained_customers"] <= r["cohort_size"] for r in retention_rows)
    from marketlens.plans.retention import repeat_funnel
    counts = [r["customers_at_this_order"] for r in repeat_funnel(shop).collect()]
    assert counts == sorted(counts, reverse=True)
    scores = rfm_segments(shop)
    for col in ("r_score", "f_score", "m_score"):
        sizes = [r["n"] for r in scores.groupBy(col).agg(F.count(F.lit(1)).alias("n")).orderBy(col).collect()]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    from marketlens.plans.customer_value import lifetime_value_tiers
    tiers_total = sum(r["segment_total_revenue"] for r in lifetime_value_tiers(shop).collect())
    assert tiers_total == revenue.monthly_revenue(shop).collect()[-1]["running_total"]


def retention_plan(shop):
    from marketlens.plans.retention import cohort_retention
    return cohort_retention(shop).collect()


def test_customers_by_city_brute_force(shop):
    customers = shop.customers.select("customer_id", "customer_unique_id", "customer_city",
                                      "customer_state").collect()
    delivered = {}
    for r in shop.orders.filter(F.col("order_status") == "delivered").select("order_id", "customer_id").collect():
        delivered.setdefault(r["customer_id"], set()).add(r["order_id"])
    want: dict = {}
    for c in customers:
        key = (c["customer_state"], normalize_name(c["customer_city"]))
        entry = want.setdefault(key, [0, set(), set(), set()])
        entry[0] += 1
        entry[1].add(c["customer_unique_id"])
        entry[2] |= delivered.get(c["customer_id"], set())
        entry[3].add(c["customer_city"])
    got = {(r["state"], r["city_key"]): (r["records"], r["persons"], r["delivered_orders"], r["spellings"])
           for r in geography.customers_by_city(shop).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2]), len(v[3])) for k, v in want.items()}
