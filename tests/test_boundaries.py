"""Thresholds, ties and NULL paths of the reports, on tiny tables made up
for each case."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.numeric import pct, round_div
from marketlens.operators.delivery import delivery_delays
from marketlens.plans import catalog, customer_value, delivery, retention, revenue, sellers
from marketlens.plans.customer_value import rfm_segment
from marketlens.plans.geography import state_flag
from tests.builders import money, tables, ts

ORDERS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
          "order_delivered_customer_date", "order_estimated_delivery_date"]
ITEMS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
REVIEWS = ["review_id", "order_id", "review_score"]
CUSTOMERS = ["customer_id", "customer_unique_id", "customer_state"]


def test_round_div_matches_decimal(spark):
    rng = random.Random(11)
    cases = [(201, 200, 2), (-201, 200, 2), (1, 3, 2), (-1, 3, 1), (5, 10, 0), (-5, 10, 0), (0, 7, 2)]
    cases += [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6), rng.choice([0, 1, 2])) for _ in range(300)]
    df = spark.createDataFrame(cases, "n long, d long, s int")
    exprs = [round_div(F.col("n"), F.col("d"), s).alias(f"r{s}") for s in (0, 1, 2)]
    for row in df.select("n", "d", "s", *exprs).collect():
        want = (Decimal(row["n"]) / Decimal(row["d"])).quantize(Decimal(1).scaleb(-row["s"]), ROUND_HALF_UP)
        assert row[f"r{row['s']}"] == want
    assert df.select(round_div(F.lit(1), F.lit(0), 2).alias("x")).first()["x"] is None


def test_money_ratio_and_tie(spark):
    row = spark.range(1).select(
        round_div(F.lit(Decimal("2.01")), F.lit(2), 2, 2).alias("a"),
        pct(F.lit(Decimal("1.00")), F.lit(Decimal("3.00")), 2, 2, 2).alias("b")).first()
    assert row["a"] == Decimal("1.01") and row["b"] == Decimal("33.33")


def test_all_125_score_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    counts = {r["s"]: r["n"] for r in df.groupBy(rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("s"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"Champion": 8, "Loyal": 37, "New Customer": 20, "Potential Loyalist": 6,
                      "At Risk": 30, "Cannot Lose Them": 12, "Churned": 8, "Needs Attention": 4}


def test_growth_after_zero_month_is_null(spark):
    shop = tables(spark, shop_orders=(ORDERS, [
        ("o1", "c1", "delivered", ts("2017-01-05 10:00"), None, None),
        ("o2", "c1", "delivered", ts("2017-02-05 10:00"), None, None),
        ("o3", "c1", "delivered", ts("2017-04-05 10:00"), None, None)]),
        customers=(CUSTOMERS, [("c1", "u1", "SP")]),
        order_items=(ITEMS, [("o1", 1, "p", "s", money(0), money(0)), ("o2", 1, "p", "s", money(5), money(0)),
                             ("o3", 1, "p", "s", money(5), money(1))]))
    rows = revenue.monthly_revenue(shop).collect()
    assert [r["revenue_growth_pct"] for r in rows] == [None, None, Decimal("20.0")]
    assert rows[2]["prev_month_revenue"] == Decimal("5.00")


def test_year_end_is_one_month_apart(spark):
    shop = tables(spark, shop_orders=(ORDERS, [
        ("o1", "c1", "delivered", ts("2016-12-31 23:59"), None, None),
        ("o2", "c1", "delivered", ts("2017-01-01 00:00"), None, None)]),
        customers=(CUSTOMERS, [("c1", "u1", "SP")]))
    assert [(r["period_number"], r["retained_customers"]) for r in retention.cohort_retention(shop).collect()] == \
        [(0, 1), (1, 1)]


def test_category_threshold_median_and_null_scores(spark):
    orders, items, reviews = [], [], []
    for cat, n, scores in (("a", 100, (4,)), ("b", 101, (4,)), ("c", 101, (5, 3))):
        for i in range(n):
            oid = f"{cat}{i:03d}"
            orders.append((oid, "c1", "delivered", ts("2017-01-05 10:00"), None, None))
            items.append((oid, 1, f"p_{cat}", "s", money(10), money(1)))
            for j, s in enumerate(scores):
                reviews.append((f"r{oid}{j}", oid, s))
    reviews.append(("rnull", "c000", None))
    reviews.append(("rlow", "c000", 1))
    shop = tables(spark, shop_orders=(ORDERS, orders), order_items=(ITEMS, items), order_reviews=(REVIEWS, reviews),
                  products=(["product_id", "product_category_name"], [("p_a", "a"), ("p_b", "b"), ("p_c", "c")]))
    out = {r["category"]: r for r in catalog.category_quadrants(shop).collect()}
    assert set(out) == {"b", "c"}
    metrics = {r["category"]: r for r in catalog.category_metrics(shop).collect()}
    assert metrics["c"]["low_score_count"] == 1
    assert metrics["c"]["low_score_pct"] == pct_value(1, 203)


def pct_value(part, whole):
    return (Decimal(100 * part) / Decimal(whole)).quantize(Decimal("0.1"), ROUND_HALF_UP)


def test_median_interpolates_between_two_categories(spark):
    df = spark.createDataFrame([("x", Decimal("1"), Decimal("4.01")), ("y", Decimal("1"), Decimal("4.02"))],
                               "category string, total_revenue decimal(18,2), avg_review_score decimal(5,2)")
    out = {r["category"]: r for r in catalog.median_quadrants(df, "total_revenue", "avg_review_score").collect()}
    assert out["x"]["med_y"] == pytest.approx(4.015)
    assert (out["x"]["quadrant"], out["y"]["quadrant"]) == (catalog.PROBLEM, catalog.STAR)


def test_delivery_buckets_at_the_edges(spark):
    est = dt.datetime(2017, 3, 10)
    hours = [-72, -71, -24, -23, 23, 24, 96, 192]
    rows = [(f"o{i}", est + dt.timedelta(hours=h), est) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "order_id string, order_delivered_customer_date timestamp_ntz, "
                                     "order_estimated_delivery_date timestamp_ntz")
    got = {r["order_id"]: (r["bucket"], r["bucket_split"]) for r in delivery_delays(df).collect()}
    assert [got[f"o{i}"] for i in range(len(hours))] == [
        ("3+ days early", "3+ days early"), ("1-2 days early", "1-2 days early"),
        ("1-2 days early", "1-2 days early"), ("Exactly on time", "Exactly on time"),
        ("Exactly on time", "Exactly on time"), ("Exactly on time", "1-3 days late"),
        ("Exactly on time", "4-7 days late"), ("Exactly on time", "Over a week late")]


def test_null_score_counts_in_delivery_denominator(spark):
    shop = tables(spark, shop_orders=(ORDERS, [
        ("o1", "c1", "delivered", ts("2017-01-01 10:00"), ts("2017-01-05 10:00"), ts("2017-01-05 00:00"))]),
        order_reviews=(REVIEWS, [("r1", "o1", 1), ("r2", "o1", None)]))
    row = delivery.delivery_impact(shop).first()
    assert (row["orders"], row["avg_review_score"], row["negative_review_pct"]) == (2, Decimal("1.00"), Decimal("50.0"))


def test_one_time_buyer_and_eleven_orders(spark):
    orders = [(f"o{i:02d}", "c1", "delivered", ts(f"2017-01-{i + 1:02d} 10:00"), None, None) for i in range(11)]
    orders.append(("p1", "c2", "delivered", ts("2017-02-01 10:00"), None, None))
    shop = tables(spark, shop_orders=(ORDERS, orders),
                  customers=(CUSTOMERS, [("c1", "u1", "SP"), ("c2", "u2", "SP")]),
                  order_items=(ITEMS, [(o[0], 1, "p", "s", money(10), money(0)) for o in orders]))
    life = {r["customer_unique_id"]: r for r in customer_value.customer_lifetime(shop).collect()}
    assert life["u2"]["customer_lifespan_days"] == 0 and life["u2"]["orders_per_year"] == Decimal("365.00")
    funnel = retention.repeat_funnel(shop).collect()
    assert [r["order_number"] for r in funnel] == list(range(1, 11))
    assert [r["customers_at_this_order"] for r in funnel] == [2] + [1] * 9


def _seller_shop(spark, per_seller):
    orders, items, reviews = [], [], []
    for seller, (n, score, price) in per_seller.items():
        for i in range(n):
            oid = f"{seller}_{i:03d}"
            orders.append((oid, "c1", "delivered", ts("2017-01-01 10:00"), ts("2017-01-03 10:00"), None))
            items.append((oid, 1, "p", seller, money(price), money(0)))
            reviews.append((f"r{oid}", oid, score))
    return tables(spark, shop_orders=(ORDERS, orders), order_items=(ITEMS, items), order_reviews=(REVIEWS, reviews))


def test_seller_threshold_single_seller_and_ties(spark):
    shop = _seller_shop(spark, {"s19": (19, 5, 1), "s20": (20, 5, 1)})
    rows = sellers.seller_scorecard(shop).collect()
    assert [r["seller_id"] for r in rows] == ["s20"] and rows[0]["revenue_percentile"] == Decimal("0.0")
    shop = _seller_shop(spark, {"a": (2, 5, 5), "b": (2, 5, 5), "c": (1, 5, 5)})
    ranks = {r["seller_id"]: r["revenue_rank"] for r in sellers.seller_scorecard(shop, min_orders=1).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 2}


def test_seller_tiers_and_state_flags(spark):
    cases = [(4.50, 10000), (4.50, 9999.99), (4.00, 4999.99), (3.00, 1), (2.99, 1), (None, 1)]
    df = spark.createDataFrame([(Decimal(str(s)) if s is not None else None, Decimal(str(r))) for s, r in cases],
                               "s decimal(5,2), r decimal(18,2)")
    tiers = [r[0] for r in df.select(sellers.seller_tier(F.col("s"), F.col("r"))).collect()]
    assert tiers == ["Elite Seller", "Top Performer", "Solid Seller", "Standard", "At Risk", "Standard"]
    flags = spark.createDataFrame([(Decimal("20.1"), Decimal("3.99")), (Decimal("20.0"), Decimal("3.99")),
                                   (Decimal("25.0"), Decimal("4.30"))], "d decimal(8,1), s decimal(5,2)")
    assert [r[0] for r in flags.select(state_flag(F.col("d"), F.col("s"))).collect()] == \
        ["Fulfilment Risk", "Standard", "High Satisfaction"]
