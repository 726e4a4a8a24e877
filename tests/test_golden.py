"""Hand-worked results on a five-order dataset (made up for the tests),
covering every core report: item-by-review fan-out, an order without items
that still sets the RFM anchor, a late order that the original delivery rule
calls on time, a zero-instalment payment, and an untranslated category."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlens.plans import catalog, customer_value, delivery, geography, retention, revenue, sellers
from tests.builders import money, tables, ts

ORDERS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
          "order_delivered_customer_date", "order_estimated_delivery_date"]


@pytest.fixture(scope="module")
def shop(spark):
    return tables(
        spark,
        shop_orders=(ORDERS, [
            ("o1", "c1", "delivered", ts("2017-01-10 10:00"), ts("2017-01-15 12:00"), ts("2017-01-20 00:00")),
            ("o2", "c3", "delivered", ts("2017-01-31 23:00"), ts("2017-02-10 18:00"), ts("2017-02-10 00:00")),
            ("o3", "c2", "delivered", ts("2017-03-01 01:00"), ts("2017-03-28 06:00"), ts("2017-03-20 00:00")),
            ("o4", "c4", "delivered", ts("2017-03-05 09:00"), None, ts("2017-03-25 00:00")),
            ("o5", "c3", "canceled", ts("2017-04-01 08:00"), None, ts("2017-04-20 00:00")),
        ]),
        customers=(["customer_id", "customer_unique_id", "customer_state"], [
            ("c1", "u1", "SP"), ("c2", "u1", "SP"), ("c3", "u2", "RJ"), ("c4", "u3", "RJ")]),
        order_items=(["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"], [
            ("o1", 1, "p1", "s1", money(100), money(10)), ("o1", 2, "p2", "s2", money(50), money(5)),
            ("o2", 1, "p1", "s1", money(30), money(5)), ("o3", 1, "p3", "s1", money(240), money(10)),
            ("o5", 1, "p1", "s1", money(999), money(1))]),
        order_reviews=(["review_id", "order_id", "review_score"], [
            ("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 3), ("r4", "o3", 1)]),
        order_payments=(["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"], [
            ("o1", 1, "credit_card", 3, money(150)), ("o1", 2, "voucher", 1, money(15)),
            ("o2", 1, "credit_card", 0, money(35)), ("o3", 1, "credit_card", 12, money(250))]),
        products=(["product_id", "product_category_name"], [("p1", "cat_a"), ("p2", "cat_b"), ("p3", None)]),
        product_category_name_translation=(["product_category_name", "product_category_name_english"],
                                           [("cat_a", "category_a")]),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue(shop):
    assert rows(revenue.monthly_revenue(shop)) == [
        (dt.date(2017, 1, 1), 2, 2, D("200.00"), None, None, D("200.00")),
        (dt.date(2017, 3, 1), 1, 1, D("250.00"), D("200.00"), D("25.0"), D("450.00"))]


def test_cohort_retention(shop):
    assert rows(retention.cohort_retention(shop)) == [
        (dt.date(2017, 1, 1), 0, 2, 2, D("100.00")),
        (dt.date(2017, 1, 1), 2, 1, 2, D("50.00")),
        (dt.date(2017, 3, 1), 0, 1, 1, D("100.00"))]


def test_rfm_segments(shop):
    assert rows(customer_value.rfm_segments(shop)) == [
        ("u1", 5, 2, D("415.00"), 2, 2, 2, 6, "Churned"),
        ("u2", 33, 1, D("35.00"), 1, 1, 1, 3, "Churned")]


def test_category_quadrants(shop):
    assert rows(catalog.category_quadrants(shop, orders_above=0)) == [
        ("Unknown", 1, D("240.00"), D("1.00"), D("100.0"), 1, 3, catalog.PROBLEM),
        ("category_a", 2, D("230.00"), D("4.00"), D("0.0"), 2, 2, catalog.STAR),
        ("cat_b", 1, D("100.00"), D("4.50"), D("0.0"), 3, 1, catalog.NICHE)]


def test_delivery_impact_keeps_late_orders_on_time(shop):
    assert rows(delivery.delivery_impact(shop)) == [
        ("3+ days early", 2, D("4.50"), D("100.0"), D("0.0")),
        ("Exactly on time", 2, D("2.00"), D("0.0"), D("50.0"))]


def test_delivery_impact_split_late(shop):
    assert rows(delivery.delivery_impact(shop, split_late=True)) == [
        ("3+ days early", 2, D("4.50"), D("100.0"), D("0.0")),
        ("Exactly on time", 1, D("3.00"), D("0.0"), D("0.0")),
        ("Over a week late", 1, D("1.00"), D("0.0"), D("100.0"))]


def test_lifetime_value_tiers(shop):
    assert rows(customer_value.lifetime_value_tiers(shop)) == [
        ("Silver", 1, D("415.00"), D("207.50"), D("2.00"), D("49"), D("415.00"), D("92.2")),
        ("Bronze (Bottom 25%)", 1, D("35.00"), D("35.00"), D("1.00"), D("0"), D("35.00"), D("7.8"))]


def test_repeat_funnel(shop):
    assert rows(retention.repeat_funnel(shop)) == [(1, 3, D("100.00"), None), (2, 1, D("33.33"), D("66.67"))]


def test_seller_scorecard(shop):
    assert rows(sellers.seller_scorecard(shop, min_orders=1)) == [
        ("s1", 3, D("470.00"), D("3.25"), D("11.5"), 1, 1, 2, D("100.0"), "Standard"),
        ("s2", 1, D("100.00"), D("4.50"), D("5.0"), 0, 2, 1, D("0.0"), "Solid Seller")]


def test_state_scorecard(shop):
    assert rows(geography.state_scorecard(shop)) == [
        ("SP", 1, 2, D("580.00"), D("116.00"), D("3.80"), D("9.4"), 1, 1, D("94.31"), "Standard"),
        ("RJ", 1, 1, D("35.00"), D("35.00"), D("3.00"), D("9.0"), 2, 2, D("5.69"), "Standard")]
