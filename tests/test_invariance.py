"""Results depend neither on the session time zone nor on the number of
shuffle partitions: every time computation works on zone-free timestamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.time import hour_start, whole_days
from marketlens.plans import (customer_value, delivery, fulfilment, geography, retention, revenue,
                              sellers)
from marketlens.sources.tables import load_tables
from tests.conftest import data_root

PLANS = [revenue.monthly_revenue, revenue.weekly_revenue_growth, retention.cohort_retention,
         retention.order_sequence, customer_value.rfm_segments, customer_value.lifetime_value_tiers,
         delivery.delivery_impact_split_late, delivery.review_response_times, geography.state_scorecard,
         sellers.seller_scorecard, fulfilment.fulfilment_latency_by_month]


def test_same_rows_in_another_zone_and_partitioning(spark):
    t = load_tables(spark, f"{data_root()}/odd")
    base = {p.__name__: sorted(tuple(r) for r in p(t).collect()) for p in PLANS}
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for p in PLANS:
            assert sorted(tuple(r) for r in p(load_tables(spark, f"{data_root()}/odd")).collect()) == \
                base[p.__name__], p.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_clock_arithmetic_across_a_daylight_saving_gap(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        # 2016-10-16 00:30 does not exist on Sao Paulo clocks (DST began at midnight)
        df = spark.createDataFrame([(dt.datetime(2016, 10, 16, 0, 30, 15), dt.datetime(2016, 10, 15, 0, 30, 15))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select(hour_start(F.col("a")).alias("h"), whole_days(F.col("a"), F.col("b")).alias("d")).first()
        assert row["h"] == dt.datetime(2016, 10, 16, 0, 0) and row["d"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
