"""Segment value on a few made-up orders, under two sets of column names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from marketlens.plans.segments import segment_value


def test_segment_value_by_any_names(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [(1, day, 10.0), (1, day + dt.timedelta(days=3), float("nan")), (2, day + dt.timedelta(days=1), 5.0),
            (3, day, None), (None, day + dt.timedelta(days=90), 7.0), (2, None, 7.0)]
    people = [(1, "a"), (2, "a"), (4, "b"), (1, "a"), (2, None)]
    expected = [("Unknown", 1, 1, 0.0, D("4.00"), D("0.00"), D("0.00")),
                ("a", 2, 3, 15.0, D("2.00"), D("1.50"), D("50.00"))]
    for buyer, time, amount, customer, segment in (("k", "t", "v", "k", "s"), ("customer", "orders", "last", "buyer", "time")):
        orders = spark.createDataFrame(rows, f"{buyer} long, {time} timestamp_ntz, {amount} double")
        customers = spark.createDataFrame(people, f"{customer} int, {segment} string")
        found = segment_value(orders, customers, buyer=buyer, time=time, amount=amount, customer=customer, segment=segment)
        assert sorted(tuple(r) for r in found.collect()) == expected
