"""Daily and monthly activity equal a count over all orders, whatever the order
of the batches, and a late order changes only the periods that hold it."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest

from marketlens.streaming import activity

START = dt.datetime(2017, 1, 5)
COLUMNS = "customer_unique_id string, order_purchase_timestamp timestamp_ntz"


@pytest.fixture(scope="module")
def orders():
    """Made-up purchases, with an empty stretch of some months."""
    draw = random.Random(3)
    days = [d for d in range(400) if not 150 < d < 260]
    return [(f"p{int(draw.paretovariate(0.4)) % 900}", START + dt.timedelta(days=draw.choice(days), seconds=draw.randrange(86400)))
            for _ in range(4000)]


def test_trailing_persons(spark, orders):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch_id, part in enumerate([orders[2000:], orders[:2000], orders[2000:]]):
        activity.add_to_days(spark.createDataFrame(part, COLUMNS), batch_id % 2, root)
        if batch_id == 1:
            activity.add_to_days(spark.createDataFrame(part, COLUMNS), batch_id, root)
    # The first batch came again, under its own number.
    found = {r["day"]: r for r in activity.trailing_active_persons(spark, root).collect()}
    buyers = defaultdict(list)
    for person, time in orders:
        buyers[time.date()].append(person)
    first, last = min(buyers), max(buyers)
    assert sorted(found) == [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    for day, row in found.items():
        assert row["orders"] == len(buyers.get(day, []))
        for length in (7, 28, 90):
            exact = len({p for n in range(length) for p in buyers.get(day - dt.timedelta(days=n), [])})
            assert abs(row[f"persons_{length}d"] - exact) <= max(2, 0.05 * exact)
    late = START + dt.timedelta(days=300)
    activity.add_to_days(spark.createDataFrame([("late", late)], COLUMNS), 7, root)
    changed = {r["day"] for r in activity.trailing_active_persons(spark, root).collect() if r != found[r["day"]]}
    assert late.date() in changed and all(0 <= (day - late.date()).days < 90 for day in changed)


def test_monthly_growth(spark, orders):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (orders[3000:], orders[:3000], orders[3000:]):
        activity.add_to_months(spark.createDataFrame(part, COLUMNS), root, buckets=3)
    active = defaultdict(set)
    for person, time in orders:
        active[time.year * 12 + time.month - 1].add(person)
    expected = []
    for month in range(min(active), max(active) + 1):
        now, before = active.get(month, set()), active.get(month - 1, set())
        earlier = set().union(*(people for m, people in active.items() if m < month))
        expected.append((dt.date(month // 12, month % 12 + 1, 1), len(now), len(now - earlier), len(now & before),
                         len(now & earlier - before), len(before - now)))
    assert [tuple(r) for r in activity.monthly_customer_growth(spark, root).collect()] == expected


def test_no_orders(spark):
    root, none = tempfile.mkdtemp(prefix="run-", dir="/tmp"), spark.createDataFrame([], COLUMNS)
    activity.add_to_days(none, 0, root)
    activity.add_to_months(none, root)
    assert activity.trailing_active_persons(spark, root).count() == activity.monthly_customer_growth(spark, root).count() == 0
