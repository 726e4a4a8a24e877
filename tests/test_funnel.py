"""Funnels over made-up events, against trying every chain."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from marketlens.operators.funnel import funnel
from tests.builders import tables, ts
from marketlens.plans.fulfilment import fulfilment_funnel

START = dt.datetime(2024, 3, 30, 20)
COLUMNS = "who long, at timestamp_ntz, what string, entity string, step string"


def shortest(events, steps, limit):
    """Per entity and step, the least time between the ends of any chain."""
    found = {}
    for who in {e[0] for e in events if e[0] is not None}:
        own = [(at, what) for w, at, what in events if w == who and at is not None]
        chains = [(at, at) for at, what in own if what == steps[0]]
        for k, _ in enumerate(steps, 1):
            if k > 1:
                chains = [(first, at) for first, last in chains for at, what in own if what == steps[k - 1] and at > last]
            chains = list({c for c in chains if c[1] - c[0] <= limit})
            if chains:
                found[who, k] = min(last - first for first, last in chains)
    return found


@pytest.mark.parametrize("steps", [["view", "click", "buy"], ["buy", "buy", "buy", "buy"], ["view", "buy", "view"], ["buy"]])
def test_equals_trying_every_chain(spark, steps):
    draw = random.Random(len(steps))
    events = [(draw.choice([1, 1, 1, 2, 3, 4, 5, None]), START + dt.timedelta(minutes=10 * draw.randrange(600)),
               draw.choice(["view", "click", "buy", "other", None])) for _ in range(220)]
    events += [(9, START, "view"), (9, START, "click"), (9, None, "buy"), (8, START, "view"),
               (8, START + dt.timedelta(hours=5), "click"), (8, START + dt.timedelta(hours=10), "buy")]
    events += events[:40]
    found = shortest(events, steps, dt.timedelta(hours=10))
    users = {k: [m for (_, step), m in found.items() if step == k] for k in range(1, len(steps) + 1)}
    want = [(k, steps[k - 1], len(m), statistics.median(x.total_seconds() for x in m) / 3600 if m else None)
            for k, m in users.items()]
    got = funnel(spark.createDataFrame([(*e, "x", "y") for e in events], COLUMNS), "who", "at", "what", steps, 10).collect()
    assert [(r["step_number"], r["step"], r["users"]) for r in got] == [w[:3] for w in want]
    assert [r["median_hours"] for r in got] == [w[3] if w[3] is None else pytest.approx(w[3]) for w in want]
    assert [r["pct_of_previous"] for r in got] == [None, *[
        (Decimal(100 * b[2]) / a[2]).quantize(Decimal("0.01"), "ROUND_HALF_UP") if a[2] else None for a, b in zip(want, want[1:])]]


def test_no_events_give_a_row_for_every_step(spark):
    got = funnel(spark.createDataFrame([], COLUMNS), "who", "at", "what", ["a", "b"], 1).collect()
    assert [tuple(r) for r in got] == [(1, "a", 0, None, None, None), (2, "b", 0, None, None, None)]


def test_orders_that_skip_a_step_or_come_late_drop_out(spark):
    columns = ["order_id", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    rows = [("a", ts("2018-01-01"), ts("2018-01-02"), ts("2018-01-03"), ts("2018-01-05")),
            ("b", ts("2018-01-01"), ts("2018-01-02"), ts("2018-01-03"), ts("2018-02-05")),
            ("c", ts("2018-01-01"), None, ts("2018-01-03"), ts("2018-01-05")),
            ("d", ts("2018-01-01"), ts("2018-01-04"), ts("2018-01-03"), None)]
    got = fulfilment_funnel(tables(spark, shop_orders=(columns, rows))).collect()
    assert [(r["step"], r["orders"], r["median_hours"]) for r in got] == [
        ("purchased", 4, 0.0), ("approved", 3, 24.0), ("shipped", 2, 48.0), ("delivered", 1, 96.0)]
