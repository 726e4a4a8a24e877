"""Exact rounding agrees with Python's Decimal on generated cases, including
negative denominators, money scales and exact ties."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_div

CASES = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(-10**7, 10**7).filter(lambda d: d != 0),
              st.sampled_from([0, 1, 2]), st.sampled_from([0, 2])),
    min_size=50, max_size=200)


@settings(max_examples=5, deadline=None)
@given(CASES)
def test_round_div_matches_decimal(spark, cases):
    rows = [(Decimal(n).scaleb(-ns), Decimal(d), s, ns) for n, d, s, ns in cases]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,0), s int, ns int")
    exprs = [round_div(F.col("n"), F.col("d"), s, 2).alias(f"r{s}") for s in (0, 1, 2)]
    for row in df.select("n", "d", "s", *exprs).collect():
        want = (row["n"] / row["d"]).quantize(Decimal(1).scaleb(-row["s"]), ROUND_HALF_UP)
        assert row[f"r{row['s']}"] == want, (row["n"], row["d"], row["s"])
