"""The distributed orderings must equal Spark's single-partition window
functions exactly, including when the data is cut into many ranges, a value
holds most rows, keys are NULL, or one entity holds a third of all rows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import (add_positions, add_tiles, add_value_ranks, asc, desc,
                                          exact_percentile)
from marketlens.operators.sequence import sequence_events

SMALL_RANGES = {"rows_per_range": 97}
PARTITIONER = {"rows_per_range": 211}
PATHS = [pytest.param(SMALL_RANGES, id="ranges"), pytest.param({}, id="one-window"),
         pytest.param(PARTITIONER, id="partitioner")]


@pytest.fixture(scope="module")
def metrics(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        hot = rng.random() < 0.6
        freq = 1 if hot else rng.randint(2, 9)
        money = None if rng.random() < 0.05 else Decimal(rng.randint(0, 5000)) / 100
        rows.append((f"p{rng.randrange(16**8):08x}{i:04d}", freq, money, rng.randint(1, 700)))
    return spark.createDataFrame(rows, "pid string, freq long, money decimal(18,2), rec int")


def _by_id(df, *cols):
    return {r["pid"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("options", PATHS)
@pytest.mark.parametrize("tiles", [4, 5, 10, 7])
def test_tiles_equal_ntile(metrics, tiles, options):
    specs = [("t_f", tiles, [asc("freq"), asc("pid")]),
             ("t_m", tiles, [asc("money", nulls_first=True), asc("pid")]),
             ("t_r", tiles, [desc("rec"), asc("pid")])]
    got = _by_id(add_tiles(metrics, specs, **options), "t_f", "t_m", "t_r")
    want = _by_id(metrics.select(
        "pid",
        F.ntile(tiles).over(Window.orderBy(F.col("freq").asc(), "pid")).alias("t_f"),
        F.ntile(tiles).over(Window.orderBy(F.col("money").asc_nulls_first(), "pid")).alias("t_m"),
        F.ntile(tiles).over(Window.orderBy(F.col("rec").desc(), "pid")).alias("t_r")),
        "t_f", "t_m", "t_r")
    assert got == want


def test_tiles_with_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([(f"p{i}", i) for i in range(3)], "pid string, v int")
    got = _by_id(add_tiles(df, [("t", 5, [asc("v"), asc("pid")])]), "t")
    assert got == {"p0": (1,), "p1": (2,), "p2": (3,)}


def test_seven_in_five_tiles(spark):
    df = spark.createDataFrame([(f"p{i}", 1) for i in range(7)], "pid string, v int")
    got = sorted(v[0] for v in _by_id(add_tiles(df, [("t", 5, [asc("v"), asc("pid")])]), "t").values())
    assert got == [1, 1, 2, 2, 3, 4, 5]


@pytest.mark.parametrize("options", PATHS)
def test_positions_and_running_sum(metrics, options):
    keys = [desc("money", nulls_first=False), asc("pid")]
    pos, n = add_positions(metrics, keys, "pos", **options)
    cum, _ = add_positions(metrics, keys, "cum", weight="freq", **options)
    w = Window.orderBy(F.col("money").desc_nulls_last(), "pid")
    want = _by_id(metrics.select("pid", F.row_number().over(w).alias("pos"),
                                 F.sum("freq").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum")),
                  "pos", "cum")
    got_pos, got_cum = _by_id(pos, "pos"), _by_id(cum, "cum")
    assert n == 1500
    assert {k: (got_pos[k][0], got_cum[k][0]) for k in got_pos} == want


@pytest.mark.parametrize("options", PATHS)
@pytest.mark.parametrize("value,descending", [("freq", True), ("money", True), ("rec", False)])
def test_value_ranks(metrics, value, descending, options):
    ranked = add_value_ranks(metrics, value, descending=descending, rank_col="rk", dense_col="dr",
                             lower_col="lo", rows_col="n", **options)
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.orderBy(order)
    want = _by_id(metrics.select("pid", F.rank().over(w).alias("rk"), F.dense_rank().over(w).alias("dr"),
                                 (F.rank().over(Window.orderBy(F.col(value).asc_nulls_first())) - 1).alias("lo")),
                  "rk", "dr", "lo")
    got = _by_id(ranked, "rk", "dr", "lo")
    if value == "money":
        # NULL money sorts last when descending and is excluded from "lower"
        present = {r["pid"] for r in metrics.filter(F.col("money").isNotNull()).select("pid").collect()}
        want = {k: v for k, v in want.items() if k in present}
        got = {k: got[k] for k in want}
    assert got == want
    assert {r["n"] for r in ranked.select("n").distinct().collect()} == {1500}


@pytest.mark.parametrize("fraction", [0.5, 0.9, 0.1])
def test_exact_percentile(metrics, fraction):
    got = metrics.sparkSession.range(1).select(exact_percentile(metrics, "money", fraction).alias("p")).first()["p"]
    want = metrics.agg(F.percentile(F.col("money").cast("double"), fraction).alias("p")).first()["p"]
    assert got == pytest.approx(want, rel=1e-12)


def test_exact_percentile_of_nothing(spark):
    df = spark.createDataFrame([], "v int")
    assert spark.range(1).select(exact_percentile(df, "v", 0.5).alias("p")).first()["p"] is None


@pytest.mark.parametrize("nulls_first", [True, False])
@pytest.mark.parametrize("options", PATHS)
def test_value_ranks_nulls_first_descending(metrics, options, nulls_first):
    ranked = add_value_ranks(metrics, "money", descending=True, rank_col="rk", lower_col="lo",
                             nulls_first=nulls_first, **options)
    order = F.col("money").desc_nulls_first() if nulls_first else F.col("money").desc_nulls_last()
    lowest = F.col("money").asc_nulls_last() if nulls_first else F.col("money").asc_nulls_first()
    want = _by_id(metrics.select("pid", F.rank().over(Window.orderBy(order)).alias("rk"),
                                 (F.rank().over(Window.orderBy(lowest)) - 1).alias("lo")), "rk", "lo")
    present = {r["pid"] for r in metrics.filter(F.col("money").isNotNull()).select("pid").collect()}
    got = _by_id(ranked, "rk", "lo")
    assert {k: got[k] for k in present} == {k: want[k] for k in present}
    assert {k: got[k][0] for k in got} == {k: want[k][0] for k in want}


@pytest.mark.parametrize("options", [SMALL_RANGES, PARTITIONER], ids=["ranges", "partitioner"])
def test_sequence_with_a_hot_entity(spark, options):
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        who = "hot" if i % 3 == 0 else f"e{rng.randint(0, 150)}"
        rows.append((who, f"o{i:05d}", rng.randint(0, 400)))
    df = spark.createDataFrame(rows, "who string, oid string, t int").withColumn(
        "ts", F.timestamp_seconds(F.col("t") * 3600).cast("timestamp_ntz"))
    got = sequence_events(df, "who", "ts", "oid", "num", "prev", **options)
    w = Window.partitionBy("who").orderBy("ts", "oid")
    want = df.select("oid", F.row_number().over(w).alias("num"), F.lag("ts").over(w).alias("prev"))
    assert sorted(got.select("oid", "num", "prev").collect()) == sorted(want.collect())


@pytest.mark.parametrize("options", [SMALL_RANGES, PARTITIONER], ids=["ranges", "partitioner"])
def test_float_keys_with_nan_and_null(spark, options):
    rng = random.Random(9)
    values = [float("nan"), None, 0.0, -0.5, 1.5, 2.25]
    rows = [(f"k{i:04d}", rng.choice(values)) for i in range(600)]
    df = spark.createDataFrame(rows, "pid string, x double")
    got = _by_id(add_tiles(df, [("t", 7, [asc("x"), asc("pid")])], **options), "t")
    want = _by_id(df.select("pid", F.ntile(7).over(Window.orderBy(F.col("x").asc_nulls_first(), "pid")).alias("t")), "t")
    assert got == want
