"""The sales cube against SQL over the sample tables, and the general cube
against counting every subset on made-up rows."""

from __future__ import annotations

import random
from itertools import product

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import cube
from marketlens.operators.cube import dimension_cube
from marketlens.plans.sales import SALES_CUBE_SQL
from tests.conftest import data_root


def comparable(rows):
    return sorted(([*map(str, r[:6]), str(r[7])], r[6]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_cube_equals_sql(spark, folder):
    con = duckdb.connect()
    for name in ("lineitem", "orders", "customer", "nation", "part"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root()}/{folder}/{name}.parquet')")
    want = comparable(con.execute(SALES_CUBE_SQL).fetchall())
    got = comparable(jobs.sales_cube(spark, f"{data_root()}/{folder}").collect())
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[1] for g in got] == pytest.approx([w[1] for w in want])


def test_equals_counting_every_subset(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "b", None]), draw.randrange(3), draw.choice([1, 1, 1, 2, 3, 4, None]), draw.randrange(9))
            for _ in range(200)]
    got = dimension_cube(spark.createDataFrame(rows, "x string, y int, who int, n int"), ["x", "y"], {"people": "who"},
                         {"total": F.col("n")}).collect()
    want = set()
    for keep_x, keep_y in product([0, 1], repeat=2):
        groups = {}
        for x, y, who, n in rows:
            groups.setdefault((x if keep_x else None, y if keep_y else None), []).append((who, n))
        want |= {(keep_x + 2 * keep_y, *key, len({w for w, _ in held} - {None}), sum(n for _, n in held))
                 for key, held in groups.items()}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_dimensions_that_do_not_vary_multiply_no_value(spark):
    orders = spark.range(100).selectExpr("id AS who", "id % 3 AS year", "id % 5 AS nation", "CAST(NULL AS INT) AS segment")
    cells = orders.groupBy("who").agg(F.collect_set(F.struct("year", "nation", "segment")).alias("cells"))
    names = ["year", "nation", "segment"]
    varying = cells.select("cells", cube._varying(names).alias("varying"))
    types = dict(zip(orders.columns, (f.dataType for f in orders.schema)))
    reached = [cube._reached(names, types, chosen) for chosen in range(8)]
    copies = varying.select(sum((F.coalesce(F.size(r), F.lit(0)) for r in reached), F.lit(0)).alias("copies"))
    assert {tuple(r) for r in copies.collect()} == {(1,)}
