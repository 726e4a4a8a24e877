"""Sales over the dimensions of an order, customer and part model (TPC-H names)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import round_div
from marketlens.functions.time import whole_days
from marketlens.operators.cube import dimension_cube

DIMENSIONS = ("order_year", "nation", "segment", "brand")

#: What :func:`sales_cube` returns, in standard SQL.
SALES_CUBE_SQL = """
WITH rows AS (
    SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, coalesce(n_name, 'Unknown') AS nation,
           coalesce(c_mktsegment, 'Unknown') AS segment, coalesce(p_brand, 'Unknown') AS brand, o_orderkey, o_custkey,
           CASE WHEN isfinite(CAST(l_extendedprice AS DOUBLE)) AND isfinite(CAST(l_discount AS DOUBLE))
                THEN l_extendedprice * (1 - l_discount) END AS revenue,
           trunc(date_diff('second', CAST(o_orderdate AS TIMESTAMP), CAST(l_shipdate AS TIMESTAMP)) / 86400) AS days
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN (SELECT n_nationkey, min(n_name) AS n_name FROM nation GROUP BY 1) ON c_nationkey = n_nationkey
    LEFT JOIN part ON l_partkey = p_partkey
    WHERE o_orderdate IS NOT NULL)
SELECT order_year, nation, segment, brand, count(DISTINCT o_orderkey) AS orders, count(DISTINCT o_custkey) AS customers,
       coalesce(sum(CAST(revenue AS DOUBLE)), 0) AS revenue, CAST(round(CAST(avg(days) AS DECIMAL(20, 8)), 2) AS DECIMAL(10, 2)) AS avg_ship_days
FROM rows GROUP BY CUBE (order_year, nation, segment, brand) HAVING count(*) > 0
"""


def sales_cube(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, part: DataFrame,
               dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Orders, customers, revenue and mean days to shipping for every combination
    of ``dimensions`` with all subtotals, in which left-out dimensions are null.

    Lines without an order or order date are left out, missing names count as
    'Unknown', and prices that aren't finite numbers add nothing.
    """
    nations = nation.groupBy("n_nationkey").agg(F.min("n_name").alias("n_name"))
    buyers = (customer.join(nations, customer["c_nationkey"] == nations["n_nationkey"], "left")
              .select("c_custkey", "c_mktsegment", "n_name"))
    dated = (orders.filter(F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_custkey", "o_orderdate")
             .join(buyers, F.col("o_custkey") == F.col("c_custkey"), "left"))
    price, discount = F.col("l_extendedprice").cast("double"), F.col("l_discount").cast("double")
    finite = (F.abs(price) < float("inf")) & (F.abs(discount) < float("inf"))
    rows = (lineitem.join(dated, lineitem["l_orderkey"] == dated["o_orderkey"])
            .join(part.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey"), "left")
            .select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"),
                    *[F.coalesce(F.col(column), F.lit("Unknown")).alias(name) for name, column in
                      (("nation", "n_name"), ("segment", "c_mktsegment"), ("brand", "p_brand"))],
                    F.when(finite, price * (1 - discount)).alias("revenue"),
                    whole_days(F.col("l_shipdate"), F.col("o_orderdate")).cast("long").alias("days")))
    cube = dimension_cube(rows, dimensions, {"orders": "o_orderkey", "customers": "o_custkey"},
                          {"revenue": F.col("revenue"), "days": F.col("days"), "dated": F.col("days").isNotNull().cast("long")})
    return cube.select(*dimensions, "orders", "customers", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                       round_div(F.col("days"), F.col("dated"), 2, dtype=DecimalType(10, 2)).alias("avg_ship_days"))
