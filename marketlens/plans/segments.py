"""Customer value per segment, from order tables of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import exact_mean, pct
from marketlens.functions.time import whole_days


def segment_value(orders: DataFrame, customers: DataFrame, *, buyer: str, time: str, amount: str,
                  customer: str, segment: str) -> DataFrame:
    """Customers, orders, revenue, recency, lifespan and repeat rate per segment.

    ``buyer``, ``time`` and ``amount`` name columns of ``orders``; ``customer``
    (its key) and ``segment`` name those of ``customers``. Orders without a buyer
    or time are left out; null and NaN amounts add nothing. Customers without a
    segment or a customer row count as ``Unknown``; repeated customer rows count once. Recency runs to one day after
    the latest order.
    """
    value = F.col(amount).cast("double")
    placed = orders.select(F.col(buyer).alias("buyer"), F.col(time).cast("timestamp_ntz").alias("time"),
                           F.when(~F.isnan(value), value).alias("amount")).dropna(subset=["buyer", "time"])
    per_buyer = placed.groupBy("buyer").agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"),
                                            F.min("time").alias("first"), F.max("time").alias("last"))
    anchor = placed.agg(F.max("time") + F.make_dt_interval(F.lit(1))).scalar()
    segments = customers.groupBy(F.col(customer).alias("customer")).agg(F.min(segment).alias("segment"))
    known = per_buyer.withColumn("anchor", anchor).join(segments, F.col("buyer") == F.col("customer"), "left")
    totals = known.groupBy(F.coalesce("segment", F.lit("Unknown")).alias("segment")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.sum(whole_days(F.col("anchor"), F.col("last"))).alias("recency"),
        F.sum(whole_days(F.col("last"), F.col("first"))).alias("lifespan"),
        F.count_if(F.col("orders") > 1).alias("repeated"))
    return totals.select(
        "segment", "customers", "orders", "revenue",
        exact_mean(F.col("recency"), F.col("customers"), 2, dtype=DecimalType(10, 2)).alias("avg_recency_days"),
        exact_mean(F.col("lifespan"), F.col("customers"), 2, dtype=DecimalType(10, 2)).alias("avg_lifespan_days"),
        pct(F.col("repeated"), F.col("customers"), 2, dtype=DecimalType(5, 2)).alias("repeat_pct"))
