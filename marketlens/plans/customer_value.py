"""Customer value reports: RFM scores and segments, lifetime value tiers and
spend deciles. Tiles over all persons use the distributed exact numbering
of :mod:`marketlens.operators.ranking`, so no step sorts every person in one
task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import exact_mean, pct
from marketlens.functions.rules import label_by_rules
from marketlens.operators import customers as cust
from marketlens.operators.ranking import add_tiles, asc, desc
from marketlens.session import materialize
from marketlens.sources.tables import ShopTables

PERSON = "customer_unique_id"

# RFM segment names in rule order (first match wins).
CHAMPION = "Champion"
LOYAL = "Loyal"
NEW_CUSTOMER = "New Customer"
POTENTIAL_LOYALIST = "Potential Loyalist"
AT_RISK = "At Risk"
CANNOT_LOSE = "Cannot Lose Them"
CHURNED = "Churned"
NEEDS_ATTENTION = "Needs Attention"

# Spend quartile labels, highest first.
QUARTILE_LABELS = {4: "Platinum (Top 25%)", 3: "Gold", 2: "Silver", 1: "Bronze (Bottom 25%)"}


def quartile_of_label(label: Column) -> Column:
    """The spend quartile (4 highest) named by a ``clv_segment`` label."""
    return label_by_rules([(label == name, str(q)) for q, name in QUARTILE_LABELS.items()],
                          None).cast("int")


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return label_by_rules([
        ((r >= 4) & (f >= 4) & (m >= 4), CHAMPION),
        ((r >= 3) & (f >= 3), LOYAL),
        ((r >= 4) & (f <= 2), NEW_CUSTOMER),
        ((r >= 3) & (f <= 2) & (m >= 3), POTENTIAL_LOYALIST),
        ((r <= 2) & (f >= 3), AT_RISK),
        ((r <= 2) & (m >= 3), CANNOT_LOSE),
        (r <= 2, CHURNED),
    ], NEEDS_ATTENTION)


def rfm_metrics(t: ShopTables) -> DataFrame:
    """Unscored recency, frequency and spend of every person (see
    :func:`marketlens.operators.customers.rfm_metrics`)."""
    return cust.rfm_metrics(t)


def rfm_scores(t: ShopTables, tiles: int = 5) -> DataFrame:
    """Per person measures and 1-``tiles`` scores, unsorted.

    Scores are equal-count tiles over recency descending, frequency ascending
    and monetary ascending (NULL first), ties by person id.
    """
    metrics = materialize(cust.rfm_metrics(t).drop("ref_date", "last_purchase"))
    scored = add_tiles(metrics, [
        ("r_score", tiles, [desc("recency"), asc(PERSON)]),
        ("f_score", tiles, [asc("frequency"), asc(PERSON)]),
        ("m_score", tiles, [asc("monetary", nulls_first=True), asc(PERSON)]),
    ], materialized=True)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        PERSON, "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        (r + f + m).cast("int").alias("total_score"), rfm_segment(r, f, m).alias("segment"))


def rfm_segments(t: ShopTables) -> DataFrame:
    """RFM scores and one of eight segments per person, by total score descending."""
    return rfm_scores(t).orderBy(F.col("total_score").desc(), F.col(PERSON))


def rfm_segment_summary(t: ShopTables) -> DataFrame:
    """Size, mean recency, frequency and spend, total spend and shares per segment."""
    seg = rfm_scores(t).groupBy("segment").agg(
        F.count(F.lit(1)).alias("persons"),
        exact_mean(F.sum("recency"), F.count("recency"), 2, 0, DecimalType(10, 2)).alias("avg_recency"),
        exact_mean(F.sum("frequency"), F.count("frequency"), 2, 0, DecimalType(10, 2)).alias("avg_frequency"),
        exact_mean(F.sum("monetary"), F.count("monetary"), 2, 2, DecimalType(18, 2)).alias("avg_monetary"),
        F.sum("monetary").cast(DecimalType(20, 2)).alias("total_monetary"),
    )
    every = Window.partitionBy()
    return seg.select(
        "segment", F.col("persons").cast("long"), "avg_recency", "avg_frequency", "avg_monetary",
        "total_monetary",
        pct(F.col("persons"), F.sum("persons").over(every), 2, dtype=DecimalType(5, 2)).alias("pct_of_persons"),
        pct(F.col("total_monetary"), F.sum("total_monetary").over(every), 2, 2, 2,
            DecimalType(5, 2)).alias("pct_of_monetary"))


def customer_lifetime(t: ShopTables) -> DataFrame:
    """Per person lifetime measures (see :func:`marketlens.operators.customers.customer_lifetime`)."""
    return cust.customer_lifetime(t)


def lifetime_value_tiers(t: ShopTables) -> DataFrame:
    """Persons in spend quartiles (ascending spend, NULL first, ties by person),
    with size, mean spend, mean order value, mean orders, mean lifespan,
    total and share of revenue of each quartile, Platinum first."""
    lifetime = materialize(cust.customer_lifetime(t))
    tiled = add_tiles(lifetime, [("spend_quartile", 4,
                                  [asc("total_spend", nulls_first=True), asc(PERSON)])],
                      materialized=True)
    summary = cust.tier_summary(tiled, "spend_quartile")
    label = label_by_rules([(F.col("spend_quartile") == q, name)
                            for q, name in QUARTILE_LABELS.items() if q != 1],
                           QUARTILE_LABELS[1])
    return summary.orderBy(F.col("spend_quartile").desc()).select(
        label.alias("clv_segment"), F.col("customers").cast("long"), "avg_lifetime_spend",
        "avg_order_value", "avg_orders", "avg_lifespan_days", "segment_total_revenue",
        "pct_of_total_revenue")


def spend_deciles(t: ShopTables, tiles: int = 10) -> DataFrame:
    """Persons in ``tiles`` equal-count spend tiles with size, spend range,
    total and share of all spend."""
    lifetime = materialize(cust.customer_lifetime(t).select(PERSON, "total_spend"))
    tiled = add_tiles(lifetime, [("decile", tiles, [asc("total_spend", nulls_first=True), asc(PERSON)])],
                      materialized=True)
    out = tiled.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("total_spend").alias("min_spend"),
        F.max("total_spend").alias("max_spend"),
        F.sum("total_spend").cast(DecimalType(20, 2)).alias("total_spend"),
    )
    return out.select(
        F.col("decile").cast("int"), F.col("customers").cast("long"),
        F.col("min_spend").cast(DecimalType(18, 2)), F.col("max_spend").cast(DecimalType(18, 2)),
        "total_spend",
        pct(F.col("total_spend"), F.sum("total_spend").over(Window.partitionBy()), 2, 2, 2,
            DecimalType(5, 2)).alias("pct_of_total_revenue")).orderBy("decile")
