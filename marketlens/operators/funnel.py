"""How far entities get through named steps that must follow each other in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.numeric import pct
from marketlens.functions.time import micros
from marketlens.operators.ranking import exact_percentile
from marketlens.session import materialize

SHARE = DecimalType(5, 2)
MICROS_PER_HOUR = 3_600_000_000


def steps_reached(events: DataFrame, entity: str, time: str, step: str, steps: Sequence[str],
                  within_hours: float) -> DataFrame:
    """The shortest way of every entity to every step it reaches.

    An entity reaches the k-th of ``steps`` with a chain of events of the steps 1
    to k, each strictly later than the one before and the last at most
    ``within_hours`` after the first. Other events may lie between, and any event
    of the first step may start a chain. Events without entity, time or step don't
    count; repeated rows and their order change nothing.

    Returns ``entity``, ``step_number`` (from 1) and ``micros``, how long the
    shortest chain to the step takes.

    Time is cut into periods as long as the limit. A chain ends in the period it
    starts in or in the next one, so those two make a group of their own, and an
    entity with very many events is spread over many groups. Within a group, the
    latest start that leads to each event is carried from step to step by windows
    over one order.
    """
    limit = round(within_hours * MICROS_PER_HOUR)
    kept = (events.select(F.col(entity).alias("entity"), micros(F.col(time)).alias("at"), F.col(step).alias("step"))
            .filter(F.col("entity").isNotNull() & F.col("at").isNotNull() & F.col("step").isin(*steps)).distinct())
    period = F.floor(F.col("at") / limit)
    # What can only start a chain isn't needed in the later half of a group.
    grouped = kept.select("*", F.explode(F.when(F.col("step").isin(*steps[1:]), F.array(period - 1, period))
                                         .otherwise(F.array(period))).alias("period"))
    earlier = Window.partitionBy("entity", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    chains = grouped.withColumn("start_1", F.when(F.col("step") == steps[0], F.col("at")))
    for k, name in enumerate(steps[1:], 2):
        chains = chains.withColumn(f"start_{k}", F.when(F.col("step") == name, F.max(f"start_{k - 1}").over(earlier)))
    ways = F.array(*[F.struct(F.lit(k).alias("step_number"), (F.col("at") - F.col(f"start_{k}")).alias("micros"))
                     for k in range(1, len(steps) + 1)])
    return (chains.select("entity", F.inline(ways)).filter(F.col("micros") <= limit)
            .groupBy("entity", "step_number").agg(F.min("micros").alias("micros")))


def funnel(events: DataFrame, entity: str, time: str, step: str, steps: Sequence[str], within_hours: float) -> DataFrame:
    """How many entities reach each of ``steps`` in order within a time limit,
    where they drop out and how long they take (see :func:`steps_reached`).

    Returns one row per step, also for those that nobody reaches: step_number,
    step, users, pct_of_first, pct_of_previous and median_hours, the interpolated
    median of the shortest ways to the step.
    """
    reached = materialize(steps_reached(events, entity, time, step, steps, within_hours))
    counts = {r["step_number"]: r["users"] for r in
              reached.groupBy("step_number").agg(F.count(F.lit(1)).alias("users")).collect()}
    rows = [(k, name, counts.get(k, 0), counts.get(1, 0), counts.get(k - 1) if k > 1 else None)
            for k, name in enumerate(steps, 1)]
    table = events.sparkSession.createDataFrame(rows, "step_number int, step string, users bigint, first bigint, previous bigint")
    median = F.lit(None).cast("double")
    for k in range(1, len(steps) + 1):
        if counts.get(k):
            middle = exact_percentile(reached.filter(F.col("step_number") == k), "micros", 0.5) if k > 1 else F.lit(0.0)
            median = F.when(F.col("step_number") == k, middle / MICROS_PER_HOUR).otherwise(median)
    return table.select("step_number", "step", "users", pct(F.col("users"), F.col("first"), 2, dtype=SHARE).alias("pct_of_first"),
                        pct(F.col("users"), F.col("previous"), 2, dtype=SHARE).alias("pct_of_previous"),
                        median.alias("median_hours")).orderBy("step_number")
