"""Revenue trend reports: monthly and weekly revenue with growth and running
totals, and a quick preview of the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.operators.customers import person_orders
from marketlens.operators.periods import period_growth, period_key
from marketlens.sources.tables import ShopTables


def _revenue_by_period(t: ShopTables, grain: str, period_col: str, prev_col: str) -> DataFrame:
    orders = person_orders(t)
    totals = orders.groupBy(period_key(F.col("order_purchase_timestamp"), grain).alias(period_col)).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum("value_total").cast(DecimalType(18, 2)).alias("revenue"),
    )
    grown = period_growth(totals, period_col, "revenue", prev_col, "revenue_growth_pct",
                          "running_total")
    return grown.select(
        period_col, F.col("orders").cast("long"), F.col("customers").cast("long"), "revenue",
        F.col(prev_col).cast(DecimalType(18, 2)), "revenue_growth_pct",
        F.col("running_total").cast(DecimalType(20, 2))).orderBy(period_col)


def monthly_revenue(t: ShopTables) -> DataFrame:
    """Revenue of delivered orders per purchase month.

    Items of orders with status exactly 'delivered' and a customer record,
    valued at price + freight (NULL freight drops the item from the sum).
    Columns: month, distinct orders, distinct persons, revenue, the previous
    row's revenue (an empty month is skipped), growth percentage (1 decimal,
    NULL on the first row or after a zero month) and running total.

    Plan: items are summed per order, joined to orders and customers at order
    grain, then grouped by month; the month rows (bounded by the calendar)
    get one ordered window for lag and running total.
    """
    return _revenue_by_period(t, "month", "month", "prev_month_revenue")


def weekly_revenue_growth(t: ShopTables) -> DataFrame:
    """:func:`monthly_revenue` by Monday-starting weeks (``week_start``)."""
    return _revenue_by_period(t, "week", "week_start", "prev_week_revenue")


def preview_report(t: ShopTables, rows: int = 5) -> DataFrame:
    """The first ``rows`` months of :func:`monthly_revenue` in month order; a
    top-k read, so Spark plans it as a bounded ordered take."""
    return monthly_revenue(t).orderBy("month").limit(rows)
