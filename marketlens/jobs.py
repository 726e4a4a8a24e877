"""Job entry points: each takes a session and the folder holding the source
tables, runs one report end to end and returns its result as a DataFrame.

Reports whose result is kept as a table are written under the session's
output root (``spark.marketlens.output.dir``, else the warehouse folder) in
a folder tagged by the source folder, registered as a temporary view of the
same name and returned as read back. Other default output folders carry the
same tag, so runs over different sources never overwrite each other.

Reports take their own parameters by name, e.g.
``seller_scorecard(spark, folder, min_orders=5)``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.customers import purchases
from marketlens.operators.funnel import funnel
from marketlens.plans import (catalog, customer_value, delivery, fulfilment, geography, payments,
                              quality, retention, revenue, sales, segments, sellers, timelines)
from marketlens.session import discard, materialize, output_root
from marketlens.sources import sinks
from marketlens.sources.catalog import store_tables
from marketlens.sources.tables import ShopTables, load_tables, source_version, table_path

Plan = Callable[..., DataFrame]

# The ten core reports with their sort order (built lazily, as columns need
# an active session), run by the report suite.
CORE_REPORTS: dict[str, tuple[Plan, Callable[[], tuple]]] = {
    "monthly_revenue": (revenue.monthly_revenue, lambda: ("month",)),
    "cohort_retention": (retention.cohort_retention, lambda: ("cohort_month", "period_number")),
    "rfm_segments": (customer_value.rfm_segments,
                     lambda: (F.col("total_score").desc(), F.col("customer_unique_id"))),
    "category_quadrants": (catalog.category_quadrants,
                           lambda: (F.col("total_revenue").desc_nulls_last(), F.col("category"))),
    "delivery_impact": (delivery.delivery_impact,
                        lambda: (F.col("avg_review_score").desc_nulls_last(), F.col("delivery_bucket"))),
    "lifetime_value_tiers": (customer_value.lifetime_value_tiers,
                             lambda: (customer_value.quartile_of_label(F.col("clv_segment")).desc(),)),
    "repeat_funnel": (retention.repeat_funnel, lambda: ("order_number",)),
    "seller_scorecard": (sellers.seller_scorecard,
                         lambda: (F.col("total_revenue").desc(), F.col("seller_id"))),
    "state_scorecard": (geography.state_scorecard,
                        lambda: (F.col("revenue").desc_nulls_last(), F.col("state"))),
    "payment_mix": (payments.payment_mix,
                    lambda: (F.col("payment_type").asc_nulls_last(),
                             F.col("avg_payment_value").desc_nulls_last(), F.col("instalment_band"))),
}


def _tables(spark: SparkSession, source_dir: str) -> ShopTables:
    return load_tables(spark, source_dir)


def _published(name: str, plan: Plan, sort: Callable[[], tuple]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str, **parameters) -> DataFrame:
        root = f"{output_root(spark)}/tables/{source_tag(source_dir)}"
        return sinks.publish_table(plan(_tables(spark, source_dir), **parameters), name, root=root, sort=sort())
    job.__name__ = name
    job.__doc__ = f"Run ``{name}`` over the tables in ``source_dir`` and keep it as a table.\n\n" + (
        plan.__doc__ or "")
    return job


monthly_revenue = _published("monthly_revenue", *CORE_REPORTS["monthly_revenue"])
cohort_retention = _published("cohort_retention", *CORE_REPORTS["cohort_retention"])
rfm_segments = _published("rfm_segments", *CORE_REPORTS["rfm_segments"])
category_quadrants = _published("category_quadrants", *CORE_REPORTS["category_quadrants"])
delivery_impact = _published("delivery_impact", *CORE_REPORTS["delivery_impact"])
delivery_impact_split_late = _published(
    "delivery_impact_split_late", delivery.delivery_impact_split_late,
    lambda: (F.col("avg_review_score").desc_nulls_last(), F.col("delivery_bucket")))
lifetime_value_tiers = _published("lifetime_value_tiers", *CORE_REPORTS["lifetime_value_tiers"])
repeat_funnel = _published("repeat_funnel", *CORE_REPORTS["repeat_funnel"])
seller_scorecard = _published("seller_scorecard", *CORE_REPORTS["seller_scorecard"])
state_scorecard = _published("state_scorecard", *CORE_REPORTS["state_scorecard"])
payment_mix = _published("payment_mix", *CORE_REPORTS["payment_mix"])


def _plain(plan: Plan) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str, **parameters) -> DataFrame:
        return plan(_tables(spark, source_dir), **parameters)
    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


preview_report = _plain(revenue.preview_report)
weekly_revenue_growth = _plain(revenue.weekly_revenue_growth)
customer_cohorts = _plain(retention.customer_cohorts)
seller_cohort_retention = _plain(retention.seller_cohort_retention)
order_sequence = _plain(retention.order_sequence)
time_to_second_order = _plain(retention.time_to_second_order)
category_repeat_rate = _plain(retention.category_repeat_rate)
rfm_metrics = _plain(customer_value.rfm_metrics)
rfm_segment_summary = _plain(customer_value.rfm_segment_summary)
customer_lifetime = _plain(customer_value.customer_lifetime)
spend_deciles = _plain(customer_value.spend_deciles)
category_metrics = _plain(catalog.category_metrics)
product_category_labels = _plain(catalog.product_category_labels)
product_leaderboard = _plain(catalog.product_leaderboard)
category_revenue_share_by_month = _plain(catalog.category_revenue_share_by_month)
price_band_mix = _plain(catalog.price_band_mix)
top_products_per_category = _plain(catalog.top_products_per_category)
approx_top_products = _plain(catalog.approx_top_products)
seller_metrics = _plain(sellers.seller_metrics)
seller_quadrants = _plain(sellers.seller_quadrants)
late_delivery_by_seller = _plain(sellers.late_delivery_by_seller)
seller_revenue_concentration = _plain(sellers.seller_revenue_concentration)
seller_state_flows = _plain(sellers.seller_state_flows)
monthly_state_revenue_rank = _plain(geography.monthly_state_revenue_rank)
state_category_rollup = _plain(geography.state_category_rollup)
freight_share_by_state = _plain(geography.freight_share_by_state)
customers_by_city = _plain(geography.customers_by_city)
person_state_conflicts = _plain(geography.person_state_conflicts)
approx_delivery_days_quantiles_by_state = _plain(geography.approx_delivery_days_quantiles_by_state)
approx_distinct_persons_by_month = _plain(geography.approx_distinct_persons_by_month)
order_delivery_delays = _plain(delivery.order_delivery_delays)
review_score_by_delay_days = _plain(delivery.review_score_by_delay_days)
delivery_estimate_accuracy = _plain(delivery.delivery_estimate_accuracy)
monthly_rating_profile = _plain(delivery.monthly_rating_profile)
review_response_times = _plain(delivery.review_response_times)
review_response_by_state = _plain(delivery.review_response_by_state)
order_status_mix = _plain(quality.order_status_mix)
fulfilment_latency_by_month = _plain(fulfilment.fulfilment_latency_by_month)
seller_shipping_compliance = _plain(fulfilment.seller_shipping_compliance)
freight_by_weight_band = _plain(fulfilment.freight_by_weight_band)
basket_size_distribution = _plain(quality.basket_size_distribution)
fulfilment_funnel = _plain(fulfilment.fulfilment_funnel)
overdue_open_orders = _plain(fulfilment.overdue_open_orders)
cohort_spend_curve = _plain(timelines.cohort_spend_curve)
revenue_maturity = _plain(timelines.revenue_maturity)
payment_method_switching = _plain(timelines.payment_method_switching)
seller_reputation_at_purchase = _plain(timelines.seller_reputation_at_purchase)
seller_review_recovery = _plain(timelines.seller_review_recovery)


def market_segment_value(spark: SparkSession, source_dir: str, orders: str = "orders", customers: str = "customer",
                         buyer: str = "o_custkey", time: str = "o_orderdate", amount: str = "o_totalprice",
                         customer: str = "c_custkey", segment: str = "c_mktsegment") -> DataFrame:
    """Value of each market segment from any order and customer table; the
    default table and column names are those of TPC-H."""
    return segments.segment_value(
        spark.read.parquet(table_path(source_dir, orders)), spark.read.parquet(table_path(source_dir, customers)),
        buyer=buyer, time=time, amount=amount, customer=customer, segment=segment)


def conversion_funnel(spark: SparkSession, source_dir: str, table: str = "events", entity: str = "user_id",
                      time: str = "ts", step: str = "event_type", steps: Sequence[str] = ("view", "click", "purchase"),
                      within_hours: float = 24) -> DataFrame:
    """Users who go through ``steps`` in order within a time limit, from any table of events."""
    return funnel(spark.read.parquet(table_path(source_dir, table)), entity, time, step, steps, within_hours)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, revenue and shipping time by year, nation, segment and brand, with all subtotals."""
    names = ("lineitem", "orders", "customer", "nation", "part")
    return sales.sales_cube(*[spark.read.parquet(table_path(source_dir, name)) for name in names])


def delivered_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-grain facts of delivered orders with person, purchase time and gross value."""
    from marketlens.operators.facts import order_lines
    return order_lines(_tables(spark, source_dir))


def source_tag(source_dir: str) -> str:
    """Short stable tag of a source folder, so default outputs of different
    sources never overwrite each other."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _job_folder(spark: SparkSession, job: str, folder: str | None, source_dir: str) -> str:
    return folder or f"{output_root(spark)}/{job}/{source_tag(source_dir)}"


def validate_source_tables(spark: SparkSession, source_dir: str,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Count rule violations and write each rule's offending rows to
    ``<quarantine_dir>/<rule>``; the source tables are only read."""
    root = _job_folder(spark, "quarantine", quarantine_dir, source_dir)
    rules = quality.validation_rules(_tables(spark, source_dir))
    for rule, (_, rows) in rules.items():
        rows.write.mode("overwrite").parquet(f"{root}/{rule}")
    written = {rule: (table, spark.read.parquet(f"{root}/{rule}")) for rule, (table, _) in rules.items()}
    return quality.rule_counts(written)


def distinct_reviews(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated reviews to ``<out_dir>/distinct_reviews`` and the
    surplus copies to ``<out_dir>/quarantine``; return the written table."""
    root = _job_folder(spark, "distinct_reviews", out_dir, source_dir)
    t = _tables(spark, source_dir)
    quality.surplus_review_copies(t).write.mode("overwrite").parquet(f"{root}/quarantine")
    quality.distinct_reviews(t).write.mode("overwrite").parquet(f"{root}/distinct_reviews")
    return spark.read.parquet(f"{root}/distinct_reviews")


def payment_reconciliation(spark: SparkSession, source_dir: str, review_dir: str | None = None) -> DataFrame:
    """Classify every order's payments against its items and write the
    mismatched orders to ``review_dir`` for follow-up."""
    root = _job_folder(spark, "payment_review", review_dir, source_dir)
    result = payments.payment_reconciliation(_tables(spark, source_dir))
    result.filter(F.col("result") == "mismatch").write.mode("overwrite").parquet(root)
    return result


def run_user_sql(spark: SparkSession, source_dir: str,
                 sql: str = "SELECT order_status, COUNT(*) AS orders FROM shop_orders GROUP BY order_status") -> DataFrame:
    """Register the eight source tables as temporary views and run ``sql``
    (Spark SQL dialect) over them."""
    for name, df in _tables(spark, source_dir).by_name().items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def export_report(spark: SparkSession, source_dir: str, folder: str | None = None,
                  fmt: str = "parquet", report: str = "monthly_revenue") -> DataFrame:
    """Write a finished report to ``folder`` as Parquet or CSV in its sort
    order, replacing earlier content, and return it read back with the
    report's own schema."""
    plan, sort = CORE_REPORTS[report]
    df = plan(_tables(spark, source_dir))
    target = _job_folder(spark, f"export/{report}_{fmt}", folder, source_dir)
    sinks.export_frame(df, target, fmt, sort())
    return sinks.read_export(spark, target, df.schema, fmt).orderBy(*sort())


def csv_exports_to_report(spark: SparkSession, source_dir: str, report: str = "seller_scorecard",
                          database: str | None = None, folder: str | None = None, **parameters) -> DataFrame:
    """From a folder of raw CSV exports to a finished report in one run.

    Stores the exports as lasting tables of ``database`` (a name of its own for
    every source, unless given), runs ``report`` on them with its own
    ``parameters``, writes it to ``folder`` as CSV with a header and returns it
    read back. A rerun stores the exports anew. Later sessions reach the tables
    with :func:`marketlens.sources.catalog.open_database`.
    """
    stored = store_tables(load_tables(spark, source_dir, "csv"), database or f"shop_{source_tag(source_dir)}")
    plan, sort = CORE_REPORTS[report]
    df = plan(stored, **parameters)
    target = _job_folder(spark, f"export/{report}_from_csv", folder, source_dir)
    sinks.export_frame(df, target, "csv", sort())
    return sinks.read_export(spark, target, df.schema, "csv").orderBy(*sort())


def load_source_tables(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                       fmt: str | None = None) -> DataFrame:
    """Load the eight raw tables (Parquet or CSV) into typed Parquet tables
    under ``target_dir`` and report rows and declared columns per table."""
    from marketlens.sources.loading import load_source_tables as load
    return load(spark, source_dir, _job_folder(spark, "source_tables", target_dir, source_dir), fmt)


def run_report_suite(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     parallel: int = 4) -> DataFrame:
    """Run the ten core reports once each into ``<out_dir>/<report>``.

    The source tables are bound once per run and shared by all reports
    (each report plan reads only the columns it needs), and delivered orders are
    joined to their person and item totals once for all reports on them. Up to ``parallel``
    reports run at the same time from separate threads, so Spark overlaps
    their jobs. A report is published with a completion marker after its
    rows are written; on a rerun, reports with a marker are skipped, so a
    stopped suite resumes where it stopped. The marker names the state of the
    source files, so every report runs again once they have changed. Returns one
    row per report with the rows written.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = _job_folder(spark, "report_suite", out_dir, source_dir)
    version = source_version(spark, source_dir)
    t = _tables(spark, source_dir)
    for name in ("orders", "customers", "items", "reviews", "payments", "products", "translation"):
        getattr(t, name)

    info = {name: {"report": name, "source": version} for name in CORE_REPORTS}
    done = {name: sinks.completed_rows(spark, f"{root}/{name}", info[name]) for name in CORE_REPORTS}
    if None in done.values():
        t.purchases = materialize(purchases(t))

    def run(name: str) -> tuple[str, int]:
        plan, sort = CORE_REPORTS[name]
        if done[name] is not None:
            return name, done[name]
        return name, sinks.publish_complete(plan(t).orderBy(*sort()), f"{root}/{name}", info[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(run, CORE_REPORTS))
    if t.purchases is not None:
        discard(t.purchases)
    return spark.createDataFrame(counts, "report string, rows bigint")


def streaming_daily_revenue(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Daily delivered item revenue maintained from the item table read as a stream."""
    from marketlens.streaming import reports as streams
    return streams.daily_revenue(spark, source_dir, folder)


def streaming_review_scores_by_day(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Daily review counts and mean score maintained from the review table read as a stream."""
    from marketlens.streaming import reports as streams
    return streams.review_scores_by_day(spark, source_dir, folder)


def streaming_new_persons_by_month(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Persons per first delivered purchase month maintained from the order table read as a stream."""
    from marketlens.streaming import reports as streams
    return streams.new_persons_by_month(spark, source_dir, folder)


def streaming_hourly_orders(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Orders and item value per purchase hour maintained from the order table read as a stream."""
    from marketlens.streaming import reports as streams
    return streams.hourly_orders(spark, source_dir, folder)


def rfm_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons clustered by k-means on scaled recency, frequency and spend."""
    from marketlens.plans import models
    return models.rfm_kmeans_segments(_tables(spark, source_dir))


def low_review_classifier(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Probability of a low review per delivered order; the model is saved under ``model_dir``."""
    from marketlens.plans import models
    return models.low_review_classifier(_tables(spark, source_dir),
                                        _job_folder(spark, "models/low_review_classifier", model_dir, source_dir))


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month item demand forecast per category."""
    from marketlens.plans import models
    return models.category_demand_forecast(_tables(spark, source_dir))


def repurchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of another delivered order within 90 days of each person's latest."""
    from marketlens.plans import models
    return models.repurchase_propensity(_tables(spark, source_dir))


def review_text_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores predicted from review text."""
    from marketlens.plans import models
    return models.review_text_score_model(_tables(spark, source_dir))
