"""Publish the report and dashboard tables under catalog names that track the latest version."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from tillvoice.catalog import query
from tillvoice.functions.scoring import is_rated
from tillvoice.plans.core.customers import Customers
from tillvoice.plans.core.frequency import (
    compute_customer_frequencies,
    compute_frequency_distribution,
)
from tillvoice.plans.core.report import publish_report, get_report_table
from tillvoice.plans.dashboard.extract import build_extract
from tillvoice.plans.dashboard.refresh import build_dashboard_tables, publish_named
from tillvoice.plans.dashboard.stores import (
    compute_month_over_month,
    compute_monthly_store_scores,
)
from tillvoice.plans.incremental.backfill import backfill
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize, resolve_output_folder


def publish_derived_tables(
    sources: Sources, spend: DataFrame, output_dir: str, database: str
) -> None:
    """Rebuild the tables derived from the `consolidated_report` registered in `database`."""
    publish = partial(publish_named, output_dir, database)
    report = sources.spark.table(f"{database}.consolidated_report")
    customer_frequencies = compute_customer_frequencies(report, spend)
    publish("purchase_frequency", compute_frequency_distribution(customer_frequencies))
    publish("dashboard_extract", build_extract(report), partition_by="month")
    rated = report.where(is_rated()).select(
        "response_id", "store_id", "month", "classification"
    )
    monthly_scores = publish(
        "nps_by_store_month",
        compute_monthly_store_scores(rated.distinct(), sources.stores),
    )
    publish("nps_variance", compute_month_over_month(monthly_scores))


def compute_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the current row count and control total of the report and each derived table."""
    total_exprs = {
        "consolidated_report": count_distinct("response_id"),
        "purchase_frequency": F.sum("customer_count"),
        "dashboard_extract": F.sum("responses"),
        "nps_by_store_month": F.sum("responses"),
        "nps_variance": F.sum("responses"),
    }
    table_totals = (
        spark.table(f"{database}.{name}").select(
            lit(name), count("*"), zeroifnull(total)
        )
        for name, total in total_exprs.items()
    )
    return reduce(DataFrame.union, table_totals).toDF(
        "table_name", "row_count", "total"
    )


@query
def catalog_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    database: str = "default",
    months: Sequence[date] = (),
    skip_figures: bool = False,
) -> DataFrame:
    """Refresh the report and dashboard tables under stable names and return control totals.

    If `months` is given, only those report partitions are overwritten. Tables derived from the
    report are always rebuilt. The other dashboard tables are rebuilt unless `skip_figures` is set.
    """
    sources = Sources.checked(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    sources.check()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    demographics, spend = Customers.of(sources.profiles, sources.lines, settings)
    # Materialize inputs shared by several tables to avoid recomputing them.
    customers = Customers(
        demographics if skip_figures else materialize(demographics), materialize(spend)
    )
    if months:
        backfill(sources, output_dir, months, settings)
    else:
        publish_report(sources, output_dir, settings, customers=customers)
    get_report_table(spark, output_dir).expose(f"{database}.consolidated_report")
    publish_derived_tables(sources, customers.spend, output_dir, database)
    if not skip_figures:
        for name, df in build_dashboard_tables(sources, customers, settings).items():
            if name not in ("nps_by_store_month", "nps_variance"):
                publish_named(output_dir, database, name, df)
    return compute_control_totals(spark, database)
