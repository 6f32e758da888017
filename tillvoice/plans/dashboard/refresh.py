"""Refresh all dashboard tables in one run.

Run separately, each query would clean the raw survey again. Cleaning it once lets the tables share
a single large shuffle and ensures that they are all built from the same responses.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.scoring import is_rated
from tillvoice.plans.core.customers import Customers
from tillvoice.plans.core.responses import clean, filter_to_report_range
from tillvoice.plans.dashboard.demographics import (
    build_day_age_grid,
    compute_gender_age_scores,
)
from tillvoice.plans.dashboard.frequency import compute_frequency_scores
from tillvoice.plans.dashboard.periods import (
    compute_monthly_trend,
    compute_period_scores,
)
from tillvoice.plans.dashboard.stores import (
    compute_month_over_month,
    compute_monthly_region_scores,
    compute_regional_scores,
    count_classes_by_store,
    get_top_and_bottom_stores,
    compute_monthly_store_scores,
    compute_store_type_scores,
)
from tillvoice.plans.feedback.reasons import rank_top_reasons
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialize, resolve_output_folder

_REQUIRED_COLUMNS = (
    "response_id",
    "ref_date",
    "store_id",
    "customer_tax_id",
    "classification",
    "reason",
)


def build_dashboard_tables(
    sources: Sources, customers: Customers, settings: Settings
) -> dict[str, DataFrame]:
    """Build a DataFrame for each dashboard table, keyed by the name of its standalone query."""
    cleaned = materialize(
        filter_to_report_range(clean(sources.survey, settings), settings)[
            _REQUIRED_COLUMNS
        ]
    )
    rated = cleaned.where(is_rated()).withColumn("month", month_start("ref_date"))
    monthly_scores = materialize(compute_monthly_store_scores(rated, sources.stores))
    store_counts = materialize(count_classes_by_store(rated, sources.stores))
    return {
        "nps_period": compute_period_scores(rated),
        "nps_monthly_trend": compute_monthly_trend(rated, settings),
        "nps_by_store_month": monthly_scores,
        "nps_variance": compute_month_over_month(monthly_scores),
        "nps_by_region_month": compute_monthly_region_scores(monthly_scores),
        "top_bottom_stores": get_top_and_bottom_stores(store_counts),
        "nps_by_store_type": compute_store_type_scores(store_counts),
        "nps_by_region_district": compute_regional_scores(store_counts),
        "nps_by_gender_age": compute_gender_age_scores(rated, customers.traits),
        "spine_coverage": build_day_age_grid(cleaned, customers.traits, settings),
        "nps_by_purchase_frequency": compute_frequency_scores(rated, customers.spend),
        "top_reasons": rank_top_reasons(rated, sources.mapping, settings),
    }


def publish_named(
    output_dir: str,
    database: str,
    name: str,
    rows: DataFrame,
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite the table `name` with `rows`, and register it in `database` if one is given."""
    table = Table(rows.sparkSession, f"{output_dir}/{name}", partition_by)
    stored = table.replace(rows)
    if database:
        table.expose(f"{database}.{name}")
    return stored


@query
def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    database: str = "",
) -> DataFrame:
    """Clean the survey once, publish every dashboard table and return each table's row count.

    If `database` is given, the tables are also registered there so they can be queried by name.
    """
    sources, output_dir = Sources.checked(spark, source), resolve_output_folder(
        spark, output_dir
    )
    sources.check()
    customers = Customers.of(sources.profiles, sources.lines, settings)
    row_counts = [
        publish_named(output_dir, database, name, df).select(lit(name), count("*"))
        for name, df in build_dashboard_tables(sources, customers, settings).items()
    ]
    return reduce(DataFrame.union, row_counts).toDF("table_name", "row_count")
