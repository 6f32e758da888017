"""Purchase frequency of promoters, neutrals and detractors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillvoice.catalog import query
from tillvoice.functions.scoring import is_rated
from tillvoice.operators.ranking import desc_nulls_last, first_per_key
from tillvoice.plans.core.orders import compute_trailing_spend
from tillvoice.plans.core.profiles import get_current_profiles
from tillvoice.plans.core.report import publish_report, get_report_table
from tillvoice.plans.core.responses import clean, filter_to_report_range
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import resolve_output_folder

# Inclusive order count range per band. Any other count, including zero, falls in the last band.
FREQUENCY_BANDS = {"1x": (1, 1), "2-3x": (2, 3), "4-6x": (4, 6)}
LAST_FREQUENCY_BAND = "7x or more"


def frequency_band(order_count: Column) -> Column:
    bands = (
        when(order_count.between(*bounds), name)
        for name, bounds in FREQUENCY_BANDS.items()
    )
    return coalesce(*bands, lit(LAST_FREQUENCY_BAND))


def get_latest_classes(report: DataFrame) -> DataFrame:
    """Return the class of the latest rated response for each report customer with a profile."""
    rated = report.where(col("tax_id").isNotNull() & is_rated())
    latest = first_per_key(
        rated, ["tax_id"], desc_nulls_last("date_modified", "response_id")
    )
    return latest.select("tax_id", "classification")


def compute_customer_frequencies(report: DataFrame, spend: DataFrame) -> DataFrame:
    """Return the latest class, trailing order count and frequency band per report customer."""
    order_count = coalesce("order_count", lit(0))
    return (
        get_latest_classes(report)
        .join(spend, "tax_id", "left")
        .select(
            "tax_id",
            "classification",
            order_count.alias("order_count"),
            frequency_band(order_count).alias("frequency_band"),
        )
    )


def compute_frequency_distribution(customers: DataFrame) -> DataFrame:
    """Aggregate `compute_customer_frequencies` output into band counts and shares per class."""
    class_total = F.sum("customer_count").over(Window.partitionBy("classification"))
    customer_pct = (
        col("customer_count") / col("total_customers_by_classification") * 100
    )
    return (
        customers.groupBy("classification", "frequency_band")
        .agg(count("*").alias("customer_count"))
        .withColumn("total_customers_by_classification", class_total)
        .withColumn("customer_pct", F.round(customer_pct, 1))
        # There are at most 12 rows, and a single file preserves the sort order for any reader.
        .coalesce(1)
        .sortWithinPartitions("classification", "frequency_band")
    )


def get_frequency_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/purchase_frequency")


def publish_frequency(
    sources: Sources, output_dir: str, settings: Settings, note: dict | None = None
) -> DataFrame:
    """Overwrite the frequency table using the stored report and return the new contents."""
    report = get_report_table(sources.spark, output_dir).read()
    lines = Sources.checked(sources.spark, sources).lines
    distribution = compute_frequency_distribution(
        compute_customer_frequencies(report, compute_trailing_spend(lines, settings))
    )
    return get_frequency_table(sources.spark, output_dir).replace(distribution, note)


@query
def purchase_frequency(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    reuse_report: bool = False,
) -> DataFrame:
    """Publish the report, then the purchase frequency per class over the last 12 months."""
    sources = Sources.checked(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    if not reuse_report:
        publish_report(sources, output_dir, settings)
    return publish_frequency(sources, output_dir, settings)


@query
def customer_frequency_bands(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest class and order count of each customer counted in the frequency table.

    Reason, store and order time joins are skipped, as they would only duplicate response rows.
    """
    sources = Sources.of(spark, source)
    responses = filter_to_report_range(
        clean(sources.survey, settings), settings
    ).withColumnsRenamed({"customer_tax_id": "tax_id", "ref_date": "date_modified"})
    customers = compute_customer_frequencies(
        responses, compute_trailing_spend(sources.lines, settings)
    )
    return customers.join(
        get_current_profiles(sources.profiles).select("tax_id").distinct(),
        "tax_id",
        "semi",
    )
