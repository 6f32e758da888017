"""A pre-aggregated extract of the report, so that dashboards can avoid scanning the full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

from tillvoice.catalog import query
from tillvoice.functions.scoring import CLASSES, count_classes
from tillvoice.plans.core.report import publish_report, get_report_table
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import resolve_output_folder

FILTER_COLUMNS = ("month", "region_id", "store_type", "customer_gender", "age_band")
_CUSTOMER_COLUMNS = ("tax_id", "avg_ticket", "spending")


def build_extract(report: DataFrame) -> DataFrame:
    """Aggregate the report by `FILTER_COLUMNS`, counting each response and customer once per group.

    Responses are deduplicated, then aggregated by customer, then by the filter columns. These plain
    groupings avoid the row expansion of a single aggregation with several distinct counts.
    """
    return (
        report.select(
            *FILTER_COLUMNS,
            *_CUSTOMER_COLUMNS,
            "response_id",
            "classification",
            "score",
        )
        .distinct()
        .groupBy(*FILTER_COLUMNS, *_CUSTOMER_COLUMNS)
        .agg(
            *count_classes(),
            F.sum("score").alias("points"),
            count("score").alias("scored"),
        )
        .groupBy(*FILTER_COLUMNS)
        .agg(
            F.sum("responses").alias("responses"),
            *(F.sum(f"{name}s").alias(f"{name}s") for name in CLASSES),
            try_divide(F.sum("points"), F.sum("scored")).alias("mean_score"),
            count("tax_id").alias("customers"),
            avg("avg_ticket").alias("mean_ticket"),
            avg("spending").alias("mean_spending"),
        )
    )


def publish_extract(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rebuild the extract from the stored report, overwrite its table and return it."""
    table = Table(spark, f"{output_dir}/dashboard_extract", partition_by="month")
    return table.replace(build_extract(get_report_table(spark, output_dir).read()))


@query
def dashboard_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    reuse_report: bool = False,
) -> DataFrame:
    """Publish the report, then an extract filterable by month, region, store type, gender and age."""
    output_dir = resolve_output_folder(spark, output_dir)
    if not reuse_report:
        publish_report(Sources.checked(spark, source), output_dir, settings)
    return publish_extract(spark, output_dir)
