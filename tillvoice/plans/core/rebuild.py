"""Scheduled full refresh of the report and the downstream frequency table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillvoice.catalog import query
from tillvoice.functions.scoring import is_rated
from tillvoice.plans.core.frequency import get_frequency_table, publish_frequency
from tillvoice.plans.core.report import publish_report, get_report_table
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import resolve_output_folder


def rebuild(
    sources: Sources, output_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish both tables and return control totals. Without `settings`, the run time is now.

    Sources are validated before any write, and each table is replaced atomically.
    A run interrupted between the two tables resumes without rebuilding the report, provided
    its settings and sources are unchanged. Any other run rebuilds both.
    """
    settings = settings or Settings()
    sources.check()
    spark = sources.spark
    report_table = get_report_table(spark, output_dir)
    frequency_table = get_frequency_table(spark, output_dir)
    run_metadata = {"settings": repr(settings), "sources": sources.fingerprint()}

    latest_report = report_table.latest()
    can_resume = (
        latest_report is not None
        and run_metadata["sources"] is not None
        and latest_report.note == run_metadata
        and frequency_table.note().get("report_version") != latest_report.version
    )
    if not can_resume:
        publish_report(sources, output_dir, settings, note=run_metadata)
    publish_frequency(
        sources, output_dir, settings, {"report_version": report_table.latest().version}
    )
    return compute_table_totals(report_table.read(), frequency_table.read())


def compute_table_totals(report: DataFrame, frequency: DataFrame) -> DataFrame:
    """Compute control totals for both tables, which reconcile if their `customers` counts match."""
    report_totals = report.agg(
        lit("consolidated_report").alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("response_id").alias("responses"),
        count_distinct(when(is_rated(), col("tax_id"))).alias("customers"),
    )
    frequency_totals = frequency.agg(
        lit("purchase_frequency").alias("table_name"),
        count("*").alias("row_count"),
        coalesce(F.sum("customer_count"), lit(0)).alias("customers"),
    )
    return report_totals.unionByName(frequency_totals, allowMissingColumns=True)


@query
def full_rebuild(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    database: str = "",
) -> DataFrame:
    """Validate the sources, publish the report and frequency tables, and return control totals.

    If `database` is set, both tables are also registered there under their own names.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    totals = rebuild(Sources.checked(spark, source), output_dir, settings)
    if database:
        get_report_table(spark, output_dir).expose(f"{database}.consolidated_report")
        get_frequency_table(spark, output_dir).expose(f"{database}.purchase_frequency")
    return totals
