"""Backfill monthly partitions of the stored report to include late-arriving answers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillvoice.catalog import query
from tillvoice.functions.dates import (
    validate_month_start,
    month_start,
    timestamp_ntz_literal,
)
from tillvoice.functions.identifiers import line_tax_id, profile_tax_id
from tillvoice.operators.sieves import apply_bloom_filter
from tillvoice.plans.core.customers import Customers
from tillvoice.plans.core.report import Scope, report_rows, get_report_table
from tillvoice.plans.core.responses import (
    DEDUP_KEYS,
    clean,
    select_raw_join_keys,
    reason_key,
    ref_date,
    store_rows,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize, resolve_output_folder


def publish_report_as_of(
    sources: Sources, output_dir: str, as_of_date: date, settings: Settings
) -> None:
    """Publish the report using only answers submitted before `as_of_date`."""
    answers = sources.survey.where(
        col("survey_answered_at") < timestamp_ntz_literal(as_of_date)
    )
    report = report_rows(clean(answers, settings), sources, settings)
    get_report_table(sources.spark, output_dir).replace(report)


def backfill(
    sources: Sources, output_dir: str, months: Sequence[date], settings: Settings
) -> None:
    """Atomically overwrite only the partitions for `months`, given as month start dates."""
    months = [validate_month_start(month) for month in months]
    report = build_report_for_months(
        Sources.checked(sources.spark, sources), months, settings
    )
    get_report_table(sources.spark, output_dir).replace_partitions(report, months)


def build_report_for_months(
    sources: Sources, months: Sequence[date], settings: Settings
) -> DataFrame:
    """Build the report rows for `months`, Bloom-filtering the sources by key before shuffling.

    The sources cannot be filtered by date: an answer may be superseded by one from another month,
    and order timestamps and customer spend can fall in any month.
    """
    answers = store_rows(sources.survey, settings)
    join_keys = select_raw_join_keys(
        answers.where(month_start(ref_date(settings)).isin(*months))
    )
    join_keys = materialize(join_keys.withColumn("reason_key", reason_key()))
    candidate_answers = apply_bloom_filter(
        answers, ["external_id", reason_key()], join_keys, DEDUP_KEYS
    )
    responses = clean(candidate_answers, settings).where(
        month_start("ref_date").isin(*months)
    )

    # Keep every version of each matching cpf: a later one with another tax id supersedes the match.
    candidate_profiles = apply_bloom_filter(
        sources.profiles, [profile_tax_id()], join_keys, ["customer_tax_id"]
    )
    scope = Scope(
        join_keys,
        Customers.of(
            apply_bloom_filter(
                sources.profiles, ["customer_cpf"], candidate_profiles, ["customer_cpf"]
            ),
            apply_bloom_filter(
                sources.lines, [line_tax_id()], join_keys, ["customer_tax_id"]
            ),
            settings,
        ),
        order_lines=apply_bloom_filter(
            sources.lines, ["order_id"], join_keys, ["external_id"]
        ),
    )
    return report_rows(responses, sources, settings, scope)


def compute_monthly_totals(report: DataFrame) -> DataFrame:
    """Count report rows, distinct responses and distinct detractors per month."""
    return (
        report.groupBy("month", "response_id", "detractors")
        .agg(count("*").alias("report_rows"))
        .groupBy("month")
        .agg(
            F.sum("report_rows").alias("report_rows"),
            count("*").alias("responses"),
            F.sum("detractors").alias("detractors"),
        )
    )


@query
def report_month_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    months: Sequence[date] = (date(2026, 11, 1), date(2026, 12, 1)),
    first_published: date = date(2026, 12, 1),
) -> DataFrame:
    """Backfill only the selected months of the stored report and return totals for every month.

    If no report exists yet, an initial one is published as of `first_published`.
    """
    sources = Sources.checked(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    report_table = get_report_table(spark, output_dir)
    if report_table.latest() is None:
        publish_report_as_of(sources, output_dir, first_published, settings)
    backfill(sources, output_dir, months, settings)
    return compute_monthly_totals(report_table.read()).withColumn(
        "rebuilt", col("month").isin(*months)
    )
