"""Audit the effects of the journey filter, the late-answer cutoff and the deduplication key."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    last_day,
    lit,
    month,
    struct,
    to_date,
    when,
    year,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.scoring import class_value, is_rated, percent
from tillvoice.plans.core.responses import (
    RECENCY_COLUMNS,
    is_before_cutover,
    cutoff_day,
    apply_date_rules,
    deduplicate_responses,
    is_store_journey,
    get_latest_answers,
    passes_date_rules,
    reason_key,
    ref_date,
    store_rows,
    is_within_cutoff,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

# The commonly quoted cutoff, as a day of the following month.
NOMINAL_CUTOFF_DAY = 7


def compute_monthly_journey_shares(survey: DataFrame, settings: Settings) -> DataFrame:
    """Return each journey label's monthly share of answers, `kept` flag and first month seen."""
    month_total = F.sum("responses").over(Window.partitionBy("month"))
    return (
        deduplicate_responses(
            survey, month_start("survey_answered_at").alias("month"), "journey"
        )
        .groupBy("month", "journey")
        .agg(count("*").alias("responses"))
        .select(
            "*",
            percent("responses", month_total).alias("share_pct"),
            is_store_journey(settings).alias("kept"),
            F.min("month").over(Window.partitionBy("journey")).alias("first_month"),
        )
    )


def trace_date_rules(survey: DataFrame, settings: Settings) -> DataFrame:
    """Return each deduplicated answer with every date that the date rules read or derive."""
    uses_answer_date = is_before_cutover(settings)
    return get_latest_answers(store_rows(survey, settings)).select(
        col("id").alias("response_id"),
        "classification",
        to_date("survey_answered_at").alias("answer_date"),
        to_date("order_created_at").alias("order_date"),
        when(uses_answer_date, "answer").otherwise("order").alias("date_basis"),
        ref_date(settings).alias("ref_date"),
        year(ref_date(settings)).alias("ref_year"),
        month(ref_date(settings)).alias("ref_month"),
        when(uses_answer_date, None)
        .otherwise(cutoff_day(settings))
        .alias("last_accepted_day"),
        coalesce(passes_date_rules(settings), lit(False)).alias("counted"),
    )


def compute_cutoff_effects(survey: DataFrame, settings: Settings) -> DataFrame:
    """Compute the count and NPS of accepted and late deduplicated answers per order month.

    `valid_answers_lost` counts late answers that superseded an on-time answer during deduplication.
    """
    latest_answers = (
        store_rows(survey, settings)
        .groupBy("external_id", reason_key())
        .agg(
            F.max(struct(*RECENCY_COLUMNS, "order_created_at", "classification")).alias(
                "latest"
            ),
            bool_or(passes_date_rules(settings)).alias("any_in_time"),
        )
        .select("latest.*", "any_in_time")
        .where(~is_before_cutover(settings) & col("order_created_at").isNotNull())
        .withColumn("order_month", month_start("order_created_at"))
    )
    is_accepted = is_within_cutoff(settings)
    nominal_cutoff = date_add(last_day("order_month"), NOMINAL_CUTOFF_DAY)
    is_in_grace_period = is_accepted & (to_date("survey_answered_at") > nominal_cutoff)
    return latest_answers.groupBy("order_month").agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("late"),
        count_if(is_in_grace_period).alias(f"accepted_after_day_{NOMINAL_CUTOFF_DAY}"),
        count_if(~is_accepted & col("any_in_time")).alias("valid_answers_lost"),
        avg(when(is_accepted, class_value())).alias("accepted_nps"),
        avg(when(~is_accepted, class_value())).alias("late_nps"),
    )


def compare_scores_by_dedup_key(survey: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly metrics for three deduplication keys, with deltas against the report's key."""
    dedup_keys = {
        "id": ["id"],
        "order_reason": ["external_id", reason_key()],
        "order": ["external_id"],
    }
    store_answers = store_rows(survey, settings)
    deduplicated_dfs = (
        apply_date_rules(
            get_latest_answers(store_answers, columns), settings
        ).withColumn("dedup_key", lit(key))
        for key, columns in dedup_keys.items()
    )

    def delta_from_report(column: str) -> Column:
        report_value = when(col("dedup_key") == "order_reason", col(column))
        return col(column) - F.max(report_value).over(Window.partitionBy("month"))

    return (
        reduce(DataFrame.union, deduplicated_dfs)
        .where(is_rated())
        .groupBy("dedup_key", month_start("ref_date").alias("month"))
        .agg(count("*").alias("responses"), avg(class_value()).alias("nps"))
        .withColumns(
            {
                "response_gap": delta_from_report("responses"),
                "nps_gap": delta_from_report("nps"),
            }
        )
    )


@query
def journey_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the journey labels kept and dropped each month, to help detect renamed labels."""
    return compute_monthly_journey_shares(Sources.of(spark, source).survey, settings)


@query
def answer_dating(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explain each answer's reporting month or exclusion, to help resolve store disputes."""
    return trace_date_rules(Sources.of(spark, source).survey, settings)


@query
def cutoff_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count answers excluded by the cutoff per order month, and compare late and accepted NPS."""
    return compute_cutoff_effects(Sources.of(spark, source).survey, settings)


@query
def dedup_key_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare monthly metrics across deduplication keys, to reconcile mismatched tables."""
    return compare_scores_by_dedup_key(Sources.of(spark, source).survey, settings)
