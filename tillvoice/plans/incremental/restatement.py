"""Restatements of monthly metrics after month end."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count_if, isnull, lead, when

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.scoring import class_value, is_rated
from tillvoice.plans.core.responses import (
    DEDUP_KEYS,
    filter_to_report_range,
    get_latest_answers,
    passes_date_rules,
    reason_key,
    ref_date,
    store_rows,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources


def get_month_end_answers(survey: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest raw answer for each order, reason and answer month.

    Each answer is valid from the end of `answer_month` until it is superseded in the month
    `displaced_in`, which is null for current answers. This yields every month-end snapshot in a
    single pass instead of rerunning the cleaning for each month.
    """
    answers = store_rows(survey, settings).withColumns(
        {"reason_key": reason_key(), "answer_month": month_start("survey_answered_at")}
    )
    version_window = Window.partitionBy(*DEDUP_KEYS).orderBy("answer_month")
    latest_answers = get_latest_answers(
        answers.dropna(subset="answer_month"), [*DEDUP_KEYS, "answer_month"]
    )
    return latest_answers.withColumn(
        "displaced_in", lead("answer_month").over(version_window)
    )


def compute_restatements(survey: DataFrame, settings: Settings) -> DataFrame:
    """Compare month-end and current response counts and NPS, with additions and withdrawals."""
    responses = (
        get_month_end_answers(survey, settings)
        .where(passes_date_rules(settings) & is_rated())
        .withColumn("ref_date", ref_date(settings))
        .withColumn("month", month_start("ref_date"))
    )
    month = col("month")
    is_current = isnull("displaced_in")
    valid_at_month_end = (col("answer_month") <= month) & (
        is_current | (col("displaced_in") > month)
    )
    return (
        filter_to_report_range(responses, settings)
        .where(valid_at_month_end | is_current)
        .groupBy("month")
        .agg(
            count_if(valid_at_month_end).alias("first_responses"),
            count_if(is_current).alias("final_responses"),
            count_if(~valid_at_month_end).alias("added"),
            count_if(~is_current).alias("withdrawn"),
            avg(when(valid_at_month_end, class_value())).alias("first_nps"),
            avg(when(is_current, class_value())).alias("final_nps"),
        )
    )


@query
def nps_restatement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how late and resubmitted answers have changed each month's NPS since month end."""
    return compute_restatements(Sources.of(spark, source).survey, settings)
