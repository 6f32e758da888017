"""Cleaning of raw survey rows.

Step order matters: rows are filtered, then deduplicated, and only then validated against the
date rules. A newer answer therefore supersedes an older one even if it misses the cutoff itself.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    isnull,
    lit,
    lower,
    to_date,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start, timestamp_ntz_literal
from tillvoice.functions.identifiers import response_store_id, response_tax_id
from tillvoice.functions.scoring import is_rated
from tillvoice.functions.text import trim_whitespace
from tillvoice.operators.ranking import desc_nulls_last, first_per_key
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

# Sentinel value used for a null reason during deduplication.
NO_REASON = "no_reason"
# Deduplication key columns (order and reason) in the output of `to_keyed_responses`.
DEDUP_KEYS = ("external_id", "reason_key")
# Deduplication keeps the answer with the highest values in these columns per order and reason.
RECENCY_COLUMNS = ("survey_answered_at", "id")


def is_store_journey(settings: Settings) -> Column:
    """Check whether a row's journey label marks a store survey. The result is never null."""
    marker_matches = (
        col("journey").contains(marker) for marker in settings.journey_markers
    )
    return col("journey").isNotNull() & reduce(operator.or_, marker_matches)


def is_placeholder_store(settings: Settings) -> Column:
    return lower(trim_whitespace(col("store_ref"))).isin(*settings.placeholder_stores)


def store_filters(settings: Settings) -> dict[str, Column]:
    """Return the filters applied before deduplication, in order, keyed by rejection reason."""
    return {
        "journey": is_store_journey(settings),
        "no_store_ref": col("store_ref").isNotNull(),
        "no_classification": col("classification").isNotNull(),
        "placeholder_store": ~is_placeholder_store(settings),
    }


def reason_key() -> Column:
    return coalesce("reason", lit(NO_REASON))


def is_before_cutover(settings: Settings) -> Column:
    return col("survey_answered_at") < timestamp_ntz_literal(settings.cutover_date)


def cutoff_day(settings: Settings) -> Column:
    """Return the last valid answer date: `cutoff_days` after the first day of the order's month.

    With 37 days, this ranges from the 7th of the next month (after a 31-day month) to the 10th.
    """
    return date_add(month_start("order_created_at"), settings.cutoff_days)


def is_within_cutoff(settings: Settings) -> Column:
    return to_date("survey_answered_at") <= cutoff_day(settings)


def passes_date_rules(settings: Settings) -> Column:
    """Check an answer's dates. A missing required date yields null, which filters the row out."""
    return is_before_cutover(settings) | is_within_cutoff(settings)


def ref_date(settings: Settings) -> Column:
    """Return the reporting date: the answer date before the cutover, otherwise the order date."""
    pre_cutover_time = when(is_before_cutover(settings), col("survey_answered_at"))
    return to_date(pre_cutover_time.otherwise(col("order_created_at")))


def store_rows(survey: DataFrame, settings: Settings) -> DataFrame:
    """Filter raw rows to classified store survey answers, excluding placeholder stores."""
    return survey.where(reduce(operator.and_, store_filters(settings).values()))


def get_latest_answers(
    answers: DataFrame, keys: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return the latest raw answer per order and reason, or per `keys` if given.

    All rows with a null order id are treated as one order.
    """
    return first_per_key(
        answers,
        keys or ["external_id", reason_key()],
        desc_nulls_last(*RECENCY_COLUMNS),
    )


def response_columns(settings: Settings) -> list[Column]:
    """Return the expressions that project a raw row to the cleaned response schema."""
    return [
        col("id").alias("response_id"),
        ref_date(settings).alias("ref_date"),
        col("survey_answered_at"),
        col("order_created_at"),
        col("external_id"),
        response_store_id().alias("store_id"),
        response_tax_id().alias("customer_tax_id"),
        col("classification"),
        col("score"),
        col("reason"),
        col("comment"),
    ]


def apply_date_rules(answers: DataFrame, settings: Settings) -> DataFrame:
    """Filter deduplicated raw `answers` by the date rules and return them as cleaned responses."""
    return answers.where(passes_date_rules(settings)).select(
        *response_columns(settings)
    )


def to_keyed_responses(answers: DataFrame, settings: Settings) -> DataFrame:
    """Convert deduplicated raw `answers` to responses with `DEDUP_KEYS`, skipping the date rules.

    Stored tables also need answers that miss the cutoff, to delete the rows they supersede.
    """
    return answers.select(*response_columns(settings), reason_key().alias("reason_key"))


def clean(survey: DataFrame, settings: Settings) -> DataFrame:
    """Return one valid store response per order and reason, using a single shuffle."""
    return apply_date_rules(get_latest_answers(store_rows(survey, settings)), settings)


def filter_to_report_range(responses: DataFrame, settings: Settings) -> DataFrame:
    """Filter cleaned `responses` to the report's date range."""
    return responses.where(
        col("ref_date").between(settings.report_start, settings.report_end)
    )


def get_rated_responses(survey: DataFrame, settings: Settings) -> DataFrame:
    """Return the cleaned responses that count towards a score, with their reporting `month`."""
    return (
        clean(survey, settings)
        .where(is_rated())
        .withColumn("month", month_start("ref_date"))
    )


def get_reported_responses(survey: DataFrame, settings: Settings) -> DataFrame:
    """Return the rated responses within the report's date range."""
    return filter_to_report_range(get_rated_responses(survey, settings), settings)


def survey_unit_keys() -> list[Column]:
    """Return the keys that group cleaned responses by survey: order id, or response id if null."""
    return [col("external_id"), when(isnull("external_id"), col("response_id"))]


def select_raw_join_keys(survey: DataFrame) -> DataFrame:
    """Select join keys from raw rows so that hot keys can be detected without running `clean`."""
    return survey.select(
        "external_id",
        "classification",
        "reason",
        response_store_id().alias("store_id"),
        response_tax_id().alias("customer_tax_id"),
    )


def deduplicate_responses(survey: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `response_id` and `columns` from raw rows and remove redelivered duplicates.

    Duplicates match in every column, so `distinct` on the selected columns is enough. It uses
    partial hash aggregation before the shuffle, whereas `dropDuplicates` would sort.
    """
    return survey.select(col("id").alias("response_id"), *columns).distinct()


def filter_customer_answers(survey: DataFrame) -> DataFrame:
    """Keep rated raw rows that have an answer time and a customer, and add `customer_tax_id`."""
    return survey.where(
        is_rated()
        & col("customer_ref").isNotNull()
        & col("survey_answered_at").isNotNull()
    ).withColumn("customer_tax_id", response_tax_id())


@query
def clean_responses(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one valid store response per order and reason, with report date, store and tax id."""
    return clean(Sources.of(spark, source).survey, settings)
