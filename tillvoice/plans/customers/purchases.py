"""Customer purchases shortly before or after a survey response.

Joining responses to purchases on tax id would produce a Cartesian product for the walk-in id.
Day-level metrics instead reduce both sides to a few rows per customer and day, so the number of
days bounds the size of each window partition. Timestamp-level metrics use a `Timeline`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import days_between, month_start
from tillvoice.functions.identifiers import line_tax_id, response_tax_id
from tillvoice.functions.scoring import is_rated, percent
from tillvoice.operators.joins import skew_join
from tillvoice.operators.ranking import desc_nulls_last, top_n_per_key
from tillvoice.operators.timelines import aggregate_events_in_range
from tillvoice.plans.core.orders import get_distinct_order_ids, aggregate_purchases
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize

CUSTOMER_DAY_KEYS = ("customer_tax_id", "day")


def _get_dated_answers(survey: DataFrame, *columns: str) -> DataFrame:
    """Select keys and `columns` from raw rows with a customer and answer time, keeping duplicates."""
    return survey.dropna(subset=["customer_ref", "survey_answered_at"]).select(
        col("id").alias("response_id"),
        response_tax_id().alias("customer_tax_id"),
        to_date("survey_answered_at").alias("day"),
        *columns,
    )


def _get_dated_purchases(lines: DataFrame) -> DataFrame:
    return aggregate_purchases(lines).withColumn("day", to_date("ordered_at"))


def _with_daily_metrics(answers: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Deduplicate the output of `_get_dated_answers` and join it to `daily_metrics`."""
    deduplicated = answers.distinct()
    return skew_join(
        deduplicated,
        daily_metrics,
        on=CUSTOMER_DAY_KEYS,
        spread_by="response_id",
        keys_like=answers,
    )


def compute_spend_before_answers(
    survey: DataFrame, lines: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Aggregate the customer's purchases over the `lookback_days` before each response date."""
    answers = _get_dated_answers(survey)
    customer_window = Window.partitionBy("customer_tax_id").orderBy(unix_date("day"))
    lookback_window = customer_window.rangeBetween(-lookback_days, -1)
    daily_metrics = (
        _get_dated_purchases(lines)
        .unionByName(answers, allowMissingColumns=True)
        .groupBy(*CUSTOMER_DAY_KEYS)
        .agg(
            count("response_id").alias("answers"),
            count("ordered_at").alias("orders"),
            F.sum("total").alias("total"),
            F.max("ordered_at").alias("ordered_at"),
        )
        .select(
            *CUSTOMER_DAY_KEYS,
            "answers",
            zeroifnull(F.sum("orders").over(lookback_window)).alias("order_count"),
            zeroifnull(F.sum("total").over(lookback_window))
            .cast("double")
            .alias("spending"),
            F.max("ordered_at").over(lookback_window).alias("last_order"),
        )
        .where(col("answers") > 0)
    )
    return _with_daily_metrics(answers, daily_metrics).select(
        "response_id",
        "customer_tax_id",
        col("day").alias("answer_date"),
        "order_count",
        "spending",
        try_divide("spending", "order_count").alias("avg_ticket"),
        days_between("last_order", "day").alias("days_since_last_order"),
    )


def infer_likely_orders(
    survey: DataFrame, lines: DataFrame, lookback: timedelta = timedelta(hours=720)
) -> DataFrame:
    """Match each response without a known order to the customer's latest purchase in `lookback`.

    `candidates` counts all purchases in that window, so a high count means a low-confidence match.
    """
    answers = survey.select(
        col("id").alias("response_id"),
        "external_id",
        response_tax_id().alias("customer_tax_id"),
        "survey_answered_at",
    )
    orphans = skew_join(
        answers.distinct(),
        get_distinct_order_ids(lines),
        on="external_id",
        spread_by="response_id",
        how="left_anti",
        keys_like=answers,
    )
    orphans = materialize(orphans)
    return aggregate_events_in_range(
        orphans,
        aggregate_purchases(lines),
        on="customer_tax_id",
        start=col("survey_answered_at") - lookback,
        end=col("survey_answered_at"),
        time=col("ordered_at"),
        latest=["order_id", "ordered_at"],
        keys_like=orphans.select("customer_tax_id").union(lines.select(line_tax_id())),
    ).select(
        "response_id",
        "external_id",
        "customer_tax_id",
        col("events").alias("candidates"),
        "order_id",
        "ordered_at",
    )


def _with_days_to_repurchase(answers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `wait`: the days from a response to the next purchase, excluding the surveyed order.

    At most one purchase is excluded, so if any purchase on a day qualifies, one of that day's last
    two does. Each response only needs to check four of those: two from its own day and the next two.
    """
    latest_first = desc_nulls_last("ordered_at", "order_id")
    last_two_per_day = top_n_per_key(
        _get_dated_purchases(lines), CUSTOMER_DAY_KEYS, latest_first, 2
    ).select(*CUSTOMER_DAY_KEYS, struct("ordered_at", "order_id").alias("purchase"))
    # Each response day gets a row with a null purchase, which sorts before that day's purchases.
    customer_window = Window.partitionBy("customer_tax_id").orderBy("day", "purchase")
    next_purchases = (
        expr(f"lead(purchase, {n}) IGNORE NULLS").over(customer_window)
        for n in (1, 2, 3, 4)
    )
    daily_candidates = (
        last_two_per_day.unionByName(
            answers.select(*CUSTOMER_DAY_KEYS).distinct(), allowMissingColumns=True
        )
        .withColumn("upcoming", array(*next_purchases))
        .where(isnull("purchase"))
    )

    def get_wait_days(purchase: Column) -> Column:
        is_different_order = ~purchase["order_id"].eqNullSafe(col("external_id"))
        is_after_response = purchase["ordered_at"] > col("survey_answered_at")
        return when(
            is_different_order & is_after_response,
            days_between("day", purchase["ordered_at"]),
        )

    wait_days = least(*(get_wait_days(col("upcoming")[i]) for i in range(4)))
    return _with_daily_metrics(answers, daily_candidates).select(
        *answers.columns, wait_days.alias("wait")
    )


def compute_repurchase_rates(
    survey: DataFrame, lines: DataFrame, settings: Settings, window_days: int = 90
) -> DataFrame:
    """Compute the repurchase rate within `window_days`, by response month and NPS class.

    Responses whose window has not fully elapsed by the run date are excluded.
    """
    answers = _get_dated_answers(
        survey, "survey_answered_at", "external_id", "classification"
    ).where(is_rated() & (col("day") <= settings.run_date - timedelta(window_days)))
    wait_days = col("wait")
    return (
        _with_days_to_repurchase(answers, lines)
        .groupBy(month_start("day").alias("month"), "classification")
        .agg(
            count("*").alias("responses"),
            count_if(wait_days <= window_days).alias("returned"),
            percent(count_if(wait_days <= window_days), count("*")).alias(
                "returned_pct"
            ),
            avg(when(wait_days <= window_days, wait_days)).alias("mean_wait_days"),
        )
    )


@query
def spend_at_response(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each respondent's trailing-year spend as of the response date, not the run date."""
    sources = Sources.of(spark, source)
    return compute_spend_before_answers(sources.survey, sources.lines)


@query
def orphan_response_match(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer the likely order for unmatched responses, which charts by order date would drop."""
    sources = Sources.of(spark, source)
    return infer_likely_orders(sources.survey, sources.lines)


@query
def repurchase_after_response(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how often promoters, neutrals and detractors repurchase within 90 days of responding."""
    sources = Sources.of(spark, source)
    return compute_repurchase_rates(sources.survey, sources.lines, settings)
