"""Distinct counts, quantiles and heavy hitters computed from mergeable summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_index, month_start, seconds_between
from tillvoice.functions.identifiers import line_tax_id
from tillvoice.plans.core.orders import LINE_VALUE_COLUMN
from tillvoice.plans.core.responses import (
    filter_customer_answers,
    deduplicate_responses,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

# A HyperLogLog sketch with 2^14 registers takes 8 KB and has a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_distinct_customers(
    survey: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate distinct customers per class for each month and the trailing `window_months`.

    Answers are scanned once to build one sketch per month and class. The trailing estimate is the
    union of those sketches, including the current month's.
    """
    trailing_window = (
        Window.partitionBy("classification")
        .orderBy(month_index("month"))
        .rangeBetween(1 - window_months, 0)
    )
    return (
        filter_customer_answers(survey)
        .groupBy(month_start("survey_answered_at").alias("month"), "classification")
        .agg(hll_sketch_agg("customer_tax_id", HLL_PRECISION).alias("sketch"))
        .withColumn("trailing_sketch", hll_union_agg("sketch").over(trailing_window))
        .select(
            "month",
            "classification",
            hll_sketch_estimate("sketch").alias("month_customers"),
            hll_sketch_estimate("trailing_sketch").alias("trailing_customers"),
        )
    )


def _quantile_aggregates(column: str, probabilities: dict[str, float]) -> list[Column]:
    """Build aggregate expressions for the named quantiles of `column`, sharing one sketch."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_ticket_quantiles(lines: DataFrame) -> DataFrame:
    """Return the exact order count and approximate quantiles of order totals per month."""
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
    return (
        lines.dropna(subset=["order_id", "order_date", LINE_VALUE_COLUMN])
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("ordered_at"),
            F.sum(LINE_VALUE_COLUMN).cast("double").alias("total"),
        )
        .groupBy(month_start("ordered_at").alias("month"))
        .agg(count("*").alias("orders"), *_quantile_aggregates("total", probabilities))
    )


def estimate_delay_quantiles(survey: DataFrame) -> DataFrame:
    """Estimate quantiles of the order-to-answer delay in seconds, per order month and journey."""
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    delays = deduplicate_responses(
        survey.where(col("survey_answered_at") >= col("order_created_at")),
        month_start("order_created_at").alias("order_month"),
        "journey",
        seconds_between("order_created_at", "survey_answered_at").alias("delay"),
    )
    return delays.groupBy("order_month", "journey").agg(
        count("*").alias("responses"), *_quantile_aggregates("delay", probabilities)
    )


def find_heavy_hitter_tax_ids(
    lines: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return tax ids that appear on at least 1 / `share_denominator` of the lines with a tax id.

    Partial aggregation collapses frequent ids before the shuffle, so exact counts are cheap enough
    that no sketch is needed.
    """
    counts = (
        lines.select(line_tax_id().alias("tax_id"))
        .where(col("tax_id").isNotNull())
        .groupBy("tax_id")
        .agg(count("*").alias("line_estimate"))
    )
    return counts.withColumn(
        "total_lines", counts.select(F.sum("line_estimate")).scalar()
    ).where(col("line_estimate") * share_denominator >= col("total_lines"))


@query
def approx_distinct_respondents(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct respondents per class for each month and the trailing 12 months."""
    return estimate_distinct_customers(Sources.of(spark, source).survey)


@query
def approx_ticket_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly quantiles of order totals to show the spread around the average ticket."""
    return estimate_ticket_quantiles(Sources.of(spark, source).lines)


@query
def approx_answer_delay(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate answer delay quantiles per journey and order month to help choose the cutoff."""
    return estimate_delay_quantiles(Sources.of(spark, source).survey)


@query
def heavy_tax_ids(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find tax ids with an implausible share of order lines, such as walk-in placeholders."""
    return find_heavy_hitter_tax_ids(Sources.of(spark, source).lines)
