"""Standardised reason analyses: rankings, NPS impact, co-occurrence and taxonomy changes.

A response can have several standardised reasons. When they are exploded, the first is flagged so
that a single pass yields both the per-reason and the total response counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnull,
    posexplode,
    row_number,
    size,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.scoring import is_class, percent
from tillvoice.operators.baskets import count_co_occurrences
from tillvoice.plans.core.reasons import (
    distinct_reasons,
    distinct_reason_groups,
    match_reasons,
)
from tillvoice.plans.core.responses import (
    is_before_cutover,
    get_rated_responses,
    get_reported_responses,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize


def _explode_responses(
    matched: DataFrame, values: Column, output_column: str
) -> DataFrame:
    """Explode `values` into one row per element, setting `is_first` on each response's first row."""
    exploded = matched.drop(output_column).select(
        "*", posexplode(values).alias("place", output_column)
    )
    return exploded.withColumn("is_first", col("place") == 0)


def rank_top_reasons(
    responses: DataFrame, mapping: DataFrame, settings: Settings, max_rank: int = 10
) -> DataFrame:
    """Dense-rank promoter and detractor reasons by response count, keeping ranks up to `max_rank`.

    Unmapped free text makes reason cardinality unbounded, so the window ranks the distinct counts
    instead. Counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    non_neutral = responses.where(is_class("promoter") | is_class("detractor"))
    counts = materialize(
        _explode_responses(
            match_reasons(non_neutral, mapping, settings), distinct_reasons(), "reason"
        )
        .groupBy("classification", "reason")
        .agg(count("*").alias("responses"), count_if("is_first").alias("firsts"))
    )
    class_window = Window.partitionBy("classification")
    top_counts = (
        counts.groupBy("classification", "responses")
        .agg(F.sum("firsts").alias("firsts"))
        .select(
            "classification",
            "responses",
            row_number()
            .over(class_window.orderBy(desc("responses")))
            .alias("reason_rank"),
            percent("responses", F.sum("firsts").over(class_window)).alias("share_pct"),
        )
        .where(col("reason_rank") <= max_rank)
    )
    # Safe to broadcast: at most `max_rank` rows per class.
    return counts.join(broadcast(top_counts), ["classification", "responses"]).select(
        "classification", "reason", "responses", "reason_rank", "share_pct"
    )


def compute_group_contributions(matched: DataFrame) -> DataFrame:
    """Compute the NPS points that promoters add and detractors subtract, per month and reason group.

    A response with several groups is split evenly between them, so the net points sum to the NPS.
    """
    groups = array_distinct("matches.reason_group")
    month_total = F.sum(count_if("is_first")).over(Window.partitionBy("month"))

    def class_points(classification: str) -> Column:
        weight = F.sum(when(is_class(classification), col("weight")).otherwise(0))
        return percent(weight, month_total).alias(f"{classification}_points")

    return (
        _explode_responses(
            matched.withColumn("weight", 1 / size(groups)), groups, "reason_group"
        )
        .groupBy("month", "reason_group")
        .agg(
            count("*").alias("responses"),
            class_points("promoter"),
            class_points("detractor"),
        )
    )


def compare_reasons_across_cutover(matched: DataFrame, settings: Settings) -> DataFrame:
    """Compare each class's reasons before and after the cutover, flagging new and retired ones."""
    periods = {
        "before": is_before_cutover(settings),
        "after": ~is_before_cutover(settings),
    }
    counts = materialize(
        _explode_responses(matched, distinct_reasons(), "reason")
        .groupBy("classification", "reason")
        .agg(
            *(
                count_if(in_period).alias(f"responses_{period}")
                for period, in_period in periods.items()
            ),
            *(
                count_if(in_period & col("is_first")).alias(period)
                for period, in_period in periods.items()
            ),
        )
    )
    totals = counts.groupBy("classification").agg(
        *(F.sum(period).alias(period) for period in periods)
    )
    status = (
        when(col("responses_after") == 0, "retired")
        .when(col("responses_before") == 0, "new")
        .otherwise("both")
    )
    # Safe to broadcast: one row per class.
    return (
        counts.drop(*periods)
        .join(broadcast(totals), "classification")
        .withColumns(
            {
                f"pct_{period}": percent(f"responses_{period}", period)
                for period in periods
            }
        )
        .withColumn("status", status)
        .drop(*periods)
    )


def compute_group_co_occurrence(matched: DataFrame) -> DataFrame:
    """Count reason group pairs that co-occur on an order, per class, and compute their lift."""
    baskets = (
        matched.where(col("external_id").isNotNull())
        .withColumn("reason_group", explode(distinct_reason_groups()))
        .groupBy("external_id", "classification")
        .agg(collect_set("reason_group").alias("groups"))
    )

    def basket_count_where(condition: Column, *keys: str) -> Column:
        basket_count = when(condition, col("baskets"))
        return F.max(basket_count).over(Window.partitionBy("classification", *keys))

    is_self_pair = col("a") == col("b")
    expected_count = col("baskets_a") / col("all_baskets") * col("baskets_b")
    return (
        count_co_occurrences(baskets, "classification", "groups")
        .select(
            "classification",
            col("a").alias("group_a"),
            col("b").alias("group_b"),
            col("baskets").alias("together"),
            basket_count_where(isnull("b")).alias("all_baskets"),
            basket_count_where(is_self_pair, "a").alias("baskets_a"),
            basket_count_where(is_self_pair, "b").alias("baskets_b"),
        )
        .where(col("group_a") < col("group_b"))
        .withColumn("lift", col("together") / expected_count)
        .drop("all_baskets")
    )


def _match_rated_reasons(sources: Sources, settings: Settings) -> DataFrame:
    return match_reasons(
        get_rated_responses(sources.survey, settings), sources.mapping, settings
    )


@query
def top_reasons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten most frequent reasons for promoters and for detractors in the report range."""
    sources = Sources.of(spark, source)
    return rank_top_reasons(
        get_reported_responses(sources.survey, settings), sources.mapping, settings
    )


@query
def reason_group_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each reason group's positive and negative contribution to monthly NPS."""
    return compute_group_contributions(
        _match_rated_reasons(Sources.of(spark, source), settings)
    )


@query
def taxonomy_shift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare standardised reasons across the cutover to check that trends remain comparable."""
    return compare_reasons_across_cutover(
        _match_rated_reasons(Sources.of(spark, source), settings), settings
    )


@query
def reason_pairs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the pairs of reason groups that co-occur on the same order."""
    return compute_group_co_occurrence(
        _match_rated_reasons(Sources.of(spark, source), settings)
    )
