"""NPS and detractor recovery targets by customer spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, floor, when

from tillvoice.catalog import query
from tillvoice.functions.identifiers import response_store_id
from tillvoice.functions.scoring import count_classes, is_class, nps, sum_counts
from tillvoice.operators.ranking import top_n_per_key
from tillvoice.operators.timelines import Timeline, total
from tillvoice.plans.core.orders import compute_customer_spend
from tillvoice.plans.core.responses import (
    filter_customer_answers,
    get_latest_answers,
    get_rated_responses,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize

NUM_QUINTILES = 5


def compute_scores_by_quintile(responses: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute NPS per quintile of all customers' `spending`; quintile 0 means no recent spend.

    Quintiles are exact, and ties share a quintile. The number of customers below each amount is a
    running total on a `Timeline`, because a global window would sort every row in a single task.
    """
    counts = responses.groupBy("customer_tax_id").agg(*count_classes())
    is_respondent = col("customer_tax_id").isNotNull() & col("responses").isNotNull()
    counts_by_spend = materialize(
        spend.join(counts, "customer_tax_id", "full")
        .groupBy("spending")
        .agg(
            count("spending").alias("customers"),
            count_if(is_respondent).alias("respondents"),
            *sum_counts(),
        )
        .withColumn("is_ranked", col("spending").isNotNull())
    )
    spend_timeline = Timeline.of(counts_by_spend, "is_ranked", ["spending"])
    total_customers = counts_by_spend.select(F.sum("customers")).scalar()
    quintile = 1 + floor(NUM_QUINTILES * col("below") / total_customers)
    return (
        spend_timeline.look_back(below=total(col("customers")))
        .rows.where(col("responses").isNotNull())
        .withColumn(
            "quintile", when(col("is_ranked"), quintile).otherwise(0).cast("int")
        )
        .groupBy("quintile")
        .agg(F.sum("respondents").alias("respondents"), *sum_counts())
        .withColumn("nps", nps())
    )


def find_recovery_targets(
    survey: DataFrame, spend: DataFrame, settings: Settings, max_per_store: int = 20
) -> DataFrame:
    """Return each store's top spenders among customers who last responded as detractors."""
    answers = filter_customer_answers(survey).where(
        col("customer_tax_id") != settings.walk_in_tax_id
    )
    detractors = (
        get_latest_answers(answers, ["customer_tax_id"])
        .withColumn("store_id", response_store_id())
        .where(is_class("detractor") & col("store_id").isNotNull())
        .join(spend.where(col("spending") > 0), "customer_tax_id")
    )
    sort_order = [desc("spending"), "customer_tax_id"]
    return top_n_per_key(detractors, ["store_id"], sort_order, max_per_store).select(
        "store_id",
        "position",
        "customer_tax_id",
        col("id").alias("response_id"),
        "survey_answered_at",
        "score",
        "spending",
    )


@query
def nps_by_spend_quintile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute NPS by customer spend quintile."""
    sources = Sources.of(spark, source)
    spend = compute_customer_spend(sources.lines, settings, "spending")
    return compute_scores_by_quintile(
        get_rated_responses(sources.survey, settings), spend
    )


@query
def detractor_recovery_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a win-back list of each store's top 20 spenders who last responded as detractors."""
    sources = Sources.of(spark, source)
    spend = compute_customer_spend(sources.lines, settings, "spending")
    return find_recovery_targets(sources.survey, spend, settings)
