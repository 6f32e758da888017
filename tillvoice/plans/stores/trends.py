"""Store NPS trends over time.

All window functions here run on counts pre-aggregated by store and day or month, so window size
scales with the date range and the number of stores rather than the number of responses.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    unix_date,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_index
from tillvoice.functions.scoring import CRITICAL, class_value, count_classes, nps
from tillvoice.plans.core.responses import get_rated_responses, get_reported_responses
from tillvoice.plans.dashboard.stores import compute_monthly_store_scores
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources


def compute_rolling_scores(responses: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute NPS over the trailing `window_days` for each store and day with responses."""
    rolling_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("ref_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        responses.groupBy("store_id", "ref_date")
        .agg(*count_classes())
        .where(col("store_id").isNotNull())
        .select(
            "store_id",
            "ref_date",
            col("responses").alias("day_responses"),
            *(
                F.sum(c).over(rolling_window).alias(c)
                for c in ("responses", "promoters", "detractors")
            ),
        )
        .withColumn("nps", nps())
    )


def find_critical_streaks(
    monthly_scores: DataFrame, settings: Settings, min_months: int = 2
) -> DataFrame:
    """Find each store's consecutive critical months. A month without responses ends a streak."""
    # Gaps and islands: month index minus row number is constant within a streak and identifies it.
    row_number = F.row_number().over(Window.partitionBy("store_id").orderBy("month"))
    return (
        monthly_scores.where(
            col("store_id").isNotNull() & (col("nps_band") == CRITICAL)
        )
        .withColumn("run", month_index("month") - row_number)
        .groupBy("store_id", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("responses").alias("responses"),
            F.max("region_id").alias("region_id"),
        )
        .where(col("months") >= min_months)
        .withColumn("ongoing", col("last_month") == settings.report_end.replace(day=1))
        .drop("run")
    )


def compute_mix_and_rate_effects(responses: DataFrame) -> DataFrame:
    """Compute each store's contribution to the chain's month-over-month NPS change.

    `mix_effect` comes from the change in its response share and `rate_effect` from the change in
    its NPS. Each is weighted by the other's midpoint, so a month's effects sum to the total change.
    """
    monthly_scores = responses.groupBy("month", "store_id").agg(
        count("*").alias("responses"), avg(class_value()).alias("nps")
    )
    # Each store-month is the current period for its own month and the previous period for the next.
    is_current = col("months_ago") == 0
    is_previous = col("months_ago") == 1
    month_pairs = (
        monthly_scores.withColumn("months_ago", explode(lit([0, 1])))
        .groupBy(add_months("month", "months_ago").alias("month"), "store_id")
        .agg(
            F.sum(when(is_previous, col("responses")).otherwise(0)).alias(
                "previous_responses"
            ),
            F.sum(when(is_current, col("responses")).otherwise(0)).alias("responses"),
            F.max(when(is_previous, col("nps"))).alias("previous_nps"),
            F.max(when(is_current, col("nps"))).alias("nps"),
        )
    )
    shares = {
        share_col: try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("month"))
        )
        for share_col, count_col in (
            ("previous_share", "previous_responses"),
            ("share", "responses"),
        )
    }
    old_share = col("previous_share")
    new_share = col("share")
    old_nps = coalesce("previous_nps", "nps")
    new_nps = coalesce("nps", "previous_nps")
    return (
        month_pairs.withColumns(shares)
        .dropna(subset=list(shares))
        .select(
            "month",
            "store_id",
            "previous_responses",
            "responses",
            ((new_share - old_share) * (old_nps + new_nps) / 2).alias("mix_effect"),
            ((new_nps - old_nps) * (old_share + new_share) / 2).alias("rate_effect"),
        )
    )


@query
def rolling_store_nps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each store's rolling 90-day NPS, which is less noisy than its monthly NPS."""
    return compute_rolling_scores(
        get_rated_responses(Sources.of(spark, source).survey, settings)
    )


@query
def critical_streaks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List stores that stayed in the critical band for two or more consecutive months."""
    sources = Sources.of(spark, source)
    return find_critical_streaks(
        compute_monthly_store_scores(
            get_reported_responses(sources.survey, settings), sources.stores
        ),
        settings,
    )


@query
def nps_mix_shift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose the chain's monthly NPS change into mix and rate effects per store."""
    return compute_mix_and_rate_effects(
        get_rated_responses(Sources.of(spark, source).survey, settings)
    )
