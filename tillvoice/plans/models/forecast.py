"""Forecast each store's NPS for the next quarter using credibility weighting.

Follows the Bühlmann-Straub model. A store's own history is weighted by the strength of its signal
relative to sampling noise. The remaining weight goes to the expected score for its region and tier.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, try_divide, when

from tillvoice.catalog import query
from tillvoice.functions.dates import add_months, validate_month_start, days_between
from tillvoice.functions.scoring import class_value
from tillvoice.plans.core.responses import get_rated_responses, survey_unit_keys
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize

PEER_GROUP_COLUMNS = ("region_id", "store_type")
# An answer of this age has half the weight of a new one.
HALF_LIFE_DAYS = 365


def build_store_histories(responses: DataFrame, start: date, end: date) -> DataFrame:
    """Aggregate each store's history before `start` and its actual NPS over [`start`, `end`).

    `level` and `variance` are the recency-weighted mean and variance of its answers. `surveys` is
    the effective sample size, since rows from the same survey are not independent.
    """
    is_past = col("ref_date") < start
    age_days = days_between("ref_date", lit(start))
    weight = when(is_past, HALF_LIFE_DAYS / (HALF_LIFE_DAYS + age_days))
    sum_exprs = {
        "history_responses": is_past.cast("int"),
        "weight": weight,
        "points": weight * class_value(),
        "squares": weight * class_value() ** 2,
        "actual_responses": (~is_past).cast("int"),
        "actual_points": when(~is_past, class_value()),
    }
    weighted_mean = F.sum("points") / F.sum("weight")
    return (
        responses.where(col("store_id").isNotNull() & (col("ref_date") < end))
        .groupBy("store_id", *survey_unit_keys())
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .groupBy("store_id")
        .agg(
            F.sum("history_responses").alias("history_responses"),
            weighted_mean.alias("level"),
            (F.sum("squares") / F.sum("weight") - weighted_mean**2).alias("variance"),
            (F.sum("weight") ** 2 / F.sum(col("weight") ** 2)).alias("surveys"),
            F.sum("actual_responses").alias("actual_responses"),
            try_divide(F.sum("actual_points"), F.sum("actual_responses")).alias(
                "actual_nps"
            ),
        )
        .where(col("history_responses") > 0)
    )


def _credibility_weight(stores: DataFrame) -> Column:
    """Return the weight, from 0 to 1, of a store's own `level` against its `expected` score.

    Between-store variance is estimated from the squared residuals, less the sampling noise.
    """
    sample_size = col("surveys")
    residual = col("level") - col("expected")
    within_expr = try_divide(
        F.sum(sample_size * col("variance")), F.sum(sample_size - 1)
    )
    between_expr = (
        F.sum(sample_size * residual**2) - count("*") * within_expr
    ) / F.sum(sample_size)
    within_var, between_var = (
        max(value or 0.0, 0.0)
        for value in stores.select(within_expr, between_expr).first()
    )
    return (
        sample_size * between_var / (sample_size * between_var + within_var)
        if between_var
        else lit(0.0)
    )


def forecast_scores(histories: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `forecast_nps` to the output of `build_store_histories`."""
    df = materialize(
        histories.join(
            stores.select("store_id", *PEER_GROUP_COLUMNS), "store_id", "left"
        )
    )
    level = col("level")
    expected = col("expected")
    (global_mean,) = df.select(F.sum(col("surveys") * level) / F.sum("surveys")).first()
    df = df.withColumn("expected", lit(global_mean).cast("double"))
    credibility = _credibility_weight(df)
    for group_column in PEER_GROUP_COLUMNS:
        peer_window = Window.partitionBy(group_column)
        # The 1 is a pseudo-count with zero residual, shrinking small groups towards the global mean.
        group_effect = F.sum(credibility * (level - expected)).over(peer_window) / (
            F.sum(credibility).over(peer_window) + 1
        )
        df = df.withColumn("expected", expected + group_effect)
    forecast = expected + _credibility_weight(df) * (level - expected)
    clipped_forecast = greatest(lit(-100.0), least(lit(100.0), forecast))
    return df.select(*histories.columns, clipped_forecast.alias("forecast_nps"))


@query
def store_nps_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    quarter: date = date(2026, 10, 1),
) -> DataFrame:
    """Forecast each store's NPS for a quarter, using shrinkage to handle small samples."""
    sources = Sources.of(spark, source)
    end = add_months(validate_month_start(quarter), 3)
    histories = build_store_histories(
        get_rated_responses(sources.survey, settings), quarter, end
    )
    return forecast_scores(histories, sources.stores).select(
        "store_id",
        "history_responses",
        "forecast_nps",
        "actual_responses",
        "actual_nps",
    )
