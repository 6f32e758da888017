"""Cluster bootstrap confidence intervals for monthly NPS, resampling whole surveys.

Rows from one survey share a classification, so treating them as independent makes intervals too
narrow. A survey affects NPS only through its response count and points. Spark builds a histogram
of surveys by those two values, and each resample is one multinomial draw over its few bins. This
is equivalent to resampling the surveys, at a cost that does not grow with their number.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillvoice.catalog import query
from tillvoice.functions.scoring import class_value
from tillvoice.plans.core.responses import get_rated_responses, survey_unit_keys
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

_INTERVAL_SCHEMA = "month date, responses long, units long, nps double, nps_low double, nps_high double"


def build_unit_histogram(responses: DataFrame) -> DataFrame:
    """Count sampling `units` per month for each combination of `responses` and `points`.

    A unit is all responses for one order, or a single response without an order.
    """
    return (
        responses.groupBy("month", *survey_unit_keys())
        .agg(count("*").alias("responses"), F.sum(class_value()).alias("points"))
        .groupBy("month", "responses", "points")
        .agg(count("*").alias("units"))
    )


def bootstrap_score_intervals(
    responses: DataFrame, num_resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Return monthly NPS with a 95% percentile interval, deterministic for a given `seed`."""

    def compute_interval(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        (month,) = key
        histogram = histogram.sort_values(["responses", "points"])
        units, unit_sizes, points = (
            histogram[name].to_numpy() for name in ("units", "responses", "points")
        )
        rng = np.random.default_rng([seed, month.toordinal()])
        draws = rng.multinomial(units.sum(), units / units.sum(), size=num_resamples)
        low, high = np.percentile((draws @ points) / (draws @ unit_sizes), [2.5, 97.5])
        score = (units @ points) / (units @ unit_sizes)
        return pd.DataFrame(
            [(month, units @ unit_sizes, units.sum(), score, low, high)]
        )

    return (
        build_unit_histogram(responses)
        .groupBy("month")
        .applyInPandas(compute_interval, _INTERVAL_SCHEMA)
    )


@query
def nps_bootstrap_interval(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    seed: int = 0,
) -> DataFrame:
    """Estimate a 95% confidence interval for monthly NPS, clustering responses by survey."""
    return bootstrap_score_intervals(
        get_rated_responses(Sources.of(spark, source).survey, settings), seed=seed
    )
