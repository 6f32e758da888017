"""Monthly NPS weighted to the gender and age distribution of the customer base.

Respondents with the same gender and age band share a weight, so Spark aggregates them into those
cells first and raking runs on at most 21 rows per month.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillvoice.catalog import query
from tillvoice.functions.demographics import age_band, gender_group
from tillvoice.functions.scoring import class_value
from tillvoice.plans.core.profiles import get_profile_demographics
from tillvoice.plans.core.responses import get_rated_responses
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

MARGIN_COLUMNS = ("gender", "age_band")


def _cell_columns() -> list[Column]:
    return [gender_group().alias("gender"), age_band(col("age")).alias("age_band")]


def build_respondent_cells(responses: DataFrame, demographics: DataFrame) -> DataFrame:
    """Aggregate respondents and `points` per month and cell, and join the marginal targets."""
    population = (
        demographics.groupBy(*_cell_columns())
        .count()
        .select(
            *MARGIN_COLUMNS,
            *(
                F.sum("count").over(Window.partitionBy(m)).alias(f"{m}_target")
                for m in MARGIN_COLUMNS
            ),
        )
    )
    return (
        responses.groupBy("customer_tax_id", "month")
        .agg(count("*").alias("respondents"), F.sum(class_value()).alias("points"))
        .join(demographics.distinct(), "customer_tax_id")
        .groupBy("month", *_cell_columns())
        .agg(F.sum("respondents").alias("respondents"), F.sum("points").alias("points"))
        .join(population, list(MARGIN_COLUMNS))
    )


def rake(cells: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Add a per-respondent `weight` to each cell using iterative proportional fitting per month."""

    def fit_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        weighted_counts = pdf["respondents"].astype(float)
        for margin in MARGIN_COLUMNS * num_iterations:
            weighted_counts *= pdf[f"{margin}_target"] / weighted_counts.groupby(
                pdf[margin]
            ).transform("sum")
        return pdf.assign(weight=weighted_counts / pdf["respondents"])

    output_schema = cells.withColumn("weight", lit(1.0)).schema
    return cells.groupBy("month").applyInPandas(fit_weights, output_schema)


def compute_raked_scores(
    responses: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Compute monthly raw NPS, weighted NPS and effective sample size for profiled respondents."""
    respondents = col("respondents")
    weight = col("weight")
    total_weight = F.sum(weight * respondents)
    return (
        rake(
            build_respondent_cells(
                responses, get_profile_demographics(profiles, settings)
            )
        )
        .groupBy("month")
        .agg(
            F.sum(respondents).alias("respondents"),
            (F.sum("points") / F.sum(respondents)).alias("raw_nps"),
            (F.sum(weight * col("points")) / total_weight).alias("weighted_nps"),
            (total_weight**2 / F.sum(weight**2 * respondents)).alias("effective_size"),
        )
    )


@query
def raked_nps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Adjust monthly NPS for nonresponse bias by raking to the customers' gender and age mix."""
    sources = Sources.of(spark, source)
    return compute_raked_scores(
        get_rated_responses(sources.survey, settings), sources.profiles, settings
    )
