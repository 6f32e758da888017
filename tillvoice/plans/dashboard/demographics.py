"""NPS by customer demographics.

A tax id can have several profiles, and a response counts once in each segment that any of them
matches. Responses are pre-aggregated per customer, and the counts are added to the customer's
distinct segments. This avoids a distinct over responses and limits join skew from the walk-in id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from tillvoice.catalog import query
from tillvoice.functions.demographics import AGE_BANDS, UNKNOWN_AGE_BAND, age_band
from tillvoice.functions.scoring import (
    count_classes,
    fill_null_counts,
    nps_columns,
    sum_counts,
)
from tillvoice.plans.core.calendar import generate_report_days
from tillvoice.plans.core.profiles import get_profile_demographics
from tillvoice.plans.core.responses import (
    clean,
    filter_to_report_range,
    get_reported_responses,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

# Options in the dashboard's age filter. No response is assigned to the ALL band itself.
GRID_AGE_BANDS = (*AGE_BANDS, "ALL", UNKNOWN_AGE_BAND)


def compute_gender_age_scores(
    responses: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute NPS by gender, by age band, by both and overall; `level` identifies the grouping."""
    counts = responses.groupBy("customer_tax_id").agg(*count_classes())
    cells = _cube_cells(col("customer_gender"), age_band(col("age")))
    return (
        counts.join(demographics.distinct(), "customer_tax_id", "left")
        .select(*counts.columns, inline(cells))
        .distinct()
        .groupBy("level", "customer_gender", "age_band")
        .agg(*sum_counts())
        .select("*", *nps_columns())
    )


def _cube_cells(gender: Column, band: Column) -> Column:
    """Return the cube cell for a gender and age band at each aggregation level."""
    null_value = lit(None)
    levels = {
        "gender_age": (gender, band),
        "gender": (gender, null_value),
        "age": (null_value, band),
        "total": (null_value, null_value),
    }
    cell_type = "struct<level: string, customer_gender: string, age_band: string>"
    return array(
        *(struct(lit(name), *keys).cast(cell_type) for name, keys in levels.items())
    )


def build_day_age_grid(
    responses: DataFrame, demographics: DataFrame, settings: Settings
) -> DataFrame:
    """Count the cleaned `responses` for every report day and age band, filling gaps with zeros."""
    bands = demographics.select(
        "customer_tax_id", age_band(col("age")).alias("age_band")
    ).distinct()
    counts = (
        filter_to_report_range(responses, settings)
        .groupBy("customer_tax_id", "ref_date")
        .agg(*count_classes())
        .join(bands, "customer_tax_id", "left")
        .fillna({"age_band": UNKNOWN_AGE_BAND})
        .groupBy("ref_date", "age_band")
        .agg(*sum_counts())
    )
    return (
        generate_report_days(responses.sparkSession, settings)
        .withColumn("age_band", explode(lit(list(GRID_AGE_BANDS))))
        .join(counts, ["ref_date", "age_band"], "left")
        .select("ref_date", "age_band", *fill_null_counts())
        .select(
            "ref_date", "age_band", "responses", "promoters", "neutrals", "detractors"
        )
    )


@query
def nps_by_gender_age(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute NPS by gender, by age band, by both and overall."""
    sources = Sources.of(spark, source)
    demographics = get_profile_demographics(sources.profiles, settings)
    return compute_gender_age_scores(
        get_reported_responses(sources.survey, settings), demographics
    )


@query
def spine_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count responses on the full grid of report days and age bands, so that charts show gaps."""
    sources = Sources.of(spark, source)
    demographics = get_profile_demographics(sources.profiles, settings)
    return build_day_age_grid(clean(sources.survey, settings), demographics, settings)
