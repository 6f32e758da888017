"""Chain-wide NPS over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    grouping,
    lit,
    quarter,
    trunc,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.scoring import (
    COUNT_COLUMNS,
    count_classes,
    fill_null_counts,
    net_promoters,
    rounded_nps,
    nps_columns,
    sum_counts,
)
from tillvoice.plans.core.calendar import generate_report_months
from tillvoice.plans.core.responses import get_reported_responses
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources


def compute_period_scores(responses: DataFrame) -> DataFrame:
    """Compute NPS, store count and customer count per quarter (``2026-Q1``), year and ``all``.

    Responses are pre-aggregated with two grouping sets: quarter and store, and quarter and customer.
    Only those aggregated rows are exploded across the longer periods.
    """
    year = F.year("start").cast("string")
    periods = array(concat(year, lit("-Q"), quarter("start")), year, lit("all"))
    entity_keys = ["store_id", "customer_tax_id"]
    store_level_counts = (
        when(col("by_store"), col(name)).alias(name) for name in COUNT_COLUMNS
    )
    return (
        responses.withColumn("start", trunc("ref_date", "quarter"))
        .groupingSets(
            [["start", column] for column in entity_keys], "start", *entity_keys
        )
        .agg(*count_classes(), (grouping("store_id") == 0).alias("by_store"))
        .select(explode(periods).alias("period"), *entity_keys, *store_level_counts)
        .groupBy("period", *entity_keys)
        .agg(*sum_counts())
        .groupBy("period")
        .agg(
            *sum_counts(),
            count(entity_keys[0]).alias("stores"),
            count(entity_keys[1]).alias("customers")
        )
        .select("period", *COUNT_COLUMNS, *nps_columns(), "stores", "customers")
    )


def compute_monthly_trend(responses: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly and year-to-date NPS for every report month, including empty months."""
    counts = responses.groupBy("month").agg(*count_classes())
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    ytd_nps = rounded_nps(
        F.sum(net_promoters()).over(ytd_window), F.sum("responses").over(ytd_window)
    )
    return (
        generate_report_months(responses.sparkSession, settings)
        .join(counts, "month", "left")
        .select("month", *fill_null_counts())
        .select("*", *nps_columns(), ytd_nps.alias("ytd_nps"))
    )


@query
def nps_period(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the headline NPS for each quarter, each year and the whole report range."""
    return compute_period_scores(
        get_reported_responses(Sources.of(spark, source).survey, settings)
    )


@query
def nps_monthly_trend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute chain-wide monthly and year-to-date NPS, including months with no data."""
    return compute_monthly_trend(
        get_reported_responses(Sources.of(spark, source).survey, settings), settings
    )
