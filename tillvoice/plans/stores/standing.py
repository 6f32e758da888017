"""Reliability of store NPS: significance against regional peers and staff response bias."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, sqrt, when

from tillvoice.catalog import query
from tillvoice.functions.scoring import (
    COUNT_COLUMNS,
    count_classes,
    net_promoters,
    percent,
)
from tillvoice.plans.core.responses import get_rated_responses
from tillvoice.plans.dashboard.stores import count_classes_by_store
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def compare_to_peers(counts: DataFrame) -> DataFrame:
    """Compare each store in `count_classes_by_store` output with the pooled rest of its region."""
    region_window = Window.partitionBy("region_id")
    peer_counts = {
        f"peer_{name}": F.sum(name).over(region_window) - col(name)
        for name in COUNT_COLUMNS
    }
    store_nps, store_se_squared = _mean_and_squared_std_error(*map(col, COUNT_COLUMNS))
    peer_nps, peer_se_squared = _mean_and_squared_std_error(*map(col, peer_counts))
    nps_diff = col("nps") - col("peer_nps")
    margin = col("margin")
    verdict = (
        when(nps_diff > margin, "above")
        .when(-nps_diff > margin, "below")
        .otherwise("level")
    )
    return (
        counts.where(col("region_id").isNotNull())
        .withColumns(peer_counts)
        .where((col("responses") >= 2) & (col("peer_responses") >= 2))
        .select(
            "store_id",
            "region_id",
            "responses",
            store_nps.alias("nps"),
            "peer_responses",
            peer_nps.alias("peer_nps"),
            (Z_95 * sqrt(store_se_squared + peer_se_squared)).alias("margin"),
        )
        .withColumn("verdict", verdict)
    )


def _mean_and_squared_std_error(
    promoters: Column, neutrals: Column, detractors: Column, responses: Column
) -> tuple[Column, Column]:
    """Return a sample's NPS and squared standard error (sample variance / sample size)."""
    mean = percent(promoters - detractors, responses)
    sum_squares = (
        promoters * (100 - mean) ** 2
        + neutrals * mean**2
        + detractors * (100 + mean) ** 2
    )
    return mean, sum_squares / (responses - 1) / responses


def compute_staff_influence(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute NPS with and without staff responses for each store that staff have rated.

    A tax id counts as staff if it appears as the `employee_cpf` (staff badge) on any order line.
    """
    staff = (
        lines.select(col("exclusive_physical.employee_cpf").alias("customer_tax_id"))
        .distinct()
        .withColumn("is_staff", lit(True))
    )

    def sum_non_staff(count: Column) -> Column:
        return F.sum(when(isnull("is_staff"), count))

    return (
        responses.groupBy("store_id", "customer_tax_id")
        .agg(*count_classes())
        .join(staff, "customer_tax_id", "left")
        .groupBy("store_id")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum(when(col("is_staff"), col("responses"))).alias("staff_responses"),
            F.count("is_staff").alias("staff_members"),
            percent(F.sum(net_promoters()), F.sum("responses")).alias("nps"),
            percent(
                sum_non_staff(net_promoters()), sum_non_staff(col("responses"))
            ).alias("nps_without_staff"),
        )
        .where(col("store_id").isNotNull() & (col("staff_members") > 0))
    )


@query
def store_vs_region(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether each store's NPS differs significantly from the rest of its region."""
    sources = Sources.of(spark, source)
    return compare_to_peers(
        count_classes_by_store(
            get_rated_responses(sources.survey, settings), sources.stores
        )
    )


@query
def employee_response_bias(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how responses from the chain's own staff affect each store's NPS."""
    sources = Sources.of(spark, source)
    return compute_staff_influence(
        get_rated_responses(sources.survey, settings), sources.lines
    )
