"""NPS by customer purchase frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillvoice.catalog import query
from tillvoice.functions.scoring import count_classes, nps_columns, sum_counts
from tillvoice.plans.core.frequency import frequency_band
from tillvoice.plans.core.orders import select_customer_spend, compute_trailing_spend
from tillvoice.plans.core.responses import get_reported_responses
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

NO_ORDERS_BAND = "0x"


def compute_frequency_scores(responses: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute NPS per trailing order count band; responses without a tax id get a null band.

    The frequency table puts customers with no orders in its highest band. That would distort the
    NPS, so they get a separate band here.
    """
    order_count = coalesce("order_count", lit(0))
    band = when(order_count == 0, NO_ORDERS_BAND).otherwise(frequency_band(order_count))
    return (
        responses.groupBy("customer_tax_id")
        .agg(*count_classes())
        .join(select_customer_spend(spend, "order_count"), "customer_tax_id", "left")
        .groupBy(when(col("customer_tax_id").isNotNull(), band).alias("frequency_band"))
        .agg(count("customer_tax_id").alias("customers"), *sum_counts())
        .select("*", *nps_columns())
    )


@query
def nps_by_purchase_frequency(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute NPS by purchase frequency, with a separate band for inactive customers."""
    sources = Sources.of(spark, source)
    spend = compute_trailing_spend(sources.lines, settings)
    return compute_frequency_scores(
        get_reported_responses(sources.survey, settings), spend
    )
