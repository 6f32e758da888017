"""Streaming job that emits one alert per detractor response."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tillvoice.catalog import query
from tillvoice.functions.identifiers import response_store_id, response_tax_id
from tillvoice.functions.scoring import is_class
from tillvoice.operators.joins import skew_join
from tillvoice.operators.skew import estimate_size_bytes
from tillvoice.plans.core.orders import compute_customer_spend
from tillvoice.plans.core.responses import is_store_journey
from tillvoice.plans.core.stores import with_store
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialize, materialized
from tillvoice.streaming.deduplication import deduplicate_stream
from tillvoice.streaming.job import CATCH_UP_POLICY, IngestionPolicy, StreamJob

# Customer spend gets one hash bucket per this many bytes of order lines, up to _MAX_BUCKETS.
_LINE_BYTES_PER_PART = 256 << 20
_MAX_BUCKETS = 4096


def get_new_detractors(survey_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the stream of detractor responses to store surveys, deduplicated by response id."""
    responses_df = survey_df.where(
        is_class("detractor") & is_store_journey(settings)
    ).select(
        col("id").alias("response_id"),
        "survey_answered_at",
        response_store_id().alias("store_id"),
        response_tax_id().alias("customer_tax_id"),
        "score",
        "reason",
    )
    return deduplicate_stream(responses_df, "response_id")


def build_alerts(
    detractors_df: DataFrame, stores_df: DataFrame, spend_df: DataFrame
) -> DataFrame:
    """Enrich a batch from `get_new_detractors` with store details and customer `spending`."""
    # Semi-join first to avoid shuffling the full customer spend table when the batch is small.
    spend_df = spend_df.join(
        detractors_df.select("customer_tax_id").distinct(), "customer_tax_id", "semi"
    )
    enriched_df = with_store(detractors_df, stores_df, "store_name", "region_id")
    return skew_join(
        enriched_df,
        spend_df,
        on="customer_tax_id",
        spread_by="response_id",
        keys_like=detractors_df,
    ).select(
        "response_id",
        "survey_answered_at",
        "store_id",
        "store_name",
        "region_id",
        "customer_tax_id",
        "spending",
        "score",
        "reason",
    )


def _customer_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("customer_tax_id"), lit(num_buckets))


@query
def stream_detractor_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: IngestionPolicy = CATCH_UP_POLICY,
) -> DataFrame:
    """Append one alert per incoming detractor response, with store details and customer spend.

    Spend is computed once at job startup and stored partitioned by a hash of the tax id.
    Each micro-batch reads only the partitions that contain its customers.
    """
    job = StreamJob(spark, source, output_dir, "stream_detractor_alerts", pace)
    lines_df = job.static("order_lines")
    num_buckets = min(
        estimate_size_bytes(lines_df) // _LINE_BYTES_PER_PART + 1, _MAX_BUCKETS
    )
    spend_df = compute_customer_spend(lines_df, settings, "spending").withColumn(
        "part", _customer_bucket(num_buckets)
    )
    spend_df = materialize(spend_df.hint("rebalance", "part"), partition_by="part")
    alerts_table = Table(spark, job.path)

    def write_batch(batch_df: DataFrame, note: dict) -> None:
        # Materialize so the stateful step runs only once, even though the lookups reread the batch.
        with materialized(batch_df) as detractors_df:
            buckets = [
                bucket
                for (bucket,) in detractors_df.select(_customer_bucket(num_buckets))
                .distinct()
                .collect()
            ]
            pruned_spend_df = spend_df.where(col("part").isin(buckets))
            alerts_table.append(
                build_alerts(detractors_df, job.static("dim_store"), pruned_spend_df),
                note,
            )

    return job.maintain(
        alerts_table,
        get_new_detractors(job.feed("survey_responses"), settings),
        write_batch,
    )
