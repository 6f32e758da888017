"""Streaming NPS metrics and alerts computed from survey responses.

Store responses are deduplicated by id only, so re-sent responses are still counted. These
metrics are available before the cleaned figures and can differ from them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, trunc, when, window

from tillvoice.catalog import query
from tillvoice.functions.identifiers import response_store_id
from tillvoice.functions.scoring import count_classes, is_class, is_rated, nps, percent
from tillvoice.operators.ranking import most_frequent
from tillvoice.plans.core.responses import is_store_journey
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.keyed import KeyedTable
from tillvoice.sources.raw import Source
from tillvoice.sources.tables import Table
from tillvoice.streaming.deduplication import deduplicate_stream
from tillvoice.streaming.job import CATCH_UP_POLICY, IngestionPolicy, StreamJob

BURST_WINDOW = "7 days"
BURST_MIN_DETRACTORS = 3
# Maximum percentage of weekly responses the journey filter may drop without triggering an alert.
MAX_DROP_PCT = 20


def get_store_answers(survey_df: DataFrame, settings: Settings) -> DataFrame:
    """Return rated store responses that have a timestamp and store id, deduplicated by id."""
    responses_df = survey_df.where(is_store_journey(settings) & is_rated()).select(
        "id",
        response_store_id().alias("store_id"),
        "survey_answered_at",
        "classification",
    )
    return deduplicate_stream(responses_df.dropna(), "id")


def compute_weekly_drop_rates(
    journey_counts_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the journey filter's weekly drop rate from response counts per week and journey."""
    is_dropped = ~is_store_journey(settings)
    dropped_pct = percent("dropped", "responses")
    return (
        journey_counts_df.groupBy("week_start")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum(when(is_dropped, col("responses")).otherwise(0)).alias("dropped"),
            most_frequent(when(is_dropped, col("journey")), "responses").alias("top"),
        )
        .select(
            "week_start",
            "responses",
            "dropped",
            dropped_pct.alias("dropped_pct"),
            (dropped_pct > MAX_DROP_PCT).alias("alert"),
            col("top").alias("top_dropped_journey"),
        )
    )


@query
def stream_daily_store_nps(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: IngestionPolicy = CATCH_UP_POLICY,
) -> DataFrame:
    """Compute and upsert daily NPS per store from the survey stream."""
    job = StreamJob(spark, source, output_dir, "stream_daily_store_nps", pace)
    daily_nps_df = (
        get_store_answers(job.feed("survey_responses"), settings)
        .groupBy("store_id", to_date("survey_answered_at").alias("answer_date"))
        .agg(*count_classes())
        .withColumn("nps", nps())
    )
    table = KeyedTable(spark, job.path, ["store_id", "answer_date"])
    return job.maintain(table, daily_nps_df, table.upsert)


@query
def stream_detractor_bursts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: IngestionPolicy = CATCH_UP_POLICY,
) -> DataFrame:
    """Maintain per-store alerts for seven-day sliding windows with a detractor majority.

    An alert requires at least three detractors and is deleted if later responses leave them
    without a majority.
    """
    job = StreamJob(spark, source, output_dir, "stream_detractor_bursts", pace)
    window_counts_df = (
        get_store_answers(job.feed("survey_responses"), settings)
        .groupBy("store_id", window("survey_answered_at", BURST_WINDOW, "1 day"))
        .agg(
            count("*").alias("responses"),
            count_if(is_class("detractor")).alias("detractors"),
        )
        # Counts only increase, so a window below the threshold has no existing alert to delete.
        .where(col("detractors") >= BURST_MIN_DETRACTORS)
        .select(
            "store_id",
            to_date("window.start").alias("window_start"),
            "responses",
            "detractors",
        )
    )
    table = KeyedTable(spark, job.path, ["store_id", "window_start"])
    has_detractor_majority = 2 * col("detractors") > col("responses")
    return job.maintain(
        table, window_counts_df, partial(table.upsert, keep=has_detractor_majority)
    )


@query
def stream_journey_monitor(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: IngestionPolicy = CATCH_UP_POLICY,
) -> DataFrame:
    """Monitor the journey filter's weekly drop rate to detect renamed journey labels."""
    job = StreamJob(spark, source, output_dir, "stream_journey_monitor", pace)
    week_start = trunc(to_date("survey_answered_at"), "week").alias("week_start")
    responses_df = job.feed("survey_responses").select("id", week_start, "journey")
    journey_counts_df = (
        deduplicate_stream(responses_df.dropna(subset="week_start"), "id")
        .groupBy("week_start", "journey")
        .agg(count("*").alias("responses"))
    )
    # A stream without a watermark allows one aggregation, so weekly totals use the stored counts.
    counts_table = KeyedTable(spark, f"{job.path}/journeys", ["week_start", "journey"])
    rates_table = Table(spark, job.path)
    job.maintain(
        counts_table,
        journey_counts_df,
        counts_table.upsert,
        then=lambda: rates_table.replace(
            compute_weekly_drop_rates(counts_table.read(), settings)
        ),
    )
    return rates_table.read()
