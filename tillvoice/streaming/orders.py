"""Streaming jobs that process order lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    to_date,
    unix_date,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start, seconds_between
from tillvoice.functions.identifiers import line_tax_id
from tillvoice.operators.joins import skew_join_many
from tillvoice.plans.core.orders import LINE_VALUE_COLUMN
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.keyed import KeyedTable
from tillvoice.sources.raw import Source
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialized
from tillvoice.streaming.deduplication import deduplicate_stream
from tillvoice.streaming.job import CATCH_UP_POLICY, IngestionPolicy, StreamJob

# A response matches each timestamp of its order that precedes it by at most this many days.
MATCH_WINDOW_DAYS = 38


def compute_monthly_spend(lines_df: DataFrame) -> DataFrame:
    """Compute the running line count, spend and distinct order count per tax id and month.

    Streaming aggregations do not support distinct counts. Instead, each order adds one marker row
    when it is first seen, and the markers are counted alongside the lines.
    """
    group_keys = ["tax_id", "month"]
    valid_lines_df = lines_df.select(
        line_tax_id().alias("tax_id"),
        month_start("order_date").alias("month"),
        "order_id",
        "order_date",
        LINE_VALUE_COLUMN,
    ).dropna(subset=[*group_keys, LINE_VALUE_COLUMN])
    orders_df = valid_lines_df.select(*group_keys, "order_id").dropna()
    return (
        valid_lines_df.drop("order_id")
        .unionByName(
            deduplicate_stream(orders_df, *orders_df.columns), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(
            count(LINE_VALUE_COLUMN).alias("line_count"),
            F.sum(LINE_VALUE_COLUMN).cast("double").alias("spending"),
            count("order_id").alias("order_count"),
            F.max("order_date").alias("last_order_at"),
        )
    )


def build_order_events(survey_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union the deduplicated response and order events that have an order id and a timestamp.

    Only responses have a `response_id`. `period` is a time bucket of `MATCH_WINDOW_DAYS` days.
    """
    responses_df = survey_df.dropna(
        subset=["external_id", "survey_answered_at"]
    ).select(
        col("external_id").alias("order_id"),
        col("survey_answered_at").alias("time"),
        col("id").alias("response_id"),
        "classification",
    )
    orders_df = lines_df.select("order_id", col("order_date").alias("time")).dropna()
    return (
        deduplicate_stream(responses_df, "response_id")
        .unionByName(
            deduplicate_stream(orders_df, *orders_df.columns), allowMissingColumns=True
        )
        .withColumn("period", floor(unix_date(to_date("time")) / MATCH_WINDOW_DAYS))
    )


def join_answers_to_orders(responses_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Join response events to order events; both inputs come from `build_order_events`.

    Each response joins on its own period and the previous one, which distributes a frequently
    reused order id. Orders that are still hot within a period, on either side, are split further.
    """
    period = col("period")
    ordered_at = col("order_date")
    responses_df = (
        responses_df.where(col("response_id").isNotNull())
        .withColumn("period", explode(array(period, period - 1)))
        .withColumnRenamed("time", "survey_answered_at")
    )
    orders_df = orders_df.where(isnull("response_id")).select(
        "order_id", "period", col("time").alias("order_date")
    )
    return (
        skew_join_many(
            responses_df, orders_df, on=["order_id", "period"], spread_by="response_id"
        )
        .where(
            col("survey_answered_at").between(
                ordered_at, ordered_at + timedelta(MATCH_WINDOW_DAYS)
            )
        )
        .select(
            "response_id",
            "order_date",
            "order_id",
            "survey_answered_at",
            "classification",
            seconds_between("order_date", "survey_answered_at").alias("delay_seconds"),
        )
    )


def new_pairs(new_df: DataFrame, stored_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the response-order matches between new events and those stored up to `batch_id`.

    Reads only the periods of the new events and the adjacent periods.
    """
    periods = [period for (period,) in new_df.select("period").distinct().collect()]
    candidates_df = stored_df.where(
        col("period").isin({p + offset for p in periods for offset in (-1, 0, 1)})
    )
    earlier_df = candidates_df.where(col("batch") < batch_id)
    return join_answers_to_orders(new_df, candidates_df).union(
        join_answers_to_orders(earlier_df, new_df)
    )


@query
def stream_customer_spend(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: IngestionPolicy = CATCH_UP_POLICY,
) -> DataFrame:
    """Maintain monthly spend per customer, so trailing metrics do not need a full scan."""
    job = StreamJob(spark, source, output_dir, "stream_customer_spend", pace)
    table = KeyedTable(spark, job.path, ["tax_id", "month"])
    return job.maintain(
        table, compute_monthly_spend(job.feed("order_lines")), table.upsert
    )


@query
def stream_response_order_match(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: IngestionPolicy = CATCH_UP_POLICY,
) -> DataFrame:
    """Match responses to their orders across two streams, regardless of which arrives first.

    A stream-stream join partitions its state by order and cannot repartition it when an order
    becomes a hot key. Instead, events are stored in a table and hot keys are detected per batch.
    """
    job = StreamJob(spark, source, output_dir, "stream_response_order_match", pace)
    events_table = Table(spark, f"{job.path}/events", "period")
    matches_table = Table(spark, job.path)

    def write_batch(batch_df: DataFrame, note: dict) -> None:
        with materialized(
            batch_df.withColumn("batch", lit(note["batch"]).cast("long"))
        ) as new_df:
            # If the job stopped between the two writes, the events are already committed.
            if events_table.note() != note:
                events_table.append(new_df, note)
            matches_table.append(
                new_pairs(new_df, events_table.read(), note["batch"]), note
            )

    events_df = build_order_events(
        job.feed("survey_responses"), job.feed("order_lines")
    )
    return job.maintain(matches_table, events_df, write_batch)
