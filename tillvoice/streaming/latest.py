"""Streaming jobs that maintain the latest record per key.

The state is a running maximum per key, which is unaffected by arrival order and duplicates. Spark
partially aggregates it before the shuffle, so hot keys do not cause skew.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillvoice.catalog import query
from tillvoice.plans.core.profiles import PROFILE_VALUE_COLUMNS, version_time
from tillvoice.plans.core.responses import (
    DEDUP_KEYS,
    to_keyed_responses,
    passes_date_rules,
    store_rows,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.keyed import KeyedTable
from tillvoice.sources.raw import Source
from tillvoice.streaming.job import CATCH_UP_POLICY, IngestionPolicy, StreamJob

# The comment column is excluded because it would dominate the state size.
STREAM_RESPONSE_COLUMNS = (
    "response_id",
    "ref_date",
    "survey_answered_at",
    "external_id",
    "store_id",
    "customer_tax_id",
    "classification",
    "score",
    "reason",
)


def latest_per_key(
    stream_df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, breaking ties on the remaining columns."""
    tiebreakers = [
        column for column in stream_df.columns if column not in keys + order_by
    ]
    latest = F.max(struct(*order_by, *tiebreakers)).alias("latest")
    return stream_df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


@query
def stream_clean_responses(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: IngestionPolicy = CATCH_UP_POLICY,
) -> DataFrame:
    """Upsert cleaned responses as survey rows arrive.

    A response that fails the date rules is deleted from the table but remains in the state, where
    it still supersedes older responses that arrive late.
    """
    job = StreamJob(spark, source, output_dir, "stream_clean_responses", pace)
    responses_df = to_keyed_responses(
        store_rows(job.feed("survey_responses"), settings), settings
    )
    latest_df = latest_per_key(
        responses_df.drop("comment"),
        list(DEDUP_KEYS),
        ["survey_answered_at", "response_id"],
    )
    table = KeyedTable(spark, job.path, DEDUP_KEYS)
    write_batch = partial(table.upsert, keep=passes_date_rules(settings))
    return job.maintain(table, latest_df, write_batch).select(*STREAM_RESPONSE_COLUMNS)


@query
def stream_latest_profiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: IngestionPolicy = CATCH_UP_POLICY,
) -> DataFrame:
    """Maintain the latest version of each customer account, regardless of arrival order."""
    job = StreamJob(spark, source, output_dir, "stream_latest_profiles", pace)
    versions_df = job.feed("customer_profiles").select(
        "customer_id", version_time().alias("version_time"), *PROFILE_VALUE_COLUMNS
    )
    latest_df = latest_per_key(
        versions_df, ["customer_id"], ["version_time", *PROFILE_VALUE_COLUMNS]
    )
    table = KeyedTable(spark, job.path, ["customer_id"])
    return job.maintain(table, latest_df, table.upsert)
