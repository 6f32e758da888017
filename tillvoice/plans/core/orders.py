"""Aggregations of order lines by order, purchase and customer.

Monetary values are summed as exact decimals and cast to double only in results. All aggregations
use partial aggregation before the shuffle, so the walk-in tax id needs no skew handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    nullif,
    try_divide,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import timestamp_ntz_literal
from tillvoice.functions.identifiers import line_tax_id
from tillvoice.operators.joins import skew_join_many
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

LINE_VALUE_COLUMN = "order_line_total_value"


def buyer_tax_id() -> Column:
    """Return the line's tax id, or null if it is an empty string."""
    return nullif(line_tax_id(), lit(""))


def is_in_trailing_window(settings: Settings) -> Column:
    """Check that a line has a value and is dated at most `trailing_months` before the run date.

    There is no upper bound: lines dated after the run date are included.
    """
    window_start = add_months(
        timestamp_ntz_literal(settings.run_date), -settings.trailing_months
    )
    return (col("order_date") >= window_start.cast("timestamp_ntz")) & col(
        LINE_VALUE_COLUMN
    ).isNotNull()


def filter_trailing_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Filter lines to the trailing window and add `tax_id`."""
    return lines.where(is_in_trailing_window(settings)).withColumn(
        "tax_id", line_tax_id()
    )


def spend_aggregates() -> list[Column]:
    """Return the aggregate expressions for `spending` and `order_count`."""
    return [
        F.sum(LINE_VALUE_COLUMN).cast("double").alias("spending"),
        count_distinct("order_id").alias("order_count"),
    ]


def compute_trailing_spend(lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute spend, order count and average ticket per tax id over the trailing window."""
    return (
        filter_trailing_lines(lines, settings)
        .groupBy("tax_id")
        .agg(*spend_aggregates())
        .withColumn("avg_ticket", try_divide("spending", "order_count"))
    )


def compute_customer_spend(
    lines: DataFrame, settings: Settings, *columns: str
) -> DataFrame:
    """Compute trailing spend `columns`, keyed by `customer_tax_id` for joining to responses."""
    return select_customer_spend(compute_trailing_spend(lines, settings), *columns)


def select_customer_spend(spend: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from precomputed trailing spend, keyed by non-null `customer_tax_id`."""
    spend = spend.where(col("tax_id").isNotNull())
    return spend.select(col("tax_id").alias("customer_tax_id"), *columns)


def order_times(lines: DataFrame) -> DataFrame:
    """Return the distinct line timestamps of each order, including null."""
    return (
        lines.where(col("order_id").isNotNull())
        .select("order_id", "order_date")
        .distinct()
    )


def get_distinct_order_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct order ids, aliased to the survey join key `external_id`."""
    return lines.select(col("order_id").alias("external_id")).dropna().distinct()


def aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Compute the earliest timestamp and exact `total` per `customer_tax_id` and order.

    Purchases with no dated lines are dropped because they cannot be ordered chronologically.
    """
    return (
        lines.withColumn("customer_tax_id", line_tax_id())
        .where(col("order_id").isNotNull() & col("customer_tax_id").isNotNull())
        .groupBy("customer_tax_id", "order_id")
        .agg(
            F.min("order_date").alias("ordered_at"),
            F.sum(LINE_VALUE_COLUMN).alias("total"),
        )
        .where(col("ordered_at").isNotNull())
    )


def build_order_headers(lines: DataFrame) -> DataFrame:
    """Build one row per order. Multiple timestamps or buyers indicate inconsistent lines.

    Grouping sets first aggregate by (order, timestamp) and by (order, buyer). This turns distinct
    counts into plain counts, which are partially aggregated before the shuffle for any order size.
    """
    is_time_group = grouping("buyer") == 1
    grouping_sets = [["order_id", "order_date"], ["order_id", "buyer"]]
    return (
        lines.where(col("order_id").isNotNull())
        .withColumn("buyer", buyer_tax_id())
        .groupingSets(grouping_sets, "order_id", "order_date", "buyer")
        .agg(
            when(is_time_group, count("*")).alias("line_count"),
            when(is_time_group, F.sum(LINE_VALUE_COLUMN)).alias("total"),
        )
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("ordered_at"),
            count("order_date").alias("distinct_times"),
            F.sum("line_count").alias("line_count"),
            F.sum("total").cast("double").alias("total"),
            F.min("buyer").alias("tax_id"),
            count("buyer").alias("distinct_buyers"),
        )
    )


def get_tax_id_accounts(lines: DataFrame) -> DataFrame:
    """Return the distinct (tax id, account) pairs in the lines; either value may be null."""
    return lines.select(line_tax_id().alias("tax_id"), "customer_id").distinct()


def get_orders_with_accounts(lines: DataFrame) -> DataFrame:
    """Join each distinct (order, timestamp, buyer) to every account the buyer has ordered with."""
    order_buyers = lines.select(
        "order_id",
        col("order_date").alias("order_datetime"),
        line_tax_id().alias("tax_id"),
    )
    return skew_join_many(
        order_buyers.distinct(),
        get_tax_id_accounts(lines),
        on="tax_id",
        spread_by=["order_id", "order_datetime"],
        keys_like=order_buyers,
    ).select("order_id", "order_datetime", "tax_id", col("customer_id").cast("string"))


def compute_account_usage(lines: DataFrame) -> DataFrame:
    """Compute the line count and the first and last order time per (tax id, account) pair."""
    return lines.groupBy(line_tax_id().alias("tax_id"), "customer_id").agg(
        count("*").alias("line_count"),
        F.min("order_date").alias("first_used_at"),
        F.max("order_date").alias("last_used_at"),
    )


@query
def customer_spend_12m(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's spend, order count and average ticket over the last 12 months."""
    return compute_trailing_spend(Sources.of(spark, source).lines, settings)


@query
def customer_accounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return account usage per tax id, to distinguish a buyer's own account from borrowed ones."""
    return compute_account_usage(Sources.of(spark, source).lines)


@query
def customer_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order with its buyer's tax id and every account that tax id has used."""
    return get_orders_with_accounts(Sources.of(spark, source).lines)


@query
def order_headers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per order, with counts that reveal conflicting timestamps or buyers."""
    return build_order_headers(Sources.of(spark, source).lines)
