"""Unified customer records, merged across each customer's accounts and tax ids."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, when

from tillvoice.catalog import query
from tillvoice.functions.identifiers import LINE_TAX_ID_COLUMNS
from tillvoice.operators.joins import skew_join
from tillvoice.plans.core.orders import (
    LINE_VALUE_COLUMN,
    is_in_trailing_window,
    spend_aggregates,
)
from tillvoice.plans.core.profiles import version_time
from tillvoice.plans.core.responses import get_rated_responses
from tillvoice.plans.customers.identity import (
    ACCOUNT_PREFIX,
    PROFILE_TAX_ID_COLUMNS,
    TAX_PREFIX,
    identifying_tax_id,
    resolve_identities,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialize, resolve_output_folder

_DEMOGRAPHIC_COLUMNS = ("customer_gender", "customer_birth_date")


def build_customer_records(
    identities: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Aggregate the latest demographics, spend and responses per `resolve_identities` group."""
    group_lookup = identities.select("identifier", "group_id")

    def coalesce_identifiers(tax_columns: Sequence[str]) -> Column:
        tax_ids = (
            concat(lit(TAX_PREFIX), identifying_tax_id(name, settings))
            for name in tax_columns
        )
        account_id = concat(lit(ACCOUNT_PREFIX), "customer_id")
        return coalesce(account_id, *tax_ids).alias("identifier")

    def get_latest_non_null(column: str) -> Column:
        versioned_value = when(col(column).isNotNull(), struct(version_time(), column))
        return F.max(versioned_value).alias(column)

    # Pre-aggregate profiles and responses to one row per identifier to avoid hot join keys.
    demographics = (
        sources.profiles.groupBy(coalesce_identifiers(PROFILE_TAX_ID_COLUMNS))
        .agg(*map(get_latest_non_null, _DEMOGRAPHIC_COLUMNS))
        .join(group_lookup, "identifier")
        .groupBy("group_id")
        .agg(*(F.max(column)[column].alias(column) for column in _DEMOGRAPHIC_COLUMNS))
    )
    latest_response = F.max(struct("ref_date", "response_id", "classification")).alias(
        "newest"
    )
    responses = (
        get_rated_responses(sources.survey, settings)
        .groupBy(concat(lit(TAX_PREFIX), "customer_tax_id").alias("identifier"))
        .agg(count("*").alias("responses"), latest_response)
        .join(group_lookup, "identifier")
        .groupBy("group_id")
        .agg(
            F.sum("responses").alias("responses"),
            F.max("newest")["classification"].alias("latest_class"),
        )
    )
    trailing_columns = (
        when(is_in_trailing_window(settings), col(n)).alias(n)
        for n in ("order_id", LINE_VALUE_COLUMN)
    )
    orders = materialize(
        sources.lines.select(
            coalesce_identifiers(LINE_TAX_ID_COLUMNS), "order_date", *trailing_columns
        )
        .groupBy("identifier", "order_id")
        .agg(
            F.sum(LINE_VALUE_COLUMN).alias(LINE_VALUE_COLUMN),
            F.max("order_date").alias("order_date"),
        )
    )
    purchases = (
        skew_join(
            orders, group_lookup, on="identifier", spread_by="order_id", how="inner"
        )
        .groupBy("group_id")
        .agg(*spend_aggregates(), F.max("order_date").alias("last_order_at"))
    )
    customers = identities.where("identifier = group_id").select("group_id", "accounts")
    aggregates = (demographics, purchases, responses)
    records = reduce(
        lambda acc, df: acc.join(df, "group_id", "left"), aggregates, customers
    )
    return records.fillna(0, ["spending", "order_count", "responses"])


@query
def unified_customers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one record per resolved customer, plus a lookup table of accounts and tax ids."""
    sources = Sources.checked(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    sources.check("order_lines", "customer_profiles", "survey_responses")
    identities = resolve_identities(sources.lines, sources.profiles, settings)
    identities = Table(spark, f"{output_dir}/customer_identifiers").replace(identities)
    records = build_customer_records(identities, sources, settings)
    return Table(spark, f"{output_dir}/unified_customers").replace(records)
