"""Enrichment checks for the report: match rates, date basis reconciliation and join fan-out."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnull,
    left,
    length,
    lit,
    size,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.identifiers import TAX_ID_WIDTH
from tillvoice.operators.joins import skew_join
from tillvoice.plans.core.orders import get_distinct_order_ids, order_times
from tillvoice.plans.core.profiles import get_current_profiles, build_demographics
from tillvoice.plans.core.reasons import match_reasons
from tillvoice.plans.core.responses import (
    clean,
    filter_to_report_range,
    select_raw_join_keys,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources


def reconcile_date_bases(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile monthly response counts by report date with counts by matched order date."""
    order_months = lines.groupBy(col("order_id").alias("external_id")).agg(
        month_start(F.min("order_date")).alias("order_month")
    )
    month_pair_counts = (
        responses.groupBy("external_id", month_start("ref_date").alias("report_month"))
        .agg(count("*").alias("responses"))
        .join(order_months, "external_id", "left")
        .groupBy("report_month", "order_month")
        .agg(F.sum("responses").alias("responses"))
    )
    distinct_months = array_distinct(
        array_compact(array("report_month", "order_month"))
    )
    is_report_month = col("report_month") == col("month")
    is_order_month = col("order_month") == col("month")
    conditions = {
        "by_ref_date": is_report_month,
        "by_order_date": is_order_month,
        "without_order": isnull("order_month"),
        "moved_out": ~is_order_month,
        "moved_in": ~is_report_month,
    }
    counts = (
        F.sum(when(condition, col("responses")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        month_pair_counts.withColumn("month", explode(distinct_months))
        .groupBy("month")
        .agg(*counts)
        .withColumn("difference", col("by_ref_date") - col("by_order_date"))
    )


def find_fanned_out_responses(sources: Sources, settings: Settings) -> DataFrame:
    """Return responses that fan out to multiple report rows, with the variant count per lookup.

    A response's row count is the product of its variant counts in the three lookups, so the report
    need not be built. This is safe to run even if a bad order would cause a join explosion.
    """
    profile_counts = (
        build_demographics(sources.profiles, settings)
        .groupBy("customer_tax_id")
        .agg(count("*").alias("profile_variants"))
    )
    order_time_counts = (
        order_times(sources.lines)
        .groupBy(col("order_id").alias("external_id"))
        .agg(count("*").alias("order_times"))
    )
    responses = filter_to_report_range(clean(sources.survey, settings), settings)
    enriched = match_reasons(responses, sources.mapping, settings).withColumn(
        "reason_variants", size("matches").cast("bigint")
    )
    join_keys = select_raw_join_keys(sources.survey)
    for lookup, key in (profile_counts, "customer_tax_id"), (
        order_time_counts,
        "external_id",
    ):
        enriched = skew_join(
            enriched, lookup, on=key, spread_by="response_id", keys_like=join_keys
        )
    fanout = col("reason_variants") * col("profile_variants") * col("order_times")
    return (
        enriched.fillna({"profile_variants": 1, "order_times": 1})
        .select(
            "response_id",
            month_start("ref_date").alias("month"),
            "classification",
            fanout.alias("report_rows"),
            "reason_variants",
            "profile_variants",
            "order_times",
        )
        .where(col("report_rows") > 1)
    )


def compute_match_rates(sources: Sources, settings: Settings) -> DataFrame:
    """Count the cleaned responses per month that match a store, an order and a profile.

    An unmatched tax id counts as `profile_dropped` if it is the CPF of any profile version, and
    otherwise as `company_id_cut` if it is a truncated company id (CNPJ).
    """
    profiles = sources.profiles
    truncated_company_ids = profiles.where(
        length("customer_cnpj") > TAX_ID_WIDTH
    ).select(left("customer_cnpj", lit(TAX_ID_WIDTH)))
    # In priority order: a tax id is assigned to the first category that contains it.
    categories = {
        "with_profile": get_current_profiles(profiles).select("tax_id"),
        "profile_dropped": profiles.select("customer_cpf"),
        "company_id_cut": truncated_company_ids,
    }
    prioritized_ids = [
        ids.toDF("customer_tax_id").withColumn("explanation", lit(priority))
        for priority, ids in enumerate(categories.values())
    ]
    lookups = {
        "store_id": sources.stores.select("store_id", lit(True).alias("has_store")),
        "external_id": get_distinct_order_ids(sources.lines).withColumn(
            "has_order", lit(True)
        ),
        "customer_tax_id": reduce(DataFrame.union, prioritized_ids)
        .groupBy("customer_tax_id")
        .agg(F.min("explanation").alias("explanation")),
    }
    enriched = clean(sources.survey, settings)
    join_keys = select_raw_join_keys(sources.survey)
    for key, lookup in lookups.items():
        enriched = skew_join(
            enriched, lookup, on=key, spread_by="response_id", keys_like=join_keys
        )
    return enriched.groupBy(month_start("ref_date").alias("month")).agg(
        count("*").alias("responses"),
        count("has_store").alias("with_store"),
        count("has_order").alias("with_order"),
        count("customer_tax_id").alias("with_tax_id"),
        *(
            count_if(col("explanation") == i).alias(name)
            for i, name in enumerate(categories)
        ),
    )


@query
def date_basis_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the difference between monthly counts by report date and by order date."""
    sources = Sources.of(spark, source)
    return reconcile_date_bases(clean(sources.survey, settings), sources.lines)


@query
def report_fanout_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List responses with multiple report rows and the lookups that caused the fan-out."""
    return find_fanned_out_responses(Sources.of(spark, source), settings)


@query
def enrichment_match_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count store, order and profile matches, with the causes of unmatched profiles."""
    return compute_match_rates(Sources.of(spark, source), settings)
