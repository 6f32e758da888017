"""The row-level report table that the dashboard reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start, timestamp_ntz_literal
from tillvoice.functions.scoring import (
    CLASSES,
    nps_band,
    nps_band_order,
    class_value,
    is_class,
)
from tillvoice.operators.joins import skew_join_many, skew_join
from tillvoice.operators.skew import HotKeys, Sample, fits_broadcast
from tillvoice.plans.core.customers import Customers
from tillvoice.plans.core.orders import select_customer_spend
from tillvoice.plans.core.profiles import age_columns, deduplicate_demographics
from tillvoice.plans.core.reasons import REASON_COLUMNS, standardise_reasons
from tillvoice.plans.core.responses import (
    clean,
    filter_to_report_range,
    select_raw_join_keys,
)
from tillvoice.plans.core.stores import with_store
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class Scope:
    """The lookup data needed to enrich a set of responses, or a superset of it.

    Attributes:
        keys: the responses' join keys, from `select_raw_join_keys`.
        customers: the demographics and spend of their customers.
        order_lines: the lines of their orders.
    """

    keys: DataFrame
    customers: Customers
    order_lines: DataFrame

    @classmethod
    def whole(
        cls, sources: Sources, settings: Settings, customers: Customers | None
    ) -> "Scope":
        customers = customers or Customers.of(sources.profiles, sources.lines, settings)
        return cls(select_raw_join_keys(sources.survey), customers, sources.lines)


def report_rows(
    responses: DataFrame,
    sources: Sources,
    settings: Settings,
    scope: Scope | None = None,
) -> DataFrame:
    """Enrich cleaned `responses` in the report range with reason, store, customer and order data.

    Each response fans out to one row per combination of standardised reason, customer profile and
    order timestamp, so report metrics must count distinct `response_id` values.
    Each lookup is deduplicated while it is narrow. The joined result is then also distinct,
    which avoids grouping the wide rows and their comments.
    """
    scope = scope or Scope.whole(sources, settings, customers=None)
    key_sample = Sample(scope.keys)
    enriched = skew_join(
        filter_to_report_range(responses, settings),
        deduplicate_demographics(scope.customers.traits),
        select_customer_spend(scope.customers.spend, "avg_ticket", "spending"),
        on="customer_tax_id",
        spread_by="response_id",
        keys_like=key_sample,
    )
    enriched = _with_order_times(enriched, scope, key_sample)
    # Join the small tables last to keep their columns out of the shuffles.
    enriched = standardise_reasons(
        enriched, sources.mapping, settings, keys_like=key_sample
    )
    enriched = with_store(enriched, sources.stores, keys_like=key_sample)
    return _select_report_columns(enriched.withColumns(age_columns()), settings)


def _with_order_times(
    responses: DataFrame, scope: Scope, key_sample: Sample
) -> DataFrame:
    join_key = "external_id"
    lines = scope.order_lines.select(col("order_id").alias(join_key), "order_date")
    lines = lines.dropna(subset=join_key)
    line_sample = Sample(lines)
    if not fits_broadcast(lines):
        # Most orders are never surveyed, so a semi join drops their lines early. Lines with hot
        # keys bypass that join so they can be partially deduplicated before any shuffle.
        is_hot = HotKeys.of(lines, [join_key], line_sample).is_hot()
        surveyed_orders = scope.keys.select(join_key).distinct()
        lines = (
            lines.where(~is_hot)
            .join(surveyed_orders, join_key, "left_semi")
            .union(lines.where(is_hot))
        )
    order_times = lines.distinct().withColumn("order_id", col(join_key))
    return skew_join_many(
        responses,
        order_times,
        join_key,
        spread_by="response_id",
        keys_like=key_sample,
        table_like=line_sample,
    )


def _select_report_columns(responses: DataFrame, settings: Settings) -> DataFrame:
    row_score = class_value().cast("double")
    has_profile = col("tax_id").isNotNull()
    return responses.select(
        "response_id",
        col("ref_date").alias("date_modified"),
        month_start("ref_date").alias("month"),
        "store_id",
        "store_name",
        "region_id",
        "district_name",
        "state",
        "store_type",
        *REASON_COLUMNS,
        "classification",
        "comment",
        "score",
        "tax_id",
        "customer_gender",
        "age_band",
        "age",
        to_date("order_date").alias("order_date"),
        col("order_date").alias("order_datetime_raw"),
        to_date("order_date").alias("order_date_converted"),
        "order_id",
        *(
            is_class(name).cast("bigint").alias(f"{name}s")
            for name in reversed(CLASSES)
        ),
        # Despite its name, this is a row-level score; see nps_by_store_month for store-level NPS.
        row_score.alias("store_nps"),
        nps_band(row_score).alias("nps_band"),
        nps_band_order(row_score).alias("nps_band_order"),
        # Spending is shown only for customers who have a current profile.
        when(has_profile, col("avg_ticket")).alias("avg_ticket"),
        when(has_profile, col("spending")).alias("spending"),
        timestamp_ntz_literal(settings.run_time).alias("refreshed_at"),
    )


def get_report_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the report table, partitioned by month to allow single-month reads and overwrites."""
    return Table(spark, f"{output_dir}/consolidated_report", partition_by="month")


def publish_report(
    sources: Sources,
    output_dir: str,
    settings: Settings | None = None,
    note: dict | None = None,
    customers: Customers | None = None,
) -> DataFrame:
    """Overwrite the stored report and return it. Without `settings`, the run time is now."""
    sources = Sources.checked(sources.spark, sources)
    settings = settings or Settings()
    scope = Scope.whole(sources, settings, customers)
    report = report_rows(clean(sources.survey, settings), sources, settings, scope)
    return get_report_table(sources.spark, output_dir).replace(report, note)


@query
def consolidated_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report: cleaned responses with reason, store, profile, order and spend data."""
    return publish_report(
        Sources.of(spark, source), resolve_output_folder(spark, output_dir), settings
    )
