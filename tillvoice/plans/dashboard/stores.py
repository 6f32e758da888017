"""NPS by store, store type, district and region.

Responses are pre-aggregated to one row per store, or per store and month, before the join to the
store dimension, so high-volume stores do not skew the join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, grouping, lag, lit, when

from tillvoice.catalog import query
from tillvoice.functions.scoring import (
    COUNT_COLUMNS,
    nps_band_order,
    count_classes,
    nps,
    rounded_nps,
    nps_columns,
    sum_counts,
)
from tillvoice.operators.ranking import top_n_per_key
from tillvoice.plans.core.responses import get_reported_responses
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import resolve_output_folder


def count_classes_by_store(
    responses: DataFrame, stores: DataFrame, *keys: str
) -> DataFrame:
    """Count NPS classes by store and any extra `keys`, then left join the store dimension."""
    counts = responses.groupBy("store_id", *keys).agg(*count_classes())
    return counts.join(stores, "store_id", "left")


def compute_monthly_store_scores(responses: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute NPS and its band per store and month. Responses with a null store form one group."""
    return count_classes_by_store(responses, stores, "month").select(
        "store_id",
        "month",
        "store_name",
        "region_id",
        *COUNT_COLUMNS,
        *nps_columns(),
        nps_band_order(nps()).alias("nps_band_order"),
    )


def compute_month_over_month(monthly_scores: DataFrame) -> DataFrame:
    """Compare each store's monthly scores with its previous available month, even after a gap."""
    store_window = Window.partitionBy("store_id").orderBy("month")
    previous = {
        name: lag(name).over(store_window) for name in ("month", "nps", "responses")
    }
    return monthly_scores.select(
        "store_id",
        "month",
        "region_id",
        "responses",
        "nps",
        previous["month"].alias("previous_month"),
        previous["nps"].alias("previous_nps"),
        (col("nps") - previous["nps"]).alias("nps_change"),
        (col("responses") - previous["responses"]).alias("response_change"),
    )


def get_top_and_bottom_stores(
    store_counts: DataFrame, n: int = 10, min_responses: int = 10
) -> DataFrame:
    """Return the top and bottom `n` stores by NPS; both rankings break ties by lowest store id."""
    eligible_stores = store_counts.where(
        col("store_id").isNotNull() & (col("responses") >= min_responses)
    ).withColumn("side", explode(lit(["top", "bottom"])))
    sort_key = when(col("side") == "top", -nps()).otherwise(nps())
    return top_n_per_key(eligible_stores, ["side"], [sort_key, "store_id"], n).select(
        "side",
        "position",
        "store_id",
        "store_name",
        "region_id",
        *COUNT_COLUMNS,
        rounded_nps().alias("nps"),
    )


def compute_store_type_scores(store_counts: DataFrame) -> DataFrame:
    """Compute NPS by store type. Missing and unknown stores are grouped under a null type."""
    return (
        store_counts.groupBy("store_type")
        .agg(count("store_id").alias("stores"), *sum_counts())
        .select("*", *nps_columns())
    )


def compute_regional_scores(store_counts: DataFrame) -> DataFrame:
    """Roll up `store_counts` to district, region and overall NPS; `level` identifies the grouping."""
    level = (
        when(grouping("region_id") == 1, "total")
        .when(grouping("district_name") == 1, "region")
        .otherwise("district")
    )
    return (
        store_counts.rollup("region_id", "district_name")
        .agg(level.alias("level"), *sum_counts())
        .where(col("responses") > 0)
        .select("level", "region_id", "district_name", *COUNT_COLUMNS, *nps_columns())
    )


def compute_monthly_region_scores(monthly_scores: DataFrame) -> DataFrame:
    """Compute monthly NPS per region, with the change since its previous available month."""
    previous_nps = lag("nps").over(Window.partitionBy("region_id").orderBy("month"))
    return (
        monthly_scores.groupBy("region_id", "month")
        .agg(count("store_id").alias("stores"), *sum_counts())
        .select("*", *nps_columns())
        .withColumn("nps_change", col("nps") - previous_nps)
    )


def _get_reported_store_counts(sources: Sources, settings: Settings) -> DataFrame:
    return count_classes_by_store(
        get_reported_responses(sources.survey, settings), sources.stores
    )


@query
def nps_by_store_month(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the main aggregate table: NPS and its band per store and month."""
    sources = Sources.checked(spark, source)
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/nps_by_store_month"
    )
    return table.replace(
        compute_monthly_store_scores(
            get_reported_responses(sources.survey, settings), sources.stores
        )
    )


@query
def nps_variance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the main aggregate table, then each store's month-over-month change.

    The changes are derived from the published table with no additional cleaning, so the two
    tables are always consistent.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    monthly_scores = nps_by_store_month(spark, source, settings, output_dir)
    return Table(spark, f"{output_dir}/nps_variance").replace(
        compute_month_over_month(monthly_scores)
    )


@query
def nps_by_region_month(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute NPS, its band and its month-over-month change per region and month."""
    sources = Sources.of(spark, source)
    return compute_monthly_region_scores(
        compute_monthly_store_scores(
            get_reported_responses(sources.survey, settings), sources.stores
        )
    )


@query
def top_bottom_stores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten and bottom ten stores by NPS among those with at least ten responses."""
    return get_top_and_bottom_stores(
        _get_reported_store_counts(Sources.of(spark, source), settings)
    )


@query
def nps_by_store_type(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute NPS by store type."""
    return compute_store_type_scores(
        _get_reported_store_counts(Sources.of(spark, source), settings)
    )


@query
def nps_by_region_district(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute NPS by district, with region subtotals and a chain-wide total for drill-down."""
    return compute_regional_scores(
        _get_reported_store_counts(Sources.of(spark, source), settings)
    )
