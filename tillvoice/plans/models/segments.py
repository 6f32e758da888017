"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import days_between
from tillvoice.functions.identifiers import response_tax_id
from tillvoice.functions.scoring import (
    count_classes,
    fill_null_counts,
    is_rated,
    nps,
    sum_counts,
)
from tillvoice.plans.core.orders import spend_aggregates, filter_trailing_lines
from tillvoice.plans.core.responses import deduplicate_responses
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialize, resolve_output_folder

RFM_COLUMNS = ("recency_days", "order_count", "spending")


def compute_rfm_features(lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute the `RFM_COLUMNS` for each tax id over the trailing months."""
    recency_days = days_between(F.max("order_date"), lit(settings.run_date))
    return (
        filter_trailing_lines(lines, settings)
        .where(col("tax_id").isNotNull())
        .groupBy("tax_id")
        .agg(greatest(recency_days, lit(0)).alias("recency_days"), *spend_aggregates())
        .select("tax_id", *RFM_COLUMNS)
    )


def segment(rfm_df: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add a k-means `segment` to `compute_rfm_features` output, numbered by ascending spending.

    Features are log-transformed and standardised so that no feature dominates and a few high-spend
    outliers do not take up most of the clusters.
    """
    rfm_df = materialize(rfm_df)
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    # Round so that a constant feature has a standard deviation of exactly zero.
    stddev_exprs = (F.round(stddev_pop(feature), 12) for feature in log_features)
    means, stddevs = rfm_df.select(
        array(*map(avg, log_features)), array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return rfm_df.withColumn("segment", lit(0))

    scaled = (
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    features_df = rfm_df.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(features_df)
    centroid_spending = [
        centroid[RFM_COLUMNS.index("spending")] for centroid in model.clusterCenters()
    ]
    clusters_by_spending = sorted(
        range(len(centroid_spending)), key=centroid_spending.__getitem__
    )
    segment_id = array_position(lit(clusters_by_spending), col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, segment_id.cast("int").alias("segment")
    )


def segment_summary(customers: DataFrame, survey: DataFrame) -> DataFrame:
    """Return each segment's size, mean RFM features and NPS from its customers' raw answers."""
    answers = deduplicate_responses(
        survey.where(is_rated()), response_tax_id().alias("tax_id"), "classification"
    )
    mean_columns = [f"mean_{name}" for name in RFM_COLUMNS]
    return (
        customers.join(
            answers.groupBy("tax_id").agg(*count_classes()), "tax_id", "left"
        )
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            *(
                avg(name).alias(mean_column)
                for name, mean_column in zip(RFM_COLUMNS, mean_columns)
            ),
            *sum_counts(),
        )
        .select(
            "segment",
            "customers",
            *mean_columns,
            *fill_null_counts(),
            nps().alias("nps"),
        )
    )


@query
def customer_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers into five RFM segments and publish each segment's NPS."""
    sources = Sources.checked(spark, source)
    customers = segment(compute_rfm_features(sources.lines, settings), seed=seed)
    summary_table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/segment_summary"
    )
    summary_table.replace(segment_summary(customers, sources.survey))
    return customers
