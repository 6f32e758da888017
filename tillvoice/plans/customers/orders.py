"""Order-level survey metrics: NPS by order attribute, and response rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.scoring import count_classes, nps, percent, sum_counts
from tillvoice.plans.core.orders import buyer_tax_id
from tillvoice.plans.core.responses import clean, get_rated_responses
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

LINE_DIMENSIONS = ("department", "payment_type")


def compute_scores_by_line_label(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute NPS per `LINE_DIMENSIONS` label, counting a response once per label on its order.

    Before the join, each order is reduced to one row of counts and one row per label combination,
    however many responses and lines it has. The second distinct reuses the join's partitioning.
    """
    counts = responses.groupBy(col("external_id").alias("order_id")).agg(
        *count_classes()
    )
    return (
        lines.select("order_id", *LINE_DIMENSIONS)
        .distinct()
        .join(counts, "order_id")
        .unpivot(counts.columns, LINE_DIMENSIONS, "dimension", "label")
        .distinct()
        .groupBy("dimension", "label")
        .agg(*sum_counts())
        .withColumn("nps", nps())
    )


def compute_response_rates(
    survey: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the share of orders with a response, before and after cleaning, per order month.

    Order lines and responses are unioned, so one groupBy replaces two aggregations and a join.
    """
    order_id = col("external_id").alias("order_id")
    order_lines = lines.select(
        "order_id", "order_date", buyer_tax_id().isNotNull().alias("buyer_known")
    )
    answers = survey.select(order_id, lit(False).alias("counted")).union(
        clean(survey, settings).select(order_id, lit(True))
    )
    return (
        order_lines.unionByName(answers, allowMissingColumns=True)
        .where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            month_start(F.min("order_date")).alias("month"),
            bool_or("buyer_known").alias("buyer_known"),
            bool_or("counted").alias("counted"),
        )
        .where(col("month").isNotNull())
        .groupBy("month", "buyer_known")
        .agg(
            count("*").alias("orders"),
            count("counted").alias("answered"),
            count_if("counted").alias("counted"),
        )
        .withColumns(
            {f"{name}_pct": percent(name, "orders") for name in ("answered", "counted")}
        )
    )


@query
def nps_by_department(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute NPS by the surveyed order's departments and payment types."""
    sources = Sources.of(spark, source)
    return compute_scores_by_line_label(
        get_rated_responses(sources.survey, settings), sources.lines
    )


@query
def survey_response_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of orders with any response, and with one that the report counts."""
    sources = Sources.of(spark, source)
    return compute_response_rates(sources.survey, sources.lines, settings)
