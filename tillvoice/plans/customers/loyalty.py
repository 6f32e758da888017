"""NPS class transitions and cohort retention of survey respondents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lead,
    lit,
    struct,
    to_date,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_index, month_start
from tillvoice.functions.identifiers import line_tax_id
from tillvoice.functions.scoring import percent
from tillvoice.operators.ranking import first_per_key
from tillvoice.plans.core.orders import LINE_VALUE_COLUMN
from tillvoice.plans.core.responses import (
    RECENCY_COLUMNS,
    filter_customer_answers,
    get_latest_answers,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources


def transitions(survey: DataFrame) -> DataFrame:
    """Count class transitions between each customer's consecutive answer dates.

    Answers are first deduplicated to the latest per customer and day. This limits each window
    partition to one row per calendar day, even for the skewed walk-in tax id.
    """
    answers = filter_customer_answers(survey).withColumn(
        "day", to_date("survey_answered_at")
    )
    customer_window = Window.partitionBy("customer_tax_id").orderBy("day")
    from_class_total = F.sum(count("*")).over(Window.partitionBy("from_class"))
    return (
        get_latest_answers(answers, ["customer_tax_id", "day"])
        .select(
            "customer_tax_id",
            col("classification").alias("from_class"),
            lead("classification").over(customer_window).alias("to_class"),
            datediff(lead("day").over(customer_window), "day").alias("gap_days"),
        )
        .where(col("to_class").isNotNull())
        .groupBy("from_class", "to_class")
        .agg(
            count("*").alias("transitions"),
            count_distinct("customer_tax_id").alias("customers"),
            percent(count("*"), from_class_total).alias("share_pct"),
            avg("gap_days").alias("mean_gap_days"),
        )
    )


def compute_cohort_retention(
    survey: DataFrame, lines: DataFrame, settings: Settings, months: int = 12
) -> DataFrame:
    """Compute each cohort's monthly share of buyers for the next `months`, up to the run month.

    Customers are assigned to cohorts by the month and class of their first answer.
    """
    cohort_members = first_per_key(
        filter_customer_answers(survey), ["customer_tax_id"], RECENCY_COLUMNS
    ).select(
        "customer_tax_id",
        month_start("survey_answered_at").alias("cohort_month"),
        "classification",
    )
    purchase_months = (
        lines.where(col(LINE_VALUE_COLUMN) > 0)
        .select(
            line_tax_id().alias("customer_tax_id"),
            month_index("order_date").alias("bought"),
        )
        .distinct()
    )
    cohort_keys = ["cohort_month", "classification"]
    offsets = range(1, months + 1)
    month_offset = col("bought") - month_index("cohort_month")
    monthly_activity = (
        struct(lit(n).alias("months_after"), F.sum(f"active_{n}").alias("active"))
        for n in offsets
    )
    return (
        cohort_members.join(purchase_months, "customer_tax_id", "left")
        .groupBy("customer_tax_id", *cohort_keys)
        .agg(*(count_if(month_offset == n).alias(f"active_{n}") for n in offsets))
        .groupBy(*cohort_keys)
        .agg(count("*").alias("customers"), array(*monthly_activity).alias("followed"))
        .select("*", inline("followed"))
        .where(add_months("cohort_month", "months_after") <= settings.run_date)
        .select(*cohort_keys, "months_after", "customers", "active")
        .withColumn("active_pct", percent("active", "customers"))
    )


@query
def class_transitions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count transitions between detractor, neutral and promoter across consecutive answers."""
    return transitions(Sources.of(spark, source).survey)


@query
def cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return purchase retention by class for the 12 months after a customer's first answer."""
    sources = Sources.of(spark, source)
    return compute_cohort_retention(sources.survey, sources.lines, settings)
