"""Daily and monthly date spines for the report range, for results that include empty periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, sequence

from tillvoice.settings import Settings


def generate_report_days(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return one row per `ref_date` in the report range, including both endpoints."""
    days = sequence(lit(settings.report_start), lit(settings.report_end))
    return spark.tvf.explode(days).toDF("ref_date")


def generate_report_months(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the first day of each `month` that overlaps the report range."""
    start_date = settings.report_start.replace(day=1)
    end_date = settings.report_end
    months = sequence(lit(start_date), lit(end_date), expr("INTERVAL 1 MONTH"))
    return spark.tvf.explode(months).toDF("month")
