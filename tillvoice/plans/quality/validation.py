"""Row-level data quality checks on the five source tables, to run before a rebuild."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tillvoice.catalog import query
from tillvoice.functions.identifiers import COMPANY_ID_WIDTH, TAX_ID_WIDTH, line_tax_id
from tillvoice.functions.scoring import classify_score, has_valid_score, is_rated
from tillvoice.operators.skew import HotKeys
from tillvoice.plans.core.orders import LINE_VALUE_COLUMN
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import resolve_output_folder

# Spark conf key for the approximate number of rows per task in the duplicate check.
COMPARED_ROWS_CONF = "spark.tillvoice.comparedRows"
_DEFAULT_COMPARED_ROWS = "250000"
# Tables checked for duplicates, mapped to the columns that should uniquely identify a row.
_DUPLICATE_CHECK_KEYS = {
    "survey_responses": "id",
    "order_lines": "*",
    "customer_profiles": "*",
    "reason_mapping": "*",
}


def build_row_checks(settings: Settings) -> dict[str, dict[str, Column]]:
    """Return the failure condition of each check, by table. A null condition counts as a pass."""
    return {
        "survey_responses": {
            "no_answer_time": isnull("survey_answered_at"),
            "score_range": ~has_valid_score(),
            "unknown_class": ~is_rated(),
            "class_score_conflict": is_rated()
            & (col("classification") != classify_score()),
            "answered_before_order": col("survey_answered_at")
            < col("order_created_at"),
        },
        "order_lines": {
            "no_order_id": isnull("order_id"),
            "no_order_date": isnull("order_date"),
            "no_value": isnull(LINE_VALUE_COLUMN),
            "no_tax_id": isnull(line_tax_id()),
            "cpf_format": ~_is_digits("customer_cpf", TAX_ID_WIDTH),
        },
        "customer_profiles": {
            "cnpj_format": ~_is_digits("customer_cnpj", COMPANY_ID_WIDTH),
            "future_birth": col("customer_birth_date") > settings.run_date,
        },
        "dim_store": {"no_region": isnull("region_id")},
        "reason_mapping": {},
    }


def _is_digits(column: str, width: int) -> Column:
    return col(column).rlike(rf"\A[0-9]{{{width}}}\z")


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its `copies` count, scaling the task count to the input size.

    Nearly all rows are unique, so map-side aggregation would only make each task buffer its whole
    input. It is reserved for hot keys, which have too many duplicates to shuffle to a single task.
    """
    conf = df.sparkSession.conf
    copies = count("*").alias("copies")
    num_tasks = math.ceil(
        df.count() / int(conf.get(COMPARED_ROWS_CONF, _DEFAULT_COMPARED_ROWS))
    )
    if num_tasks <= 1:
        return df.groupBy(*df.columns).agg(copies)
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    hot_keys = HotKeys.of(df, df.columns, piece=shuffle_partitions / num_tasks)
    splits = df.where(~hot_keys.is_hot()).repartition(num_tasks, *df.columns), df.where(
        hot_keys.is_hot()
    )
    return reduce(
        DataFrame.union, (split.groupBy(*df.columns).agg(copies) for split in splits)
    )


def count_failures(
    df: DataFrame, checks: dict[str, Column], unique_key: str | None
) -> DataFrame:
    """Count `failed_rows` per check, adding a ``repeated_row`` check if `unique_key` is given."""
    flags = [condition.alias(name) for name, condition in checks.items()]
    if unique_key:
        df = count_row_occurrences(df.select(unique_key, *flags))
    else:
        df = df.select(*flags, lit(1).alias("copies"))
    failures = {name: when(col(name), col("copies")) for name in checks}
    if unique_key:
        failures["repeated_row"] = col("copies") - 1
    totals = {"total_rows": col("copies"), **failures}
    return (
        df.agg(*(coalesce(F.sum(n), lit(0)).alias(name) for name, n in totals.items()))
        .unpivot("total_rows", list(failures), "check_name", "failed_rows")
        .select("check_name", "total_rows", "failed_rows")
    )


def validate(sources: Sources, settings: Settings) -> DataFrame:
    """Run the checks for every table and return the results. Raises on a schema mismatch."""
    sources.check()
    results = (
        count_failures(
            sources.read(table), checks, _DUPLICATE_CHECK_KEYS.get(table)
        ).select(lit(table).alias("table_name"), "*")
        for table, checks in build_row_checks(settings).items()
    )
    return reduce(DataFrame.union, results)


@query
def source_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the source schemas and publish the failed row count of each data quality check."""
    results = validate(Sources.checked(spark, source), settings)
    return Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/source_validation"
    ).replace(results)
