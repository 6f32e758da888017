"""Predict customer lapse (churn).

Labels are not yet available for current customers. The model is trained on a snapshot from one
prediction horizon earlier, which has known outcomes and identically computed features.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, log1p, when

from tillvoice.catalog import query
from tillvoice.functions.dates import (
    add_months,
    validate_month_start,
    days_between,
    timestamp_ntz_literal,
)
from tillvoice.operators.classifiers import fit_binary_classifier, with_probability
from tillvoice.plans.core.orders import LINE_VALUE_COLUMN, buyer_tax_id
from tillvoice.plans.core.responses import filter_customer_answers, get_latest_answers
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.models import Model
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import resolve_output_folder

# A customer is active if they bought in the last 12 months, and lapses if they don't in the next 6.
LOOKBACK_MONTHS = 12
HORIZON_MONTHS = 6


def _is_in_month_range(
    column: str, month: date, start_offset: int, end_offset: int
) -> Column:
    """Check whether `column` is within [`start_offset`, `end_offset`) months of `month`'s start."""
    start, end = (
        timestamp_ntz_literal(add_months(month, offset))
        for offset in (start_offset, end_offset)
    )
    return (col(column) >= start) & (col(column) < end)


def build_customer_snapshot(
    lines: DataFrame, survey: DataFrame, month: date
) -> DataFrame:
    """Build customer features as of the start of `month`. Only the `lapsed` label uses later data."""
    is_past = col("order_date") < timestamp_ntz_literal(validate_month_start(month))
    purchases = (
        lines.where(
            _is_in_month_range("order_date", month, -LOOKBACK_MONTHS, HORIZON_MONTHS)
        )
        .where((col(LINE_VALUE_COLUMN) > 0) & buyer_tax_id().isNotNull())
        .groupBy(
            buyer_tax_id().alias("tax_id"),
            when(is_past, col("order_id")).alias("order_id"),
        )
        .agg(
            F.min(when(is_past, days_between("order_date", lit(month)))).alias(
                "days_ago"
            ),
            F.sum(when(is_past, col(LINE_VALUE_COLUMN))).alias("total"),
            bool_or(~is_past).alias("came_back"),
        )
    )
    purchase_stats = purchases.groupBy("tax_id").agg(
        count("order_id").alias("recent_orders"),
        count_if(col("days_ago") <= 90).alias("quarter_orders"),
        F.min("days_ago").alias("days_since_last"),
        F.max("days_ago").alias("days_since_first"),
        F.sum("total").alias("spending"),
        (~bool_or("came_back")).alias("lapsed"),
    )
    answers = filter_customer_answers(survey).where(
        _is_in_month_range("survey_answered_at", month, -LOOKBACK_MONTHS, 0)
    )
    latest_classes = get_latest_answers(answers, ["customer_tax_id"]).select(
        col("customer_tax_id").alias("tax_id"),
        col("classification").alias("last_class"),
    )
    return purchase_stats.where(col("days_since_last").isNotNull()).join(
        latest_classes, "tax_id", "left"
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "log_orders": log1p("recent_orders"),
        "log_quarter_orders": log1p("quarter_orders"),
        "log_spending": log1p("spending"),
        "quarters_idle": col("days_since_last") / 90,
        "quarters_known": col("days_since_first") / 90,
        # Inactivity is a stronger signal for frequent buyers than for occasional ones.
        "log_missed_orders": log1p(col("recent_orders") * col("days_since_last") / 365),
        "last_class": col("last_class"),
    }


def fit_lapse_model(customers: DataFrame) -> Model:
    """Train on `build_customer_snapshot` output for a month whose prediction horizon has passed."""
    features = _feature_columns()
    return Model(
        fit_binary_classifier(customers.withColumns(features), "lapsed", list(features))
    )


def predict_lapse(model: Model, customers: DataFrame) -> DataFrame:
    """Add `lapse_probability` to the output of `build_customer_snapshot` for any month."""
    predictions = with_probability(
        model.pipeline, customers.withColumns(_feature_columns()), "estimate"
    )
    return predictions.select(
        *customers.columns, col("estimate").alias("lapse_probability")
    )


@query
def lapse_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    train_before: date = date(2026, 7, 1),
    reuse_model: bool = False,
) -> DataFrame:
    """Train a lapse model on purchases and answers, and score customers as of `train_before`."""
    sources = Sources.checked(spark, source)
    training_month = add_months(train_before, -HORIZON_MONTHS)
    customers = build_customer_snapshot(sources.lines, sources.survey, train_before)
    model_path = f"{resolve_output_folder(spark, output_dir)}/lapse_model"
    if not reuse_model:
        fit_lapse_model(
            build_customer_snapshot(sources.lines, sources.survey, training_month)
        ).publish(spark, model_path)
    model = Model.load(spark, model_path)
    return predict_lapse(model, customers).select(
        "tax_id", "recent_orders", "lapsed", "lapse_probability"
    )
