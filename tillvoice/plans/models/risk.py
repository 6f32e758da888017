"""Predict a buyer's detractor risk from features available before they answer.

The strongest predictors are the historical detractor rates of the store and the customer. Including
a training example's own label in those rates would leak the target and cause overfitting, so
surveys are split into folds and each example uses out-of-fold target encodings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    pmod,
    struct,
    when,
    year,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import timestamp_ntz_literal
from tillvoice.functions.demographics import age_band
from tillvoice.functions.identifiers import response_store_id, response_tax_id
from tillvoice.functions.scoring import class_value, is_class, is_rated
from tillvoice.operators.classifiers import fit_binary_classifier, with_probability
from tillvoice.operators.joins import skew_join
from tillvoice.plans.core.orders import LINE_VALUE_COLUMN
from tillvoice.plans.core.responses import deduplicate_responses
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.models import Model
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize, resolve_output_folder

NUM_FOLDS = 10
# For each target-encoded key, the number of answers at which its own mean gets 50% weight.
TARGET_ENCODING_SMOOTHING = {"store_id": 20, "customer_tax_id": 6}
FEATURES = (
    *(f"{key}_record" for key in TARGET_ENCODING_SMOOTHING),
    *("store_type", "region", "age_band", "department", "payment_type", "log_total"),
)


def get_labelled_answers(survey: DataFrame) -> DataFrame:
    """Return one row per rated raw id, with join keys and labels. A survey's rows share a `fold`."""
    survey_key = coalesce("external_id", col("id").cast("string"))
    return deduplicate_responses(
        survey.where(is_rated()),
        "survey_answered_at",
        "external_id",
        response_store_id().alias("store_id"),
        response_tax_id().alias("customer_tax_id"),
        pmod(F.hash(survey_key), lit(NUM_FOLDS)).alias("fold"),
        is_class("detractor").alias("is_detractor"),
        (class_value() / 100).alias("warmth"),
    )


def with_context_features(answers: DataFrame, sources: Sources) -> DataFrame:
    """Add store, profile and order features to the output of `get_labelled_answers`."""
    stores = sources.stores.select(
        "store_id", "store_type", col("region_id").cast("string").alias("region")
    )
    birth_years = sources.profiles.groupBy(
        col("customer_cpf").alias("customer_tax_id")
    ).agg(F.max(year("customer_birth_date")).alias("birth_year"))
    highest_value_line = F.max(struct(LINE_VALUE_COLUMN, "department", "payment_type"))
    orders = sources.lines.groupBy(col("order_id").alias("external_id")).agg(
        highest_value_line["department"].alias("department"),
        highest_value_line["payment_type"].alias("payment_type"),
        log1p(F.abs(F.sum(LINE_VALUE_COLUMN))).alias("log_total"),
    )
    df = answers
    for join_key, lookup_df in (
        ("store_id", stores),
        ("customer_tax_id", birth_years),
        ("external_id", orders),
    ):
        df = skew_join(
            df, lookup_df, on=join_key, spread_by="response_id", keys_like=answers
        )
    return df.withColumn(
        "age_band", age_band(year("survey_answered_at") - col("birth_year"))
    )


def compute_target_encodings(
    answers: DataFrame, key: str, global_mean: float
) -> DataFrame:
    """Compute the mean deviation of `warmth` from `global_mean` per `key`, shrunk towards zero.

    The `records` array holds one out-of-fold encoding per fold, then the encoding over all folds.
    """

    def encode_out_of_fold(fold: int) -> Column:
        deviation = when(col("fold") != fold, col("warmth") - global_mean)
        return F.sum(deviation) / (count(deviation) + TARGET_ENCODING_SMOOTHING[key])

    encodings = array(*map(encode_out_of_fold, range(NUM_FOLDS + 1))).alias("records")
    return answers.where(col(key).isNotNull()).groupBy(key).agg(encodings)


def _with_target_encodings(
    answers: DataFrame, encodings: dict[str, DataFrame], fold: Column
) -> DataFrame:
    df = answers
    for key, encoding_df in encodings.items():
        df = (
            skew_join(
                df, encoding_df, on=key, spread_by="response_id", keys_like=answers
            )
            .withColumn(f"{key}_record", col("records")[fold])
            .drop("records")
        )
    return df


def fit_risk_model(answers: DataFrame) -> Model:
    """Train on `with_context_features` output. The target encodings are stored with the model."""
    global_mean = answers.select(avg("warmth")).first()[0] or 0.0
    encodings = {
        key: materialize(compute_target_encodings(answers, key, global_mean))
        for key in TARGET_ENCODING_SMOOTHING
    }
    training_df = _with_target_encodings(answers, encodings, col("fold"))
    return Model(
        fit_binary_classifier(training_df, "is_detractor", FEATURES), encodings
    )


def predict_risk(model: Model, answers: DataFrame) -> DataFrame:
    """Add `risk` to the answers from `with_context_features`, without using their own labels."""
    encoded_df = _with_target_encodings(answers, model.tables, lit(NUM_FOLDS))
    return with_probability(model.pipeline, encoded_df, "risk").select(
        *answers.columns, "risk"
    )


@query
def detractor_risk_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    train_before: date = date(2026, 7, 1),
    reuse_model: bool = False,
) -> DataFrame:
    """Train a detractor model on purchases, stores and past answers, and score later answers."""
    sources = Sources.checked(spark, source)
    answers = materialize(
        with_context_features(get_labelled_answers(sources.survey), sources)
    )
    is_training = col("survey_answered_at") < timestamp_ntz_literal(train_before)
    model_path = f"{resolve_output_folder(spark, output_dir)}/detractor_risk_model"
    if not reuse_model:
        fit_risk_model(answers.where(is_training)).publish(spark, model_path)
    model = Model.load(spark, model_path)
    predictions = predict_risk(model, answers.where(~is_training))
    return predictions.select("response_id", "is_detractor", "risk")
