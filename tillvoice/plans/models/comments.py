"""Text classifiers that predict NPS classes and reason groups from comments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size

from tillvoice.catalog import query
from tillvoice.functions.dates import timestamp_ntz_literal
from tillvoice.functions.scoring import is_rated
from tillvoice.functions.text import has_letter
from tillvoice.operators.classifiers import fit_text_classifier, with_predicted_label
from tillvoice.plans.core.reasons import distinct_reason_groups, match_reasons
from tillvoice.plans.core.responses import clean, deduplicate_responses
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.models import Model
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize, resolve_output_folder


def _get_text_comments(survey: DataFrame) -> DataFrame:
    return deduplicate_responses(
        survey.where(has_letter(col("comment"))), "classification", "comment"
    )


def fit_class_model(survey: DataFrame) -> Model:
    """Train a three-class NPS classifier on rated raw rows that have a text comment."""
    return Model(
        fit_text_classifier(
            _get_text_comments(survey.where(is_rated())), "comment", "classification"
        )
    )


def predict_classes(model: Model, survey: DataFrame) -> DataFrame:
    """Return the predicted and recorded class for each text comment."""
    return with_predicted_label(
        model.pipeline, _get_text_comments(survey), "comment", "predicted_class"
    ).drop("comment")


def get_comments_with_groups(
    responses: DataFrame, mapping: DataFrame, settings: Settings
) -> DataFrame:
    """Return the cleaned `responses` that have a text comment, with their mapped reason `groups`."""
    text_responses = responses.where(has_letter(col("comment")))
    return match_reasons(text_responses, mapping, settings).select(
        "response_id", "ref_date", "comment", distinct_reason_groups().alias("groups")
    )


def fit_group_model(comments: DataFrame) -> Model:
    """Train on `get_comments_with_groups` output, with one example per comment and reason group."""
    training_df = comments.select("comment", explode("groups").alias("reason_group"))
    return Model(fit_text_classifier(training_df, "comment", "reason_group"))


def predict_groups(model: Model, comments: DataFrame) -> DataFrame:
    """Predict a reason group for each comment from `get_comments_with_groups`."""
    return with_predicted_label(
        model.pipeline, comments, "comment", "predicted_group"
    ).select("response_id", (size("groups") > 0).alias("has_group"), "predicted_group")


@query
def comment_class_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    train_before: date = date(2026, 7, 1),
    reuse_model: bool = False,
) -> DataFrame:
    """Train on past comments and classify later ones, to impute or validate their NPS class."""
    survey = Sources.checked(spark, source).survey
    is_training = col("survey_answered_at") < timestamp_ntz_literal(train_before)
    model_path = f"{resolve_output_folder(spark, output_dir)}/comment_class_model"
    if not reuse_model:
        fit_class_model(survey.where(is_training)).publish(spark, model_path)
    model = Model.load(spark, model_path)
    return predict_classes(model, survey.where(~is_training))


@query
def comment_reason_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    train_before: date = date(2026, 7, 1),
    reuse_model: bool = False,
) -> DataFrame:
    """Train on past comments and predict a reason group for later or ungrouped responses."""
    sources = Sources.checked(spark, source)
    comments = materialize(
        get_comments_with_groups(
            clean(sources.survey, settings), sources.mapping, settings
        )
    )
    is_training = (size("groups") > 0) & (col("ref_date") < train_before)
    model_path = f"{resolve_output_folder(spark, output_dir)}/comment_reason_model"
    if not reuse_model:
        fit_group_model(comments.where(is_training)).publish(spark, model_path)
    model = Model.load(spark, model_path)
    return predict_groups(model, comments.where(~is_training))
