"""Logistic regression classifiers on hashed features.

Feature hashing keeps the model size independent of the vocabulary and needs no pass over the data.
An empty training set produces a pipeline with no stages, which the scoring functions handle.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, lit, upper

from tillvoice.functions.text import words
from tillvoice.sources.workspace import materialize

FEATURE_HASH_BUCKETS = 2**13
TERM_HASH_BUCKETS = 2**15


def fit_binary_classifier(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a model that predicts the probability that the boolean `label_col` is true.

    String and boolean features are categorical, numeric features are used as is, and nulls are
    ignored.
    """
    train_df = materialize(
        train_df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    )
    num_examples = train_df.count()
    if not num_examples:
        return PipelineModel([])
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=FEATURE_HASH_BUCKETS,
    )
    return Pipeline(
        stages=[hasher, _build_logistic_regression(num_examples, prior_precision=4)]
    ).fit(train_df)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the probability from a `fit_binary_classifier` model, or 0.5 if it had no training data."""
    probability = vector_to_array(col("probability"))[1] if model.stages else lit(0.5)
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def fit_text_classifier(
    train_df: DataFrame, text_col: str, label_col: str
) -> PipelineModel:
    """Fit a bag-of-words model that predicts the low-cardinality `label_col` from `text_col`."""
    train_df = materialize(
        train_df.select(_tokenize(text_col), col(label_col).alias("known_label"))
    )
    num_examples = train_df.count()
    if not num_examples:
        return PipelineModel([])
    indexer = StringIndexer(inputCol="known_label", outputCol="label").fit(train_df)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=TERM_HASH_BUCKETS,
            binary=True,
        ),
        _build_logistic_regression(num_examples, prior_precision=2),
        IndexToString(
            inputCol="prediction", outputCol="likeliest", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def with_predicted_label(
    model: PipelineModel, df: DataFrame, text_col: str, output_col: str
) -> DataFrame:
    """Add the label predicted by a `fit_text_classifier` model and its probability, `confidence`.

    Both are null if the model had no training data.
    """
    if not model.stages:
        null_cols = {
            output_col: lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return df.withColumns(null_cols)
    return model.transform(df.select("*", _tokenize(text_col))).select(
        *df.columns,
        col("likeliest").alias(output_col),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _tokenize(text_col: str) -> Column:
    # Uppercasing first normalises variants, such as ß and ss, that lowercasing leaves distinct.
    return words(upper(text_col)).alias("terms")


def _build_logistic_regression(
    num_examples: int, prior_precision: float
) -> LogisticRegression:
    """Build an estimator with a fixed Gaussian prior, so L2 regularisation weakens with more data."""
    return LogisticRegression(
        regParam=prior_precision / num_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
        # Each task's gradient can take megabytes, so sum them with a deeper tree aggregation.
        aggregationDepth=3,
    )
