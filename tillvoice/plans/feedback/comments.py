"""Distinctive words and stratified review samples from free-text comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    xxhash64,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.scoring import CLASSES, is_class, is_rated
from tillvoice.functions.text import has_letter, words
from tillvoice.operators.ranking import top_n_per_key
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources


def find_distinctive_words(
    survey: DataFrame, per_class: int = 25, min_documents: int = 5
) -> DataFrame:
    """Return each class's top words by document frequency relative to the other two classes.

    A comment repeated across a survey's rows is one document, and a word counts once per document.
    """
    documents = (
        survey.where(is_rated() & col("comment").isNotNull())
        .select("external_id", "classification", "comment")
        .distinct()
    )
    document_counts = (
        documents.withColumn("word", explode(array_distinct(words(col("comment")))))
        .groupBy("word")
        .agg(
            count("*").alias("total"),
            *(count_if(is_class(c)).alias(c) for c in CLASSES)
        )
    )
    ratios = (
        document_counts.unpivot(
            ["word", "total"], CLASSES, "classification", "documents"
        )
        .where(col("documents") >= min_documents)
        .withColumn("other_documents", col("total") - col("documents"))
        .withColumn("ratio", (col("documents") + 1) / (col("other_documents") + 1))
    )
    return top_n_per_key(
        ratios, ["classification"], [desc("ratio"), "word"], per_class
    ).select(
        "classification", "position", "word", "documents", "other_documents", "ratio"
    )


def sample_comments(
    survey: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Uniformly sample comments that contain a letter, per month and class, with sampling weights.

    The ids with the lowest hashes are selected, so the sample depends only on `seed` and the ids.
    Comment text is joined back afterwards to avoid shuffling it during sampling.
    """
    stratum_keys = ["month", "classification"]
    answers = survey.where(is_rated() & col("survey_answered_at").isNotNull()).select(
        col("id").alias("response_id"),
        month_start("survey_answered_at").alias("month"),
        "classification",
        "comment",
    )
    eligible = answers.where(has_letter(col("comment"))).drop("comment").distinct()
    stratum_sizes = eligible.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    hash_order = [xxhash64(lit(seed), "response_id"), "response_id"]
    sampled = top_n_per_key(eligible, stratum_keys, hash_order, per_stratum).join(
        stratum_sizes, stratum_keys
    )
    # Safe to broadcast: at most `per_stratum` rows per month and class.
    return (
        answers.join(
            broadcast(sampled.select("response_id", "stratum_size")), "response_id"
        )
        .distinct()
        .withColumn(
            "weight", col("stratum_size") / least("stratum_size", lit(per_stratum))
        )
    )


@query
def comment_terms(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 25 most distinctive comment words each for promoters, neutrals and detractors."""
    return find_distinctive_words(Sources.of(spark, source).survey)


@query
def comment_review_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible uniform sample of ten comments per month and class for manager review."""
    return sample_comments(Sources.of(spark, source).survey, seed=seed)
