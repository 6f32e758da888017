"""Diagnostics for maintaining the reason mapping: coverage, conflicts and unmapped reasons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    levenshtein,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.scoring import percent
from tillvoice.functions.text import normalize_text, sentence_case, remove_punctuation
from tillvoice.operators.joins import skew_join
from tillvoice.plans.core.reasons import (
    MATCH_STEPS,
    distinct_reason_groups,
    get_mapping_entries,
    match_reasons,
    build_mapping_candidates,
)
from tillvoice.plans.core.responses import clean
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

_MATCH_KEYS = ["match_step", "classification", "match_text"]


def summarise_reason_texts(survey: DataFrame) -> DataFrame:
    """Return each raw reason, its derived forms and the `spellings` count of its normalized text."""
    return (
        survey.where(col("reason").isNotNull())
        .groupBy("reason")
        .agg(count_distinct("id").alias("responses"))
        .withColumn("normal_text", normalize_text(col("reason")))
        .select(
            "*",
            remove_punctuation(col("normal_text")).alias("no_punct_text"),
            sentence_case(col("reason")).alias("sentence_text"),
            count("*").over(Window.partitionBy("normal_text")).alias("spellings"),
        )
    )


def compute_step_coverage(matched: DataFrame) -> DataFrame:
    """Break down the `match_reasons` output by match step for each month and class."""
    class_total = F.sum("responses").over(Window.partitionBy("month", "classification"))
    return (
        matched.groupBy(
            month_start("ref_date").alias("month"), "classification", "match_step"
        )
        .agg(
            count("*").alias("responses"),
            F.sum(size("matches")).alias("reason_rows"),
            count_if(size(distinct_reason_groups()) == 0).alias("without_group"),
        )
        .withColumn("share_pct", percent("responses", class_total))
    )


def compute_text_usage(matched: DataFrame) -> DataFrame:
    """Return the response count and last-used date per match step, class and `match_text`."""
    no_punct_text = when(col("match_step") == "no_punct", col("no_punct_text"))
    return (
        matched.where(col("match_step").isin(*MATCH_STEPS))
        .withColumn("match_text", no_punct_text.otherwise(col("normal_text")))
        .groupBy(*_MATCH_KEYS)
        .agg(count("*").alias("responses"), F.max("ref_date").alias("last_used"))
    )


def find_mapping_conflicts(
    matched: DataFrame, mapping: DataFrame, settings: Settings
) -> DataFrame:
    """Return texts that map to multiple `targets` in one match step, with their response counts."""
    return (
        get_mapping_entries(mapping, settings)
        .groupBy(*_MATCH_KEYS)
        .agg(
            count_distinct("target").alias("targets"), count("*").alias("mapping_rows")
        )
        .where(col("targets") > 1)
        .join(compute_text_usage(matched).drop("last_used"), _MATCH_KEYS, "left")
        .fillna({"responses": 0})
    )


def compute_entry_usage(
    matched: DataFrame, mapping: DataFrame, settings: Settings
) -> DataFrame:
    """Count the responses matched at each step by each distinct mapping entry of the channel.

    An entry with zero `responses` can be removed without changing the report.
    """
    step_counts = {
        step: when(col("match_step") == step, col("responses")) for step in MATCH_STEPS
    }
    return (
        build_mapping_candidates(mapping, settings)
        .distinct()
        .join(compute_text_usage(matched), _MATCH_KEYS, "left")
        .select("*", "target.*")
        .groupBy(
            "classification", "old_reason", "new_reason", "score_band", "reason_group"
        )
        .agg(
            *(F.sum(responses).alias(step) for step, responses in step_counts.items()),
            F.sum("responses").alias("responses"),
            F.max("last_used").alias("last_used"),
        )
        .fillna(0)
    )


def find_fuzzy_matches(
    matched: DataFrame, mapping: DataFrame, settings: Settings, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest same-class mapping text within `max_distance` of each unmapped text.

    Levenshtein distance is at least the difference in length. Blocking on length therefore limits
    each distinct text to candidates of similar length without losing any matches.
    """
    unmapped = (
        matched.where(col("match_step") == "unmapped")
        .groupBy("classification", "normal_text")
        .agg(count("*").alias("responses"))
        .withColumn("length", F.length("normal_text"))
    )
    length = F.length("match_text")
    candidates = (
        get_mapping_entries(mapping, settings)
        .where(col("match_step") != "no_punct")
        .withColumn(
            "length", explode(sequence(length - max_distance, length + max_distance))
        )
        .groupBy("classification", "length")
        .agg(collect_set("match_text").alias("candidates"))
    )

    def score_candidate(candidate):
        distance = levenshtein("normal_text", candidate, max_distance)
        scored = struct(distance.alias("distance"), candidate.alias("suggestion"))
        return when(distance >= 0, scored)

    return (
        skew_join(
            unmapped,
            candidates,
            on=["classification", "length"],
            spread_by="normal_text",
        )
        .withColumn("best", array_min(transform("candidates", score_candidate)))
        .select(
            "classification",
            "normal_text",
            "responses",
            "best.suggestion",
            "best.distance",
        )
    )


def _matched(sources: Sources, settings: Settings) -> DataFrame:
    return match_reasons(clean(sources.survey, settings), sources.mapping, settings)


@query
def reason_normal_forms(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each raw reason text with its frequency and the normalized forms used for matching."""
    return summarise_reason_texts(Sources.of(spark, source).survey)


@query
def reason_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the responses resolved by each step of the reason mapping, per month and class."""
    return compute_step_coverage(_matched(Sources.of(spark, source), settings))


@query
def mapping_conflicts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List reasons that map to multiple targets, with the number of affected responses."""
    sources = Sources.of(spark, source)
    return find_mapping_conflicts(
        _matched(sources, settings), sources.mapping, settings
    )


@query
def mapping_usage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each mapping entry's usage count and last-used date, to identify obsolete entries."""
    sources = Sources.of(spark, source)
    return compute_entry_usage(_matched(sources, settings), sources.mapping, settings)


@query
def unmapped_reason_suggestions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List unmapped reason texts, each with its closest fuzzy match in the mapping."""
    sources = Sources.of(spark, source)
    return find_fuzzy_matches(_matched(sources, settings), sources.mapping, settings)
