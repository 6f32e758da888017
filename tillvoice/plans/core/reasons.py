"""Mapping of survey reasons to their current labels.

Each reason is looked up within its class in three steps. The first step with a match is used:

``exact``
    matches a legacy label, ignoring case, whitespace and invisible characters;
``no_punct``
    matches a legacy label when punctuation is also ignored;
``already_new``
    matches a current label.

The mapping sheet is maintained manually, so a step can have multiple matches. All are kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.scoring import class_score_band
from tillvoice.functions.text import normalize_text, sentence_case, remove_punctuation
from tillvoice.operators.joins import skew_join
from tillvoice.operators.skew import KeysLike
from tillvoice.plans.core.responses import clean
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources

MATCH_STEPS = ("exact", "no_punct", "already_new")
REASON_COLUMNS = ("reason", "reason_score_band", "reason_group")
# Placeholder shown in the report when a response has no reason.
NO_RESPONSE = "No response"

_MATCH_RESULT_SCHEMA = (
    "struct<reason: string, reason_score_band: string, reason_group: string>"
)


def build_mapping_candidates(mapping: DataFrame, settings: Settings) -> DataFrame:
    """Explode each mapping row into one row per match step, with its `match_text` and `target`."""
    old_reason = normalize_text(col("old_reason"))
    new_reason = normalize_text(col("new_reason"))
    step_texts = zip(
        MATCH_STEPS, (old_reason, remove_punctuation(old_reason), new_reason)
    )
    candidates = (
        struct(lit(step).alias("match_step"), text.alias("match_text"))
        for step, text in step_texts
    )
    return mapping.where(col("channel") == settings.mapping_channel).select(
        lower("base_classification").alias("classification"),
        "old_reason",
        inline(array(*candidates)),
        struct("new_reason", "score_band", "reason_group").alias("target"),
    )


def get_mapping_entries(mapping: DataFrame, settings: Settings) -> DataFrame:
    """Return the `build_mapping_candidates` rows with non-null join keys."""
    return build_mapping_candidates(mapping, settings).dropna(
        subset=["classification", "match_text"]
    )


def match_reasons(
    responses: DataFrame,
    mapping: DataFrame,
    settings: Settings,
    keys_like: KeysLike = None,
) -> DataFrame:
    """Add reason match results to cleaned responses, keeping one row per response.

    Adds the lookup keys `normal_text` and `no_punct_text`; `match_step`; and `matches`, a non-empty
    array of distinct `REASON_COLUMNS` structs. Keeping the matches in an array lets callers count
    responses without deduplicating exploded rows.
    """
    lookup = _build_match_lookup(get_mapping_entries(mapping, settings))
    matched = _with_normalised_text(responses)
    for text_column, steps in ("normal_text", ["exact", "already_new"]), (
        "no_punct_text",
        ["no_punct"],
    ):
        matched = skew_join(
            matched,
            lookup.select(
                "classification", col("match_text").alias(text_column), *steps
            ),
            on=["classification", text_column],
            spread_by="response_id",
            keys_like=keys_like and keys_like.transform(_with_normalised_text),
        )

    matched_steps = (when(col(step).isNotNull(), step) for step in MATCH_STEPS)
    fallback_step = when(col("reason").isNull(), "no_reason").otherwise("unmapped")
    return matched.withColumns(
        {
            "match_step": coalesce(*matched_steps, fallback_step),
            "matches": _resolve_matches(),
        }
    ).drop(*MATCH_STEPS)


def _with_normalised_text(rows: DataFrame) -> DataFrame:
    normalised = rows.withColumn("normal_text", normalize_text(col("reason")))
    return normalised.withColumn(
        "no_punct_text", remove_punctuation(col("normal_text"))
    )


def _build_match_lookup(entries: DataFrame) -> DataFrame:
    """Collect each step's results into an array per class and text, or null if there are none.

    Values that do not depend on the response are precomputed here, once per mapping row.
    """
    score_band = coalesce("target.score_band", class_score_band())
    result = struct(
        sentence_case(col("target.new_reason")), score_band, "target.reason_group"
    )

    def collect_step_results(step: str) -> Column:
        results = collect_set(when(col("match_step") == step, col("result")))
        return when(size(results) > 0, sort_array(results)).alias(step)

    return (
        entries.withColumn("result", result.cast(_MATCH_RESULT_SCHEMA))
        .groupBy("classification", "match_text")
        .agg(*map(collect_step_results, MATCH_STEPS))
    )


def _resolve_matches() -> Column:
    """Return the first matching step's results, using the response's reason for missing labels."""
    matches = coalesce(*MATCH_STEPS)
    fallback_reason = sentence_case(coalesce("reason", lit(NO_RESPONSE)))
    unmapped = array(
        struct(fallback_reason, class_score_band(), lit(None)).cast(
            _MATCH_RESULT_SCHEMA
        )
    )

    def fill_missing_reason(result: Column) -> Column:
        return result.withField("reason", coalesce(result["reason"], fallback_reason))

    # Null labels sort first, so the common case of a non-null first label can skip the transform.
    return (
        when(matches.isNull(), unmapped)
        .when(matches[0]["reason"].isNotNull(), matches)
        .otherwise(array_distinct(transform(matches, fill_missing_reason)))
    )


def distinct_reasons() -> Column:
    """Return the distinct standardised labels in a response's `matches`."""
    return array_distinct("matches.reason")


def distinct_reason_groups() -> Column:
    """Return the distinct non-null reason groups in a response's `matches`."""
    return array_distinct(array_compact("matches.reason_group"))


def standardise_reasons(
    responses: DataFrame,
    mapping: DataFrame,
    settings: Settings,
    keys_like: KeysLike = None,
) -> DataFrame:
    """Replace each cleaned response's reason with `REASON_COLUMNS`, one row per distinct result."""
    passthrough_columns = [column for column in responses.columns if column != "reason"]
    return match_reasons(responses, mapping, settings, keys_like).select(
        *passthrough_columns, "match_step", inline("matches")
    )


@query
def standard_reasons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each response's current reason label, score band and reason group."""
    sources = Sources.of(spark, source)
    return standardise_reasons(
        clean(sources.survey, settings), sources.mapping, settings
    ).select("response_id", "classification", "match_step", *REASON_COLUMNS)
