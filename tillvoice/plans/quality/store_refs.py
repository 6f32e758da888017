"""Data quality and store coverage of the free-text store references."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    struct,
    translate,
    trim,
    when,
    zeroifnull,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_index
from tillvoice.functions.identifiers import response_store_id
from tillvoice.operators.joins import skew_join
from tillvoice.operators.ranking import most_frequent
from tillvoice.plans.core.responses import (
    clean,
    filter_to_report_range,
    is_placeholder_store,
    get_latest_answers,
    passes_date_rules,
    store_rows,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources


def spellings(survey: DataFrame) -> DataFrame:
    """Return each distinct raw `store_ref` with its response count and parsed `store_id`."""
    return (
        survey.groupBy("store_ref")
        .agg(count_distinct("id").alias("responses"))
        .withColumn("store_id", response_store_id())
    )


def _with_known_flag(per_store: DataFrame, stores: DataFrame) -> DataFrame:
    known_stores = stores.select("store_id", lit(True).alias("known"))
    return per_store.join(known_stores, "store_id", "left").fillna({"known": False})


def count_spellings_by_defect(
    survey: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Count responses, spellings and stores, grouped by each reference's most severe defect."""
    store_ref = col("store_ref")
    ref_kind = (
        when(store_ref.isNull(), "missing")
        .when(is_placeholder_store(settings), "placeholder")
        .when(isnull("store_id"), "no_code")
        .when(store_ref.contains("+"), "plus_encoded")
        .when(store_ref.contains("-"), "composite")
        .otherwise("plain")
    )
    per_store = (
        spellings(survey)
        .groupBy(ref_kind.alias("ref_kind"), "store_id")
        .agg(F.sum("responses").alias("responses"), count(store_ref).alias("spellings"))
    )
    is_unknown_store = col("store_id").isNotNull() & ~col("known")
    unknown_store_responses = when(is_unknown_store, col("responses")).otherwise(0)
    return (
        _with_known_flag(per_store, stores)
        .groupBy("ref_kind")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("spellings").alias("spellings"),
            count("store_id").alias("stores"),
            F.sum(unknown_store_responses).alias("unknown_store_responses"),
        )
    )


def count_spellings_by_store(survey: DataFrame, stores: DataFrame) -> DataFrame:
    """Count each store's spellings before and after decoding ``+``, and find the most frequent."""
    top_spelling = most_frequent("store_ref", "responses")
    per_store = (
        spellings(survey)
        .groupBy("store_id")
        .agg(
            F.sum("responses").alias("responses"),
            count("*").alias("spellings"),
            count_distinct(translate("store_ref", "+", " ")).alias("decoded_spellings"),
            top_spelling.alias("top_spelling"),
            F.max("responses").alias("top_spelling_responses"),
        )
        .where(col("store_id").isNotNull())
    )
    return _with_known_flag(per_store, stores)


def count_responses_by_store(
    responses: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Count cleaned responses and report months with none, for each known or referenced store."""
    first_month, last_month = (
        month_index(lit(day)) for day in (settings.report_start, settings.report_end)
    )
    response_stats = (
        filter_to_report_range(responses, settings)
        .groupBy("store_id")
        .agg(
            count("*").alias("responses"),
            count_distinct(month_index("ref_date")).alias("months"),
            F.max("ref_date").alias("last_response"),
        )
    )
    return (
        stores.withColumn("known", lit(True))
        .join(response_stats.where(col("store_id").isNotNull()), "store_id", "full")
        .fillna({"known": False, "responses": 0, "months": 0})
        .select(
            *stores.columns,
            "known",
            "responses",
            (last_month - first_month + 1 - col("months")).alias("silent_months"),
            "last_response",
        )
    )


def find_candidate_stores(responses: DataFrame, stores: DataFrame) -> DataFrame:
    """Count the stores matching each response's `store_ref`, and return the store if it is unique.

    Match the first number in the text against store ids, then fall back to matching the whole text
    against store names.
    """

    def normalize_name(column: str) -> Column:
        return nullif(lower(trim(regexp_replace(column, r"(?U)[+\s]+", " "))), lit(""))

    store_code = regexp_substr("store_ref", lit("[0-9]+")).try_cast("bigint")
    rules = {
        "code": (store_code, col("store_id")),
        "name": (normalize_name("store_ref"), normalize_name("store_name")),
    }
    unique_store = when(
        count("*") == 1, F.min(struct("store_id", "store_name", "region_id"))
    )
    match_result = struct(count("*").alias("candidates"), unique_store.alias("store"))
    for rule, (response_key, store_key) in rules.items():
        lookup = stores.groupBy(store_key.alias("clue")).agg(match_result.alias(rule))
        responses = skew_join(
            responses.withColumn("clue", response_key),
            lookup,
            on="clue",
            spread_by="response_id",
        )
    matched_rules = (when(col(rule).isNotNull(), rule) for rule in rules)
    return responses.withColumn("hit", coalesce(*rules)).select(
        "response_id",
        "store_ref",
        coalesce(*matched_rules, lit("none")).alias("matched_by"),
        zeroifnull("hit.candidates").alias("candidates"),
        "hit.store.*",
    )


@query
def store_ref_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile store references by defect type and count the responses with unknown store ids."""
    sources = Sources.of(spark, source)
    return count_spellings_by_defect(sources.survey, sources.stores, settings)


@query
def store_ref_encodings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the distinct spellings of each store in the raw responses."""
    sources = Sources.of(spark, source)
    return count_spellings_by_store(sources.survey, sources.stores)


@query
def store_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report response coverage per store, including stores missing from the store dimension."""
    sources = Sources.of(spark, source)
    return count_responses_by_store(
        clean(sources.survey, settings), sources.stores, settings
    )


@query
def store_ref_recovery(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a store for each cleaned response whose reference has no parsable store id."""
    sources = Sources.of(spark, source)
    answers = get_latest_answers(store_rows(sources.survey, settings))
    unresolved = answers.where(
        passes_date_rules(settings) & response_store_id().isNull()
    )
    return find_candidate_stores(
        unresolved.selectExpr("id AS response_id", "store_ref"), sources.stores
    )
