"""Extract topics from comments and flag words missing from the survey's predefined reasons.

Comments are a sentence or two, too short for a mixed-membership topic model. A topic is instead a
community of frequently co-occurring words. Only stop words are removed: there is no frequency
cutoff, and common words are down-weighted by their higher expected co-occurrence. Topics can
therefore reflect sentiment as well as subject matter; a topic's NPS distinguishes the two.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    when,
)

from tillvoice.catalog import query
from tillvoice.functions.dates import month_start
from tillvoice.functions.scoring import class_value, percent
from tillvoice.functions.text import has_letter, words
from tillvoice.operators.communities import (
    detect_communities,
    count_word_co_occurrences,
)
from tillvoice.operators.joins import skew_join
from tillvoice.operators.ranking import top_n_per_key
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.workspace import materialize

LANGUAGES = ("english", "portuguese")
# Words within this distance are usually in the same or adjacent sentences.
CO_OCCURRENCE_WINDOW = 12
# Minimum ratio of observed to expected co-occurrences for words to be grouped together.
MIN_LIFT = 1.5
# Number of words shown per topic.
NUM_TOP_WORDS = 12


def build_comment_documents(survey: DataFrame) -> DataFrame:
    """Tokenise text comments into `words`, deduplicated per survey, with answer month and class."""
    stop_words = sorted(
        set().union(*map(StopWordsRemover.loadDefaultStopWords, LANGUAGES))
    )
    tokens = F.filter(
        array_distinct(words(col("comment"))), lambda w: ~w.isin(stop_words)
    )
    return (
        survey.where(has_letter(col("comment")))
        .groupBy("external_id", "survey_answered_at", "classification", "comment")
        .agg(F.min("id").alias("document"))
        .select(
            "document",
            month_start("survey_answered_at").alias("month"),
            "classification",
            tokens.alias("words"),
        )
    )


def extract_topic_words(documents: DataFrame, survey: DataFrame) -> DataFrame:
    """Return each topic `word` with its topic id (`theme`), `comments` count and `is_new` flag.

    A word is new if no reason in `survey` contains it, ignoring a plural s. Anything after a colon,
    as in "Other: the trolley bay", is customer free text and does not count as a predefined reason.
    """
    communities = detect_communities(
        count_word_co_occurrences(documents, CO_OCCURRENCE_WINDOW),
        MIN_LIFT,
        documents.count(),
    )
    document_frequencies = (
        documents.select(explode("words").alias("word")).groupBy("word").count()
    )
    predefined_reasons = survey.select(
        substring_index("reason", ":", 1).alias("reason")
    ).distinct()
    reason_vocabulary = predefined_reasons.select(
        explode(words(col("reason"))).alias("word")
    )
    reason_vocabulary = reason_vocabulary.select(
        _stem(), lit(False).alias("is_new")
    ).distinct()
    return (
        communities.toDF("word", "theme")
        .join(document_frequencies.toDF("word", "comments"), "word")
        .select("*", _stem())
        .join(reason_vocabulary, "stem", "left")
        .fillna({"is_new": True})
        .drop("stem")
    )


def describe_topics(topic_words: DataFrame) -> DataFrame:
    """Summarise each topic from `extract_topic_words`, using its most frequent word as `topic`.

    `typical_words` lists its most frequent words, and `new_words` its most frequent new words.
    """
    word_sort_key = struct(-col("comments"), "word")
    is_new = col("is_new")

    def format_top_words(entry: Column) -> Column:
        words_by_frequency = sort_array(collect_list(entry))["word"]
        return array_join(F.slice(words_by_frequency, 1, NUM_TOP_WORDS), ", ")

    top_words = top_n_per_key(
        topic_words, ["theme", "is_new"], [desc("comments"), "word"], NUM_TOP_WORDS
    )
    topic_labels = top_words.groupBy("theme").agg(
        F.min(word_sort_key)["word"].alias("topic"),
        format_top_words(word_sort_key).alias("typical_words"),
        format_top_words(when(is_new, word_sort_key)).alias("new_words"),
    )
    word_counts = topic_words.groupBy("theme").agg(
        count("*").alias("word_count"), count_if(is_new).alias("new_word_count")
    )
    return topic_labels.join(word_counts, "theme")


def compute_monthly_topics(survey: DataFrame) -> DataFrame:
    """Compute the monthly count, share and NPS of comments containing any of a topic's words."""
    documents = materialize(build_comment_documents(survey))
    topic_words = materialize(extract_topic_words(documents, survey))
    topics = describe_topics(topic_words)
    monthly_totals = documents.groupBy(col("month").alias("of_month")).count()
    document_words = documents.withColumn("word", explode("words")).drop("words")
    return (
        skew_join(
            document_words,
            topic_words.select("word", "theme"),
            on="word",
            spread_by="document",
            how="inner",
        )
        .select("theme", "month", "document", "classification")
        .distinct()
        .groupBy("theme", "month")
        .agg(count("*").alias("comments"), avg(class_value()).alias("nps"))
        .join(topics, "theme")
        # Safe to broadcast: one row per month.
        .join(broadcast(monthly_totals), col("month").eqNullSafe(col("of_month")))
        .withColumn("share_pct", percent("comments", "count"))
        .select(*topics.columns[1:], "month", "comments", "share_pct", "nps")
    )


def _stem() -> Column:
    return regexp_replace("word", r"s\z", "").alias("stem")


@query
def comment_topics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly comment topics with their top words and those missing from the reasons."""
    return compute_monthly_topics(Sources.of(spark, source).survey)
