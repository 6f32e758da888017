"""Queries that run each operator with production settings on a full table in a source directory.

Where an operator returns texts, ids or spans, the query reports digests so runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    struct,
    zeroifnull,
)

from tillvoice.llm import pii_patterns, spans
from tillvoice.llm.corpus import document_key, is_held_out, read_table
from tillvoice.llm.decontamination import find_leaks
from tillvoice.llm.digests import DigestIndex
from tillvoice.llm.language import predict_language, train_language_model
from tillvoice.llm.packing import pack_pieces, assemble_sequences
from tillvoice.llm.pii import detect_pii, train_pii_model
from tillvoice.llm.pii_examples import generate_weak_annotations
from tillvoice.llm.quality import (
    QUALITY_THRESHOLD,
    predict_quality,
    train_quality_model,
)
from tillvoice.llm.secret_scan import BASE_RULES, find_secrets
from tillvoice.llm.simhash import near_duplicate_groups
from tillvoice.llm.substrings import deduplicate_substrings
from tillvoice.llm.tokens import default_tokenizer, tokenize_into_pieces
from tillvoice.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tillvoice.sources.workspace import materialize, resolve_output_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def best_fit_packing(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign every document piece a position in a sequence of at most 4,096 tokens."""
    return build_packing_plan(
        read_table(spark, source_dir, "documents"), tokenizer_file
    )


def build_packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the packed pieces of `docs`, with token ids replaced by their CRC32 checksum."""
    pieces = _pieces(docs, tokenizer_file).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def training_sequences(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packed sequences with their token ids and document start offsets."""
    pieces = _pieces(read_table(spark, source_dir, "documents"), tokenizer_file)
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, source_dir, "documents")
    prediction = predict_language(train_language_model(docs.where(~is_held_out())))
    predictions_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and strongest match."""
    docs = read_table(spark, source_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, source_dir, "benchmark"))
    evidence = struct("lcs_share", "answer_found", "item_id")
    top_matches = leaks.groupBy("key", "item_id").agg(F.max(evidence).alias("worst"))
    top_matches = top_matches.groupBy("key").agg(
        count("*").alias("n_items"), F.max("worst").alias("worst")
    )
    doc_keys = docs.select("doc_id", document_key().alias("key"))
    return doc_keys.join(materialize(top_matches), "key", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "worst.*",
    )


def quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out documents."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    score = predict_quality(train_quality_model(docs.where(~is_held_out()), labels))
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    return classify_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def pii_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the PII in each document, with counts and a digest of the regex matches."""
    docs = read_table(spark, source_dir, "documents")
    detections = detect_pii(train_pii_model(generate_weak_annotations(docs)))
    detections = docs.select("doc_id", detections.alias("found")).select(
        "doc_id", "found.*"
    )
    return _build_span_report(detections, col("base"), pii_patterns.KINDS)


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the credentials in each document, with counts and a digest of the three base kinds."""
    detections = find_secrets(read_table(spark, source_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        detections, spans.filter_by_kind(col("spans"), *kinds), kinds
    )


def exact_dedup(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace.

    With `index_dir`, also deduplicate against texts indexed by earlier runs and index new ones.
    """
    index = DigestIndex(spark, resolve_output_folder(spark, index_dir))
    return index.add(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and report word counts and a digest per document."""
    return deduplicate_substrings(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate component (Hamming distance up to 2)."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", fingerprint, "component_id")


def _pieces(docs: DataFrame, tokenizer_file: str | None) -> DataFrame:
    tokenizer_file = tokenizer_file or default_tokenizer()
    return tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return detections.select(
        "doc_id",
        *(
            size(spans.filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
