"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the documents kept by the previous stage, and the source directory
containing the `labels` and `benchmark` tables. Every stage but the last only filters its input,
preserving values and schema. Null text is treated as empty, null IDs sort last, and every stage
accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.llm.corpus import (
    is_held_out,
    filter_kept_documents,
    read_table,
    exclude_by_key,
)
from tillvoice.llm.decontamination import find_leaks
from tillvoice.llm.digests import DigestIndex
from tillvoice.llm.quality import (
    QUALITY_THRESHOLD,
    predict_quality,
    train_quality_model,
)
from tillvoice.llm.queries import build_packing_plan
from tillvoice.llm.simhash import near_duplicate_groups
from tillvoice.sources.workspace import IterationMaterializer, resolve_output_folder


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the rows that are not held out."""
    labels = read_table(spark, source_dir, "labels")
    model = train_quality_model(docs.where(~is_held_out()), labels)
    return docs.where(predict_quality(model) >= QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return filter_kept_documents(
        docs, DigestIndex(spark, resolve_output_folder(spark, None)).add(docs)
    )


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash near-duplicates."""
    return filter_kept_documents(
        docs, near_duplicate_groups(docs, shingle_words=3, radius=2)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return exclude_by_key(
        docs, find_leaks(docs, read_table(spark, source_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, source_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, source_dir))
    return docs
