"""Helpers for reading corpus tables and for identifying, sampling and filtering documents."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from tillvoice.operators.skew import estimate_size_bytes
from tillvoice.sources.workspace import materialize

# Replaces null ids so that those rows sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SMALL_FILE_BYTES = 64 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from `source_dir`.

    A single small file is repartitioned, since it usually has one row group, which only one task
    can read. This also caps the session's Arrow batches at a few megabytes unless already set:
    Spark's default suits short rows, and a Python worker retains the memory of its largest batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    df = spark.read.parquet(f"{source_dir}/{name}.parquet")
    size = estimate_size_bytes(df)
    if size > _SMALL_FILE_BYTES or len(df.inputFiles()) != 1:
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / _MIN_BYTES_PER_TASK)
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a sortable document key that handles null ids and ids shared by different texts."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("text_hash"))


def lot(col_name: str | None = None) -> Column:
    """Hash `col_name` (default: the document key) to a deterministic sampling value from 0 to 1."""
    return xxhash64(col_name or document_key()) / 2.0**64 + 0.5


def is_held_out() -> Column:
    """Flag the 25% of documents held out from all training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def total_text_bytes(df: DataFrame) -> int:
    return df.select(F.sum(octet_length("text"))).first()[0] or 0


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Sample approximately `max_rows` rows, and never more, taking the lowest `lot` values."""
    return (
        df.where(col("lot") <= max_rows / max(total_rows, 1))
        .orderBy("lot")
        .limit(max_rows)
    )


def exclude_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` is not in `excluded`.

    The anti join does not shuffle the texts as long as the keys fit Spark's broadcast threshold.
    """
    return (
        _to_keyed_struct(docs)
        .join(excluded.select("key"), "key", "left_anti")
        .select("row.*")
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the `docs` flagged as `kept`, deduplicated by `key`. Expects one flag per row."""
    keys = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    keys = materialize(keys.where(~col("kept") | (col("rows") > 1)))
    filtered_docs = exclude_by_key(docs, keys.where(~col("kept")))
    if keys.where("kept").isEmpty():
        return filtered_docs
    # Shuffle the texts only if duplicates remain. The tie-break must not depend on task order.
    first_row = min_by("row", to_json("row")).alias("row")
    return _to_keyed_struct(filtered_docs).groupBy("key").agg(first_row).select("row.*")


def _to_keyed_struct(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))
