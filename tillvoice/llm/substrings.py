"""Exact substring deduplication within and across the documents of a corpus."""

import math
from dataclasses import replace
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, flatten, struct

from tillvoice.llm.batches import Batches, decode_utf8, apply_text_udf, utf8_text
from tillvoice.llm.corpus import document_key, lot, total_text_bytes
from tillvoice.llm.superkmers import WindowRouter

# Expected sample count of a phrase that is just frequent enough to skew a bucket.
_MIN_SAMPLE_OCCURRENCES = 20
_MAX_COMMON_PHRASES = 1 << 20
_MAX_BUCKETS_PER_TASK = 32


def deduplicate_substrings(
    docs: DataFrame,
    window_words: int = 20,
    phrase_words: int = 4,
    bucket_bytes: int = 12 << 20,
) -> DataFrame:
    """Remove every word covered by a sliding window that also occurs at an earlier position.

    Positions are ordered by document id, then by word offset. Duplicates are detected on the
    original input, not on the text left after removal. Words are split on ASCII whitespace.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed` and `text` (the remaining
    words joined by spaces). A null text has no words. Null ids sort last, and different texts with
    the same id are ordered by hash. Duplicate rows get the same result, as neither is earlier.

    Args:
        window_words: Window length in words.
        phrase_words: Minimiser length in words. Smaller values shuffle less data but increase skew.
        bucket_bytes: Approximate amount of text a task sorts at a time.
    """
    spans = find_duplicate_spans(docs, window_words, phrase_words, bucket_bytes)
    bounds = flatten(collect_list(array("start", "end")))
    spans_by_doc = spans.groupBy("key").agg(bounds.alias("cuts"))
    keyed_docs = docs.select("doc_id", "text", document_key().alias("key"))
    deduplicated = apply_text_udf(
        _remove_spans, "n_words long, n_removed long, text string", col("cuts")
    )
    # Use a shuffle hash join to avoid sorting the document texts.
    joined = keyed_docs.join(spans_by_doc.hint("shuffle_hash"), "key", "left")
    return joined.select("doc_id", deduplicated.alias("cut")).select("doc_id", "cut.*")


def find_duplicate_spans(
    docs: DataFrame, window_words: int, phrase_words: int, bucket_bytes: int
) -> DataFrame:
    """Return duplicate word spans (`start`, `end`) by document `key`. Spans may overlap."""
    if not 1 <= phrase_words <= window_words:
        raise ValueError("phrase must be from 1 to the length of the window")
    shuffle_bytes = total_text_bytes(docs) * (
        1 + 2 * (window_words - 1) / (window_words - phrase_words + 2)
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        n_partitions, math.ceil(shuffle_bytes / bucket_bytes / _MAX_BUCKETS_PER_TASK)
    )
    n_buckets = n_tasks * max(math.ceil(shuffle_bytes / bucket_bytes / n_tasks), 1)
    router = WindowRouter(window_words, phrase_words, n_buckets)
    # Each occurrence adds up to two windows of six-byte words. Allow a phrase half of a bucket.
    skew_threshold = shuffle_bytes / n_buckets / 2 / (2 * window_words * 6)
    router = replace(router, common=_find_common_phrases(docs, router, skew_threshold))

    def find_duplicates(bucket: Batches) -> Batches:
        return router.repeats(bucket, room=2 * bucket_bytes)

    payloads = _select_key_and_text(docs).mapInArrow(
        router.scatter, "bucket long, runs binary, known binary, words binary"
    )
    # Assign buckets round-robin. Hash partitioning would give some tasks several times their share.
    assigned = payloads.withColumn("task", (col("bucket") % n_tasks).cast("int"))
    by_bucket = assigned.repartitionById(n_tasks, "task").groupBy("task", "bucket")
    spans = by_bucket.applyInArrow(
        find_duplicates, "id long, text_hash long, start int, end int"
    )
    return spans.select(struct("id", "text_hash").alias("key"), "start", "end")


def _select_key_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), utf8_text()).select("key.*", "text")


def _find_common_phrases(
    docs: DataFrame, router: WindowRouter, min_count: float
) -> np.ndarray:
    """Return hashes of phrases estimated from a sample to occur at least `min_count` times.

    These only affect partitioning, not results.
    """
    sample = docs.where(
        lot() <= _MIN_SAMPLE_OCCURRENCES / max(min_count, _MIN_SAMPLE_OCCURRENCES)
    )
    counts = _select_key_and_text(sample).mapInArrow(
        router.count_phrases, "phrase long, count long"
    )
    totals = counts.groupBy("phrase").agg(F.sum("count").alias("count"))
    common = totals.where(col("count") >= _MIN_SAMPLE_OCCURRENCES).orderBy(
        desc("count")
    )
    return common.limit(_MAX_COMMON_PHRASES).toArrow()["phrase"].to_numpy()


def _remove_spans(text: bytes, cuts: list[int] | None) -> tuple[int, int, str]:
    words = remaining = text.split()
    if cuts:
        keep_mask = bytearray([True]) * len(words)
        for start, end in zip(cuts[::2], cuts[1::2]):
            keep_mask[start:end] = bytes(end - start)
        remaining = list(compress(words, keep_mask))
    return len(words), len(words) - len(remaining), decode_utf8(b" ".join(remaining))
