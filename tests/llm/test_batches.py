"""Tests for Python worker memory usage and aggregation across batches and tasks."""

import mmap
from pathlib import Path
from unittest.mock import Mock

import numpy as np

from tillvoice.llm.batches import (
    aggregate_arrays,
    map_batches,
    apply_text_udf,
    iter_rows,
)


def make_memory_fragmenting_step():
    """Build a step that measures RSS in MB, then allocates and frees 200 MB between live blocks."""
    live_blocks = []

    def step(_) -> int:
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        live_blocks.extend(
            [bytes([n % 255 + 1]) * 50_000 for n in range(4000)][99::100]
        )
        return rss_bytes >> 20

    return step


def test_worker_releases_memory_between_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    texts = session.range(2, numPartitions=1).selectExpr("string(id) AS text")
    (rss_before,), (rss_after,) = texts.select(
        apply_text_udf(make_memory_fragmenting_step(), "long")
    ).collect()
    assert rss_after - rss_before < 50


def test_task_releases_freed_memory_on_completion():
    mock_df = Mock()
    step = make_memory_fragmenting_step()
    map_batches(mock_df, lambda batches: map(step, batches), "megabytes long")
    task, _ = mock_df.mapInArrow.call_args.args
    (rss_before,) = task(iter([None]))
    assert step(None) - rss_before < 50


def test_aggregates_array_spanning_multiple_batches(spark):
    def accumulate(acc, batches):
        for (value,) in iter_rows(batches):
            acc[1000:] += value * np.arange(1000, len(acc))

    actual = aggregate_arrays(
        spark.range(5, numPartitions=3), accumulate, (300_000,), np.int64
    )
    assert not actual[:1000].any() and np.array_equal(
        actual[1000:], 10 * np.arange(1000, 300_000)
    )
