"""Detect hot keys, which have too many rows for a single task.

Like Spark's range partitioner, detection uses a sample. It only affects how rows are partitioned,
so query results are the same regardless of which keys are classified as hot.
"""

import logging
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillvoice.sources.workspace import materialize

log = logging.getLogger(__name__)

# Session config for the row count at or below which a key is never considered hot.
HOT_KEY_ROWS_CONF = "spark.tillvoice.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "20000"
# Expected number of sampled rows for a key at that threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 40
# Above the threshold, a salt bucket is at most this fraction of an average shuffle partition.
_SALT_BUCKET_FRACTION = 0.25


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for `table`, which is the file size for materialized data."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of `table` is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


class Sample:
    """A reusable sample for hot key detection, so that `df` is scanned only once.

    The sample is materialized lazily on first use.
    """

    def __init__(self, df: DataFrame):
        self.draw = cache(
            lambda: materialize(df.sample(_get_sample_fraction(df), seed=0))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Sample":
        """Return the same sample with the row-wise transformation `func` applied."""
        derived = copy(self)
        derived.draw = lambda: func(self.draw())
        return derived


# A proxy for another DataFrame that has a similar key distribution and is cheaper to compute.
KeysLike = DataFrame | Sample | None


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot values of `keys`, grouped by their number of salt buckets.

    Fewer than n keys can each have more than 1/n of the rows, so the number of hot keys is bounded
    by the shuffle partition count, regardless of the data. Null is treated like any other value.
    """

    keys: Sequence[str]
    hashes: dict[int, list[int]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        keys_like: KeysLike = None,
        piece: float = _SALT_BUCKET_FRACTION,
    ) -> "HotKeys":
        """Detect hot keys in `df`, sampling the cheaper proxy `keys_like` instead if given.

        A key is hot if its row count exceeds the fraction `piece` of an average shuffle partition.
        """
        if fits_broadcast(df):
            return cls(keys, {})
        if isinstance(keys_like, Sample):
            return cls._in_sample(keys_like.draw(), keys, piece)
        sample = (
            (df if keys_like is None else keys_like)
            .select(*keys)
            .sample(_get_sample_fraction(df), seed=0)
        )
        return cls._in_sample(sample, keys, piece)

    @classmethod
    def of_distinct(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in the result of a `distinct` without computing it in full.

        Rows are sampled with a hash filter, which Spark pushes down below the shuffle.
        """
        if fits_broadcast(df):
            return cls(keys, {})
        scaled_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
        return cls._in_sample(
            df.where(scaled_hash <= _get_sample_fraction(df)),
            keys,
            _SALT_BUCKET_FRACTION,
        )

    @classmethod
    def _in_sample(
        cls, sample: DataFrame, keys: Sequence[str], piece: float
    ) -> "HotKeys":
        num_partitions = int(
            sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_counts = sample.groupBy(xxhash64(*keys).alias("hash")).count()
        target_rows = key_counts.select(
            F.sum("count") / num_partitions * piece
        ).scalar()
        max_rows = greatest(
            target_rows,
            lit(_get_hot_key_threshold(sample) * _get_sample_fraction(sample)),
        )
        key_splits = key_counts.select(
            "hash", ceil(log2(col("count") / max_rows)).alias("halvings")
        )
        hashes: dict[int, list[int]] = {}
        for key_hash, log2_buckets in sorted(
            key_splits.where(col("halvings") > 0).collect()
        ):
            hashes.setdefault(2**log2_buckets, []).append(key_hash)
        if hashes:
            log.info(
                "cutting hot values of %s into up to %d pieces", list(keys), max(hashes)
            )
        return cls(keys, hashes)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        return self._pieces() > 1

    def one_piece(self, spread_by: Sequence[str]) -> Column:
        """Return the row's salt bucket, which is 0 unless its key is hot.

        The salt is derived from the row's values, so partitioning is deterministic on task retries.
        """
        return pmod(F.hash(*spread_by), self._pieces())

    def every_piece(self) -> Column:
        """Return a generator column that replicates a row for each salt bucket of its key."""
        return explode(sequence(lit(0), self._pieces() - 1))

    def _pieces(self) -> Column:
        key_hash = xxhash64(*self.keys)
        cases = (
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in self.hashes.items()
        )
        return coalesce(*cases, lit(1))


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, _DEFAULT_HOT_KEY_ROWS))


def _get_sample_fraction(df: DataFrame) -> float:
    return min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / _get_hot_key_threshold(df))
