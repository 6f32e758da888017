"""Exact deduplication against a persistent index of text digests."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from tillvoice.llm.corpus import NULL_ID_SENTINEL, document_key, text_or_empty
from tillvoice.operators.joins import skew_join
from tillvoice.sources.files import Location
from tillvoice.sources.workspace import materialize

# Matches every whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the SHA-256 of the text after collapsing each run of ASCII whitespace to one space."""
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """Maps the digest of every text seen so far to the id of the document kept for it.

    The index is a Parquet table at `path`, bucketed and sorted by digest so that a sort-merge
    join with new documents never shuffles it. `buckets` defaults to the number of shuffle
    partitions and is fixed when the index is created. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self._folder = Location(spark, path)
        layout_file = self._folder / "layout.json"
        if not layout_file.exists():
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            layout_file.create_text(json.dumps({"buckets": buckets}))
        self.buckets = json.loads(layout_file.read_text())["buckets"]

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the new digests in `docs` to the index, and flag which rows to keep.

        Returns each row's `doc_id`, `key`, `digest`, `keep_id`, `kept`, and the `group_size` of
        its digest within `docs`. The first document seen for a text is kept: within one call,
        the one with the smallest id, nulls last. Among repeats of that row, exactly one is `kept`.
        Null and empty texts are equal. The call is idempotent: retrying with the same rows, such
        as after a failure, returns the same result and appends no duplicates.
        """
        row_key = struct(
            document_key().alias("key"), monotonically_increasing_id().alias("row")
        )
        digests = materialize(
            docs.select("doc_id", row_key.alias("place"), text_digest().alias("digest"))
        )
        groups = materialize(
            digests.groupBy("digest").agg(
                F.min("place").alias("first"), count("*").alias("group_size")
            )
        )
        with self.registered() as table:
            new_groups = self.unseen(groups, table).repartition(self.buckets, "digest")
            new_groups.select(
                "digest", nullif("first.key.id", lit(NULL_ID_SENTINEL))
            ).write.insertInto(table)
            groups = materialize(
                groups.join(self.spark.table(table).hint("merge"), "digest")
            )

        is_kept = (col("place") == col("first")) & col("doc_id").eqNullSafe(
            col("keep_id")
        )
        return skew_join(digests, groups, on="digest", spread_by="place").select(
            "doc_id",
            "place.key",
            "digest",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
        )

    def unseen(self, digests: DataFrame, table: str) -> DataFrame:
        """Return the rows of `digests` missing from the index, which is `registered` as `table`."""
        return digests.join(
            self.spark.table(table).hint("merge"), "digest", "left_anti"
        )

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Temporarily register the index in the catalog and yield its table name.

        Spark only reads bucketing metadata from the catalog. The table is external, so dropping
        it leaves the files in place.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        location = (self._folder / "digests").make_folder().uri.replace("'", r"\'")
        self.spark.sql(
            f"""CREATE TABLE {table} (digest binary, keep_id bigint) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{location}'"""
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
