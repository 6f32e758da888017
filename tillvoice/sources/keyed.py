"""A table that supports upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tillvoice.operators.ranking import desc_nulls_last, first_per_key
from tillvoice.sources.tables import WRITE_ID, Table

_IS_PRESENT_COLUMN = "is_present"


class KeyedTable:
    """A merge-on-read `Table` with one row per key, where an upsert writes only the changed rows.

    Changes are appended, and reads return the latest record per key. After `compact_after`
    writes, the table is compacted to keep reads cheap. Key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 30,
    ):
        self.keys = list(keys)
        self._table = Table(spark, path)
        self._compact_after = compact_after

    def note(self) -> dict:
        """Return the writer's metadata from the latest commit."""
        return self._table.note()

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        commit = self._table.latest()
        return commit.version if commit else 0

    def read(
        self, version: int | None = None, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Read the current or an earlier `version`, optionally only for the keys in `keys_in`."""
        changes_df = self._table.read(version, with_write_id=True)
        if keys_in is not None:
            keys_df = keys_in.select(struct(*self.keys).alias("_wanted"))
            join_condition = [
                col(key).eqNullSafe(col("_wanted")[key]) for key in self.keys
            ]
            changes_df = changes_df.join(keys_df, join_condition, "left_semi")
        latest_df = first_per_key(changes_df, self.keys, desc_nulls_last(WRITE_ID))
        return latest_df.where(_IS_PRESENT_COLUMN).drop(WRITE_ID, _IS_PRESENT_COLUMN)

    def upsert(
        self, df: DataFrame, note: dict | None = None, keep: Column | None = None
    ) -> None:
        """Atomically upsert `df` (one row per key), deleting keys whose row fails `keep`."""
        is_present = lit(True) if keep is None else coalesce(keep, lit(False))
        commit = self._table.append(
            df.withColumn(_IS_PRESENT_COLUMN, is_present), note, fold=False
        )
        if len(commit.folders) > self._compact_after:
            self._table.replace(
                self.read().withColumn(_IS_PRESENT_COLUMN, lit(True)), note
            )
