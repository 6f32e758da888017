"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one. Here every write goes to a
new folder, and becomes visible only when a small numbered commit file references that folder::

    TABLE/data/write_id=00000002-3fa1c09e/month=2026-11-01/part-*.parquet
    TABLE/commits/00000002.json
    TABLE/views/loyalty.consolidated_report

A failed write leaves no commit, so the previous version stays readable. Nothing is ever
deleted or modified in place. Concurrent writers to a table are not supported.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillvoice.sources.files import (
    CommitLog,
    Location,
    make_version_folder_name,
    parse_version,
)

# Column identifying the write that produced a row; later writes have greater values.
WRITE_ID = "write_id"
# Number of appends in one size tier that are compacted into a single write in the next tier.
_COMPACTION_THRESHOLD = 8
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """One version of a table: its folders, its schema, and the writer's progress metadata."""

    version: int
    folders: list[str]
    schema: dict
    note: dict


class Table:
    """A Parquet table at `path`, optionally partitioned by a date or numeric column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._data = Location(spark, f"{path}/data")
        self._commits = CommitLog(spark, f"{path}/commits")
        self._views = Location(spark, f"{path}/views")

    def latest(self) -> Commit | None:
        """Return the latest commit, or None before the first write."""
        entry = self._commits.read()
        return Commit(**entry) if entry else None

    def note(self) -> dict:
        """Return the current version's metadata, which is committed atomically with its rows."""
        commit = self.latest()
        return commit.note if commit else {}

    def read(
        self, version: int | None = None, with_write_id: bool = False
    ) -> DataFrame:
        """Read a snapshot of the current or an earlier `version`, unaffected by later writes."""
        return self._rows_of(self._published(version), with_write_id)

    def replace(
        self,
        df: DataFrame,
        note: dict | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the data as written.

        `audit` validates the written data before it is published, and can raise to abort.
        """
        commit = self._write(self.latest(), df, [], note, rows_per_file)
        written_df = self._rows_of(commit)
        if audit:
            audit(written_df)
        self._publish(commit)
        return written_df

    def append(
        self, df: DataFrame, note: dict | None = None, fold: bool = True
    ) -> Commit:
        """Append `df` to the table.

        `fold` enables tiered compaction: every 8th write merges the previous 7, every 64th the
        previous 63, and so on. The folder count and write amplification then grow only
        logarithmically with the number of appends.
        """
        previous = self.latest()
        if previous is None:
            return self._publish(self._write(None, df, [], note))
        version, span = previous.version + 1, 1
        while fold and version % (span * _COMPACTION_THRESHOLD) == 0:
            span *= _COMPACTION_THRESHOLD
        retained = [
            folder
            for folder in previous.folders
            if _parse_folder_version(folder) <= version - span
        ]
        if to_compact := previous.folders[len(retained) :]:
            recent_df = self._rows_of(
                Commit(previous.version, to_compact, previous.schema, {})
            )
            df = df.unionByName(recent_df).hint("rebalance")
        return self._publish(self._write(previous, df, retained, note))

    def replace_partitions(self, df: DataFrame, values: Iterable) -> Commit:
        """Overwrite only the partitions in `values`, using the matching rows of `df`."""
        values = list(values)
        previous = self.latest()
        suffixes = tuple(f"/{self.partition_by}={value}" for value in values)
        retained = (
            [f for f in previous.folders if not f.endswith(suffixes)]
            if previous
            else []
        )
        df = df.where(col(self.partition_by).isin(values))
        return self._publish(self._write(previous, df, retained, None))

    def expose(self, view: str) -> None:
        """Register a catalog `view` that tracks the table's latest version, for dashboards."""
        commit = self._published()
        marker = self._views / quote(view, safe="")
        if not marker.exists():
            marker.create_text(view)
        self._point(view, commit)

    def folders(self) -> list[str]:
        """Return the current version's data folders, for external readers."""
        commit = self.latest()
        return (
            [f"{self._data.uri}/{folder}" for folder in commit.folders]
            if commit
            else []
        )

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and failed writes, for a retention job to delete.

        Excludes folders that views still read: a view is stale if a run stopped just after commit.
        """
        view_files = (
            self.spark.table(view).inputFiles() for view in self._live_views()
        )
        referenced = {
            part for path in sum(view_files, self.folders()) for part in path.split("/")
        }
        all_folders = self._data.names(f"{WRITE_ID}=*")
        return [
            f"{self._data.uri}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _live_views(self) -> list[str]:
        """Return the registered views, excluding any dropped or repointed to another table."""
        catalog = self.spark.catalog
        views = [
            unquote(name)
            for name in self._views.names("*")
            if not name.endswith(".draft")
        ]
        existing = filter(catalog.tableExists, views)
        return [
            view
            for view in existing
            if catalog.getTable(view).description == self._data.uri
        ]

    def _point(self, view: str, commit: Commit) -> None:
        types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(commit.schema)
        }

        def build_select(template: str) -> str:
            casts = (
                f"CAST({template.format(name)} AS {types[name]}) `{name}`"
                for name in types
            )
            return "SELECT " + ", ".join(casts)

        # Filter by partition, since some partitions of an earlier write may have been overwritten.
        filters_by_write = defaultdict(list)
        for folder in commit.folders:
            write_dir, _, partition = folder.partition("/")
            column, _, value = partition.partition("=")
            value = "NULL" if value == _NULL_PARTITION else repr(value)
            filters_by_write[write_dir].append(
                f"string(`{column}`) <=> {value}" if partition else "true"
            )
        # The first SELECT returns no rows; it defines the view's schema even with no data folders.
        selects = [f"{build_select('NULL')} WHERE false"] + [
            f"{build_select('`{}`')} FROM parquet.`{self._data.uri}/{write_dir}` WHERE {' OR '.join(filters)}"
            for write_dir, filters in filters_by_write.items()
        ]
        view_sql = " UNION ALL ".join(selects)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {self._data.uri!r} AS {view_sql}"
        )

    def _published(self, version: int | None = None) -> Commit:
        entry = self._commits.read(version)
        if entry is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return Commit(**entry)

    def _rows_of(self, commit: Commit, with_write_id: bool = False) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add(WRITE_ID, "string")
        if commit.folders:
            reader = self.spark.read.schema(schema).option("basePath", self._data.uri)
            df = reader.parquet(
                *(f"{self._data.uri}/{folder}" for folder in commit.folders)
            )
        else:
            df = create_empty_df(self.spark, schema)
        return df.select(*(schema.names if with_write_id else schema.names[:-1]))

    def _write(
        self,
        previous: Commit | None,
        df: DataFrame,
        retained: list[str],
        note: dict | None,
        rows_per_file: int = 0,
    ) -> Commit:
        version = previous.version + 1 if previous else 1
        folder = f"{WRITE_ID}={make_version_folder_name(version)}"
        target = self._data / folder
        if self.partition_by is None:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(target.uri)
            new_folders = [folder]
        else:
            # Rebalance to split large partitions across tasks and avoid many tiny output files.
            rebalanced_df = df.hint("rebalance", self.partition_by)
            rebalanced_df.write.parquet(target.uri, partitionBy=self.partition_by)
            new_folders = [
                f"{folder}/{name}" for name in target.names(f"{self.partition_by}=*")
            ]
        return Commit(
            version, retained + new_folders, df.schema.jsonValue(), note or {}
        )

    def _publish(self, commit: Commit) -> Commit:
        self._commits.add(asdict(commit))
        for view in self._live_views():
            self._point(view, commit)
        return commit


def _parse_folder_version(folder: str) -> int:
    return parse_version(folder.removeprefix(f"{WRITE_ID}="))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )
