"""Shared streaming job infrastructure: sources, checkpointing and exactly-once writes."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillvoice.sources.files import Location
from tillvoice.sources.keyed import KeyedTable
from tillvoice.sources.raw import SCHEMAS, Source, SourceError, Sources
from tillvoice.sources.tables import Table, create_empty_df
from tillvoice.sources.workspace import is_local, resolve_output_folder

# Session config key for the number of state partitions, which is fixed when a stream first starts.
STATE_PARTITIONS_CONF = "spark.tillvoice.statePartitions"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class IngestionPolicy:
    """Micro-batch size and trigger settings for a streaming job.

    Attributes:
        batches: approximate minimum number of micro-batches for the file backlog at startup.
        max_files: maximum number of files per micro-batch.
        interval: trigger interval, such as ``"5 minutes"``, to keep polling for new files. If
            unset, the job stops once it has caught up and resumes from there on the next run.
    """

    batches: int = 3
    max_files: int = 2000
    interval: str | None = None


CATCH_UP_POLICY = IngestionPolicy()


class StreamJob:
    """A streaming query whose tables and checkpoint are stored in the folder `name`."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output_dir: str | None,
        name: str,
        pace: IngestionPolicy,
    ):
        self.spark = spark
        self._sources = replace(Sources.of(spark, source), strict=False)
        self.path = f"{resolve_output_folder(spark, output_dir)}/{name}"
        self._checkpoint = Location(spark, f"{self.path}/checkpoint")
        self._pace = pace

    def static(self, table: str) -> DataFrame:
        """Read the current contents of a raw table as a static DataFrame."""
        self._check(table)
        return self._sources.read(table)

    def feed(self, table: str) -> DataFrame:
        """Read a raw table as a stream. A folder is watched in place; a single file is replayed."""
        self._check(table)
        reader = self.spark.readStream
        if table in self._sources.catalog:
            reader = reader.option("maxFilesPerTrigger", self._pace.max_files)
            return reader.table(self._sources.catalog[table])
        folder = Location(self.spark, self._sources.path(table))
        if not folder.is_folder():
            folder = self._in_parts(table, folder)
        max_files = min(folder.file_count() // self._pace.batches, self._pace.max_files)
        reader = reader.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", max(max_files, 1)
        )
        return reader.parquet(folder.uri)

    def _check(self, table: str) -> None:
        """Validate a table's schema, unless it is a folder with no data files yet."""
        if table not in self._sources.catalog:
            folder = Location(self.spark, self._sources.path(table))
            if folder.exists() and folder.is_folder() and not folder.names("[!._]*"):
                return
        self._sources.check(table)

    def _in_parts(self, table: str, file: Location) -> Location:
        """Split the rows of `file` across several files, since a micro-batch reads whole files."""
        staging_table = Table(self.spark, f"{self.path}/feeds/{table}")
        source_metadata = {"file": file.fingerprint()}
        if staging_table.latest() is None:
            df = self._sources.read(table)
            rows_per_file = math.ceil(df.count() / self._pace.batches)
            staging_table.replace(df, source_metadata, rows_per_file=rows_per_file)
        elif staging_table.note() != source_metadata:
            raise SourceError(
                f"{file.uri} has changed; only a folder of files can feed new rows"
            )
        (folder,) = staging_table.folders()
        return Location(self.spark, folder)

    def maintain(
        self,
        table: Table | KeyedTable,
        changes_df: DataFrame,
        write_batch: Callable[[DataFrame, dict], object],
        then: Callable[[], object] | None = None,
    ) -> DataFrame:
        """Write each micro-batch of `changes_df` to `table` exactly once, and return the table.

        `write_batch` must commit the metadata it receives atomically with the rows. That metadata
        identifies batches that Spark replays after a restart. The `then` callback runs after every
        batch, including replays, so it must be idempotent.
        """
        if table.note() and not self._checkpoint.exists():
            # Batch ids would restart at zero, so new batches would be skipped as already committed.
            raise FileNotFoundError(
                f"{self._checkpoint.uri} is gone; start in a new output folder"
            )

        def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.note().get("batch", -1):
                write_batch(batch_df, {"batch": batch_id})
            else:
                # The batch is already committed, but must be evaluated to advance the state store.
                batch_df.write.format("noop").mode("append").save()
            if then:
                then()

        self._run(
            changes_df.writeStream.outputMode("update").foreachBatch(write_batch_once)
        )
        if not table.note():
            # No input has arrived yet. Publish an empty table so that reads do not fail.
            write_batch(create_empty_df(self.spark, changes_df.schema), {"batch": -1})
            if then:
                then()
        return table.read()

    def _run(self, writer: DataStreamWriter) -> None:
        """Run the query from its checkpoint, using the ingestion policy's trigger."""
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self._checkpoint.uri
        )
        with _apply_state_defaults(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def get_state_partitions(spark: SparkSession) -> int:
    """Return the `STATE_PARTITIONS_CONF` setting, falling back to the shuffle partition count.

    Only a local session with neither configured uses its core count. A cluster may have few cores
    when a stream first starts, and the checkpoint would fix that partition count permanently.
    """
    configured = spark.conf.get(STATE_PARTITIONS_CONF, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF, None
    )
    if not configured and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured or spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count adds a read to every write and is only used for a metric.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    original_conf = {
        key: spark.conf.get(key, None) for key in (*defaults, _SHUFFLE_PARTITIONS_CONF)
    }
    overrides = {
        key: value for key, value in defaults.items() if original_conf[key] is None
    }
    if (num_partitions := str(get_state_partitions(spark))) != original_conf[
        _SHUFFLE_PARTITIONS_CONF
    ]:
        overrides[_SHUFFLE_PARTITIONS_CONF] = num_partitions
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])
