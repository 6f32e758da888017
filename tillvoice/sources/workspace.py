"""Scratch storage for intermediate and temporary results, in a folder shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillvoice.sources.files import ScratchFolder


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillvoice-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or the URI of a temporary `ScratchFolder` if none is given."""
    return str(output_dir or _create_scratch_folder(spark).uri)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they are computed only once.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the planner
    accurate size statistics for broadcast decisions. The files last until the application ends.
    """
    return _write_and_reload(
        rows, _create_scratch_folder(rows.sparkSession), partition_by
    )


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exiting the block, for long-running jobs."""
    scratch = _create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, scratch, partition_by)
    finally:
        scratch.discard()


class IterationMaterializer:
    """A variant of `materialize` for loops where each iteration reads only the previous result."""

    def __init__(self):
        self._held: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize this iteration's `rows` and delete the previous iteration's files."""
        scratch = _create_scratch_folder(rows.sparkSession)
        materialized_df = _write_and_reload(rows, scratch)
        if self._held:
            self._held.discard()
        self._held = scratch
        return materialized_df


def _create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, get_shared_folder(spark))


def _write_and_reload(
    rows: DataFrame, scratch: ScratchFolder, partition_by: str | None = None
) -> DataFrame:
    path = f"{scratch.uri}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
