"""Persistence for fitted models, so new rows can be scored without retraining."""

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillvoice.sources.files import CommitLog, make_version_folder_name


@dataclass(frozen=True)
class Model:
    """A fitted pipeline, plus any `tables` produced in training that are too large to embed in it.

    As with `Table`, each version is written to a new folder and is visible only once committed.
    """

    pipeline: PipelineModel
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def publish(self, spark: SparkSession, path: str) -> None:
        """Save this model and commit it as the current version at `path`."""
        commit_log = CommitLog(spark, f"{path}/commits")
        previous = commit_log.read()
        version = previous["version"] + 1 if previous else 1
        folder = f"versions/{make_version_folder_name(version)}"
        self.pipeline.save(f"{path}/{folder}/pipeline")
        for name, df in self.tables.items():
            df.write.parquet(f"{path}/{folder}/{name}")
        commit_log.add(
            {"version": version, "folder": folder, "tables": list(self.tables)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load the latest published version from `path`."""
        commit = CommitLog(spark, f"{path}/commits").read()
        if commit is None:
            raise FileNotFoundError(f"no model has been published at {path}")
        folder = f"{path}/{commit['folder']}"
        tables = {
            table: spark.read.parquet(f"{folder}/{table}") for table in commit["tables"]
        }
        return cls(PipelineModel.load(f"{folder}/pipeline"), tables)
