"""Upsert monthly batches into the stored table of cleaned responses."""

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros, when

from tillvoice.catalog import query
from tillvoice.functions.dates import (
    validate_month_start,
    month_start,
    timestamp_ntz_literal,
)
from tillvoice.operators.ranking import desc_nulls_last, top_n_per_key
from tillvoice.plans.core.responses import (
    DEDUP_KEYS,
    to_keyed_responses,
    get_latest_answers,
    passes_date_rules,
    reason_key,
    store_rows,
)
from tillvoice.settings import DEFAULT_SETTINGS, Settings
from tillvoice.sources.keyed import KeyedTable
from tillvoice.sources.raw import Source, Sources
from tillvoice.sources.tables import Table
from tillvoice.sources.workspace import materialized, resolve_output_folder

# Columns logged for each inserted or deleted response.
_CHANGE_LOG_COLUMNS = ("response_id", "ref_date", "classification")
_MODIFICATION_TIME_COLUMN = "file_modification_time"


class ResponseStore:
    """A table of cleaned responses in `output_dir`, with a per-batch change log.

    The table holds the latest answer for each order and reason, even one submitted too late to
    count, because it still supersedes older ones. An incoming answer replaces it only if it is
    newer, so merges are idempotent and tolerate out-of-order rows.

    The last merged month stays open. Changes from late-arriving rows of a closed month are logged
    under the open month, so a closed month's log is immutable. The open month and the matching log
    version are stored as table metadata in the same commit as the rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str, settings: Settings):
        self._settings = settings
        self._table = KeyedTable(spark, f"{output_dir}/merged_responses", DEDUP_KEYS)
        self._log = Table(
            spark, f"{output_dir}/response_changes", partition_by="batch_month"
        )
        self._seen = Table(spark, f"{output_dir}/merged_files")

    def responses(self) -> DataFrame:
        return (
            self._table.read()
            .where(passes_date_rules(self._settings))
            .drop("reason_key")
        )

    def changes(self) -> DataFrame:
        """Return the change log of ``insert`` and ``delete`` records for each batch."""
        return self._log.read(self._table.note().get("log_version"))

    def open_month(self) -> date | None:
        """Return the earliest month whose log can still change, or None before the initial load."""
        month = self._table.note().get("open_month")
        return date.fromisoformat(month) if month else None

    def load(self, survey: DataFrame, before: date) -> None:
        """Initialise the table from answers prior to the month `before`; a no-op if it exists."""
        if self.open_month():
            return
        is_historical = col("survey_answered_at") < timestamp_ntz_literal(
            validate_month_start(before)
        )
        answers = self._winners(survey.where(is_historical))
        if files := _list_source_files(survey):
            self._seen.replace(files)
        self._log.replace(
            _build_change_log(answers.limit(0).withColumn("step", lit(1)), before)
        )
        self._store(answers, before)

    def merge(self, batch: DataFrame, month: date) -> None:
        """Upsert raw rows as the batch for `month`, or for the open month if that is later."""
        with materialized(
            self._winners(batch.dropna(subset="survey_answered_at"))
        ) as latest_answers:
            self._apply(
                latest_answers, max(validate_month_start(month), self.open_month())
            )

    def catch_up(self, survey: DataFrame) -> None:
        """Merge `survey` from the open month onward, plus late-arriving rows of closed months.

        The scan for late rows covers files modified at or after the oldest unprocessed file, or
        all rows if `survey` is not read directly from files.
        """
        answered_at = col("survey_answered_at")
        open_month = self.open_month()
        if files := _list_source_files(survey):
            new_files = (
                files.exceptAll(self._seen.read()) if self._seen.latest() else files
            )
            (min_modified_micros,) = new_files.select(
                F.min(unix_micros(_MODIFICATION_TIME_COLUMN))
            ).first()
            is_new = unix_micros(f"_metadata.{_MODIFICATION_TIME_COLUMN}") >= lit(
                min_modified_micros
            )
            is_open = answered_at >= timestamp_ntz_literal(open_month)
            survey = survey.where(is_open).union(survey.where(is_new & ~is_open))

        batch_month = greatest(month_start(answered_at), lit(open_month))
        pending = store_rows(survey.where(answered_at.isNotNull()), self._settings)
        latest_answers = get_latest_answers(
            pending, ["external_id", reason_key(), batch_month]
        )
        latest_answers = to_keyed_responses(latest_answers, self._settings).withColumn(
            "batch", batch_month
        )
        with materialized(latest_answers, partition_by="batch") as batches:
            for (month,) in sorted(batches.select("batch").distinct().collect()):
                self._apply(batches.where(col("batch") == month).drop("batch"), month)
        if files and min_modified_micros is not None:
            self._seen.replace(files)

    def _winners(self, survey: DataFrame) -> DataFrame:
        return to_keyed_responses(
            get_latest_answers(store_rows(survey, self._settings)), self._settings
        )

    def _apply(self, latest_answers: DataFrame, month: date) -> None:
        """Write a batch's change log, then upsert the answers that are newer than the stored ones.

        If the job fails between the two writes, the table still references the previous log
        version, so a retry merges the batch again and produces the same log.
        """
        existing = self._table.read(keys_in=latest_answers).withColumn("step", lit(-1))
        candidates = latest_answers.withColumn("step", lit(1)).unionByName(existing)
        sort_order = [*desc_nulls_last("survey_answered_at", "response_id"), "step"]
        # An incoming duplicate ranks second to its stored copy, so it produces no change.
        is_change = (col("step") == 1) == (col("position") == 1)
        with materialized(
            top_n_per_key(candidates, DEDUP_KEYS, sort_order, 2).where(is_change)
        ) as changed_rows:
            deltas = changed_rows.where(passes_date_rules(self._settings)).select(
                *_CHANGE_LOG_COLUMNS, "step"
            )
            if month == self.open_month():
                logged_changes = self.changes().where(col("batch_month") == month)
                delta = when(col("change") == "insert", 1).otherwise(-1)
                deltas = deltas.union(
                    logged_changes.select(*_CHANGE_LOG_COLUMNS, delta)
                )
            self._log.replace_partitions(_build_change_log(deltas, month), [month])
            self._store(changed_rows.where("step = 1").drop("step", "position"), month)

    def _store(self, answers: DataFrame, month: date) -> None:
        commit_metadata = {
            "open_month": month.isoformat(),
            "log_version": self._log.latest().version,
        }
        self._table.upsert(answers, commit_metadata)


def _build_change_log(deltas: DataFrame, month: date) -> DataFrame:
    """Sum each response's inserts (1) and deletes (-1) into net change log records."""
    change_type = when(col("net") > 0, "insert").otherwise("delete").alias("change")
    net_deltas = (
        deltas.groupBy(*_CHANGE_LOG_COLUMNS)
        .agg(F.sum("step").alias("net"))
        .where("net != 0")
    )
    return net_deltas.select(
        lit(month).alias("batch_month"),
        _CHANGE_LOG_COLUMNS[0],
        change_type,
        *_CHANGE_LOG_COLUMNS[1:],
    )


def _list_source_files(survey: DataFrame) -> DataFrame | None:
    """Return each source file's path, size and modification time, or None for non-file sources."""
    try:
        file_metadata = survey.metadataColumn("_metadata")
    except AnalysisException:
        return None
    columns = (
        file_metadata[name].alias(name)
        for name in ("file_path", "file_size", _MODIFICATION_TIME_COLUMN)
    )
    return survey.select(*columns).distinct()


@query
def clean_responses_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    first_batch: date = date(2026, 10, 1),
) -> DataFrame:
    """Upsert monthly batches into the cleaned responses table and return the change log."""
    survey = Sources.checked(spark, source).survey
    store = ResponseStore(spark, resolve_output_folder(spark, output_dir), settings)
    store.load(survey, before=first_batch)
    store.catch_up(survey)
    return store.changes()
