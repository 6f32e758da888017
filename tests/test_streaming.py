"""Tests that streaming jobs produce the same table regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, run_sql, collect_sorted_rows
from tests.support.rows import answer, line, make_profile, read_sources, write_rows
from tillvoice.catalog import all_queries, standalone_sql
from tillvoice.sources.raw import SCHEMAS, SourceError, Sources
from tillvoice.sources.tables import Table
from tillvoice.streaming.alerts import stream_detractor_alerts
from tillvoice.streaming.job import (
    STATE_PARTITIONS_CONF,
    IngestionPolicy,
    get_state_partitions,
)
from tillvoice.streaming.latest import stream_clean_responses, stream_latest_profiles
from tillvoice.streaming.orders import stream_response_order_match
from tillvoice.streaming.scores import stream_detractor_bursts

STREAMING_JOBS = {
    name: job for name, job in all_queries().items() if name.startswith("stream_")
}
ONE_BATCH = IngestionPolicy(batches=1)


class StreamingHarness:
    """Writes input files to raw table directories and runs streaming jobs against them."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        self.deliver(**dict.fromkeys(SCHEMAS, []))

    def deliver(self, **tables: list[dict]) -> None:
        self.deliveries += 1
        for table, rows in tables.items():
            # Spark skips hidden files, so a running job never sees a partially written one.
            staging_path = self.folder / f"{table}.parquet" / ".incoming"
            write_rows(staging_path, table, rows)
            staging_path.rename(staging_path.with_name(f"{self.deliveries}.parquet"))

    def run(self, job):
        return job(
            self.spark,
            str(self.folder),
            output_dir=f"{self.folder}/out",
            pace=ONE_BATCH,
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@contextmanager
def partitions_of_state(session, number: int):
    session.conf.set(STATE_PARTITIONS_CONF, number)
    try:
        yield
    finally:
        session.conf.unset(STATE_PARTITIONS_CONF)


def detractor(id, **overrides) -> dict:
    return answer(id, classification="detractor", **overrides)


def test_all_streams_resume_with_out_of_order_rows(at_scale, odd_dir, tmp_path):
    tables = read_sources(odd_dir)
    for rows in tables.values():
        random.Random(7).shuffle(rows)

    def assert_resumed_run_matches_sql(name):
        # The alerts job reads stores and spending as static snapshots, so load them fully up front.
        static_tables = (
            ["dim_store", "order_lines"] if name == "stream_detractor_alerts" else []
        )
        split_points = {
            t: len(rows) if t in static_tables else len(rows) // 2
            for t, rows in tables.items()
        }
        harness = StreamingHarness(at_scale, tmp_path / name)
        harness.deliver(
            **{table: rows[: split_points[table]] for table, rows in tables.items()}
        )
        harness.run(STREAMING_JOBS[name])
        harness.deliver(
            **{table: rows[split_points[table] :] for table, rows in tables.items()}
        )
        assert_same_rows(
            harness.run(STREAMING_JOBS[name]), run_sql(standalone_sql(name), odd_dir)
        )

    first_job, *other_jobs = STREAMING_JOBS
    assert_resumed_run_matches_sql(first_job)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_resumed_run_matches_sql, other_jobs))


def test_late_response_supersedes_older_response_arriving_out_of_order(inbox):
    def make_same_order_response(id, answered_at):
        return answer(id, answered_at, "2026-07-01", external_id="a")

    inbox.deliver(survey_responses=[make_same_order_response(1, "2026-07-02")])
    assert collect_sorted_rows(inbox.run(stream_clean_responses), "response_id") == [
        (1,)
    ]
    for row in make_same_order_response(3, "2026-09-01"), make_same_order_response(
        2, "2026-07-03"
    ):
        inbox.deliver(survey_responses=[row])
        assert inbox.run(stream_clean_responses).isEmpty()


def test_burst_warning_is_retracted_when_later_rows_invalidate_it(inbox):
    inbox.deliver(survey_responses=[detractor(id) for id in (1, 2, 3, 3)])
    assert inbox.run(stream_detractor_bursts).count() == 7
    inbox.deliver(survey_responses=[answer(id, "2026-03-11") for id in (4, 5, 6)])
    assert collect_sorted_rows(inbox.run(stream_detractor_bursts)) == [
        (7, date(2026, 3, 4), 3, 3)
    ]


def test_alert_is_not_duplicated_after_failure_between_write_and_checkpoint(inbox):
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("stopped before the checkpoint")

    inbox.deliver(survey_responses=[detractor(1)])
    with patch.object(Table, "append", append_then_fail), pytest.raises(
        StreamingQueryException
    ):
        inbox.run(stream_detractor_alerts)
    inbox.deliver(survey_responses=[detractor(1), detractor(2)])
    assert collect_sorted_rows(inbox.run(stream_detractor_alerts), "response_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("answers, times", [(600, 1), (1, 600)])
def test_skewed_order_key_in_later_batch_is_spread_across_tasks(
    at_scale, tmp_path, answers, times
):
    harness = StreamingHarness(at_scale, tmp_path)
    harness.deliver(survey_responses=[answer(0)], order_lines=[line("order-0")])
    existing_files = harness.run(stream_response_order_match).inputFiles()
    harness.deliver(
        survey_responses=[answer(1 + n, external_id="hot") for n in range(answers)],
        order_lines=[
            line("hot", f"2026-03-09 12:{n // 60:02}:{n % 60:02}") for n in range(times)
        ],
    )
    with partitions_of_state(at_scale, 12):
        new_files = set(
            harness.run(stream_response_order_match).inputFiles()
        ).difference(existing_files)
    rows_per_task = [pq.read_metadata(file).num_rows for file in new_files]
    assert sum(rows_per_task) == 600 and max(rows_per_task) < 150


def test_order_match_is_written_exactly_once_after_failure_between_writes(inbox):
    inbox.deliver(
        survey_responses=[answer(1)], order_lines=[line("order-1"), line("order-2")]
    )
    with patch("tillvoice.streaming.orders.new_pairs", side_effect=RuntimeError):
        with pytest.raises(StreamingQueryException):
            inbox.run(stream_response_order_match)
    inbox.deliver(survey_responses=[answer(1), answer(2)])
    assert collect_sorted_rows(
        inbox.run(stream_response_order_match), "response_id"
    ) == [(1,), (2,)]


def test_alerts_look_up_customer_spending_across_partitions(inbox):
    lines = [line("a", value=f"{n}.00", customer_cpf=f"{n:011}") for n in range(9)]
    inbox.deliver(
        survey_responses=[detractor(n, customer_ref=str(n)) for n in (3, 5, 20)]
    )
    inbox.deliver(order_lines=lines)
    with patch("tillvoice.streaming.alerts._LINE_BYTES_PER_PART", 500):
        alerts_df = inbox.run(stream_detractor_alerts)
    assert collect_sorted_rows(alerts_df, "response_id", "spending") == [
        (3, 3),
        (5, 5),
        (20, None),
    ]


def test_streams_handle_empty_source_dirs_and_pick_up_later_files(spark, tmp_path):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    for job in STREAMING_JOBS.values():
        assert job(spark, str(tmp_path), output_dir=f"{tmp_path}/out").isEmpty()
    harness = StreamingHarness(spark, tmp_path)
    harness.deliver(survey_responses=[answer(1)], order_lines=[line("order-1")])
    assert harness.run(stream_response_order_match).count() == 1


def test_stream_reads_from_catalog_table(spark, sources_of):
    sources_of(customer_profiles=[make_profile(1)]).profiles.write.saveAsTable(
        "saved_profiles"
    )
    catalog_sources = Sources(spark, catalog={"customer_profiles": "saved_profiles"})
    assert collect_sorted_rows(
        stream_latest_profiles(spark, catalog_sources), "customer_id"
    ) == [(1,)]


def test_state_partition_count_follows_session_config(spark, inbox):
    with partitions_of_state(spark, 3):
        inbox.run(stream_latest_profiles)
    assert len(list(inbox.folder.glob("out/*/checkpoint/state/0/[0-9]*"))) == 3
    assert get_state_partitions(spark) == 4


def test_state_partition_count_ignores_default_parallelism_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get = lambda key, default="200": default
    (
        cluster_session.sparkContext.master,
        cluster_session.sparkContext.defaultParallelism,
    ) = ("yarn", 2)
    assert get_state_partitions(cluster_session) == 200


def test_polling_job_picks_up_new_files_until_stopped(spark, inbox):
    options = {
        "output_dir": f"{inbox.folder}/out",
        "pace": IngestionPolicy(interval="1 second"),
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_latest_profiles, spark, str(inbox.folder), **options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (active_query,) = spark.streams.active
        try:
            active_query.processAllAvailable()
            inbox.deliver(customer_profiles=[make_profile(1)])
            # The first call may return based on a directory listing that began before the file arrived.
            active_query.processAllAvailable()
            active_query.processAllAvailable()
        finally:
            active_query.stop()
    assert collect_sorted_rows(future.result(), "customer_id") == [(1,)]


def test_resume_fails_if_checkpoint_is_missing(spark, inbox):
    Table(spark, f"{inbox.folder}/out/stream_latest_profiles").replace(
        spark.range(1), {"batch": 5}
    )
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        inbox.run(stream_latest_profiles)


def test_single_file_source_is_read_in_batches_and_must_not_change(
    spark, odd_dir, tmp_path
):
    source_file = tmp_path / "customer_profiles.parquet"
    output_dir = str(tmp_path / "out")
    write_rows(
        source_file, "customer_profiles", read_sources(odd_dir)["customer_profiles"]
    )
    stream_latest_profiles(spark, str(tmp_path), output_dir=output_dir)
    assert Table(spark, f"{output_dir}/stream_latest_profiles").note() == {"batch": 2}
    write_rows(source_file, "customer_profiles", [])
    with pytest.raises(SourceError, match="has changed"):
        stream_latest_profiles(spark, str(tmp_path), output_dir=output_dir)
