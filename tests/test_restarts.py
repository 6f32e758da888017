"""Tests that table maintenance jobs are idempotent and can resume after a failure."""

import inspect
from datetime import date, timedelta
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, run_sql, collect_sorted_rows
from tests.support.rows import YEAR_END_SETTINGS, answer, line, make_profile, write_rows
from tillvoice.catalog import all_queries, standalone_sql
from tillvoice.plans.core.frequency import get_frequency_table
from tillvoice.plans.core.rebuild import rebuild
from tillvoice.plans.core.report import (
    consolidated_report,
    publish_report,
    get_report_table,
)
from tillvoice.plans.core.responses import clean, store_rows
from tillvoice.plans.incremental.backfill import (
    backfill,
    build_report_for_months,
    publish_report_as_of,
)
from tillvoice.plans.incremental.upsert import ResponseStore
from tillvoice.plans.quality.quarantine import ReconciliationError, publish_quarantine
from tillvoice.settings import RUN_TIME_ENV_VAR, get_chain_local_time
from tillvoice.sources.keyed import KeyedTable
from tillvoice.sources.raw import SCHEMAS, SourceError, Sources

OCTOBER, NOVEMBER, DECEMBER = (date(2026, month, 1) for month in (10, 11, 12))
PUBLISHING_QUERIES = [
    q for q in all_queries().values() if "output_dir" in inspect.signature(q).parameters
]


class SimulatedFailure(Exception):
    """Injected error that interrupts a run."""


def test_rebuild_writes_nothing_if_source_is_unreadable(spark, tmp_path):
    sources = Sources(spark, str(tmp_path / "nowhere"))
    with pytest.raises(SourceError):
        rebuild(sources, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def with_renamed_column(sources: Sources, *tables: str) -> str:
    for table in tables:
        rows = pq.read_table(sources.path(table))
        pq.write_table(
            rows.rename_columns({rows.column_names[4]: "renamed"}), sources.path(table)
        )
    return sources.folder


@pytest.mark.parametrize("job", PUBLISHING_QUERIES)
def test_job_publishes_nothing_if_source_column_is_renamed(
    spark, sources_of, tmp_path, job
):
    source_dir = with_renamed_column(sources_of(survey_responses=[answer(1)]), *SCHEMAS)
    with pytest.raises(SourceError, match="is missing"):
        job(spark, source_dir, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("table", SCHEMAS)
def test_invalid_source_schema_preserves_previous_report(
    spark, sources_of, tmp_path, table
):
    sources = sources_of(survey_responses=[answer(1)])
    report = get_report_table(spark, str(tmp_path))
    report.replace(spark.range(2).selectExpr("id", "current_date() AS month"))
    with pytest.raises(SourceError, match=table):
        consolidated_report(
            spark, with_renamed_column(sources, table), output_dir=str(tmp_path)
        )
    assert report.read().count() == 2


def test_rebuild_resumes_after_failure_between_table_writes(
    spark, sources_of, tmp_path
):
    output_dir = str(tmp_path)
    base_tables = {"customer_profiles": [make_profile(1)], "order_lines": [line("a")]}
    report = get_report_table(spark, output_dir)
    frequency = get_frequency_table(spark, output_dir)
    rebuild(
        sources_of(survey_responses=[answer(1)], **base_tables),
        output_dir,
        YEAR_END_SETTINGS,
    )

    sources = sources_of(
        survey_responses=[answer(2, classification="neutral")], **base_tables
    )
    with patch(
        "tillvoice.plans.core.rebuild.publish_frequency", side_effect=SimulatedFailure
    ):
        with pytest.raises(SimulatedFailure):
            rebuild(sources, output_dir, YEAR_END_SETTINGS)
    assert collect_sorted_rows(frequency.read(), "classification") == [("promoter",)]

    summary_df = rebuild(sources, output_dir, YEAR_END_SETTINGS)
    assert report.latest().version == 2
    assert collect_sorted_rows(report.read(), "response_id") == [(2,)]
    assert collect_sorted_rows(frequency.read(), "classification") == [("neutral",)]
    assert collect_sorted_rows(summary_df) == [
        ("consolidated_report", 1, 1, 1),
        ("purchase_frequency", 1, None, 1),
    ]


def test_refreshed_at_defaults_to_chain_local_time(sources_of, tmp_path, monkeypatch):
    monkeypatch.delenv(RUN_TIME_ENV_VAR)
    sources = sources_of(survey_responses=[answer(1)])
    start = get_chain_local_time()
    for report_df in (
        publish_report(sources, str(tmp_path)),
        consolidated_report(sources.spark, sources.folder),
    ):
        ((refreshed_at,),) = collect_sorted_rows(report_df, "refreshed_at")
        assert (
            timedelta(0) <= refreshed_at - start < timedelta(minutes=1)
            and refreshed_at.microsecond == 0
        )


def test_backfill_leaves_other_partitions_untouched(spark, sources_of, tmp_path):
    def get_october_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("month=2026-10-01/*")
        }

    sources = sources_of(
        survey_responses=[
            answer(1, "2026-10-05", "2026-10-04", external_id="a"),
            answer(2, "2026-11-05", "2026-11-04", external_id="b"),
            answer(3, "2026-12-20", "2026-10-04", external_id="a"),
            answer(4, "2026-12-20", "2026-11-04", external_id="b"),
            answer(5, "2026-12-20", "2026-12-19"),
        ]
    )
    publish_report_as_of(sources, str(tmp_path), DECEMBER, YEAR_END_SETTINGS)
    mtimes_before = get_october_mtimes()
    for _ in range(2):
        backfill(sources, str(tmp_path), [NOVEMBER, DECEMBER], YEAR_END_SETTINGS)
        report_df = get_report_table(spark, str(tmp_path)).read()
        assert collect_sorted_rows(report_df, "month", "response_id") == [
            (OCTOBER, 1),
            (DECEMBER, 5),
        ]
    assert mtimes_before and get_october_mtimes() == mtimes_before


def test_backfill_from_prefiltered_sources_matches_full_rebuild(at_scale, odd_dir):
    months = [date(2026, 6, 1), NOVEMBER, DECEMBER]
    report = run_sql(standalone_sql("consolidated_report"), odd_dir)
    expected = report.filter(pc.field("month").isin(months))
    assert 0 < expected.num_rows < report.num_rows
    assert_same_rows(
        build_report_for_months(Sources(at_scale, odd_dir), months, YEAR_END_SETTINGS),
        expected,
    )


def test_merge_handles_failure_rerun_and_new_rows_in_open_month(
    spark, sources_of, tmp_path
):
    def make_survey_df(*rows):
        return sources_of(survey_responses=list(rows)).survey

    store = ResponseStore(spark, str(tmp_path), YEAR_END_SETTINGS)
    store.load(
        make_survey_df(answer(1, "2026-09-02", "2026-09-01", external_id="a")),
        before=OCTOBER,
    )
    november_rows = [
        answer(2, "2026-11-03", "2026-09-01", external_id="a"),
        answer(3, "2026-11-02", "2026-11-01", external_id="b"),
    ]
    with patch.object(
        KeyedTable, "upsert", side_effect=SimulatedFailure
    ), pytest.raises(SimulatedFailure):
        store.merge(make_survey_df(*november_rows), NOVEMBER)
    assert (
        store.open_month(),
        collect_sorted_rows(store.responses(), "response_id"),
    ) == (OCTOBER, [(1,)])

    for _ in range(2):
        store.merge(make_survey_df(*november_rows), NOVEMBER)
        assert collect_sorted_rows(store.responses(), "response_id") == [(3,)]
        assert collect_sorted_rows(store.changes(), "response_id", "change") == [
            (1, "delete"),
            (3, "insert"),
        ]

    store.catch_up(
        make_survey_df(
            *november_rows, answer(4, "2026-11-20", "2026-11-01", external_id="b")
        )
    )
    assert collect_sorted_rows(store.responses(), "response_id") == [(4,)]
    assert collect_sorted_rows(store.changes(), "response_id", "change") == [
        (1, "delete"),
        (4, "insert"),
    ]


def test_late_rows_for_closed_months_are_merged_from_new_files_only(spark, tmp_path):
    def add_survey_file(name, *rows):
        write_rows(
            tmp_path / "survey_responses.parquet" / name, "survey_responses", list(rows)
        )
        return Sources(spark, str(tmp_path)).survey

    def make_response(order_id, id, answered_at):
        return answer(id, answered_at, "2026-10-01", external_id=order_id)

    store = ResponseStore(spark, str(tmp_path / "out"), YEAR_END_SETTINGS)
    survey_df = add_survey_file(
        "1", make_response("a", 1, "2026-10-02"), make_response("b", 2, "2026-11-20")
    )
    store.load(survey_df, before=OCTOBER)
    store.catch_up(survey_df)
    # Response 3 replaces a stored response. Response 4 is superseded by 2, itself dropped as too late.
    survey_df = add_survey_file(
        "2",
        *(
            make_response(order_id, id, "2026-10-31")
            for order_id, id in zip("abc", (3, 4, 5))
        )
    )
    expected_changes = [(OCTOBER, 1, "insert"), (NOVEMBER, 1, "delete")]
    expected_changes += [(NOVEMBER, 3, "insert"), (NOVEMBER, 5, "insert")]

    for expected_input_ids in [2, 3, 4, 5], [2]:
        with patch(
            "tillvoice.plans.incremental.upsert.store_rows", wraps=store_rows
        ) as store_rows_spy:
            store.catch_up(survey_df)
        assert collect_sorted_rows(store_rows_spy.call_args.args[0], "id") == list(
            zip(expected_input_ids)
        )
        assert collect_sorted_rows(store.responses()) == collect_sorted_rows(
            clean(survey_df, YEAR_END_SETTINGS)
        )
        assert (
            collect_sorted_rows(store.changes(), "batch_month", "response_id", "change")
            == expected_changes
        )

    survey_df = add_survey_file("3", make_response("c", 6, "2026-10-31 09:00"))
    store.merge(survey_df, OCTOBER)
    store.catch_up(spark.createDataFrame(survey_df.collect(), survey_df.schema))
    assert collect_sorted_rows(store.responses(), "response_id") == [(3,), (6,)]
    assert (
        collect_sorted_rows(store.changes(), "batch_month", "response_id", "change")[
            :-1
        ]
        == expected_changes[:-1]
    )


def test_merging_all_months_matches_clean_responses(spark, sample_dir, tmp_path):
    survey_df = Sources(spark, sample_dir).survey
    store = ResponseStore(spark, str(tmp_path), YEAR_END_SETTINGS)
    store.load(survey_df, before=OCTOBER)
    store.catch_up(survey_df)
    assert_same_rows(
        store.responses(), run_sql(standalone_sql("clean_responses"), sample_dir)
    )


def test_quarantine_is_not_published_if_reconciliation_fails(sources_of, tmp_path):
    survey_df = sources_of(
        survey_responses=[answer(1), answer(2, journey="digital")]
    ).survey
    with patch("tillvoice.plans.quality.quarantine.clean", return_value=survey_df):
        with pytest.raises(ReconciliationError, match="2 kept and 1 dropped"):
            publish_quarantine(survey_df, str(tmp_path), YEAR_END_SETTINGS)
    assert not list(tmp_path.rglob("commits/*"))
    quarantine_df = publish_quarantine(survey_df, str(tmp_path), YEAR_END_SETTINGS)
    assert collect_sorted_rows(
        quarantine_df, *survey_df.columns
    ) == collect_sorted_rows(survey_df.where("id = 2"))
