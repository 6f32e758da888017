"""Tests for the command-line interface."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import answer
from tillvoice.catalog import all_queries
from tillvoice.cli import build_parser, main
from tillvoice.plans.core.report import get_report_table
from tillvoice.settings import Settings
from tillvoice.sources.tables import Table
from tillvoice.streaming.job import IngestionPolicy

DIRECTORY_ARGS = ["--source-dir", "raw", "--output-dir", "out"]


def test_help_and_docs_describe_every_query():
    help_text = build_parser().format_help()
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in all_queries().items():
        assert name in help_text and f"`{name}`" in docs
        assert query.__doc__.splitlines()[0] in docs


def test_query_parameters_are_exposed_as_cli_options():
    parse_args = build_parser().parse_args
    backfill_args = parse_args(
        [
            "report_month_backfill",
            *DIRECTORY_ARGS,
            "--months",
            "2026-01-01",
            "2026-02-01",
        ]
    )
    assert backfill_args.months == [date(2026, 1, 1), date(2026, 2, 1)]
    stream_args = parse_args(
        ["stream_daily_store_nps", *DIRECTORY_ARGS, "--pace", "5 minutes"]
    )
    assert stream_args.pace == IngestionPolicy(interval="5 minutes")


def test_job_publishes_to_output_dir(spark, sources_of, tmp_path, capsys):
    source_dir = sources_of(survey_responses=[answer(1)]).folder
    dir_args = ["--source-dir", source_dir, "--output-dir", str(tmp_path)]
    main(
        [
            "full_rebuild",
            *dir_args,
            "--run-time",
            "2026-04-01 06:30",
            "--database",
            "default",
        ]
    )
    assert "purchase_frequency" in capsys.readouterr().out
    report_df = spark.table("default.consolidated_report")
    assert collect_sorted_rows(report_df, "response_id", "refreshed_at") == [
        (1, datetime(2026, 4, 1, 6, 30))
    ]

    main(["dashboard_extract", *dir_args, "--reuse-report"])
    assert get_report_table(spark, str(tmp_path)).latest().version == 1
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/dashboard_extract").read(), "responses"
    ) == [(1,)]


def test_reads_sources_by_catalog_table_name(spark, sources_of, tmp_path):
    sources_of(survey_responses=[answer(1)]).survey.createOrReplaceTempView("answers")
    main(
        [
            "clean_responses",
            "--table",
            "survey_responses=answers",
            "--save",
            str(tmp_path),
        ]
    )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read(), "response_id") == [
        (1,)
    ]
    with pytest.raises(SystemExit, match="dim_store has no name in the catalog"):
        main(["store_coverage", "--table", "survey_responses=answers"])


def test_loads_settings_file_and_saves_result(spark, sources_of, tmp_path):
    source_dir = sources_of(
        survey_responses=[answer(1), answer(2, journey="in_store_visit")]
    ).folder
    settings_path = tmp_path / "rules.toml"
    table_path = str(tmp_path / "cleaned")
    settings_path.write_text(
        'journey_markers = ["in_store"]\ncutover_date = 2026-01-01\n'
    )
    main(
        [
            "clean_responses",
            "--source-dir",
            source_dir,
            "--settings",
            str(settings_path),
            "--save",
            table_path,
        ]
    )
    assert collect_sorted_rows(
        Table(spark, table_path).read(), "response_id", "ref_date"
    ) == [(2, date(2026, 3, 9))]


@pytest.mark.parametrize(
    "name, value",
    [
        ("run_time", datetime.now(UTC)),
        ("report_start", date.max),
        ("journey_markers", ()),
    ],
)
def test_rejects_invalid_settings(name, value):
    with pytest.raises(ValueError, match=name):
        Settings(**{name: value})


def test_unknown_setting_is_named_in_error_message(tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("cutof_days = 40\n")
    with pytest.raises(SystemExit):
        main(
            [
                "full_rebuild",
                *DIRECTORY_ARGS,
                "--settings",
                str(tmp_path / "rules.toml"),
            ]
        )
    assert "cutof_days" in capsys.readouterr().err


def test_exits_with_single_error_message_on_invalid_sources(spark, tmp_path):
    with pytest.raises(SystemExit, match="tillvoice: unusable sources"):
        main(
            [
                "full_rebuild",
                "--source-dir",
                str(tmp_path),
                "--output-dir",
                str(tmp_path),
            ]
        )
