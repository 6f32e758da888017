"""Tests for the response cleaning rules, using minimal synthetic data for each rule."""

from dataclasses import replace
from datetime import date

from tests.support.compare import collect_as_dict, collect_sorted_rows
from tests.support.rows import YEAR_END_SETTINGS, answer
from tillvoice.plans.core.responses import clean, clean_responses
from tillvoice.plans.quality.cleaning import cutoff_impact, journey_audit
from tillvoice.plans.quality.quarantine import response_quarantine


def collect_response_ids(responses_df) -> list[int]:
    return [id for (id,) in collect_sorted_rows(responses_df, "response_id")]


def test_keeps_only_classified_responses_for_physical_stores(run_on):
    rows = [
        answer(1),
        answer(2, journey="post_transactional_sms"),
        answer(3, classification="unrated"),
        answer(4, store_ref="+delivery"),
        answer(5, journey="Physical"),
        answer(6, journey=None),
        answer(7, store_ref=None),
        answer(8, store_ref="\xa0 Market_Research\t"),
        answer(9, classification=None),
    ]
    assert collect_response_ids(run_on(clean_responses, survey_responses=rows)) == [
        1,
        2,
        3,
        4,
    ]


def test_parses_store_id_from_all_known_formats(run_on):
    store_id_by_ref = {
        "412": 412,
        "00412": 412,
        "L412 - HARBOUR": 412,
        "L412+-+OLD+HARBOUR": 412,
        "+L412": 412,
        " \tL412": 412,
        "l412": None,
        "L 412": None,
        "HARBOUR 412": None,
        "9" * 23: None,
        "": None,
    }
    rows = [answer(id, store_ref=ref) for id, ref in enumerate(store_id_by_ref)]
    actual = collect_as_dict(
        run_on(clean_responses, survey_responses=rows), "response_id", "store_id"
    )
    assert actual == dict(enumerate(store_id_by_ref.values()))


def test_tax_id_is_padded_or_truncated_to_eleven_characters(run_on):
    tax_id_by_ref = {
        "42": "00000000042",
        "12345678000190": "12345678000",
        "": "0" * 11,
        None: None,
    }
    rows = [answer(id, customer_ref=ref) for id, ref in enumerate(tax_id_by_ref)]
    actual = collect_as_dict(
        run_on(clean_responses, survey_responses=rows), "response_id", "customer_tax_id"
    )
    assert actual == dict(enumerate(tax_id_by_ref.values()))


def test_deduplication_keeps_latest_response_per_order_and_reason(run_on):
    rows = [
        answer(1, "2026-03-11", external_id="a"),
        answer(1, "2026-03-11", external_id="a"),
        answer(2, "2026-03-10", external_id="a"),
        answer(3, None, external_id="a"),
        answer(4, external_id="a", reason="price"),
        answer(5, external_id="b", reason=None),
        answer(6, external_id="b", reason="no_reason"),
        answer(7, external_id=None),
        answer(8, external_id=None),
        answer(9, "2026-04-01", external_id="a", journey="digital"),
    ]
    assert collect_response_ids(run_on(clean_responses, survey_responses=rows)) == [
        1,
        4,
        6,
        8,
    ]


def test_ref_date_uses_order_date_from_cutover(run_on):
    rows = [
        answer(1, "2026-06-18 23:59:59", "2025-01-05"),
        answer(2, "2026-06-18", None),
        answer(3, "2026-06-19", "2026-06-02"),
        answer(4, "2026-06-19", "2026-05-31"),
        answer(5, "2026-06-19", None),
        answer(6, None, "2026-03-01"),
    ]
    actual = collect_as_dict(
        run_on(clean_responses, survey_responses=rows), "response_id", "ref_date"
    )
    assert actual == {1: date(2026, 6, 18), 2: date(2026, 6, 18), 3: date(2026, 6, 2)}


def test_cutoff_is_37_days_after_order_month_start(run_on):
    rows = [
        answer(1, "2026-08-07 23:59:59", "2026-07-31"),
        answer(2, "2026-08-08", "2026-07-31"),
        answer(3, "2026-10-08", "2026-09-01"),
        answer(4, "2026-10-09", "2026-09-30"),
        answer(5, "2027-03-10", "2027-02-14"),
        answer(6, "2027-03-11", "2027-02-14"),
    ]
    assert collect_response_ids(run_on(clean_responses, survey_responses=rows)) == [
        1,
        3,
        5,
    ]


def test_drops_both_late_response_and_valid_response_it_supersedes(spark, sources_of):
    rows = [
        answer(1, "2026-07-02", "2026-07-01", external_id="a"),
        answer(2, "2026-09-01", "2026-07-01", external_id="a"),
    ]
    source_dir = sources_of(survey_responses=[*rows, rows[0]]).folder
    assert collect_response_ids(clean_responses(spark, source_dir)) == []
    assert collect_sorted_rows(
        cutoff_impact(spark, source_dir), "late", "valid_answers_lost"
    ) == [(1, 1)]
    quarantined = collect_sorted_rows(response_quarantine(spark, source_dir))
    assert quarantined == [(1, "superseded", 2, 2), (2, "late", None, 1)]


def test_renamed_journey_appears_in_audit_and_can_be_included_via_settings(
    spark, sources_of
):
    rows = [answer(1), answer(2, "2026-05-02", journey="in_store_visit")]
    sources = sources_of(survey_responses=rows)
    assert collect_sorted_rows(
        journey_audit(spark, sources.folder), "journey", "kept", "first_month"
    ) == [
        ("in_store_visit", False, date(2026, 5, 1)),
        ("physical_store", True, date(2026, 3, 1)),
    ]
    settings = replace(YEAR_END_SETTINGS, journey_markers=("physical", "in_store"))
    assert collect_response_ids(clean(sources.survey, settings)) == [1, 2]
