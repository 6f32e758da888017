"""Tests for the data quality audits, using small datasets with hand-computed results."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import isnull

from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.rows import (
    answer,
    answers,
    line,
    make_reason_mapping,
    make_profile,
    store,
)
from tillvoice.operators.skew import HOT_KEY_ROWS_CONF
from tillvoice.plans.quality.cleaning import answer_dating, dedup_key_reconciliation
from tillvoice.plans.quality.enrichment import enrichment_match_rates
from tillvoice.plans.quality.mapping import (
    mapping_conflicts,
    mapping_usage,
    reason_coverage,
)
from tillvoice.plans.quality.quarantine import cleaning_funnel
from tillvoice.plans.quality.store_refs import (
    store_coverage,
    store_ref_encodings,
    store_ref_profile,
)
from tillvoice.plans.quality.validation import (
    COMPARED_ROWS_CONF,
    count_failures,
    source_validation,
)

FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)
REASON_MAPPINGS = [
    make_reason_mapping("Price (low)", "Value"),
    make_reason_mapping("Price (low)", "Value"),
    make_reason_mapping("Queue", "Wait", "Checkout"),
    make_reason_mapping("Queue", "Speed", None),
    make_reason_mapping("Fax", "Contact", None),
    make_reason_mapping("Lost", "Found", base_classification=None),
    make_reason_mapping("Queue", "Online wait", channel="Online"),
]


def responses_with_store_refs(*store_refs) -> list[dict]:
    """Build one response per store reference, with each row appearing twice."""
    return [
        answer(id, store_ref=store_ref) for id, store_ref in enumerate(store_refs)
    ] * 2


def responses_with_reasons(*reasons) -> list[dict]:
    return [
        answer(id, f"2026-03-{id + 1:02}", reason=reason)
        for id, reason in enumerate(reasons)
    ]


@pytest.mark.parametrize("size, tasks", [(600, 6), (2400, 24)])
def test_duplicate_check_scales_partitions_and_preaggregates_hot_keys(
    spark, size, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_CONF, "1")
    session.conf.set(COMPARED_ROWS_CONF, "100")
    # A third of the rows are null, and each non-null value appears twice.
    df = session.range(size).selectExpr("if(id % 3 = 0, NULL, id div 3) AS value")
    result_df = count_failures(df, {"no_value": isnull("value")}, "*")
    plan = get_physical_plan(result_df)
    assert re.search(
        rf"Exchange hashpartitioning\(.*, {tasks}\).*\n(?!.*Aggregate)", plan
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_count", plan)
    assert collect_sorted_rows(result_df) == [
        ("no_value", size, size // 3),
        ("repeated_row", size, size - size // 3 - 1),
    ]


def test_validation_counts_each_duplicate_and_ignores_nulls_unless_checked(run_on):
    result_df = run_on(
        source_validation,
        survey_responses=[
            *[answer(1, score=11)] * 3,
            answer(2, None, score=None, classification=None),
            answer(3, score=8),
            answer(4, "2026-03-09 11:59", classification="Promoter"),
        ],
        order_lines=[
            *[line("a", customer_cpf="")] * 2,
            line(None, None, None, customer_cpf=None),
            line("b", customer_cpf=None, exclusive_physical={"employee_cpf": "1"}),
        ],
        customer_profiles=[
            make_profile(
                1, customer_cnpj="1" * 13, customer_birth_date=date(2026, 12, 31)
            ),
            make_profile(
                2, customer_cnpj="1" * 14, customer_birth_date=date(2027, 1, 1)
            ),
        ],
        dim_store=[store(1), store(2, None)],
    )
    assert collect_sorted_rows(result_df) == [
        ("customer_profiles", "cnpj_format", 2, 1),
        ("customer_profiles", "future_birth", 2, 1),
        ("customer_profiles", "repeated_row", 2, 0),
        ("dim_store", "no_region", 2, 1),
        ("order_lines", "cpf_format", 4, 2),
        *(
            ("order_lines", f"no_{n}", 4, 1)
            for n in ("order_date", "order_id", "tax_id", "value")
        ),
        ("order_lines", "repeated_row", 4, 1),
        ("reason_mapping", "repeated_row", 0, 0),
        ("survey_responses", "answered_before_order", 6, 1),
        ("survey_responses", "class_score_conflict", 6, 1),
        ("survey_responses", "no_answer_time", 6, 1),
        ("survey_responses", "repeated_row", 6, 2),
        ("survey_responses", "score_range", 6, 3),
        ("survey_responses", "unknown_class", 6, 1),
    ]


def test_store_ref_is_classified_by_first_matching_rule(run_on):
    rows = responses_with_store_refs(
        None, "\tDelivery ", "l7", "9" * 23, "L7+-+A", "L8 - B", "7", "7", "0009"
    )
    assert collect_sorted_rows(
        run_on(store_ref_profile, survey_responses=rows, dim_store=[store(7)])
    ) == [
        ("composite", 1, 1, 1, 1),
        ("missing", 1, 0, 0, 0),
        ("no_code", 2, 2, 0, 0),
        ("placeholder", 1, 1, 0, 0),
        ("plain", 3, 2, 2, 1),
        ("plus_encoded", 1, 1, 1, 0),
    ]


def test_store_ref_encodings_counts_raw_and_decoded_variants_and_picks_first_on_tie(
    run_on,
):
    rows = responses_with_store_refs(
        "L7+A", "L7+A", "L7 A", "L7 A", "007", "8", "nameless"
    )
    assert collect_sorted_rows(
        run_on(store_ref_encodings, survey_responses=rows, dim_store=[store(7)])
    ) == [
        (7, 5, 3, 2, "L7 A", 2, True),
        (8, 1, 1, 1, "8", 1, False),
    ]


def test_store_coverage_includes_unknown_stores_and_stores_without_responses(run_on):
    rows = answers("PU") + answers("P", "2025-01-01") + answers("P", "2024-12-31", 8)
    rows += answers("P", store=9) + answers("P", store="nameless")
    result_df = run_on(
        store_coverage, survey_responses=rows, dim_store=[store(7), store(8)]
    )
    assert collect_sorted_rows(
        result_df, "store_id", "known", "responses", "silent_months", "last_response"
    ) == [
        (7, True, 3, 22, date(2026, 3, 10)),
        (8, True, 0, 24, None),
        (9, False, 1, 23, date(2026, 3, 10)),
    ]


def test_reason_coverage_reports_share_per_mapping_step(run_on):
    rows = responses_with_reasons(
        "queue", "QUEUE", "fax", "price low", "value", "other", "other", None
    )
    assert collect_sorted_rows(
        run_on(reason_coverage, survey_responses=rows, reason_mapping=REASON_MAPPINGS)
    ) == [
        (MARCH, "promoter", "already_new", 1, 1, 0, 12.5),
        (MARCH, "promoter", "exact", 3, 5, 1, 37.5),
        (MARCH, "promoter", "no_punct", 1, 1, 0, 12.5),
        (MARCH, "promoter", "no_reason", 1, 1, 1, 12.5),
        (MARCH, "promoter", "unmapped", 2, 2, 2, 25),
    ]


def test_mapping_conflicts_flags_different_targets_and_ignores_duplicates(run_on):
    result_df = run_on(
        mapping_conflicts,
        survey_responses=responses_with_reasons("queue"),
        reason_mapping=REASON_MAPPINGS,
    )
    assert collect_sorted_rows(result_df) == [
        ("exact", "promoter", "QUEUE", 2, 2, 1),
        ("no_punct", "promoter", "QUEUE", 2, 2, 0),
    ]


def test_mapping_usage_lists_each_entry_once_with_match_counts_per_step(run_on):
    rows = responses_with_reasons(
        "price (low)", "Price (LOW)", "price low", "value", "wait"
    )
    result_df = run_on(
        mapping_usage, survey_responses=rows, reason_mapping=REASON_MAPPINGS
    )
    assert collect_sorted_rows(result_df.drop("score_band", "reason_group")) == [
        (None, "Lost", "Found", 0, 0, 0, 0, None),
        ("promoter", "Fax", "Contact", 0, 0, 0, 0, None),
        ("promoter", "Price (low)", "Value", 2, 1, 1, 4, date(2026, 3, 4)),
        ("promoter", "Queue", "Speed", 0, 0, 0, 0, None),
        ("promoter", "Queue", "Wait", 0, 0, 1, 1, date(2026, 3, 5)),
    ]


def test_answer_dating_uses_order_date_from_cutover(run_on):
    rows = [
        answer(1, "2026-06-18 23:59", "2025-12-01"),
        answer(2, "2026-07-08 23:59", "2026-06-30"),
        answer(3, "2026-07-09", "2026-06-30"),
        answer(4, "2026-06-19", None),
    ]
    result_df = run_on(answer_dating, survey_responses=rows)
    columns = ["response_id", "date_basis", "ref_month", "last_accepted_day", "counted"]
    assert collect_sorted_rows(result_df, *columns) == [
        (1, "answer", 6, None, True),
        (2, "order", 6, date(2026, 7, 8), True),
        (3, "order", 6, date(2026, 7, 8), False),
        (4, "order", None, None, False),
    ]


def test_cleaning_funnel_attributes_response_to_first_failed_rule(run_on):
    rows = answers("DP", external_id="a") * 2 + answers("N", store="delivery")
    rows += answers("PD", journey="digital", store_ref=None)
    result_df = run_on(cleaning_funnel, survey_responses=[*rows, answer(1, None)])
    assert collect_sorted_rows(result_df) == [
        (None, "no_answer_date", 1, 100, 100),
        (MARCH, "journey", 2, 0, 40),
        (MARCH, "kept", 1, 100, 20),
        (MARCH, "placeholder_store", 1, 0, 20),
        (MARCH, "superseded", 1, -100, 20),
    ]


def test_reconciliation_compares_alternative_dedup_keys_with_report_key(run_on):
    rows = answers("D", "2026-02-01", external_id="a") + answers("DD", external_id="a")
    rows += answers("PP", external_id="a", reason="Range")
    assert collect_sorted_rows(
        run_on(dedup_key_reconciliation, survey_responses=rows * 2)
    ) == [
        ("id", FEBRUARY, 1, -100, None, None),
        ("id", MARCH, 4, 0, 2, 0),
        ("order", MARCH, 1, 100, -1, 100),
        ("order_reason", MARCH, 2, 0, 0, 0),
    ]


def test_match_rates_break_down_unmatched_profiles_by_cause(run_on):
    profiles = [
        make_profile(1),
        make_profile(2, None, customer_cpf="00000000002"),
        make_profile(3, customer_cpf=None, customer_cnpj="12345678901234"),
    ]
    refs = ["42", "2", "12345678901234", "5", None]
    rows = [
        answer(id, customer_ref=ref, store_ref=str(id % 2))
        for id, ref in enumerate(refs)
    ]
    result_df = run_on(
        enrichment_match_rates,
        survey_responses=rows,
        customer_profiles=profiles,
        dim_store=[store(1)],
        order_lines=[line("order-0"), line("order-0", None)],
    )
    assert collect_sorted_rows(result_df) == [(MARCH, 5, 2, 1, 4, 1, 1, 1)]
