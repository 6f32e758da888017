"""Check customer, store and feedback analyses against hand-computed results on small inputs."""

from datetime import date

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    TAX_ID,
    answer,
    answers,
    at,
    line,
    make_reason_mapping,
    make_profile,
    store,
)
from tillvoice.plans.core.frequency import customer_frequency_bands
from tillvoice.plans.core.orders import customer_accounts, order_headers
from tillvoice.plans.customers.loyalty import class_transitions, cohort_retention
from tillvoice.plans.customers.orders import nps_by_department, survey_response_rate
from tillvoice.plans.customers.value import detractor_recovery_list
from tillvoice.plans.estimates.sketches import heavy_tax_ids
from tillvoice.plans.feedback.comments import comment_terms
from tillvoice.plans.feedback.reasons import (
    reason_group_impact,
    reason_pairs,
    taxonomy_shift,
)
from tillvoice.plans.incremental.history import profile_at_response
from tillvoice.plans.incremental.restatement import nps_restatement
from tillvoice.plans.stores.standing import employee_response_bias, store_vs_region
from tillvoice.plans.stores.trends import (
    critical_streaks,
    nps_mix_shift,
    rolling_store_nps,
)
from tillvoice.streaming.orders import (
    stream_customer_spend,
    stream_response_order_match,
)
from tillvoice.streaming.scores import stream_daily_store_nps, stream_journey_monitor

MARCH = date(2026, 3, 1)
REASON_MAPPINGS = [
    make_reason_mapping("Price", "Value"),
    make_reason_mapping("Both", "Value"),
    make_reason_mapping("Both", "Wait", "Checkout"),
]


def month(number: int) -> date:
    return date(2026, number, 1)


def test_order_headers_report_conflicting_line_values(run_on):
    lines = [
        *[line("a")] * 2,
        line("a", "2026-03-08", "-5.50", customer_cpf="0"),
        line("a", None, None, customer_cpf="", customer_cnpj="1"),
        line("b", None, None, customer_cpf=None),
        line(None),
    ]
    assert collect_sorted_rows(run_on(order_headers, order_lines=lines)) == [
        ("a", at("2026-03-08"), 2, 4, 14.5, "0", 2),
        ("b", None, 0, 1, None, None, 0),
    ]


def test_customer_accounts_report_first_and_last_order_dates(run_on):
    lines = [
        line("a", day, customer_id=1) for day in ("2026-01-01", None, "2026-02-01")
    ]
    assert collect_sorted_rows(
        run_on(customer_accounts, order_lines=[*lines, line("b", None)])
    ) == [
        (TAX_ID, None, 1, None, None),
        (TAX_ID, 1, 3, at("2026-01-01"), at("2026-02-01")),
    ]


def test_frequency_bands_use_latest_class_and_trailing_orders_of_profiled_customers(
    run_on,
):
    rows = (
        answers("PDU") + answers("N", customer_ref="1") + answers("P", customer_ref="2")
    )
    lines = [
        line("a", "2025-12-31"),
        line("a"),
        line("b", "2025-12-30"),
        line("c", value=None),
    ]
    profiles = [make_profile(1), make_profile(2, customer_cpf="00000000001")]
    result_df = run_on(
        customer_frequency_bands,
        survey_responses=rows,
        order_lines=lines,
        customer_profiles=profiles,
    )
    assert collect_sorted_rows(result_df) == [
        ("00000000001", "neutral", 0, "7x or more"),
        (TAX_ID, "detractor", 1, "1x"),
    ]


def test_joins_profile_on_reporting_tax_id_as_of_response_time(run_on):
    profiles = [
        make_profile(1, "2024-01-01", customer_cpf="00000000001"),
        make_profile(
            1, "2025-01-01", customer_cpf="00000000009", customer_cnpj="00000000002"
        ),
        make_profile(2, "2025-01-01"),
        make_profile(3, "2025-06-01", customer_gender="M"),
        make_profile(3, "2026-01-01", customer_cpf="00000000008"),
    ]
    cases = [
        ("1", "2024-12-31 23:59", 1, 34),
        ("1", "2025-01-01", None, None),
        ("2", "2025-01-01", 1, 35),
        ("9", "2026-03-10", None, None),
        ("42", "2024-12-31", None, None),
        ("42", "2025-07-01", 3, 35),
        ("42", "2026-01-01", 2, 36),
    ]
    rows = [
        answer(response_id, day, customer_ref=ref)
        for response_id, (ref, day, *_) in enumerate(cases)
    ]
    result_df = run_on(
        profile_at_response, survey_responses=rows, customer_profiles=profiles
    )
    expected = [(response_id, *case[2:]) for response_id, case in enumerate(cases)]
    assert (
        collect_sorted_rows(result_df, "response_id", "customer_id", "age") == expected
    )


def test_class_transitions_use_last_response_per_day(run_on):
    classes_by_day = {
        "01": "DP",
        "03": "D",
        "04": "U",
        "06": "P",
        "10": "D",
        "11": "P",
        "12": "P",
        "14": "N",
    }
    rows = [
        row
        for day, classes in classes_by_day.items()
        for row in answers(classes, f"2026-03-{day}")
    ]
    rows += answers("P", customer_ref="1")
    assert collect_sorted_rows(run_on(class_transitions, survey_responses=rows)) == [
        ("detractor", "promoter", 2, 1, 100, 2),
        ("promoter", "detractor", 2, 1, 50, 3),
        ("promoter", "neutral", 1, 1, 25, 2),
        ("promoter", "promoter", 1, 1, 25, 1),
    ]


def test_cohort_retention_extends_to_last_report_month_and_ignores_refunds(run_on):
    rows = answers("PD", "2026-10-31") + answers("P", "2026-10-01", customer_ref="1")
    rows += answers("N", "2026-12-01", customer_ref="2")
    lines = [
        line("a", "2026-11-01"),
        line("b", "2026-11-30"),
        line("c", "2026-12-01", "-1.00"),
    ]
    assert collect_sorted_rows(
        run_on(cohort_retention, survey_responses=rows, order_lines=lines)
    ) == [
        (month(10), "promoter", 1, 2, 1, 50),
        (month(10), "promoter", 2, 2, 0, 0),
    ]


def test_response_counts_once_per_department_and_payment_type(run_on):
    lines = [
        line("a"),
        line(None),
        *(line(order_id, department="toys") for order_id in "aab"),
    ]
    rows = answers("P", external_id="a") + answers("D", external_id="b")
    rows += answers("D", external_id=None)
    assert collect_sorted_rows(
        run_on(nps_by_department, survey_responses=rows, order_lines=lines)
    ) == [
        ("department", None, 1, 0, 0, 1, 100),
        ("department", "toys", 1, 0, 1, 2, 0),
        ("payment_type", None, 1, 0, 1, 2, 0),
    ]


def test_response_rate_distinguishes_raw_and_clean_responses(run_on):
    lines = [*map(line, "aabcd"), line("e", customer_cpf=""), line("f", None)]
    rows = answers("PP", external_id="a") + answers(
        "P", external_id="b", journey="digital"
    )
    assert collect_sorted_rows(
        run_on(survey_response_rate, survey_responses=rows, order_lines=lines)
    ) == [
        (MARCH, False, 1, 0, 0, 0, 0),
        (MARCH, True, 4, 2, 1, 50, 25),
    ]


def test_recovery_list_returns_top_20_current_detractors_by_spend_per_store(run_on):
    spend_by_customer = dict.fromkeys(range(1, 22), "5.00")
    spend_by_customer |= {30: "6.00", 31: "9.00", 40: "0.00", 99999999999: "9.00"}
    lines = [
        line("a", value=value, customer_cpf=f"{n:011}")
        for n, value in spend_by_customer.items()
    ]
    rows = [
        row
        for n in spend_by_customer
        for row in answers("D", store=n // 40, customer_ref=str(n))
    ]
    rows += answers("P", customer_ref="31")
    result_df = run_on(
        detractor_recovery_list, survey_responses=rows, order_lines=lines
    )
    expected = [
        (0, rank, f"{n:011}") for rank, n in enumerate([30, *range(1, 20)], start=1)
    ]
    assert (
        collect_sorted_rows(result_df, "store_id", "position", "customer_tax_id")
        == expected
    )


def test_heavy_hitter_threshold_is_one_thousandth_of_lines_with_tax_id(run_on):
    line_counts = {"": 3, "rare": 1, "common": 2996, None: 3000}
    lines = [
        line("a", customer_cpf=tax_id)
        for tax_id, count in line_counts.items()
        for _ in range(count)
    ]
    result_df = run_on(heavy_tax_ids, order_lines=lines)
    assert collect_sorted_rows(result_df) == [("", 3, 3000), ("common", 2996, 3000)]


def test_late_and_resubmitted_responses_restate_monthly_nps(run_on):
    rows = [
        answer(1, "2026-07-31 23:59", "2026-07-01"),
        answer(2, "2026-08-01", "2026-07-01", classification="detractor"),
        answer(3, "2026-09-02", "2026-09-01", external_id="a"),
        answer(4, "2026-12-01", "2026-09-01", external_id="a"),
    ]
    assert collect_sorted_rows(run_on(nps_restatement, survey_responses=rows)) == [
        (month(7), 1, 2, 1, 0, 100, 0),
        (month(9), 1, 0, 0, 1, 100, None),
    ]


def test_store_differs_from_region_only_beyond_margin_of_error(run_on):
    classes_by_store = {1: "PP", 2: "DN", 3: "N", 4: "PD", 5: "NN", 6: "PP"}
    stores = [
        store(store_id, region_id)
        for store_id, region_id in zip(classes_by_store, (1, 1, 1, 2, 2, 3))
    ]
    rows = [
        row
        for store_id, classes in classes_by_store.items()
        for row in answers(classes, store=store_id)
    ]
    assert collect_sorted_rows(
        run_on(store_vs_region, survey_responses=rows, dim_store=stores)
    ) == [
        pytest.approx(row)
        for row in [
            (1, 1, 2, 100, 3, -100 / 3, 1.96 * 100 / 3, "above"),
            (2, 1, 2, -50, 3, 200 / 3, 1.96 * (2500 + 10000 / 9) ** 0.5, "level"),
            (4, 2, 2, 0, 2, 0, 196, "level"),
            (5, 2, 2, 0, 2, 0, 196, "level"),
        ]
    ]


def test_reports_store_nps_with_and_without_employee_responses(run_on):
    rows = answers("PP") + answers("DN", customer_ref=None) + answers("P", store=8)
    rows += answers("P", store=9, customer_ref="1")
    lines = [
        line(
            "a", customer_cpf="00000000001", exclusive_physical={"employee_cpf": TAX_ID}
        )
    ] * 2
    assert collect_sorted_rows(
        run_on(employee_response_bias, survey_responses=rows, order_lines=lines)
    ) == [
        (7, 4, 2, 1, 25, -50),
        (8, 1, 1, 1, 100, None),
    ]


def test_rolling_window_includes_preceding_89_days(run_on):
    rows = (
        answers("DDD", "2026-01-01")
        + answers("P", "2026-03-31")
        + answers("N", "2026-04-01")
    )
    assert collect_sorted_rows(run_on(rolling_store_nps, survey_responses=rows)) == [
        (7, date(2026, 1, 1), 3, 3, 0, 3, -100),
        (7, date(2026, 3, 31), 1, 4, 1, 3, -50),
        (7, date(2026, 4, 1), 1, 2, 1, 0, 50),
    ]


def test_critical_streak_ends_on_noncritical_or_missing_month(run_on):
    classes_by_month = {
        1: "D",
        2: "DDP",
        3: "PD",
        4: "D",
        6: "D",
        10: "D",
        11: "D",
        12: "D",
    }
    rows = [
        row
        for n, classes in classes_by_month.items()
        for row in answers(classes, f"2026-{n:02}-05")
    ]
    assert collect_sorted_rows(
        run_on(critical_streaks, survey_responses=rows, dim_store=[store(7)])
    ) == [
        (7, month(1), month(2), 2, 4, 1, False),
        (7, month(10), month(12), 3, 3, 1, True),
    ]


def test_mix_and_rate_effects_sum_to_overall_nps_change(run_on):
    rows = answers("P", "2026-02-01", 1) + answers("D", "2026-02-01", 2)
    rows += (
        answers("PN", store=1)
        + answers("PP", store="nameless")
        + answers("P", "2026-05-01")
    )
    assert collect_sorted_rows(run_on(nps_mix_shift, survey_responses=rows)) == [
        (MARCH, None, 0, 2, 50, 0),
        (MARCH, 1, 1, 2, 0, -25),
        (MARCH, 2, 1, 0, 50, 0),
    ]


def test_terms_require_five_comments_and_count_once_per_comment(run_on):
    rows = answers("PPPP", comment="Ótimo, ótimo! tidy rare") + answers(
        "DU", comment="tidy"
    )
    rows += answers("PP", external_id="a", comment="tidy2ÓTIMO")
    assert collect_sorted_rows(run_on(comment_terms, survey_responses=rows)) == [
        ("promoter", 1, "ótimo", 5, 0, 6),
        ("promoter", 2, "tidy", 5, 1, 3),
    ]


def test_nps_contribution_is_split_across_reason_groups(run_on):
    rows = answers("P") + answers("P", reason="Both") + answers("ND")
    assert collect_sorted_rows(
        run_on(
            reason_group_impact, survey_responses=rows, reason_mapping=REASON_MAPPINGS
        )
    ) == [
        (MARCH, None, 2, 0, 25),
        (MARCH, "Checkout", 1, 12.5, 0),
        (MARCH, "Pricing", 2, 37.5, 0),
    ]


def test_taxonomy_shift_compares_reasons_across_cutover(run_on):
    rows = answers("PD", "2026-06-18 23:59") + answers("P", reason="Fax")
    rows += answers("P", "2026-06-19", reason="Both")
    assert collect_sorted_rows(
        run_on(taxonomy_shift, survey_responses=rows, reason_mapping=REASON_MAPPINGS)
    ) == [
        ("detractor", "Price", 1, 0, 100, None, "retired"),
        ("promoter", "Fax", 1, 0, 50, 0, "retired"),
        ("promoter", "Value", 1, 1, 50, 100, "both"),
        ("promoter", "Wait", 0, 1, 0, 100, "new"),
    ]


def test_pairs_reason_groups_per_order_and_ignores_null_orders_and_unmapped_reasons(
    run_on,
):
    order_reasons = zip(
        [*"aabcd", None], ["Both", "Price", "Price", "Size", "Fax", "Both"]
    )
    rows = [
        answer(response_id, external_id=order_id, reason=reason)
        for response_id, (order_id, reason) in enumerate(order_reasons)
    ]
    mappings = [*REASON_MAPPINGS, make_reason_mapping("Size", "Range", "Assortment")]
    result_df = run_on(reason_pairs, survey_responses=rows, reason_mapping=mappings)
    assert collect_sorted_rows(result_df) == [
        ("promoter", "Checkout", "Pricing", 1, 1, 2, 1.5)
    ]


def test_streaming_spend_sums_all_lines_and_counts_distinct_orders(run_on):
    lines = [
        line("a"),
        line(None, "2026-03-31", "-2.50"),
        line("b", value=None),
        line("c", None),
    ]
    lines += [line("d", customer_cpf=None), line("a")]
    result_df = run_on(stream_customer_spend, order_lines=lines)
    assert collect_sorted_rows(result_df) == [
        (TAX_ID, MARCH, 3, 17.5, 1, at("2026-03-31"))
    ]


def test_stream_join_matches_within_912_hours_regardless_of_arrival_order(run_on):
    response_times = [
        "2026-03-09 12:00",
        "2026-03-09 11:59:59",
        "2026-04-16 12:00:01",
        "2026-04-16 12:00",
    ]
    rows = [
        answer(response_id, time, external_id="a")
        for response_id, time in enumerate(response_times)
    ]
    rows = [*rows[:3], answer(9, external_id=None), rows[3], rows[0]]
    lines = [line(None), line("b"), line("a"), line("a", None), line("a"), line("c")]
    result_df = run_on(
        stream_response_order_match, survey_responses=rows, order_lines=lines
    )
    assert collect_sorted_rows(result_df, "response_id", "delay_seconds") == [
        (0, 0),
        (3, 912 * 3600),
    ]


def test_streaming_nps_counts_resubmissions_but_drops_duplicate_deliveries(run_on):
    rows = (
        answers("PPPDU", external_id="a")
        + answers("D", store="nameless")
        + [answer(1, None)]
    )
    rows += answers("D", journey="Physical")
    result_df = run_on(stream_daily_store_nps, survey_responses=rows * 2)
    assert collect_sorted_rows(result_df) == [(7, date(2026, 3, 10), 3, 0, 1, 4, 50)]


def test_journey_monitor_alerts_only_when_weekly_drop_rate_exceeds_20_percent(run_on):
    rows = answers("PPPP", "2026-03-08") + answers("P", "2026-03-02", journey=None)
    for journey in "b", "a", None, None, "physical":
        rows += answers("P", journey=journey)
    assert collect_sorted_rows(
        run_on(stream_journey_monitor, survey_responses=rows * 2)
    ) == [
        (date(2026, 3, 2), 5, 1, 20, False, None),
        (date(2026, 3, 9), 5, 4, 80, True, "a"),
    ]
