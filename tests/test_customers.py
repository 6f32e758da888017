"""Edge-case tests for respondent purchase metrics and profile history, using synthetic data."""

from datetime import datetime

from tests.support.compare import collect_as_dict, collect_sorted_rows
from tests.support.rows import answer, line, make_profile
from tillvoice.plans.customers.purchases import (
    orphan_response_match,
    repurchase_after_response,
    spend_at_response,
)
from tillvoice.plans.customers.value import nps_by_spend_quintile
from tillvoice.plans.incremental.history import profile_history


def test_spend_window_covers_365_days_before_response_date(run_on):
    lines = [
        line("too early", "2025-03-09 23:59", "1"),
        line("first day", "2025-03-10", "20"),
        line("overnight", "2026-03-09 23:59", "300"),
        line("overnight", "2026-03-10 00:01", "4000"),
        line("unpriced", "2026-01-01", None),
        line("same day", "2026-03-10 08:00", "50000"),
    ]
    rows = [answer(1), answer(1), answer(2, customer_ref="7")]
    result_df = run_on(spend_at_response, survey_responses=rows, order_lines=lines)
    assert collect_sorted_rows(result_df.drop("customer_tax_id", "answer_date")) == [
        (1, 3, 4320.0, 1440.0, 1),
        (2, 0, 0.0, None, None),
    ]


def test_repurchase_is_strictly_after_response_and_excludes_surveyed_order(run_on):
    # Each case is a customer who responds about the order "own" at noon on the 10th of a month.
    cases = {
        1: ({"a": "10 12:00", "b": "13 09:00"}, 3),
        2: ({"a": "10 09:00", "b": "10 12:01", "own": "10 18:00"}, 0),
        3: ({"a": "10 09:00", "b": "10 10:00", "own": "11 09:00", "c": "15 09:00"}, 5),
        4: ({"a": "12 08:00", "b": "12 09:00", "own": "12 10:00"}, 2),
        5: ({"own": "11 09:00"}, None),
    }
    result_df = run_on(
        repurchase_after_response,
        survey_responses=[
            answer(n, f"2026-0{n}-10 12:00", external_id="own", customer_ref=str(n))
            for n in cases
        ],
        order_lines=[
            line(order_id, f"2026-0{n}-{order_time}", customer_cpf=f"{n:011d}")
            for n, (orders, _) in cases.items()
            for order_id, order_time in orders.items()
        ],
    )
    wait_days_by_month = collect_as_dict(result_df, "month", "mean_wait_days")
    assert list(wait_days_by_month.values()) == [
        wait_days for _, wait_days in cases.values()
    ]


def test_orphan_response_matches_latest_purchase_in_preceding_720_hours(run_on):
    lines = [
        line("too early", "2026-02-08 11:59:59"),
        line("earliest", "2026-02-08 12:00"),
        line("a", "2026-03-10 12:00"),
        line("b", "2026-03-10 12:00"),
        line("too late", "2026-03-10 12:00:01"),
    ]
    rows = [
        answer(1),
        answer(2, None),
        answer(3, customer_ref=None),
        answer(4, external_id="a"),
    ]
    result_df = run_on(orphan_response_match, survey_responses=rows, order_lines=lines)
    assert collect_sorted_rows(result_df, "response_id", "candidates", "order_id") == [
        (1, 3, "b"),
        (2, 0, None),
        (3, 0, None),
    ]


def test_equal_spend_shares_quintile_and_no_spend_is_quintile_zero(run_on):
    spending = {1: "1", 2: "5", 3: "5", 4: "5", 5: "9"}
    result_df = run_on(
        nps_by_spend_quintile,
        survey_responses=[answer(n, customer_ref=str(n)) for n in (2, 3, 4, 5, 6)],
        order_lines=[
            line("o", value=v, customer_cpf=f"{n:011d}") for n, v in spending.items()
        ],
    )
    assert collect_as_dict(result_df, "quintile", "respondents") == {0: 1, 2: 3, 5: 1}


def test_profile_history_merges_only_consecutive_unchanged_versions(run_on):
    genders = {1: "F", 2: "F", 3: None, 4: "F"}
    versions = [
        make_profile(1, f"2025-0{n}-01", customer_gender=g) for n, g in genders.items()
    ]
    result_df = run_on(profile_history, customer_profiles=versions)
    assert collect_sorted_rows(
        result_df, "valid_from", "valid_to", "customer_gender"
    ) == [
        (datetime(2025, 1, 1), datetime(2025, 3, 1), "F"),
        (datetime(2025, 3, 1), datetime(2025, 4, 1), None),
        (datetime(2025, 4, 1), None, "F"),
    ]
