"""Test profiles, spending, the consolidated report and downstream metrics on synthetic data."""

from datetime import date, datetime

from tests.support.compare import collect_as_dict, collect_sorted_rows
from tests.support.rows import TAX_ID, answer, line, make_reason_mapping, make_profile
from tillvoice.plans.core.frequency import purchase_frequency
from tillvoice.plans.core.orders import customer_orders, customer_spend_12m
from tillvoice.plans.core.profiles import current_profiles, response_demographics
from tillvoice.plans.core.report import consolidated_report
from tillvoice.plans.dashboard.demographics import spine_coverage
from tillvoice.plans.dashboard.stores import nps_by_store_month, nps_variance
from tillvoice.plans.quality.enrichment import (
    date_basis_reconciliation,
    report_fanout_audit,
)
from tillvoice.sources.tables import Table


def tax_id(number: int) -> str:
    return f"{number:011d}"


def test_incomplete_latest_profile_does_not_fall_back_to_older_version(run_on):
    versions = [
        make_profile(1, "2025-01-01", customer_cpf="1"),
        make_profile(2, "2025-02-01", customer_cpf="1"),
        make_profile(3, "2025-01-01", customer_cpf="2"),
        make_profile(4, "2025-02-01", customer_cpf="2", brand=None),
        make_profile(5, "2019-01-01", customer_cpf="3"),
        make_profile(6, None, customer_cpf="3"),
        make_profile(7, "2025-01-01", customer_cpf=None, customer_cnpj="70"),
        make_profile(8, "2025-02-01", customer_cpf=None, customer_cnpj="80"),
        make_profile(9, customer_cpf="9", customer_cnpj="90"),
    ]
    result = run_on(current_profiles, customer_profiles=versions)
    assert collect_as_dict(result, "customer_id", "tax_id") == {
        2: "1",
        8: "80",
        9: "90",
    }


def test_age_is_calendar_year_difference(run_on):
    bands = {
        2026: "18-24",
        2002: "18-24",
        2001: "25-34",
        1962: "55-64",
        1961: "65+",
        2027: "N/A",
    }
    result = run_on(
        response_demographics,
        survey_responses=[answer(year, customer_ref=str(year)) for year in bands],
        customer_profiles=[
            make_profile(
                year, customer_cpf=tax_id(year), customer_birth_date=date(year, 12, 31)
            )
            for year in bands
        ],
    )
    expected = [(year, str(2026 - year), band) for year, band in sorted(bands.items())]
    assert collect_sorted_rows(result, "response_id", "age", "age_band") == expected


def test_spending_uses_twelve_month_lookback_with_no_upper_bound(run_on):
    employee_fields = {
        "customer_cpf": None,
        "exclusive_physical": {"employee_cpf": TAX_ID},
    }
    lines = [
        line("old", "2025-12-30 23:59:59", "999"),
        line("a", "2025-12-31", "0.10"),
        line("a", "2025-12-31", "0.10"),
        line("a", "2025-12-31", "0.10"),
        line("b", "2027-06-01", "-0.10", **employee_fields),
        line("unpriced", value=None),
        line(None, customer_cpf=None),
    ]
    result = collect_sorted_rows(run_on(customer_spend_12m, order_lines=lines))
    assert result == [(None, 10.0, 0, None), (TAX_ID, 0.2, 2, 0.1)]


def test_order_joins_to_all_customer_ids_with_same_tax_id(run_on):
    lines = [
        line("a", customer_id=1),
        line("b", customer_id=2),
        line("c", customer_id=3, customer_cpf=None),
    ]
    result = collect_sorted_rows(
        run_on(customer_orders, order_lines=lines), "order_id", "customer_id"
    )
    assert result == [("a", "1"), ("a", "2"), ("b", "1"), ("b", "2"), ("c", None)]


def test_report_computes_nps_per_row(run_on):
    classes = ["detractor", "neutral", "promoter", "unrated"]
    rows = [answer(id, classification=name) for id, name in enumerate(classes)]
    report = run_on(
        consolidated_report, survey_responses=[*rows, answer(9, "2024-12-31")]
    )
    assert len(report.columns) == 32
    assert collect_sorted_rows(
        report, "response_id", "store_nps", "nps_band", "nps_band_order"
    ) == [
        (0, -100.0, "Critical", 1),
        (1, 0.0, "Quality", 2),
        (2, 100.0, "Excellence", 3),
        (3, None, "Excellence", 3),
    ]
    assert set(collect_sorted_rows(report, "refreshed_at")) == {
        (datetime(2026, 12, 31, 12),)
    }


def test_lookup_joins_fan_out_responses_and_audit_reports_each_factor(
    spark, sources_of
):
    sources = sources_of(
        survey_responses=[answer(1), answer(2, customer_ref="7")],
        reason_mapping=[
            make_reason_mapping("Price", "Deals"),
            make_reason_mapping("Price", "Offers"),
        ],
        customer_profiles=[
            make_profile(1),
            make_profile(
                2,
                customer_cpf="8",
                customer_cnpj=TAX_ID,
                brand="B",
                customer_gender="M",
            ),
        ],
        order_lines=[
            *(
                line("order-1", time)
                for time in ("2026-03-09", "2026-03-09", "2026-03-10", None)
            ),
            line("other", customer_cpf=tax_id(7)),
        ],
    )
    report = consolidated_report(spark, sources.folder)
    assert report.count() == report.distinct().count() == 2 * 2 * 3 + 2
    # The second customer has an order, but no profile to join the spending to.
    assert set(collect_sorted_rows(report, "response_id", "tax_id", "spending")) == {
        (1, TAX_ID, 30.0),
        (2, None, None),
    }
    assert collect_sorted_rows(report_fanout_audit(spark, sources.folder)) == [
        (1, date(2026, 3, 1), "promoter", 12, 2, 2, 3),
        (2, date(2026, 3, 1), "promoter", 2, 2, 1, 1),
    ]


def test_frequency_uses_latest_classification_and_puts_zero_orders_in_top_band(run_on):
    order_counts = {1: 0, 2: 1, 3: 3, 4: 4, 5: 7, 6: 2}
    rows = [answer(n, customer_ref=str(n)) for n in order_counts]
    rows.append(answer(9, "2026-01-01", customer_ref="1", classification="neutral"))
    result = run_on(
        purchase_frequency,
        survey_responses=rows,
        customer_profiles=[
            make_profile(n, customer_cpf=tax_id(n)) for n in order_counts
        ],
        order_lines=[
            line(f"{n}-{k}", customer_cpf=tax_id(n))
            for n in order_counts
            for k in range(order_counts[n])
        ],
    )
    assert collect_sorted_rows(result) == [
        ("promoter", "1x", 1, 6, 16.7),
        ("promoter", "2-3x", 2, 6, 33.3),
        ("promoter", "4-6x", 1, 6, 16.7),
        ("promoter", "7x or more", 2, 6, 33.3),
    ]


def test_nps_rounds_half_away_from_zero_and_bands_use_unrounded_score(run_on):
    counts_by_store = {
        1: (1, 1, 0),
        2: (101, 100, 0),
        3: (0, 300, 1),
        4: (0, 7, 1),
        5: (0, 1, 0),
    }
    classes = [
        (store, name)
        for store, counts in counts_by_store.items()
        for name, count in zip(("promoter", "neutral", "detractor"), counts)
        for _ in range(count)
    ]
    rows = [
        answer(id, store_ref=str(s), classification=c)
        for id, (s, c) in enumerate(classes)
    ]
    result = run_on(nps_by_store_month, survey_responses=rows)
    assert collect_sorted_rows(result, "store_id", "nps", "nps_band") == [
        (1, 50.0, "Quality"),
        (2, 50.0, "Excellence"),
        (3, 0.0, "Critical"),
        (4, -13.0, "Critical"),
        (5, 0.0, "Quality"),
    ]


def test_variance_compares_with_last_month_that_has_responses(run_on):
    rows = [
        answer(1, "2026-01-15"),
        answer(2, "2026-04-15", classification="detractor"),
    ]
    result = run_on(nps_variance, survey_responses=rows)
    assert collect_sorted_rows(result, "month", "previous_month", "nps_change") == [
        (date(2026, 1, 1), None, None),
        (date(2026, 4, 1), date(2026, 1, 1), -200.0),
    ]


def test_spine_covers_every_day_and_age_band(run_on):
    spine = run_on(spine_coverage, survey_responses=[answer(1)])
    assert spine.count() == 730 * 8
    assert collect_sorted_rows(spine.where("responses != 0")) == [
        (date(2026, 3, 10), "N/A", 1, 1, 0, 0)
    ]


def test_reconciles_monthly_counts_between_date_bases(run_on):
    result = run_on(
        date_basis_reconciliation,
        survey_responses=[answer(1), answer(2), answer(3)],
        order_lines=[line("order-1"), line("order-2", "2026-02-27")],
    )
    assert collect_sorted_rows(result) == [
        (date(2026, 2, 1), 0, 1, 0, 0, 1, -1),
        (date(2026, 3, 1), 3, 1, 1, 1, 0, 2),
    ]
