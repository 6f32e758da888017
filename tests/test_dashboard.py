"""Tests for the dashboard metrics, using small datasets with hand-computed results."""

from datetime import date

from tests.support.compare import collect_as_dict, collect_sorted_rows
from tests.support.rows import (
    TAX_ID,
    answers,
    line,
    make_reason_mapping,
    make_profile,
    store,
)
from tillvoice.plans.dashboard.demographics import nps_by_gender_age
from tillvoice.plans.dashboard.frequency import nps_by_purchase_frequency
from tillvoice.plans.dashboard.periods import nps_monthly_trend, nps_period
from tillvoice.plans.dashboard.refresh import dashboard_refresh
from tillvoice.plans.dashboard.stores import (
    nps_by_region_district,
    nps_by_region_month,
    nps_by_store_type,
    top_bottom_stores,
)
from tillvoice.plans.feedback.reasons import top_reasons


def test_nps_period_counts_rated_in_range_responses_and_non_null_stores_and_customers(
    run_on,
):
    rows = [
        *answers("PPD", "2025-03-31"),
        *answers("PN", "2025-04-01", store="nameless", customer_ref="43"),
        *answers("DU", "2026-01-01", store=8, customer_ref=None),
        *answers("P", "2024-12-31"),
        *answers("P", "2027-01-01"),
    ]
    assert collect_sorted_rows(run_on(nps_period, survey_responses=rows)) == [
        ("2025", 3, 1, 1, 5, 40, "Quality", 1, 2),
        ("2025-Q1", 2, 0, 1, 3, 33, "Quality", 1, 1),
        ("2025-Q2", 1, 1, 0, 2, 50, "Quality", 0, 1),
        ("2026", 0, 0, 1, 1, -100, "Critical", 1, 0),
        ("2026-Q1", 0, 0, 1, 1, -100, "Critical", 1, 0),
        ("all", 3, 1, 2, 6, 17, "Quality", 2, 2),
    ]


def test_monthly_trend_keeps_empty_months_and_resets_ytd_each_year(run_on):
    classes_by_day = {"2025-12-31": "P", "2026-02-01": "DNNNNNNN", "2026-04-30": "PP"}
    rows = [
        row for day, classes in classes_by_day.items() for row in answers(classes, day)
    ]
    trend = collect_sorted_rows(run_on(nps_monthly_trend, survey_responses=rows))
    assert len(trend) == 24
    assert trend[11:16] == [
        (date(2025, 12, 1), 1, 0, 0, 1, 100, "Excellence", 100),
        (date(2026, 1, 1), 0, 0, 0, 0, None, None, None),
        (date(2026, 2, 1), 0, 7, 1, 8, -13, "Critical", -13),
        (date(2026, 3, 1), 0, 0, 0, 0, None, None, -13),
        (date(2026, 4, 1), 2, 0, 0, 2, 100, "Excellence", 10),
    ]


def test_top_reasons_uses_dense_rank_and_keeps_top_ten_ranks(run_on):
    rows = [row for n in range(1, 12) for row in answers("P" * n, reason=f"R{n}")]
    rows += (
        answers("P" * 11, reason=None) + answers("PPP", reason="both") + answers("ND")
    )
    mappings = [
        make_reason_mapping("both", "A"),
        make_reason_mapping("both", "B"),
        make_reason_mapping("both", "B", "Other group"),
    ]
    counts = {"No response": 11, "A": 3, "B": 3} | {f"R{n}": n for n in range(2, 12)}
    assert set(
        collect_sorted_rows(
            run_on(top_reasons, survey_responses=rows, reason_mapping=mappings)
        )
    ) == {
        ("detractor", "Price", 1, 1, 100),
        *(
            ("promoter", reason, n, 12 - n, 100 * n / 80)
            for reason, n in counts.items()
        ),
    }


def test_store_ranking_requires_ten_responses_and_breaks_ties_by_lowest_id(run_on):
    rows = [
        row for store_id in range(1, 12) for row in answers("P" * 10, store=store_id)
    ]
    rows += answers("D" * 10, store=12) + answers("D" * 9 + "U", store=13)
    rows += answers("D" * 10, store="nameless")
    result_df = run_on(top_bottom_stores, survey_responses=rows)
    assert collect_sorted_rows(result_df, "side", "position", "store_id") == [
        *(("bottom", rank, id) for rank, id in enumerate([12, *range(1, 10)], start=1)),
        *(("top", id, id) for id in range(1, 11)),
    ]


def test_unknown_stores_are_grouped_with_null_store_type(run_on):
    stores = [store(1, store_type="outlet"), store(2, store_type="outlet"), store(3)]
    classes_by_store = {1: "PP", 2: "N", 3: "D", 4: "D", "nameless": "P"}
    rows = [
        row
        for id, classes in classes_by_store.items()
        for row in answers(classes, store=id)
    ]
    assert collect_sorted_rows(
        run_on(nps_by_store_type, survey_responses=rows, dim_store=stores)
    ) == [
        (None, 2, 1, 0, 2, 3, -33, "Critical"),
        ("outlet", 2, 2, 1, 0, 3, 67, "Excellence"),
    ]


def test_rollup_separates_same_name_districts_and_distinguishes_nulls_from_subtotals(
    run_on,
):
    stores = [
        store(1, 1, district_name="Sul"),
        store(2, 2, district_name="Sul"),
        store(3, 2),
    ]
    rows = [
        row
        for id, class_code in enumerate("PDNP", start=1)
        for row in answers(class_code, store=id)
    ]
    result_df = run_on(nps_by_region_district, survey_responses=rows, dim_store=stores)
    assert collect_sorted_rows(
        result_df, "level", "region_id", "district_name", "responses", "nps"
    ) == [
        ("district", None, None, 1, 100),
        ("district", 1, "Sul", 1, 100),
        ("district", 2, None, 1, 0),
        ("district", 2, "Sul", 1, -100),
        ("region", None, None, 1, 100),
        ("region", 1, None, 1, 100),
        ("region", 2, None, 2, -50),
        ("total", None, None, 4, 25),
    ]


def test_region_nps_change_is_relative_to_previous_month_with_responses(run_on):
    rows = answers("PP", "2026-01-31", 1) + answers("ND", "2026-01-01", 2)
    rows += answers("D", store=1) + answers("P", store=9)
    result_df = run_on(
        nps_by_region_month, survey_responses=rows, dim_store=[store(1), store(2)]
    )
    assert collect_sorted_rows(
        result_df, "region_id", "month", "stores", "nps", "nps_change"
    ) == [
        (None, date(2026, 3, 1), 1, 100, None),
        (1, date(2026, 1, 1), 2, 25, None),
        (1, date(2026, 3, 1), 1, -100, -125),
    ]


def test_response_matching_two_profiles_counts_once_per_group(run_on):
    company_profile = make_profile(
        2, brand="B", customer_cpf="7", customer_cnpj=TAX_ID, customer_gender="M"
    )
    rows = answers("P") + answers("D", customer_ref="9")
    profiles = [make_profile(1), company_profile]
    result_df = run_on(
        nps_by_gender_age, survey_responses=rows, customer_profiles=profiles
    )
    assert collect_sorted_rows(
        result_df, "level", "customer_gender", "age_band", "responses", "nps"
    ) == [
        ("age", None, "35-44", 1, 100),
        ("age", None, "N/A", 1, -100),
        ("gender", None, None, 1, -100),
        ("gender", "F", None, 1, 100),
        ("gender", "M", None, 1, 100),
        ("gender_age", None, "N/A", 1, -100),
        ("gender_age", "F", "35-44", 1, 100),
        ("gender_age", "M", "35-44", 1, 100),
        ("total", None, None, 2, 0),
    ]


def test_nps_by_frequency_has_separate_band_for_customers_without_orders(run_on):
    classes_by_order_count = {0: "DD", 1: "N", 3: "P", 4: "P", 6: "D", 7: "P"}
    lines = [
        line(f"{n}-{order}", customer_cpf=f"{n:011}")
        for n in classes_by_order_count
        for order in range(n)
    ]
    rows = [
        row
        for n, classes in classes_by_order_count.items()
        for row in answers(classes, customer_ref=str(n))
    ]
    rows += answers("P", customer_ref=None)
    result_df = run_on(
        nps_by_purchase_frequency, survey_responses=rows, order_lines=lines
    )
    assert collect_sorted_rows(
        result_df, "frequency_band", "customers", "responses", "nps"
    ) == [
        (None, 0, 1, 100),
        ("0x", 1, 2, -100),
        ("1x", 1, 1, 0),
        ("2-3x", 1, 1, 100),
        ("4-6x", 2, 2, 0),
        ("7x or more", 1, 1, 100),
    ]


def test_dashboard_refresh_publishes_every_table_by_name(spark, sources_of):
    rows = answers("P" * 10, "2025-05-05", 1) + answers("D", "2026-03-10", 2)
    sources = sources_of(survey_responses=rows, dim_store=[store(1)])
    row_counts_df = dashboard_refresh(spark, sources, database="default")
    assert collect_as_dict(row_counts_df, "table_name", "row_count") == {
        "nps_period": 5,
        "nps_monthly_trend": 24,
        "nps_by_store_month": 2,
        "nps_variance": 2,
        "nps_by_region_month": 2,
        "top_bottom_stores": 2,
        "nps_by_store_type": 1,
        "nps_by_region_district": 5,
        "nps_by_gender_age": 4,
        "spine_coverage": 730 * 8,
        "nps_by_purchase_frequency": 1,
        "top_reasons": 2,
    }
    assert collect_sorted_rows(
        spark.table("default.nps_by_store_type"), "responses", "nps"
    ) == [(11, 82)]
