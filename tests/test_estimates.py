"""Tests that estimates match brute-force results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import to_pandas, run_library_sql, collect_sorted_rows
from tests.support.graphs import connected_groups
from tests.support.rows import read_sources
from tillvoice.plans.customers.identity import customer_identity_groups
from tillvoice.plans.estimates.bootstrap import nps_bootstrap_interval
from tillvoice.plans.estimates.sketches import (
    approx_answer_delay,
    approx_distinct_respondents,
    approx_ticket_quantiles,
)
from tillvoice.plans.estimates.weighting import raked_nps
from tillvoice.plans.feedback.comments import comment_review_sample, sample_comments
from tillvoice.sources.raw import Sources


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def month_start(timestamps: pd.Series) -> pd.Series:
    return pd.to_datetime(timestamps).dt.to_period("M").dt.start_time.dt.date


def assert_is_quantile(estimate, values: pd.Series, quantile: float) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = 0.005 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_distinct_respondents(spark, folder):
    responses = run_library_sql("survey_rows", folder)
    responses = responses.dropna(
        subset=["answer_date", "customer_tax_id", "class_value"]
    )
    responses["month"] = month_start(responses.answer_date)
    actual = to_pandas(approx_distinct_respondents(spark, folder))
    assert len(actual) == responses.groupby(["month", "classification"]).ngroups
    for month, classification, *estimates in actual.itertuples(index=False):
        history = responses[
            (responses.classification == classification) & (responses.month <= month)
        ]
        window_masks = history.month == month, history.month > month.replace(
            year=month.year - 1
        )
        for estimate, mask in zip(estimates, window_masks):
            assert estimate == pytest.approx(
                history[mask].customer_tax_id.nunique(), rel=0.05, abs=3
            )


def test_ticket_quantiles(spark, folder):
    lines = run_library_sql("keyed_lines", folder).dropna(
        subset=["order_id", "order_date", "line_value"]
    )
    lines["cents"] = (lines.line_value * 100).astype(int)
    orders = lines.groupby("order_id").agg({"order_date": "min", "cents": "sum"})
    totals = (orders.cents / 100).groupby(month_start(orders.order_date))
    actual = to_pandas(approx_ticket_quantiles(spark, folder))
    assert dict(zip(actual.month, actual.orders)) == totals.size().to_dict()
    for month, _, *estimates in actual.itertuples(index=False):
        for estimate, quantile in zip(
            estimates, (0.25, 0.5, 0.75, 0.95, 0.99), strict=True
        ):
            assert_is_quantile(estimate, totals.get_group(month), quantile)


def test_answer_delays(spark, folder):
    responses = run_library_sql("survey_rows", folder).fillna({"journey": "none"})
    responses = responses[responses.survey_answered_at >= responses.order_created_at]
    seconds = (
        responses.survey_answered_at - responses.order_created_at
    ) // pd.Timedelta(seconds=1)
    delays = seconds.groupby(
        [month_start(responses.order_created_at), responses.journey]
    )
    actual = to_pandas(approx_answer_delay(spark, folder)).fillna({"journey": "none"})
    assert len(actual) == delays.ngroups
    for month, journey, response_count, *estimates in actual.itertuples(index=False):
        values = delays.get_group((month, journey))
        assert response_count == len(values)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(estimate, values, quantile)


def test_bootstrap_interval_approximates_clustered_normal_interval(spark, folder):
    responses = run_library_sql("rated_responses", folder)
    responses["unit"] = responses.external_id.fillna(
        responses.response_id.map("alone-{}".format)
    )
    actual = to_pandas(nps_bootstrap_interval(spark, folder)).set_index("month")
    assert len(actual) == responses.month.nunique()
    for month, month_rows in responses.groupby("month"):
        clusters = month_rows.groupby("unit").class_value
        row = actual.loc[month]
        assert (row.responses, row.units) == (len(month_rows), clusters.ngroups)
        assert row.nps == pytest.approx(month_rows.class_value.mean())
        assert row.nps_low <= row.nps_high
        if clusters.ngroups >= 100:
            std_error = np.linalg.norm(
                clusters.sum() - row.nps * clusters.size()
            ) / len(month_rows)
            normal_ci = [row.nps - 1.96 * std_error, row.nps + 1.96 * std_error]
            assert [row.nps_low, row.nps_high] == pytest.approx(
                normal_ci, abs=0.3 * std_error
            )


def test_raked_nps_matches_respondent_level_raking(spark, folder):
    def with_gender(df):
        return df.assign(
            gender=df.customer_gender.map({"F": "F", "M": "M"}).fillna("other")
        )

    population = with_gender(run_library_sql("aged_profiles", folder))
    targets = {
        margin: population[margin].value_counts() for margin in ("gender", "age_band")
    }
    respondents = with_gender(
        run_library_sql("response_demographics", folder).dropna(subset="tax_id")
    )
    respondents = respondents.merge(
        run_library_sql("rated_responses", folder), on="response_id"
    )
    actual = to_pandas(raked_nps(spark, folder)).set_index("month")
    assert len(actual) == respondents.month.nunique()
    for month, rows in respondents.groupby("month"):
        weights = pd.Series(1.0, rows.index)
        for margin in [*targets] * 20:
            weights *= rows[margin].map(
                targets[margin] / weights.groupby(rows[margin]).sum()
            )
        weighted_nps = np.average(rows.class_value, weights=weights)
        effective_sample_size = weights.sum() ** 2 / (weights**2).sum()
        expected = [
            len(rows),
            rows.class_value.mean(),
            weighted_nps,
            effective_sample_size,
        ]
        assert list(actual.loc[month]) == pytest.approx(expected, abs=1e-6)


def test_comment_sample_fills_each_stratum_without_id_bias(spark, folder):
    responses = run_library_sql("survey_rows", folder).dropna(
        subset=["answer_date", "class_value", "comment"]
    )
    responses = responses[
        responses.comment.map(lambda text: any(map(str.isalpha, text)))
    ]
    responses = responses.set_index("id", drop=False)
    strata = responses.id.groupby(
        [month_start(responses.answer_date), responses.classification]
    )
    sample = to_pandas(comment_review_sample(spark, folder)).set_index("response_id")
    assert sample.index.is_unique and len(sample) == strata.size().clip(upper=10).sum()
    assert list(sample.comment) == list(responses.comment[sample.index])
    assert list(sample.stratum_size) == list(strata.transform("size")[sample.index])
    assert sample.weight.sum() == pytest.approx(len(responses))
    percentile_ranks = (strata.rank() - 0.5) / strata.transform("size")
    assert percentile_ranks[sample.index].mean() == pytest.approx(0.5, abs=0.05)


def test_comment_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, sample_dir
):
    survey_df = Sources(spark, sample_dir).survey
    sample = collect_sorted_rows(sample_comments(survey_df, seed=1))
    assert (
        collect_sorted_rows(
            sample_comments(survey_df.union(survey_df).repartition(7), seed=1)
        )
        == sample
    )
    assert collect_sorted_rows(sample_comments(survey_df, seed=2)) != sample


@pytest.mark.parametrize(
    "session, tables", [("spark", "sample_dir"), ("at_scale", "odd_dir")]
)
def test_identity_groups_match_reference_connected_components(request, session, tables):
    def extract_identifiers(row: dict) -> list[str]:
        in_store_ids = (row.get("exclusive_physical") or {}).values()
        tax_ids = {row["customer_cpf"], row["customer_cnpj"], *in_store_ids} - {
            None,
            "",
            "99999999999",
        }
        account_ids = {row["customer_id"]} - {None}
        return [f"account:{id}" for id in account_ids] + [f"tax:{id}" for id in tax_ids]

    session, source_dir = map(request.getfixturevalue, (session, tables))
    sources = read_sources(source_dir)
    groups = connected_groups(
        map(extract_identifiers, sources["order_lines"] + sources["customer_profiles"])
    )
    assert collect_sorted_rows(customer_identity_groups(session, source_dir)) == sorted(
        (
            member,
            min(group),
            len(group),
            sum(other.startswith("account") for other in group),
        )
        for group in groups
        for member in group
    )
