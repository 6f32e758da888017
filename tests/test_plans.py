"""Test the physical plan properties that jobs need in order to scale to large tables."""

import re
from unittest.mock import patch

import pytest

from tests.support.compare import get_physical_plan
from tests.support.rows import YEAR_END_SETTINGS
from tillvoice.operators.sieves import BLOOM_FILTER_WORDS_CONF, apply_bloom_filter
from tillvoice.plans.core.orders import customer_spend_12m
from tillvoice.plans.core.report import report_rows
from tillvoice.plans.core.responses import clean, clean_responses
from tillvoice.plans.customers.purchases import orphan_response_match, spend_at_response
from tillvoice.plans.dashboard.demographics import spine_coverage
from tillvoice.plans.dashboard.stores import nps_by_store_type
from tillvoice.plans.incremental.history import profile_at_response
from tillvoice.plans.quality.mapping import unmapped_reason_suggestions
from tillvoice.sources.raw import Sources

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition"
)


@pytest.fixture
def verbose(spark):
    """Return a session whose plans show untruncated scan metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


def report_plan(session, data_dir: str) -> str:
    sources = Sources(session, data_dir)
    return get_physical_plan(
        report_rows(
            clean(sources.survey, YEAR_END_SETTINGS), sources, YEAR_END_SETTINGS
        )
    )


def test_cleaning_pushes_down_filters_and_deduplicates_before_single_shuffle(
    verbose, sample_dir
):
    plan = get_physical_plan(clean_responses(verbose, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert re.search(r"PushedFilters: .*StringContains\(journey,physical\)", plan)


def test_spending_pushes_down_date_filter_and_prunes_unused_columns(
    verbose, sample_dir
):
    plan = get_physical_plan(customer_spend_12m(verbose, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2025-12-31", plan
    )
    assert "department" not in plan


def test_dashboard_metrics_prune_comment_column(verbose, sample_dir):
    assert "comment" not in get_physical_plan(nps_by_store_type(verbose, sample_dir))


def test_report_does_not_aggregate_wide_rows(spark, sample_dir):
    plan = report_plan(spark, sample_dir)
    assert not re.search(r"Aggregate\(.*comment", plan) and not re.search(
        UNSCALABLE_PLAN_PATTERN, plan
    )


def test_report_does_not_broadcast_tables_above_size_threshold(at_scale, odd_dir):
    plan = report_plan(at_scale, odd_dir)
    assert "Broadcast" not in plan and "_salt" in plan


def test_report_samples_each_large_table_once(at_scale, odd_dir):
    df_class = type(at_scale.range(0))
    with patch.object(
        df_class, "sample", autospec=True, side_effect=df_class.sample
    ) as sample_spy:
        report_plan(at_scale, odd_dir)
    sampled = [
        file for call in sample_spy.call_args_list for file in call.args[0].inputFiles()
    ]
    assert len(sampled) == len(set(sampled)) == 3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(at_scale):
    session = at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BLOOM_FILTER_WORDS_CONF, "20")
    df = session.range(10_000).selectExpr("nullif(id, 0) AS key")
    matched_keys = {
        row.key
        for row in apply_bloom_filter(df, ["key"], df.limit(100), ["key"]).collect()
    }
    assert matched_keys >= {None, *range(1, 100)} and len(matched_keys) < 400


@pytest.mark.parametrize("query", [orphan_response_match, profile_at_response])
def test_walk_in_customer_hot_key_is_split_into_slices(at_scale, odd_dir, query):
    assert "_slice" in get_physical_plan(query(at_scale, odd_dir))


@pytest.mark.parametrize(
    "query", [spine_coverage, unmapped_reason_suggestions, spend_at_response]
)
def test_spine_fuzzy_match_and_range_queries_avoid_cartesian_products(
    at_scale, odd_dir, query
):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, get_physical_plan(query(at_scale, odd_dir))
    )
