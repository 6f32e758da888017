"""Test generic operators against brute force on skewed data (one key has at least 1/3 of rows)."""

import random
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, spark_partition_id

from tests.support.compare import (
    collect_as_dict,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.graphs import connected_groups
from tillvoice.operators.baskets import count_co_occurrences
from tillvoice.operators.communities import (
    detect_communities,
    count_word_co_occurrences,
)
from tillvoice.operators.components import connected_components
from tillvoice.operators.joins import skew_join_many, skew_join
from tillvoice.operators.linear import ConvergenceError, conjugate_gradient
from tillvoice.operators.ranking import max_rows_per_key
from tillvoice.operators.skew import HotKeys
from tillvoice.operators.timelines import (
    Timeline,
    min_measure,
    aggregate_events_in_range,
    total,
)


@pytest.fixture
def draw():
    return random.Random(3)


@pytest.fixture
def wide(spark):
    """Return a session with enough shuffle partitions to expose skew, and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_df(session, num_rows=300_000):
    """Build a DataFrame where a third of the keys are 0, a third are null and the rest unique."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END")
    return session.range(num_rows).withColumn("key", key)


def largest_task_share(df) -> float:
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


def test_hot_keys_must_meet_row_count_and_share_thresholds(wide):
    df = make_skewed_df(wide)
    hot_keys = HotKeys.of(df, ["key"])
    assert collect_sorted_rows(
        df.where(hot_keys.is_hot()).select("key").distinct()
    ) == [(None,), (0,)]
    assert not HotKeys.of(make_skewed_df(wide, 3000), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(at_scale, how):
    df = make_skewed_df(at_scale, 90)
    lookup_df = at_scale.createDataFrame(
        [(0, 1), (0, 2), (5, 3), (None, 4)], "key long, value int"
    )
    salted_df = skew_join(df, lookup_df, on="key", spread_by="id", how=how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_and_null_keys_across_partitions(wide):
    df = make_skewed_df(wide)
    lookup_df = wide.range(1000).select(col("id").alias("key"), lit(1))
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_task_share(skew_join(df, lookup_df, on="key", spread_by="id")) < 1 / 5
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint in the rows but int"):
        skew_join(
            make_skewed_df(spark),
            spark.sql("SELECT 1 AS key"),
            on="key",
            spread_by="id",
        )


def test_skew_join_many_matches_plain_join_when_both_sides_are_skewed(at_scale):
    left = make_skewed_df(at_scale, 60)
    right = make_skewed_df(at_scale, 12).withColumnRenamed("id", "value")
    result = skew_join_many(left, right, on="key", spread_by="id")
    assert "_part" in get_physical_plan(result)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        left.join(right, "key", "left")
    )


def test_skew_join_many_distributes_right_side_hot_key_across_partitions(wide):
    left = wide.range(10).withColumn("key", col("id"))
    right = make_skewed_df(wide, 900_000).withColumnRenamed("id", "value")
    assert (
        largest_task_share(skew_join_many(left, right, on="key", spread_by="id"))
        < 1 / 3
    )


def test_max_rows_per_key_keeps_all_ties_without_partition_skew(wide):
    df = make_skewed_df(wide).withColumn(
        "value", expr("CASE WHEN id > 2 THEN least(id, 30) END")
    )
    result = max_rows_per_key(df, ["key"], by="value", spread_by="id")
    assert largest_task_share(result) < 1 / 4
    assert (result.where("key = 0").count(), result.count()) == (
        100_000 - 10,
        200_000 - 11,
    )


def test_running_aggregates_carry_across_slices(at_scale, draw):
    rows = [
        (draw.choice([0, 0, None, time % 40]), time, draw.choice([None, 1, 5]))
        for time in range(300)
    ]
    df = at_scale.createDataFrame(rows, "key int, time int, value int")
    timeline = Timeline.of(df, "key", ["time"])
    assert timeline.sliced is not None
    result = timeline.look_back(before=total(col("value"))).look_ahead(
        next=min_measure(col("time"))
    )
    assert collect_sorted_rows(result.rows, "time", "before", "next") == [
        (
            time,
            sum(v or 0 for k, t, v in rows if k == key and t < time),
            min((t for k, t, _ in rows if k == key and t > time), default=None),
        )
        for key, time, _ in rows
    ]


def test_timeline_distributes_hot_key_with_identical_timestamps(wide):
    timeline = Timeline.of(
        make_skewed_df(wide).withColumn("time", lit(0)), "key", ["time"]
    )
    result = timeline.look_back(before=total(lit(1))).rows.where(col("before") >= 0)
    assert largest_task_share(result) < 1 / 4
    assert (
        result.where("key = 0").select(count_distinct("before")).first()[0] == 100_000
    )


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_range_aggregation_matches_range_join(request, session, draw):
    def random_key():
        return draw.choice(["hot", "hot", None, *"abcd"])

    def random_time():
        return draw.choice([None, *range(30)])

    session = request.getfixturevalue(session)
    intervals = [(id, random_key(), random_time(), random_time()) for id in range(120)]
    events = [(random_key(), random_time(), tag) for tag in range(150)]
    result = aggregate_events_in_range(
        session.createDataFrame(intervals, "id int, key string, start int, end int"),
        session.createDataFrame(events, "key string, time int, tag int"),
        on="key",
        start=col("start"),
        end=col("end"),
        time=col("time"),
        latest=["tag"],
    )
    expected = []
    for id, key, start, end in intervals:
        matches = [
            (ts, tag)
            for event_key, ts, tag in events
            if None not in (key, start, end, ts)
            and event_key == key
            and start <= ts <= end
        ]
        expected.append((id, len(matches), max(matches)[1] if matches else None))
    assert collect_sorted_rows(result, "id", "events", "tag") == expected


def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(spark, draw):
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1000, n) for n in range(1001, 1100)),
        *((draw.randrange(2000, 2100), draw.randrange(2000, 2100)) for _ in range(60)),
        (5000, 5000),
    ]
    result = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert connected_groups(
        collect_sorted_rows(result, "node", "component")
    ) == connected_groups(edges)
    assert result.count() == len({node for edge in edges for node in edge})


def test_conjugate_gradient_solves_system_or_raises_convergence_error(spark):
    matrix = np.array([[4.0, 1, 0], [1, 3, -1], [0, -1, 2]])
    target = [1.0, 2.0, -3.0]
    entries = [(i, j, float(value)) for (i, j), value in np.ndenumerate(matrix)]
    matrix_df = spark.createDataFrame(entries, "i int, j int, value double")
    system_df = spark.createDataFrame(
        [(i, float(matrix[i, i]), target[i]) for i in range(3)],
        "i int, diagonal double, target double",
    )

    def multiply(df):
        terms = matrix_df.join(df.select(col("i").alias("j"), "direction"), "j")
        product = F.sum(col("value") * col("direction")).alias("product")
        return df.join(terms.groupBy("i").agg(product), "i")

    solution = collect_as_dict(conjugate_gradient(system_df, multiply), "i", "solution")
    assert list(solution.values()) == pytest.approx(np.linalg.solve(matrix, target))
    with pytest.raises(ConvergenceError):
        conjugate_gradient(system_df, multiply, max_steps=1)


def test_co_occurrence_counts_include_all_pairs_and_marginals(spark, draw):
    baskets = [draw.sample("wxyz", draw.randrange(4)) for _ in range(50)]
    pairs = (
        combinations_with_replacement([None, *sorted(basket)], 2) for basket in baskets
    )
    expected = Counter(pair for basket_pairs in pairs for pair in basket_pairs)
    df = spark.createDataFrame(
        [(1, b) for b in baskets], "by int, labels array<string>"
    )
    result = collect_sorted_rows(
        count_co_occurrences(df, "by", "labels"), "a", "b", "baskets"
    )
    assert {(a, b): count for a, b, count in result} == expected


def test_co_occurring_words_form_communities(spark, draw):
    fruit = ["apple", "pear", "plum", "fig"]
    tools = ["saw", "nail", "drill"]
    texts = [draw.sample(draw.choice([fruit, tools]), 2) for _ in range(200)]
    texts += [["fig", "saw"], ["lonely"], []]
    documents = spark.createDataFrame(
        [(text,) for text in texts], "words array<string>"
    )
    result = detect_communities(
        count_word_co_occurrences(documents, reach=4),
        min_lift=1.5,
        background=len(texts),
    )
    assert connected_groups(collect_sorted_rows(result)) == {
        frozenset(fruit),
        frozenset(tools),
    }
