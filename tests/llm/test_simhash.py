"""Check SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
    read_parquet_rows,
)
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.graphs import connected_groups
from tillvoice.llm.bktree import BKTree
from tillvoice.llm.queries import simhash_near_dedup
from tillvoice.llm.simhash import (
    fingerprint,
    near_duplicate_groups,
    find_spanning_edges,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    votes = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def near_pairs(values, radius: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def expected_groups(rows: list[tuple]) -> Counter:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {
        fp: component
        for component in connected_groups(near_pairs(set(fingerprints), 2))
        for fp in component
    }
    component_ids = {}
    for (doc_id, _), fp in sorted(
        zip(rows, fingerprints), key=lambda pair: nulls_last(pair[0][0])
    ):
        component_ids.setdefault(components[fp], doc_id)
    return Counter(
        (doc_id, fp, component_ids[components[fp]])
        for (doc_id, _), fp in zip(rows, fingerprints)
    )


@given(st.text("aB É\t\n\x0b\x1c\xa0", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@given(st.sets(st.integers(-300, 300), min_size=1), st.integers(0, 4))
def test_bktree_returns_exactly_the_pairs_within_radius(values, radius):
    fingerprints = np.array(sorted(values))
    pairs = BKTree.of(fingerprints).within(fingerprints, radius).tolist()
    assert sorted(map(tuple, pairs)) == sorted(near_pairs(values, radius))


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_splitting_oversized_cells_preserves_components(request, session):
    rng = random.Random(3)
    values = {
        sum(1 << bit for bit in rng.sample(range(63), 2 + n % 3)) for n in range(250)
    }
    values |= {~value for value in values if value % 3} | {
        (1 << n) - 1 for n in range(0, 63, 2)
    }
    fingerprints_df = request.getfixturevalue(session).createDataFrame(
        zip(values), "fingerprint long"
    )
    edges_df = find_spanning_edges(fingerprints_df, radius=2, cell_size=24)
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == (session == "spark")
    assert connected_groups(
        [*collect_sorted_rows(edges_df), *zip(values)]
    ) == connected_groups(near_pairs(values, 2))


def test_handles_edge_cases_and_skewed_near_duplicate_group(at_scale):
    rows = EDGE_CASE_ROWS + [
        (n, f"{generate_text(0, 900)} {generate_text(n, n % 9)}") for n in range(40)
    ]
    actual = near_duplicate_groups(documents(at_scale, rows)).collect()
    actual_unsigned = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert actual_unsigned == expected_groups(rows)
    assert len({row.fingerprint for row in actual if row.component_id == 0}) > 1
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = expected_groups(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = collect_sorted_rows(simhash_near_dedup(spark, sample_dir))
    assert actual == sorted(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
