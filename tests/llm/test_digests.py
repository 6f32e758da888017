"""Tests for exact deduplication and the digest index persisted across incremental loads."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.support import EDGE_CASE_ROWS, documents, nulls_last
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tillvoice.llm.digests import DigestIndex, text_digest

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def read_stored_digests(index_dir) -> list[list[bytes]]:
    return [
        pq.read_table(file)["digest"].to_pylist()
        for file in index_dir.glob("digests/*.parquet")
    ]


def test_edge_case_duplicate_groups_match_brute_force(at_scale, tmp_path):
    rows = EDGE_CASE_ROWS + [
        (n, "a\x0b b\r\nc" if n % 2 else "a b c") for n in range(30)
    ]
    rows += [(40, " a b c"), (41, "A b c"), (42, "a\N{NO-BREAK SPACE}b c")]
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=nulls_last)
        digest = hashlib.sha256(text.encode()).digest()
        expected.update(
            (member_id, ids[0], len(ids), n == 0, digest)
            for n, member_id in enumerate(ids)
        )

    actual = DigestIndex(at_scale, str(tmp_path)).add(documents(at_scale, rows))
    assert (
        Counter(collect_sorted_rows(actual, *DEDUP_RESULT_COLUMNS, "digest"))
        == expected
    )


def test_incremental_load_deduplicates_against_index_and_is_idempotent(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        documents(spark, [(5, "old"), (6, "older")])
    )
    new_docs = documents(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):
        actual = DigestIndex(spark, str(tmp_path), buckets=7).add(new_docs)
        assert collect_sorted_rows(actual, *DEDUP_RESULT_COLUMNS) == [
            (1, 5, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
        assert sum(map(len, read_stored_digests(tmp_path))) == 3
    assert not [
        t for t in spark.catalog.listTables() if t.name.startswith("digest_index")
    ]


def test_index_is_sorted_and_not_shuffled_in_join(at_scale, tmp_path):
    index = DigestIndex(at_scale, str(tmp_path))
    docs = at_scale.range(200).selectExpr("id AS doc_id", "string(id) AS text")
    index.add(docs)
    digests_by_file = read_stored_digests(tmp_path)
    assert len(digests_by_file) == index.buckets and all(
        digests == sorted(digests) for digests in digests_by_file
    )
    with index.registered() as table:
        plan = get_physical_plan(
            index.unseen(docs.select(text_digest().alias("digest")), table)
        )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).add(documents(spark, [])).isEmpty()
