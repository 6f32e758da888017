"""Check substring deduplication against a single sequential pass over all documents."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, documents, nulls_last, generate_text
from tests.support.compare import collect_sorted_rows
from tillvoice.llm.substrings import deduplicate_substrings
from tillvoice.llm.superkmers import WindowRouter


def reference_repeated_words(
    rows: list[tuple], window_size: int
) -> dict[tuple, set[int]]:
    seen, removed_positions = set(), {}
    for row in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        words, removed_positions[row] = (row[1] or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_positions[row].update(range(start, start + window_size))
            seen.add(ngram)
    return removed_positions


def make_record_batch(texts: list[str]) -> pa.RecordBatch:
    ids = list(range(len(texts)))
    return pa.record_batch(
        {"id": ids, "text_hash": ids, "text": [t.encode() for t in texts]}
    )


def find_removed_positions(
    router: WindowRouter, texts: list[str], buffer_limit: int = 10**6
) -> list[set[int]]:
    """Simulate the shuffle with two map tasks and return the word positions removed from each text."""
    docs = make_record_batch(texts)
    removed_positions = [set() for _ in texts]
    partitions = docs[len(texts) // 2 :], docs[: len(texts) // 2]
    if map_output := [
        batch for partition in partitions for batch in router.scatter([partition])
    ]:
        map_output = pa.Table.from_batches(map_output)
        for bucket in map_output["bucket"].unique():
            bucket_batches = map_output.filter(
                pc.field("bucket") == bucket
            ).to_batches()
            for span in pa.Table.from_batches(
                router.repeats(bucket_batches, buffer_limit)
            ).to_pylist():
                removed_positions[span["id"]].update(range(span["start"], span["end"]))
    return removed_positions


@given(
    st.lists(st.text("ab  \n", max_size=60), min_size=1), st.integers(1, 5), st.data()
)
def test_removed_positions_match_reference_for_any_router_config(
    texts, window_size, data
):
    router = WindowRouter(
        window_size, data.draw(st.integers(1, window_size)), buckets=3
    )
    phrases = [
        p
        for counts in router.count_phrases([make_record_batch(texts)])
        for p in counts[0].tolist()
    ]
    common_phrases = np.array(
        [phrase for phrase in phrases if data.draw(st.booleans())], np.int64
    )
    buffer_limit = data.draw(st.integers(0, 300))
    actual = find_removed_positions(
        WindowRouter(window_size, router.phrase, 3, common_phrases), texts, buffer_limit
    )
    assert actual == list(
        reference_repeated_words(list(enumerate(texts)), window_size).values()
    )


def test_hash_collisions_do_not_cause_false_positives():
    texts = [generate_text(1, 60), generate_text(2, 60), generate_text(1, 25)]
    with patch("tillvoice.llm.arrays.mixed", np.zeros_like):
        assert find_removed_positions(WindowRouter(20, 4, buckets=2), texts) == [
            set(),
            set(),
            set(range(25)),
        ]


def test_shared_passage_and_common_phrase_do_not_skew_buckets():
    passage = generate_text("shared", 80)
    boilerplate = "all rights are reserved to the one who wrote this"
    docs = make_record_batch(
        [
            f"{generate_text(n, 30)} {boilerplate} {generate_text(-n, 30)} {passage}"
            for n in range(1, 2000)
        ]
    )
    (counts,) = WindowRouter(20, 4, 1).count_phrases([docs[:100]])
    common_phrases = counts.filter(pc.field("count") > 20)["phrase"].to_numpy()
    (map_output,) = WindowRouter(20, 4, 50, common_phrases).scatter([docs])
    bucket_sizes = pc.binary_length(map_output["words"]).to_numpy()
    assert len(bucket_sizes) == 50 and bucket_sizes.max() < 2 * bucket_sizes.mean()


def test_edge_cases_and_shared_passages_match_brute_force(at_scale):
    rng = random.Random(5)
    passages = [generate_text(f"passage {n}", n) for n in (19, 20, 21, 60)] + [
        "la " * 45
    ]
    rows = [
        (n, "\n".join([generate_text(n, n), *rng.choices(passages, k=2)]))
        for n in range(60)
    ]
    rows += EDGE_CASE_ROWS
    removed_positions = reference_repeated_words(rows, 20)
    expected = Counter()
    for row in rows:
        words = (row[1] or "").encode().split()
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions[row]
        )
        expected[
            row[0], len(words), len(removed_positions[row]), deduplicated.decode()
        ] += 1
    assert (
        Counter(
            collect_sorted_rows(
                deduplicate_substrings(documents(at_scale, rows), bucket_bytes=9999)
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()
