"""Tests that benchmark leak detection matches brute-force search. The items are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
    table,
)
from tests.support.compare import collect_sorted_rows
from tillvoice.llm.decontamination import (
    LeakFinder,
    LeakRules,
    weighted_lcs,
    find_leaks,
    fit_shared_latent_space,
)
from tillvoice.llm.lsa import WordHasher, fit_tfidf, fit_space, in_passages
from tillvoice.llm.queries import benchmark_decontamination

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", 15 + 2 * n), f"verdict{n} stands") for n in range(40)
]
CLEAN_DOCS = [(1000 + n, generate_text(f"clean {n}", 300)) for n in range(100)]


def benchmark(spark, rows: list[tuple]):
    return table(spark, rows, item_id="int64", text="string", answer="string")


def make_contaminated_doc(doc_id: int, passage: str) -> tuple[int, str]:
    return (
        doc_id,
        f"{generate_text(f'before {doc_id}', 7 * doc_id % 200)} {passage} {generate_text(-doc_id, 50)}",
    )


def replace_random_words(text: str, fraction: float) -> str:
    rng = random.Random(text)
    return " ".join(
        f"other{n}" if rng.random() < fraction else w
        for n, w in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def space(spark):
    return fit_shared_latent_space(
        documents(spark, CLEAN_DOCS), benchmark(spark, BENCHMARK_ITEMS)
    )


@given(st.lists(st.integers(1, 4), max_size=7), st.lists(st.integers(1, 4), max_size=7))
def test_weighted_lcs_matches_brute_force(left, right):
    def subsequences(items: list[int]) -> set[tuple]:
        return {
            subseq
            for size in range(len(items) + 1)
            for subseq in combinations(items, size)
        }

    max_weight = max(map(sum, subsequences(left) & subsequences(right)))
    assert weighted_lcs(np.array(left), np.array(left), np.array(right)) == max_weight


def test_randomized_svd_matches_exact_svd(spark):
    docs = documents(spark, CLEAN_DOCS[:12]).withColumn("weight", lit(1.0))
    space = fit_space(docs, fit_tfidf(docs), rank=100)
    rows = []
    for _, text in CLEAN_DOCS[:12]:
        entries = space.tfidf.entries(WordHasher()(text.encode()))
        for columns, values in zip(*map(in_passages, entries)):
            rows.append(
                np.bincount(columns, values / np.linalg.norm(values), len(space.basis))
            )
    expected = np.linalg.svd(rows, compute_uv=False)
    actual = np.sort(1 / np.linalg.norm(space.basis, axis=0))[::-1]
    assert actual[:20] == pytest.approx(expected[:20], rel=0.02)


def test_every_document_contributes_to_latent_space(spark):
    texts = [f"term{n}" for n in range(1200)]
    docs = documents(spark, list(enumerate(texts)))
    space = fit_shared_latent_space(docs, benchmark(spark, BENCHMARK_ITEMS[:3]))
    columns, _ = space.tfidf.entries(WordHasher()(" ".join(texts).encode()))
    assert np.linalg.norm(space.basis[columns], axis=1).min() > 0.01


def test_passages_are_counted_once_in_multi_block_text(spark):
    rows = [(1, "ab " * 16 * 40_001), (2, "cd " * 16 * 10), (3, None), (4, "cd")]
    docs = documents(spark, rows).withColumn("weight", lit(0.5))
    space = fit_space(docs, None, rank=4)
    # A passage of one word repeated 32 times has a squared norm of 32.
    squared_singular_values = np.sort(np.linalg.norm(space.basis, axis=0) ** -2)
    assert squared_singular_values == pytest.approx(
        [(9 * 32 + 1) / 4, 40_000 * 32 / 4], rel=1e-3
    )
    weights = space.tfidf.weights(WordHasher()(b"ab cd ef"))
    assert weights == pytest.approx(1 - np.log([2 / 5, 3 / 5, 1 / 5]), rel=1e-3)


def test_leak_search_has_high_recall_against_exhaustive_search(space):
    items = [(n, text.encode(), None) for n, text, _ in BENCHMARK_ITEMS]
    texts = [
        make_contaminated_doc(n, replace_random_words(text, s))[1]
        for n, text, _ in BENCHMARK_ITEMS
        for s in (0, 0.2, 0.4)
    ]

    def collect_leaks(rules: LeakRules) -> set[tuple]:
        finder = LeakFinder(space, items, rules)
        return {
            (text, leak[0]) for text in texts for leak in finder.leaks(text.encode())
        }

    actual = collect_leaks(LeakRules())
    exhaustive = collect_leaks(LeakRules(min_cosine=-2))
    assert actual <= exhaustive and len(actual) >= 0.97 * len(exhaustive) > 100


def test_batched_search_matches_per_text_search(space):
    finder = LeakFinder(
        space, [(n, text.encode(), None) for n, text, _ in BENCHMARK_ITEMS], LeakRules()
    )
    texts = [
        variant.encode()
        for n, text, _ in BENCHMARK_ITEMS
        for variant in (
            text[: len(text) // 2],
            text[len(text) // 2 :],
            "",
            make_contaminated_doc(n, text)[1],
        )
    ]
    batched = list(finder.leaks_of_each(texts))
    per_text = list(map(finder.leaks, texts))
    assert batched == [
        [pytest.approx(leak, abs=1e-5) for leak in leaks] for leaks in per_text
    ]
    assert all(batched[3::4]) and not any(batched[2::4])


def test_loose_paraphrase_is_flagged_only_with_its_answer(space):
    item_id, text, answer = BENCHMARK_ITEMS[20]
    paraphrase = " ".join(
        w if n % 5 < 2 else "other" for n, w in enumerate(text.split())
    )
    finder = LeakFinder(space, [(item_id, text.encode(), answer.encode())], LeakRules())
    assert finder.leaks(make_contaminated_doc(3, paraphrase)[1].encode()) == []
    ((matched_id, _, overlap, answer_found),) = finder.leaks(
        make_contaminated_doc(3, f"{paraphrase}? {answer}")[1].encode()
    )
    assert (matched_id, answer_found) == (item_id, True) and 0.3 < overlap < 0.5


def test_handles_edge_cases_skewed_item_and_multi_block_benchmark(at_scale):
    short_item, medium_item, long_item = (BENCHMARK_ITEMS[n][1] for n in (0, 9, 39))
    contaminated_rows = [make_contaminated_doc(n, short_item) for n in range(50)] + [
        (50, generate_text(50, 40_000) + " " + long_item.upper().replace(" ", ",\n")),
        (None, medium_item),
        (905, f"{medium_item} {long_item}"),
        (905, f"{medium_item} {long_item}"),
    ]
    items = BENCHMARK_ITEMS + [
        BENCHMARK_ITEMS[9],
        (None, medium_item, None),
        (70, None, None),
        (71, "one", "one"),
    ]
    docs = documents(at_scale, contaminated_rows + CLEAN_DOCS + EDGE_CASE_ROWS)
    actual = find_leaks(docs, benchmark(at_scale, items), block_bytes=8000)
    expected = [(None, None), (None, 9), *((n, 0) for n in range(50)), (50, 39)]
    expected += [(905, item_id) for item_id in (None, None, 9, 9, 39, 39)]
    assert collect_sorted_rows(actual, "doc_id", "item_id") == expected


def test_flags_sample_documents_that_quote_benchmark(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize(text)
        for (text,) in read_parquet_rows(sample_dir, "benchmark", "text")
    ]
    docs = [
        (n, normalize(text))
        for n, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    )
    actual = benchmark_decontamination(spark, sample_dir)
    assert collect_sorted_rows(actual, "doc_id", "contaminated") == expected
    assert any(is_contaminated for _, is_contaminated in expected)


@pytest.mark.parametrize("docs, items", [([], BENCHMARK_ITEMS), (CLEAN_DOCS[:2], [])])
def test_empty_input_returns_no_leaks(spark, docs, items):
    assert find_leaks(documents(spark, docs), benchmark(spark, items)).isEmpty()
