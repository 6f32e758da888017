"""Tests for regex-based and model-based PII detection. All addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.support.compare import collect_sorted_rows
from tillvoice.llm import spans
from tillvoice.llm.pii import predict_spans, detect_pii, train_pii_model
from tillvoice.llm.pii_examples import generate_weak_annotations
from tillvoice.llm.pii_patterns import KINDS, sort_spans, find_pattern_spans
from tillvoice.llm.queries import pii_scan
from tillvoice.llm.semicrf import Lattice, SemiCRF

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if kind == "card":
        checksum = sum(
            sum(divmod(d << n % 2, 10)) for n, d in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def enumerate_segmentations(
    model: SemiCRF, lattice: Lattice, start: int = 0, prev_label: int = -1
):
    """Yield (score, entities) for every segmentation of the tokens from `start` onward."""
    if start == lattice.tokens:
        yield model.transitions[prev_label, -1], []
        return
    for score, rest in enumerate_segmentations(model, lattice, start + 1):
        yield score + model.transitions[prev_label, -1], rest
    for candidate in np.flatnonzero(lattice.starts == start):
        for label, emission in enumerate(
            model.weights[lattice.features[candidate]].sum(axis=0)
        ):
            for score, rest in enumerate_segmentations(
                model, lattice, lattice.ends[candidate], label
            ):
                yield score + emission + model.transitions[prev_label, label], [
                    (candidate, label),
                    *rest,
                ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 50) + " façade über") for n in range(30)
    ] + EDGE_CASE_ROWS
    rows.append((99, "12 345 " * 50_000))
    return train_pii_model(generate_weak_annotations(documents(spark, rows)))


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@._-+( é٣07", "255.", "256.", "4242", "b.c"]), max_size=30
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts, ends = np.array(
        [(a, b) for b in range(7) for a in range(b) if rng.random() < 0.6]
    ).T
    lattice = Lattice(6, starts, ends, rng.integers(20, size=(len(starts), 3)))
    model = SemiCRF(rng.normal(size=(20, 2)), rng.normal(size=(3, 3)))
    segmentations = list(enumerate_segmentations(model, lattice))
    unnormalized_marginals = np.zeros((len(starts), 2))
    for score, segments in segmentations:
        for segment in segments:
            unnormalized_marginals[segment] += np.exp(score)
    assert model.decode(lattice) == max(segmentations)[1]
    normalizer = sum(np.exp(score) for score, _ in segmentations)
    assert model.expectations(lattice)[0] == pytest.approx(
        unnormalized_marginals / normalizer
    )


def test_model_detects_pii_missed_by_patterns_without_false_positives(spark, model):
    cases = {
        "ring (202) 555-0143 or 202-555-0187, please": "ring [phone] or [phone], please",
        "😀 write to ann [at] example [dot] org soon": "😀 write to [email] soon",
        "ask zoë.brontë@example.org.": "ask [email].",
        "seen at 192[.]0[.]2[.]14 and 192.0.2.15": "seen at [ip] and [ip]",
        "pay 4111111111111111 4242424242424242 now": "pay [card] [card] now",
    }
    non_pii_text = (
        "on 2026-03-10 order 4111111111111112 cost 1,250,000.00 in 3.12.1 of 300.1.2.3"
    )
    docs = documents(spark, [(1, text) for text in [*cases, non_pii_text]])
    redacted = docs.select(
        "text", spans.redact(col("text"), detect_pii(model)["spans"])
    )
    assert dict(collect_sorted_rows(redacted)) == cases | {non_pii_text: non_pii_text}


def test_precision_and_recall_on_held_out_excerpts(spark, model):
    held_out_docs = documents(spark, [(n, generate_text(n, 50)) for n in range(50, 90)])
    examples = generate_weak_annotations(held_out_docs).collect()
    expected = {(row.text, *span) for row in examples for span in row.spans}
    actual = {
        (row.text, *span) for row in examples for span in predict_spans(model, row.text)
    }
    assert len(expected & actual) > 0.97 * max(len(expected), len(actual))


def test_handles_edge_case_rows_and_long_repetitive_text(spark, model):
    repetitive_texts = [
        "a" * 200_000 + "@",
        "7" * 200_000,
        "0" * 5000 + "1.2.3.4",
        "1 " * 1000,
    ]
    docs = documents(spark, EDGE_CASE_ROWS + list(enumerate(repetitive_texts)))
    actual = collect_sorted_rows(
        docs.select("doc_id", spans.format_spans(detect_pii(model)["base"]))
    )
    assert len(actual) == docs.count() and [row for row in actual if row[1]] == [
        (2, "ip:0:5007")
    ]


def test_sample_scan_preserves_base_spans_and_does_not_flag_clean_documents(
    spark, sample_dir
):
    texts = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    actual = collect_sorted_rows(pii_scan(spark, sample_dir))
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, reported_spans in actual:
        base_spans = [
            "{}:{}:{}".format(*span)
            for span in sort_spans(reference_spans(texts[doc_id]))
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(reported_spans.split(","))
        assert (
            base_spans or not reported_spans or re.search("@|[0-9]{12}", texts[doc_id])
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert docs.select(
        detect_pii(train_pii_model(generate_weak_annotations(docs)))
    ).isEmpty()
