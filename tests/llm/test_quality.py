"""Tests for the quality classifier on held-out text. The low-quality samples are synthetic."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
    table,
)
from tests.support.compare import to_pandas, collect_sorted_rows
from tillvoice.llm import quality
from tillvoice.llm.quality import (
    QUALITY_THRESHOLD,
    NgramHasher,
    log_count_ratios,
    predict_quality,
    train_quality_model,
)
from tillvoice.llm.queries import quality_classifier


def make_sample_text(seed: int) -> str:
    """Generate normal text for even seeds, and all-caps or repeated-word text for odd seeds."""
    words = generate_text(seed, 30 + seed % 50).split()
    if seed % 2 == 0:
        return " ".join(words)
    return " ".join(f"{w.upper()}!!" if seed % 4 == 1 else f"{w} " * 6 for w in words)


def train_model(spark, rows: list[tuple], labels: list[tuple], **options):
    labels = table(spark, labels, doc_id="int64", quality="int32")
    return train_quality_model(documents(spark, rows), labels, **options)


def predict_scores(spark, model, rows: list[tuple]) -> list[tuple]:
    return collect_sorted_rows(
        documents(spark, rows).select("doc_id", predict_quality(model))
    )


def test_ratios_use_all_labeled_texts_and_unseen_low_quality_text_is_rejected(at_scale):
    rows = [(n, make_sample_text(n)) for n in range(120)] + EDGE_CASE_ROWS
    labels = [(n, 1 - n % 2) for n in range(120)] + [(900, 0), (905, 1)]
    edge_case_labels = [(None, 1), (0, None), (0, 1), (1, 1), (2, 7), (5000, 0)]
    model = train_model(at_scale, rows, labels + edge_case_labels, max_examples=60)

    counts = np.zeros((2, len(model.ratios)), int)
    hasher = NgramHasher()
    for doc_id, text in rows:
        if doc_id in dict(labels):
            counts[dict(labels)[doc_id], hasher((text or "").encode())] += 1
    assert np.array_equal(model.ratios, log_count_ratios(counts))

    predictions = predict_scores(
        at_scale,
        model,
        [(n, make_sample_text(n)) for n in range(200, 260)] + EDGE_CASE_ROWS,
    )
    assert len(predictions) == 60 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in predictions
    )
    assert [dict(predictions)[n] >= QUALITY_THRESHOLD for n in range(200, 260)] == [
        True,
        False,
    ] * 30


def test_training_and_calibration_use_all_shards(at_scale):
    rows = [(n, f"{make_sample_text(n)} only{n}") for n in range(150)]
    labels = [(n, 1 - n % 2) for n in range(150)]
    # With a cost this low, every text is a support vector, so its unique word gets a nonzero weight.
    with patch.object(
        quality, "platt_scaling", wraps=quality.platt_scaling
    ) as calibration_spy:
        model = train_model(at_scale, rows, labels, max_examples=30, cost=0.01)

    hasher = NgramHasher()
    feature_indices = [hasher(text.encode()) for _, text in rows]
    doc_freq = np.bincount(np.concatenate(feature_indices))
    assert (
        sum(
            model.weights[indices[doc_freq[indices] == 1]].any()
            for indices in feature_indices
        )
        == 150
    )
    _, is_good, sample_weights = calibration_spy.call_args.args
    assert (sample_weights[is_good].sum(), sample_weights[~is_good].sum()) == (75, 75)


def test_log_count_ratio_favors_class_with_higher_ngram_frequency():
    ratios = log_count_ratios(np.array([[9, 0, 1, 0], [0, 90, 10, 0]]))
    assert ratios[0] < -1 and ratios[1] > 1 and abs(ratios[2]) < 0.1 and ratios[3] == 0


@pytest.mark.parametrize("labels, score", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    rows = [(0, make_sample_text(0)), (1, None)]
    assert predict_scores(spark, train_model(spark, rows, labels), rows) == [
        (0, score),
        (1, score),
    ]


def test_held_out_accuracy_on_sample_corpus_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = (
        to_pandas(quality_classifier(spark, sample_dir))
        .set_index("doc_id")
        .sort_index()
    )
    labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out = predictions[predictions.held_out & predictions.index.isin(labels)]
    assert (held_out.predicted == held_out.index.map(labels)).mean() > 0.95

    flipped_labels = [
        {"doc_id": n, "quality": q ^ int(predictions.held_out[n])}
        for n, q in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_predictions = to_pandas(quality_classifier(spark, str(tmp_path))).sort_values(
        "doc_id"
    )
    assert list(rerun_predictions.score) == list(predictions.score)


def test_empty_input_returns_no_rows(spark):
    assert predict_scores(spark, train_model(spark, [], [(1, 0), (2, 1)]), []) == []
