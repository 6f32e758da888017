"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and bigrams" (2012). Each n-gram in a text is weighted by the
log ratio of its frequencies in good and bad texts. Both word and word-shape n-grams are used, so
all-caps text, tables and repeated words are recognised regardless of vocabulary.
"""

import math
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillvoice.llm import arrays
from tillvoice.llm.batches import (
    Batches,
    aggregate_arrays,
    decode_utf8,
    batch_by_size,
    apply_text_udf,
    iter_rows,
    utf8_text,
)
from tillvoice.llm.corpus import lot
from tillvoice.llm.svm import fit_linear_svm, platt_scaling, sigmoid, normalize_row
from tillvoice.operators.sieves import apply_bloom_filter
from tillvoice.sources.workspace import materialized

# Minimum score for a text to be classified as good.
QUALITY_THRESHOLD = 0.7

_WORD_BITS, _LONGEST_WORD_NGRAM = 18, 2
_SHAPE_BITS, _LONGEST_SHAPE_NGRAM = 16, 4
_NUM_FEATURES = (1 << _WORD_BITS) + (1 << _SHAPE_BITS)
_NUM_FOLDS = 3
_NGRAMS_PER_SHARD = 1 << 22
# Margins are aggregated into narrow histogram bins so that calibration uses constant memory.
_MARGIN_BINS = 1 << 14
# Word-shape bit flags. Each higher bit represents a group of punctuation marks.
_LOWER, _UPPER, _DIGIT, _ENDS_LINE, _REPEATED = (
    np.uint64(1 << bit) for bit in range(5)
)


class NgramHasher:
    """Hashes a text's word and word-shape n-grams into distinct feature indices."""

    def __init__(self):
        self._hasher = arrays.SpanHasher()
        code_points = np.arange(1 << 16, dtype=np.uint32)
        characters = code_points.view("U1")
        self._is_space = np.strings.isspace(characters)
        flag_rules = [
            (characters == "\n", _ENDS_LINE),
            (self._is_space, np.uint64(0)),
            (np.strings.isupper(characters), _UPPER),
            (np.strings.isalpha(characters), _LOWER),
            (np.strings.isdigit(characters), _DIGIT),
        ]
        self._traits = np.select(
            *zip(*flag_rules), default=np.uint64(32) << code_points % 59
        )

    def __call__(self, text: bytes) -> np.ndarray:
        code_points = arrays.code_points(decode_utf8(text))
        starts, ends = arrays.find_true_runs(
            ~self._is_space.take(code_points, mode="clip")
        )
        word_hashes = self._hasher(code_points, starts, ends)
        shapes = np.bitwise_or.reduceat(
            self._traits.take(code_points, mode="clip"), starts
        )
        shapes[~arrays.differs_from_previous(word_hashes)] |= _REPEATED
        word_ngrams = arrays.ngram_hashes(word_hashes, _LONGEST_WORD_NGRAM)
        shape_ngrams = arrays.ngram_hashes(arrays.mixed(shapes), _LONGEST_SHAPE_NGRAM)
        indices = np.append(
            arrays.top_bits(word_ngrams, _WORD_BITS),
            arrays.top_bits(shape_ngrams, _SHAPE_BITS) + (1 << _WORD_BITS),
        )
        indices = np.sort(indices.astype(np.int32))
        return indices[arrays.differs_from_previous(indices)]


class QualityModel(NamedTuple):
    """Log-count `ratios` and linear `weights` (bias last) for the log odds that a text is good."""

    ratios: np.ndarray
    weights: np.ndarray

    def margin(self, indices: np.ndarray) -> float:
        row = normalize_row(indices, self.ratios.take(indices))
        return float(self.weights.take(indices) @ row.values + self.weights[-1])


def predict_quality(model: QualityModel) -> Column:
    """Return the probability that the `text` column is good. Null or empty text uses the bias."""
    hasher = NgramHasher()
    return apply_text_udf(lambda text: sigmoid(model.margin(hasher(text))), "double")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, cost: float = 1.0
) -> QualityModel:
    """Train on all `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Log-count ratios are computed over all labeled documents. The documents are then sharded, one
    SVM is fitted per shard and fold, and the weights are averaged. Scores are calibrated on each
    document's out-of-fold margin within its shard.

    Null ids and other label values are ignored, and conflicting labels resolve to the minimum.
    Documents are not deduplicated. If there are no negative examples, every score is 1.

    Args:
        max_examples: Maximum number of documents per shard. Larger inputs use more shards.
    """
    valid_labels = labels.where(col("quality").isin(0, 1)).selectExpr(
        "bigint(doc_id)", "quality"
    )
    doc_labels = (
        valid_labels.dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("good"))
    )
    with materialized(doc_labels) as doc_labels:
        texts = docs.select(col("doc_id").cast("long"), utf8_text())
        num_partitions = max(math.ceil(doc_labels.count() / max_examples), 1)
        # Drop most unlabeled texts before the shuffle. The join reuses this partitioning.
        partitioned_df = apply_bloom_filter(
            texts, ["doc_id"], doc_labels, ["doc_id"]
        ).repartition(num_partitions, "doc_id")
        examples = partitioned_df.join(doc_labels, "doc_id").select(
            "text", "good", lot().alias("lot")
        )
        counts = aggregate_arrays(
            examples.drop("lot"), _count, (2, _NUM_FEATURES + 1), np.int64
        )
        counts, (num_bad, num_good) = counts[:, :-1], counts[:, -1].tolist()
        if not num_bad or not num_good:
            bias_only_weights = np.append(
                np.zeros(_NUM_FEATURES), -np.inf if num_bad else np.inf
            )
            return QualityModel(np.zeros(_NUM_FEATURES), bias_only_weights)
        return _fit(
            examples.sortWithinPartitions("lot").drop("lot"), counts, max_examples, cost
        )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios from bad and good text counts per feature. Unseen features get 0.

    Smoothing is proportional to the class totals, so rare n-grams are not biased to either class.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_freq_bad, log_freq_good = np.log(counts / totals + 2 / totals.sum())
    return (log_freq_good - log_freq_bad).astype(np.float32)


def _count(counts: np.ndarray, examples: Batches) -> None:
    """Accumulate per-class document frequencies, with the class totals in the last column."""
    hasher = NgramHasher()
    for text, label in iter_rows(examples):
        counts[label][hasher(text)] += 1
        counts[label, -1] += 1


def _fit(
    examples: DataFrame, counts: np.ndarray, max_examples: int, cost: float
) -> QualityModel:
    def unpack(acc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the summed weights and the margin counts and sums by class and bin."""
        return acc[: _NUM_FEATURES + 1], *acc[_NUM_FEATURES + 1 :].reshape(
            2, 2, _MARGIN_BINS
        )

    def accumulate(acc: np.ndarray, batches: Batches) -> None:
        weights, bin_counts, bin_sums = unpack(acc)
        for shard in _iter_shards(batches, max_examples):
            for fold in range(_NUM_FOLDS):
                model = _fit_fold(shard, fold, counts, cost)
                weights += len(shard) * model.weights
                for indices, label in shard[fold::_NUM_FOLDS]:
                    margin = model.margin(indices)
                    bin_index = label, int(sigmoid(margin) * (_MARGIN_BINS - 1))
                    bin_counts[bin_index] += 1
                    bin_sums[bin_index] += margin

    weights, bin_counts, bin_sums = unpack(
        aggregate_arrays(
            examples, accumulate, (_NUM_FEATURES + 1 + 4 * _MARGIN_BINS,), float
        )
    )
    nonempty = np.nonzero(bin_counts)
    slope, intercept = platt_scaling(
        bin_sums[nonempty] / bin_counts[nonempty],
        nonempty[0] == 1,
        bin_counts[nonempty],
    )
    weights = slope * weights / (_NUM_FOLDS * bin_counts.sum())
    weights[-1] += intercept
    return QualityModel(log_count_ratios(counts), weights.astype(np.float32))


def _iter_shards(examples: Batches, max_examples: int) -> Iterator[list[tuple]]:
    """Yield shards of (feature indices, label) sorted by label. Long texts make smaller shards."""

    def example_size(example: tuple) -> float:
        return max(len(example[0]) * max_examples / _NGRAMS_PER_SHARD, 1)

    hasher = NgramHasher()
    hashed_examples = ((hasher(text), label) for text, label in iter_rows(examples))
    for shard in batch_by_size(hashed_examples, example_size, max_examples):
        yield sorted(shard, key=itemgetter(1))


def _fit_fold(
    shard: list[tuple], fold: int, counts: np.ndarray, cost: float
) -> QualityModel:
    """Fit on `shard`, holding out `fold` from both the training examples and the counts."""
    train_set, counts = shard.copy(), counts.copy()
    del train_set[fold::_NUM_FOLDS]
    for indices, label in shard[fold::_NUM_FOLDS]:
        counts[label][indices] -= 1
    ratios = log_count_ratios(counts)
    rows = [normalize_row(indices, ratios.take(indices)) for indices, _ in train_set]
    return QualityModel(
        ratios,
        fit_linear_svm(
            rows, [2 * label - 1 for _, label in train_set], _NUM_FEATURES, cost
        ),
    )
