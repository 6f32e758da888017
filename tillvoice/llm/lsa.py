"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

Passages are 32-word sliding windows with a stride of 16. Signed feature hashing maps words to
columns, so there is no vocabulary and no word is dropped. The SVD follows Halko, Martinsson and
Tropp, "Finding structure with randomness" (2011), and ends with a Nystrom approximation over the
products of all iterations.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tillvoice.llm.arrays import SpanHasher, code_points, top_bits, find_true_runs
from tillvoice.llm.batches import (
    Batches,
    aggregate_arrays,
    decode_utf8,
    batch_by_size,
    apply_text_udf,
    iter_rows,
)
from tillvoice.operators.skew import estimate_size_bytes
from tillvoice.sources.workspace import materialized

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_WORD_BITS = 20
_COLUMN_BITS = 14
# Floor on relative document frequency: rarer words get the same weight, whatever the corpus size.
_RARE_WORD_THRESHOLD = 0.001
_PASSAGE_BATCH_SIZE = 256
_STRIDES_PER_BLOCK = 32768
# This many rows of a tall-and-skinny matrix fit in the CPU cache.
_GATHER_BATCH_SIZE = 512
# Each task shuffles a full tall-and-skinny matrix, so its input should be much larger than that.
_TASK_BYTES = 128 << 20
_OVERSAMPLING = 8
_POWER_ITERATIONS = 2


class WordHasher:
    """Tokenises a text into case-folded alphanumeric words and hashes each one."""

    def __init__(self):
        self._hasher = SpanHasher()
        self._in_word = np.strings.isalnum(
            np.arange(1 << 16, dtype=np.uint32).view("U1")
        )

    def __call__(self, text: bytes) -> np.ndarray:
        codes = code_points(decode_utf8(text).casefold())
        return self._hasher(
            codes, *find_true_runs(self._in_word.take(codes, mode="clip"))
        )


class TfIdf(NamedTuple):
    """Inverse document frequencies, indexed by word hash bucket."""

    idf: np.ndarray

    def weights(self, words: np.ndarray) -> np.ndarray:
        return self.idf.take(top_bits(words, _WORD_BITS)).astype(np.float32)

    def entries(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's column index and signed weight. Zero padding gets a weight of 0."""
        signed_weights = np.copysign(
            self.weights(words), words.view(np.int64), dtype=np.float32
        )
        return top_bits(words << np.uint64(1), _COLUMN_BITS), signed_weights * (
            words != 0
        )


class LatentSpace(NamedTuple):
    """An LSA model whose `basis` holds the right singular vectors, partially whitened.

    Each vector is divided by its singular value if that exceeds 1. This stops the few common
    components, such as language, from dominating cosine similarity, without amplifying weak ones.
    """

    tfidf: TfIdf
    basis: np.ndarray

    def embed(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield unit-length embeddings of all passages of `words`, in order, in bounded batches."""
        columns, values = map(in_strides, self.tfidf.entries(words))
        for start in range(0, len(columns) - 1, _PASSAGE_BATCH_SIZE):
            batch = slice(start, start + _PASSAGE_BATCH_SIZE + 1)
            stride_vectors = _weighted_sums(self.basis, columns[batch], values[batch])
            yield _normalize_rows(stride_vectors[:-1] + stride_vectors[1:])


def in_passages(per_word: np.ndarray) -> np.ndarray:
    """Arrange per-word values into one row per passage, zero-padding the last passage."""
    strides = in_strides(per_word)
    return np.concatenate([strides[:-1], strides[1:]], axis=1)


def fit_tfidf(texts: DataFrame) -> TfIdf:
    """Fit IDF weights from the document frequencies of the words in all `texts`."""
    return _fit_tfidf_from_packed(texts.select(_packed_word_hashes()))


def fit_space(texts: DataFrame, tfidf: TfIdf | None, rank: int) -> LatentSpace:
    """Fit a latent space with the top `rank` components of all passages in `texts`.

    Each passage is a normalised row of the matrix A, scaled by the `weight` of its text. A stays
    distributed: tasks multiply A^T A by a tall-and-skinny matrix, and only that product is
    collected. Texts are tokenised once and stored at four bytes per word until the fit ends. If
    `tfidf` is None, the weights are fitted as in `fit_tfidf`.
    """
    shape = (1 << _COLUMN_BITS, rank + _OVERSAMPLING)
    # Minimise the data sent to the tasks: random signs first, then half precision.
    test_matrices = [np.random.default_rng(0).choice(np.array([-1, 1], np.int8), shape)]
    with materialized(texts.select(_packed_word_hashes(), "weight")) as df:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(
            max(parallelism, math.ceil(estimate_size_bytes(df) / _TASK_BYTES))
        )
        tfidf = tfidf or _fit_tfidf_from_packed(df.select("words"))
        products = [_gram_product(df, tfidf, test_matrices[0])]
        while len(products) < _POWER_ITERATIONS:
            test_matrices.append(np.linalg.qr(products[-1])[0].astype(np.float16))
            products.append(_gram_product(df, tfidf, test_matrices[-1]))
    eigenvalues, eigenvectors = _top_eigenpairs(test_matrices, products, rank)
    eigenvectors /= np.sqrt(np.maximum(eigenvalues, 1))
    return LatentSpace(tfidf, eigenvectors)


def _top_eigenpairs(
    test_matrices: list[np.ndarray], products: list[np.ndarray], rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the top `rank` eigenpairs of A^T A from its `products` with `test_matrices`.

    With the test matrices stacked horizontally as X and the products as Y, the Nystrom
    approximation of A^T A is Y pinv(X^T Y) Y^T. This needs no further pass over A.
    """
    xty = yty = sq_norms = 0
    for start in range(0, len(test_matrices[0]), _GATHER_BATCH_SIZE):
        batch = slice(start, start + _GATHER_BATCH_SIZE)
        x, y = (
            np.hstack([m[batch] for m in group], dtype=float)
            for group in (test_matrices, products)
        )
        xty = xty + x.T @ y
        yty = yty + y.T @ y
        sq_norms = sq_norms + (x * x).sum(axis=0)
    inverse_norms = sq_norms[:, None] ** -0.5
    values, vectors = _significant_eigenpairs(
        inverse_norms * (xty + xty.T) / 2 * inverse_norms.T
    )
    inverse_sqrt = inverse_norms * vectors / np.sqrt(values)
    eigenvalues, rotation = _significant_eigenpairs(inverse_sqrt.T @ yty @ inverse_sqrt)
    coefs = (inverse_sqrt @ rotation / np.sqrt(eigenvalues))[:, -rank:]
    return eigenvalues[-rank:], np.hstack(products) @ coefs.astype(np.float32)


def _significant_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of a symmetric `matrix` above rounding error, in ascending order."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max(initial=0)
    return eigenvalues[is_significant], eigenvectors[:, is_significant]


def _packed_word_hashes() -> Column:
    """Pack the top 32 bits of each word hash into a binary column, zero-padded to whole strides.

    These bits fully determine the word's matrix entry.
    """
    hasher = WordHasher()

    def pack_hashes(text: bytes) -> bytes:
        return in_strides(top_bits(hasher(text), 32).astype(np.uint32) | 1).tobytes()

    return apply_text_udf(pack_hashes, "binary").alias("words")


def _fit_tfidf_from_packed(df: DataFrame) -> TfIdf:
    def accumulate_counts(counts: np.ndarray, batches: Batches) -> None:
        for (packed,) in iter_rows(batches):
            words = np.frombuffer(packed, np.uint32)
            counts[(words[words != 0] >> (32 - _WORD_BITS)).astype(np.intp)] += 1
            counts[-1] += 1

    counts = aggregate_arrays(df, accumulate_counts, ((1 << _WORD_BITS) + 1,), np.int64)
    doc_freqs = np.maximum((counts[:-1] + 1) / (counts[-1] + 1), _RARE_WORD_THRESHOLD)
    return TfIdf((1 - np.log(doc_freqs)).astype(np.float16))


class _MatrixBlock(NamedTuple):
    """A sparse row block of A. Row i holds the entries of strides i and i + 1, times its scale."""

    columns: np.ndarray
    values: np.ndarray
    scales: np.ndarray

    def add_gram_product(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Add this block's contribution to ``A^T A @ matrix`` to `total` in place."""
        stride_vectors = _weighted_sums(matrix, self.columns, self.values)
        carry = 0
        # Overwrite each stride's product with the summed products of the two rows containing it.
        for start in range(0, len(self.scales), _PASSAGE_BATCH_SIZE):
            batch = stride_vectors[start : start + _PASSAGE_BATCH_SIZE + 1]
            passage_vectors = batch[:-1] + batch[1:]
            passage_vectors *= self.scales[start : start + _PASSAGE_BATCH_SIZE] ** 2
            np.add(passage_vectors[:-1], passage_vectors[1:], out=batch[1:-1])
            batch[0], carry = carry + passage_vectors[0], passage_vectors[-1]
        stride_vectors[-1] = carry

        order = np.argsort(self.columns.ravel().astype(np.uint16), kind="stable")
        strides = order // STRIDE
        values = self.values.take(order)
        counts = np.bincount(self.columns.ravel())
        starts = np.cumsum(counts) - counts
        # Columns with the same number of entries form a rectangular array and are summed together.
        for count in np.unique(counts[counts > 0]):
            columns = np.flatnonzero(counts == count)
            idx = starts[columns, None] + np.arange(count)
            total[columns] += _weighted_sums(
                stride_vectors, strides.take(idx), values.take(idx)
            )


def _iter_matrix_blocks(batches: Batches, tfidf: TfIdf) -> Iterator[_MatrixBlock]:
    """Yield bounded row blocks of A from batches of packed word hashes and text weights."""

    def iter_chunks() -> Iterator[tuple[np.ndarray, float]]:
        for packed, weight in iter_rows(batches):
            strides = np.frombuffer(packed, np.uint32).reshape(-1, STRIDE)
            for start in range(0, len(strides) - 1, _PASSAGE_BATCH_SIZE):
                yield strides[start : start + _PASSAGE_BATCH_SIZE + 1], weight

    for chunks in batch_by_size(
        iter_chunks(), lambda chunk: len(chunk[0]), _STRIDES_PER_BLOCK
    ):
        strides, weights = zip(*chunks)
        words = np.concatenate(strides)
        lengths = list(map(len, strides))
        columns, values = tfidf.entries(words.astype(np.uint64) << np.uint64(32))
        weights = np.repeat(np.array(weights, np.float32), lengths)
        # No passage starts at the last stride of a chunk.
        weights[np.cumsum(lengths) - 1] = 0
        sq_norms = np.einsum("ij,ij->i", values, values)
        scales = weights[:-1] / np.sqrt(sq_norms[:-1] + sq_norms[1:] + 1e-20)
        yield _MatrixBlock(columns, values, scales[:, None])


def _gram_product(df: DataFrame, tfidf: TfIdf, matrix: np.ndarray) -> np.ndarray:
    """Compute ``A^T A @ matrix`` across the cluster."""

    def accumulate_product(total: np.ndarray, batches: Batches) -> None:
        # Signs are faster to gather as int8, whereas float16 is slow to convert, so upcast it once.
        operand = np.ascontiguousarray(
            matrix, np.int8 if matrix.dtype == np.int8 else np.float32
        )
        for block in _iter_matrix_blocks(batches, tfidf):
            block.add_gram_product(operand, total)

    return aggregate_arrays(df, accumulate_product, matrix.shape, np.float32)


def _weighted_sums(
    matrix: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each row of `indices`, return the weighted sum of the `matrix` rows it selects."""
    sums = np.empty((len(indices), 1, matrix.shape[1]), np.float32)
    batch_size = max(_GATHER_BATCH_SIZE // indices.shape[1], 1)
    for col_start in range(0, indices.shape[1], _GATHER_BATCH_SIZE):
        col_slice = slice(col_start, col_start + _GATHER_BATCH_SIZE)
        block_indices = indices[:, col_slice]
        block_weights = weights[:, None, col_slice]
        for row_start in range(0, len(indices), batch_size):
            row_slice = slice(row_start, row_start + batch_size)
            gathered = matrix.take(block_indices[row_slice], axis=0)
            if col_start:
                sums[row_slice] += block_weights[row_slice] @ gathered
            else:
                np.matmul(block_weights[row_slice], gathered, out=sums[row_slice])
    return sums[:, 0]


def in_strides(per_word: np.ndarray) -> np.ndarray:
    """Arrange per-word values into one row per stride (half a passage), padded with zeros."""
    strides = np.zeros((max(2, -(-len(per_word) // STRIDE)), STRIDE), per_word.dtype)
    strides.ravel()[: len(per_word)] = per_word
    return strides


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix) + 1e-20)[:, None]
