"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent
semantic space. The region around each candidate match is then checked for the item's words in order
and for its answer. Both steps run in the task that reads the document, so no text is shuffled.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from tillvoice.llm.batches import batch_by_size, apply_text_iterator_udf, utf8_text
from tillvoice.llm.corpus import document_key, total_text_bytes
from tillvoice.llm.lsa import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    WordHasher,
    fit_space,
    in_passages,
    in_strides,
)
from tillvoice.sources.workspace import materialize

_LEAKS_TYPE = "array<struct<item_id: long, cosine: double, lcs_share: double, answer_found: boolean>>"
# An item without an answer is treated as a completion task: this many final words are the answer.
_TRAILING_WORDS = 5
_PAIR_BATCH_SIZE = 4096
_WORD_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding that a document contains a benchmark item.

    Attributes:
        min_cosine: the minimum cosine similarity of a candidate passage. It is scaled down for
            items shorter than a passage, since the rest of the document's passage is other text.
        min_share: the minimum IDF-weighted fraction of the item that the longest common
            subsequence must cover.
        min_share_with_answer: the minimum fraction when the item's answer appears nearby.
        min_words: shorter items are skipped, since they could match by chance.
    """

    min_cosine: float = 0.45
    min_share: float = 0.5
    min_share_with_answer: float = 0.3
    min_words: int = 8

    @property
    def least_share(self) -> float:
        """Minimum word overlap of a candidate pair, whose passages may be only 3/4 aligned."""
        return 0.75 * min(self.min_share, self.min_share_with_answer)


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    shares: np.ndarray
    answer: bytes


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    space: LatentSpace | None = None,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row for each pair of a row in `docs` and a `benchmark` item that it contains.

    `benchmark` has `item_id`, `text` and optionally `answer`. It is sent to the tasks in blocks of
    about `block_bytes`, and the corpus is scanned once per block. `space` defaults to the result
    of `fit_shared_latent_space`.

    Returns `doc_id`, the document's `key`, `item_id`, and the best match's `cosine`, `lcs_share`
    and `answer_found`. Null and empty texts never match on either side. Null ids are passed
    through, duplicate documents are each reported, and duplicate items count once.
    """
    space = space or fit_shared_latent_space(docs, benchmark)
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    items = benchmark.select(
        col("item_id").cast("long"), utf8_text(), answer.cast("binary")
    )
    num_blocks = max(math.ceil(total_text_bytes(benchmark) / block_bytes), 1)
    leak_dfs = []
    for block in range(num_blocks):
        rows = (
            items.where(pmod(xxhash64("text"), lit(num_blocks)) == block)
            .distinct()
            .collect()
        )
        leaks = apply_text_iterator_udf(
            LeakFinder(space, rows, rules).leaks_of_each, _LEAKS_TYPE
        )
        leaks = docs.select("doc_id", document_key().alias("key"), inline(leaks))
        leak_dfs.append(materialize(leaks))
    return reduce(DataFrame.union, leak_dfs)


def fit_shared_latent_space(
    docs: DataFrame, benchmark: DataFrame, rank: int = 192
) -> LatentSpace:
    """Fit TF-IDF weights and a latent space on all texts of both `docs` and `benchmark`.

    `docs` is downweighted so that its total weight does not exceed the benchmark's, because the
    space primarily needs to distinguish between benchmark passages.
    """
    weight = min(
        1.0, math.sqrt(total_text_bytes(benchmark) / max(total_text_bytes(docs), 1))
    )
    texts = docs.select("text", lit(weight).alias("weight"))
    return fit_space(
        texts.union(benchmark.select("text", lit(1.0))), tfidf=None, rank=rank
    )


class LeakFinder:
    """Searches texts for a block of benchmark items, given as (id, text, answer) tuples."""

    def __init__(self, space: LatentSpace, items: Iterable[tuple], rules: LeakRules):
        self._space = space
        self._rules = rules
        self._read = WordHasher()
        self._items = [
            self._item(item_id, words, self._read(answer or b""))
            for item_id, text, answer in items
            if len(words := self._read(text)) >= max(rules.min_words, 1)
        ]
        # Store each benchmark passage's embedding, words, item index and index within that item.
        vectors = [batch for item in self._items for batch in space.embed(item.words)]
        self._vectors = np.vstack([space.basis[:0], *vectors]).T.copy()
        passages = [in_passages(item.words) for item in self._items]
        self._passages = np.vstack([np.empty((0, PASSAGE_WORDS), np.uint64), *passages])
        self._origins = [
            (i, j) for i, rows in enumerate(passages) for j in range(len(rows))
        ]

        weights = space.tfidf.weights(self._passages) * (self._passages != 0)
        self._shares = weights / weights.sum(axis=1, keepdims=True)
        fill_ratios = [
            min(len(self._items[i].words) / PASSAGE_WORDS, 1) for i, _ in self._origins
        ]
        self._min_cosines = (rules.min_cosine * np.sqrt(fill_ratios)).astype(np.float32)

    def leaks(self, text: bytes) -> list[tuple]:
        """Return (item_id, cosine, lcs_share, answer_found) for each leaked item's best match."""
        return next(self.leaks_of_each([text]))

    def leaks_of_each(self, texts: Iterable[bytes]) -> Iterator[list[tuple]]:
        """Yield the `leaks` of each text, batching short texts into larger matrix products."""
        for batch in batch_by_size(map(self._read, texts), len, _WORD_BATCH_SIZE):
            yield from map(self._confirmed, batch, self._candidates(batch))

    def _confirmed(self, words: np.ndarray, candidates: dict) -> list[tuple]:
        best_matches = {}
        for (item_idx, offset), cosine in candidates.items():
            item = self._items[item_idx]
            # A paraphrase may be longer than the item, and its answer may follow it.
            padding = PASSAGE_WORDS + len(item.words) // 4
            region = words[
                max(offset - padding, 0) : max(offset + len(item.words) + padding, 0)
            ]
            if match := self._check(item, region):
                best_matches[item_idx] = max(
                    best_matches.get(item_idx, ()), (*match, cosine)
                )
        return [
            (self._items[item_idx].item_id, cosine, lcs_share, answer_found)
            for item_idx, (lcs_share, answer_found, cosine) in best_matches.items()
        ]

    def _candidates(
        self, texts: list[np.ndarray]
    ) -> list[dict[tuple[int, int], float]]:
        """For each tokenised text, map (item index, estimated word offset) to the best cosine."""
        strides = list(map(in_strides, texts))
        starts = list(accumulate(map(len, strides), initial=0))
        candidates = [{} for _ in texts]
        for passage_idx, bench_idx, cosine in self._close_passages(
            np.concatenate(strides).ravel()
        ):
            text_idx = bisect_right(starts, passage_idx) - 1
            # Skip passages that start at a text's last stride, since they cross into the next text.
            if passage_idx + 1 < starts[text_idx + 1]:
                item_idx, item_passage_idx = self._origins[bench_idx]
                key = (
                    item_idx,
                    (passage_idx - starts[text_idx] - item_passage_idx) * STRIDE,
                )
                candidates[text_idx][key] = max(
                    candidates[text_idx].get(key, -1.0), min(cosine, 1.0)
                )
        return candidates

    def _close_passages(self, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, benchmark passage index, cosine) for each similar pair."""
        passages, offset = in_passages(words), 0
        for vectors in self._space.embed(words):
            cosines = (vectors @ self._vectors).ravel()
            similar_pairs = np.flatnonzero(
                cosines.reshape(len(vectors), -1) >= self._min_cosines
            )
            for start in range(0, len(similar_pairs), _PAIR_BATCH_SIZE):
                hits = similar_pairs[start : start + _PAIR_BATCH_SIZE]
                row_idx, bench_idx = np.divmod(hits, len(self._origins))
                # Prefilter before the LCS alignment: most hits share only one or two words.
                overlap = (
                    passages[offset + row_idx, :, None]
                    == self._passages[bench_idx, None]
                ).any(axis=1)
                mask = (overlap * self._shares[bench_idx]).sum(
                    axis=1
                ) >= self._rules.least_share
                yield from zip(
                    *(
                        x[mask].tolist()
                        for x in (offset + row_idx, bench_idx, cosines[hits])
                    )
                )
            offset += len(vectors)

    def _item(
        self, item_id: int | None, words: np.ndarray, answer: np.ndarray
    ) -> _BenchmarkItem:
        weights = self._space.tfidf.weights(words).astype(float)
        answer = answer if len(answer) else words[-_TRAILING_WORDS:]
        return _BenchmarkItem(item_id, words, weights / weights.sum(), answer.tobytes())

    def _check(
        self, item: _BenchmarkItem, region: np.ndarray
    ) -> tuple[float, bool] | None:
        answer_found = item.answer in region.tobytes()
        threshold = (
            self._rules.min_share_with_answer if answer_found else self._rules.min_share
        )
        in_region = np.fromiter(
            map(set(region.tolist()).__contains__, item.words.tolist()), bool
        )
        if item.shares @ in_region < threshold:
            return None
        lcs_share = weighted_lcs(item.words[in_region], item.shares[in_region], region)
        return (round(lcs_share, 6), answer_found) if lcs_share >= threshold else None


def weighted_lcs(
    words: np.ndarray, weights: np.ndarray, other_words: np.ndarray
) -> float:
    """Return the maximum total weight of any common subsequence of `words` and `other_words`."""
    scores = np.zeros(len(other_words) + 1)
    for word, weight in zip(words, weights):
        match_scores = scores[:-1] + weight * (other_words == word)
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], match_scores))
    return float(scores[-1])
