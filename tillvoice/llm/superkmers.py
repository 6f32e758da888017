"""Map and reduce sides of the shuffle that co-locates identical word windows.

A window's minimiser is its short phrase with the smallest hash, so identical windows share a
minimiser, as do most adjacent windows. A run of such adjacent windows, a super-k-mer, is shuffled
as one string. Each word is thus sent about three times instead of once per window that contains it.
Based on Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillvoice.llm.arrays import (
    SpanHasher,
    differs_from_previous,
    mixed,
    expand_ranges,
    top_bits,
)
from tillvoice.llm.batches import Batches, batch_by_size, iter_rows

# A super-k-mer's document key, starting word offset and window count.
_RUN_DTYPE = np.dtype(
    [("id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("windows", "<i4")]
)
_POSITION_FIELDS = ["id", "text_hash", "start"]

_TEXT_BATCH_BYTES = 1 << 19
_BYTES_PER_DISPATCH = 32 << 20
_ZSTD_LEVEL = 5
_COMMON_BITS = 24
_UINT64_MAX = np.iinfo(np.uint64).max


class _WordBuffer:
    """A contiguous buffer of words, each followed by a single space."""

    def __init__(self, data: bytes, hasher: SpanHasher):
        self._data, self._hasher = data, hasher
        self._bytes = np.frombuffer(data, np.uint8)
        self._offsets = np.append(0, np.flatnonzero(self._bytes == ord(" ")) + 1)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def hashes(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        return self._hasher(
            self._bytes, self._offsets[starts], self._offsets[starts + n_words]
        )

    def strings(self, starts: np.ndarray, n_words: int | np.ndarray) -> np.ndarray:
        bounds = zip(
            self._offsets[starts].tolist(), self._offsets[starts + n_words].tolist()
        )
        return np.array([self._data[start:end] for start, end in bounds], object)


@dataclass(frozen=True)
class WindowRouter:
    """Partitions windows of `window` words into `buckets` by minimisers of `phrase` words.

    Attributes:
        common: Hashes of phrases frequent enough to skew a bucket. They are excluded as
            minimisers, and a window with no other phrase is partitioned by its own hash.
    """

    window: int
    phrase: int
    buckets: int
    common: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def count_phrases(self, docs: Batches) -> Batches:
        """Yield the hash of each `phrase` in the documents with a partial `count`."""
        for _, words in self._chunks(docs):
            phrase_hashes, counts = np.unique(self._phrases(words), return_counts=True)
            yield pa.record_batch(
                {"phrase": phrase_hashes.view(np.int64), "count": counts}
            )

    def scatter(self, docs: Batches) -> Batches:
        """Convert rows of `id`, `text_hash` and `text` into compressed super-k-mer payloads."""
        is_common = np.zeros(1 << _COMMON_BITS, bool)
        is_common[top_bits(self.common.view(np.uint64), _COMMON_BITS)] = True
        super_kmers = (
            self._super_kmers(*chunk, is_common) for chunk in self._chunks(docs)
        )
        for parts in batch_by_size(
            super_kmers, lambda part: sum(map(len, part[2])), _BYTES_PER_DISPATCH
        ):
            yield self._parcels(*map(np.concatenate, zip(*parts)))
            parts.clear()

    def repeats(self, payloads: Batches, room: int) -> Batches:
        """Yield the word spans (`start`, `end`) covered by a bucket's duplicate windows.

        A passage shared by many documents still arrives once from every map task. These copies are
        deduplicated whenever the buffered text exceeds `room` bytes.
        """
        runs, data = np.empty(0, _RUN_DTYPE), b""
        for batch in payloads:
            yield self._spans(
                np.frombuffer(_decompress_payloads(batch["known"]), _RUN_DTYPE)
            )
            runs = np.append(
                runs, np.frombuffer(_decompress_payloads(batch["runs"]), _RUN_DTYPE)
            )
            data += _decompress_payloads(batch["words"])
            if len(data) > room:
                lengths = runs["windows"] + (self.window - 1)
                strings = _WordBuffer(data, SpanHasher()).strings(
                    self._first_words(runs), lengths
                )
                is_first, is_duplicate = _mark_first_and_duplicate_runs(runs, strings)
                yield self._spans(runs[is_duplicate])
                runs = runs[is_first]
                data = b"".join(strings[is_first])
                room = max(room, 2 * len(data))
        yield self._spans(self._later_windows(runs, _WordBuffer(data, SpanHasher())))

    def _spans(self, runs: np.ndarray) -> pa.RecordBatch:
        end = runs["start"] + runs["windows"] + (self.window - 1)
        return pa.record_batch(
            {**{name: runs[name] for name in _POSITION_FIELDS}, "end": end}
        )

    def _chunks(self, docs: Batches) -> Iterator[tuple[np.ndarray, _WordBuffer]]:
        """Yield (runs, words) per batch of documents, with one run spanning each document."""
        hasher = SpanHasher()
        for rows in batch_by_size(
            iter_rows(docs), lambda row: len(row[2]) + 1, _TEXT_BATCH_BYTES
        ):
            doc_runs, texts = [], []
            for doc_id, text_hash, text in rows:
                if len(words := text.split()) >= self.window:
                    doc_runs.append(
                        (doc_id, text_hash, 0, len(words) - self.window + 1)
                    )
                    texts.append(b" ".join(words))
            if doc_runs:
                yield np.array(doc_runs, _RUN_DTYPE), _WordBuffer(
                    b" ".join([*texts, b""]), hasher
                )

    def _phrases(self, words: _WordBuffer) -> np.ndarray:
        return words.hashes(np.arange(len(words) - self.phrase + 1), self.phrase)

    def _first_words(self, runs: np.ndarray) -> np.ndarray:
        """Return each run's starting word offset in the concatenated buffer."""
        lengths = runs["windows"].astype(np.int64) + (self.window - 1)
        return np.cumsum(lengths) - lengths

    def _parts_of(self, runs: np.ndarray, starts: np.ndarray, n_windows) -> np.ndarray:
        """Return the sub-runs of `n_windows` windows at the buffer word offsets `starts`."""
        run_offsets = self._first_words(runs)
        run_indices = np.searchsorted(run_offsets, starts, side="right") - 1
        sub_runs = runs.take(run_indices)
        sub_runs["start"] += starts - run_offsets[run_indices]
        sub_runs["windows"] = n_windows
        return sub_runs

    def _consecutive(self, runs: np.ndarray, starts: np.ndarray, breaks=False) -> tuple:
        """Return the start index and length of each group of consecutive windows within a run."""
        has_gap = differs_from_previous(starts - np.arange(len(starts)))
        group_starts = np.flatnonzero(
            has_gap | breaks | np.isin(starts, self._first_words(runs))
        )
        return group_starts, np.diff(group_starts, append=len(starts))

    def _super_kmers(
        self, doc_runs: np.ndarray, words: _WordBuffer, is_common: np.ndarray
    ) -> tuple:
        phrase_hashes = self._phrases(words)
        phrase_hashes[is_common[top_bits(phrase_hashes, _COMMON_BITS)]] = _UINT64_MAX
        starts = expand_ranges(self._first_words(doc_runs), doc_runs["windows"])
        shuffle_keys = _sliding_min(phrase_hashes, self.window - self.phrase + 1)[
            starts
        ]
        only_common = shuffle_keys == _UINT64_MAX
        shuffle_keys[only_common] = words.hashes(starts[only_common], self.window)

        group_starts, n_windows = self._consecutive(
            doc_runs, starts, differs_from_previous(shuffle_keys)
        )
        strings = words.strings(starts[group_starts], n_windows + self.window - 1)
        return (
            self._parts_of(doc_runs, starts[group_starts], n_windows),
            shuffle_keys[group_starts],
            strings,
        )

    def _parcels(
        self, runs: np.ndarray, shuffle_keys: np.ndarray, strings: np.ndarray
    ) -> pa.RecordBatch:
        # Deduplicate map-side: only the earliest copy of a super-k-mer is shuffled with its text.
        # Known duplicates are partitioned by document key, so common passages cause no skew.
        is_first, is_duplicate = _mark_first_and_duplicate_runs(runs, strings)
        shuffle_keys[is_duplicate] = (runs["id"] ^ runs["text_hash"])[
            is_duplicate
        ].view(np.uint64)
        bucket = top_bits(mixed(shuffle_keys), 40) % self.buckets

        order = np.argsort(bucket, kind="stable")
        bucket_starts = np.flatnonzero(differs_from_previous(bucket[order]))
        compress = zstandard.ZstdCompressor(level=_ZSTD_LEVEL).compress
        payloads = {
            "bucket": bucket[order[bucket_starts]],
            "runs": [],
            "known": [],
            "words": [],
        }
        for indices in np.split(order, bucket_starts[1:]):
            first_indices = indices[is_first[indices]]
            payloads["runs"].append(compress(runs.take(first_indices).tobytes()))
            payloads["known"].append(
                compress(runs.take(indices[is_duplicate[indices]]).tobytes())
            )
            payloads["words"].append(compress(b"".join(strings[first_indices])))
        return pa.record_batch(payloads)

    def _later_windows(self, runs: np.ndarray, words: _WordBuffer) -> np.ndarray:
        """Return the runs of windows that also occur at an earlier position.

        Windows with a unique hash are filtered out first. The rest are compared by their exact
        bytes, so hash collisions cannot cause false positives.
        """
        starts = expand_ranges(self._first_words(runs), runs["windows"])
        hashes = words.hashes(starts, self.window)
        _, group_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        starts = starts[counts[group_ids] > 1]

        strings = pa.array(words.strings(starts, self.window), pa.large_binary())
        content_ids = pc.rank(strings, tiebreaker="dense").to_numpy()
        positions = self._parts_of(runs, starts, 1)
        starts = starts[
            positions[_POSITION_FIELDS]
            != positions.take(_earliest_run_indices(positions, content_ids))[
                _POSITION_FIELDS
            ]
        ]
        group_starts, n_windows = self._consecutive(runs, starts)
        return self._parts_of(runs, starts[group_starts], n_windows)


def _mark_first_and_duplicate_runs(
    runs: np.ndarray, strings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each distinct string's first run and for duplicates at later positions."""
    earliest = _earliest_run_indices(runs, pd.factorize(strings)[0])
    return (
        earliest == np.arange(len(runs)),
        runs[_POSITION_FIELDS] != runs.take(earliest)[_POSITION_FIELDS],
    )


def _earliest_run_indices(runs: np.ndarray, content_ids: np.ndarray) -> np.ndarray:
    """For each run, return the index of the earliest run with the same content id."""
    order = np.lexsort(
        [*(runs[name] for name in reversed(_POSITION_FIELDS)), content_ids]
    )
    is_group_start = differs_from_previous(content_ids[order])
    earliest = np.empty_like(order)
    earliest[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return earliest


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _decompress_payloads(payloads: pa.ChunkedArray) -> bytes:
    return b"".join(map(zstandard.ZstdDecompressor().decompress, payloads.to_pylist()))
