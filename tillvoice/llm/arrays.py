"""Vectorised NumPy helpers for text and index ranges, shared by several operators' tasks."""

import numpy as np

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_SPAN_BATCH_SIZE = 8192


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix to `values`, so that the high bits depend on all input bits."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the index of each hash in a hash table with ``2**num_bits`` slots."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash each array span in constant time."""

    def __init__(self):
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash each span. Spans must be non-empty, with non-decreasing `starts` and `ends`."""
        hashes = np.empty(len(starts), np.uint64)
        for offset in range(0, len(starts), _SPAN_BATCH_SIZE):
            batch = slice(offset, offset + _SPAN_BATCH_SIZE)
            begin = starts[batch] - starts[offset]
            end = ends[batch] - starts[offset]
            window = values[starts[offset] :][: end[-1]]
            self._reserve(len(window))
            sums = np.zeros(len(window) + 1, np.uint64)
            np.cumsum(window * self._powers[: len(window)], out=sums[1:])
            hashes[batch] = mixed(
                (sums[end] - sums[begin]) * self._inverse_powers[begin]
            )
        return hashes

    def _reserve(self, length: int) -> None:
        if length > len(self._powers):
            self._powers = np.cumprod(np.full(length + length // 4, GOLDEN_RATIO_64))
            self._inverse_powers = np.cumprod(
                np.full(len(self._powers), _GOLDEN_RATIO_64_INVERSE)
            )


def ngram_hashes(symbols: np.ndarray, max_length: int) -> np.ndarray:
    """Hash every n-gram of `symbols` for n from 1 to `max_length`."""
    hashes = [(symbols + GOLDEN_RATIO_64) * GOLDEN_RATIO_64]
    for length in range(2, max_length + 1):
        hashes.append((hashes[-1][:-1] + symbols[length - 1 :]) * GOLDEN_RATIO_64)
    return np.concatenate(hashes)
