"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

It labels whole segments rather than single tokens, so features can describe an entire entity, such
as its shape, digit count or checksum. Each non-entity token is a segment with a score of zero.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Label for non-entity tokens. It is the last label index, after all entity types.
_OUTSIDE = -1

# (candidate index in the lattice, entity type index)
Segment = tuple[int, int]


class Lattice(NamedTuple):
    """Candidate segments for a sequence of length `tokens`, sorted by their exclusive `ends`.

    `features` holds one row of feature indices per candidate.
    """

    tokens: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    def ending_at(self) -> list[slice]:
        """Return the slice of candidates that end at each token boundary."""
        bounds = np.searchsorted(self.ends, np.arange(self.tokens + 2)).tolist()
        return list(map(slice, bounds, bounds[1:]))


class SemiCRF(NamedTuple):
    """Model parameters: `weights` per feature and entity type, and `transitions` between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, n_kinds: int) -> "SemiCRF":
        return cls(
            np.zeros((n_features, n_kinds)), np.zeros((n_kinds + 1, n_kinds + 1))
        )

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entities on the Viterbi path in order, decoding bounds and types jointly."""
        scores = self._scores(lattice)
        ending_at = lattice.ending_at()
        alpha_end, alpha_start = self._forward(lattice, scores, np.maximum)
        segments = []
        pos = lattice.tokens
        label = _OUTSIDE
        while pos > 0:
            label = int(np.argmax(alpha_end[pos] + self.transitions[:, label]))
            if label == scores.shape[1]:
                pos -= 1
                continue
            candidates = ending_at[pos]
            path_scores = (
                alpha_start[lattice.starts[candidates], label]
                + scores[candidates, label]
            )
            best = candidates.start + int(np.argmax(path_scores))
            segments.append((best, label))
            pos = lattice.starts[best]
        return segments[::-1]

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals per candidate and entity type, and expected transition counts."""
        scores = self._scores(lattice)
        ending_at = lattice.ending_at()
        alpha_end, alpha_start = self._forward(lattice, scores, np.logaddexp)
        # Backward log scores per boundary, given the label that ends or starts there.
        beta_end = np.empty_like(alpha_end)
        beta_start = np.full_like(alpha_end, -np.inf)
        beta_start[-1, _OUTSIDE] = 0
        for pos in range(lattice.tokens, 0, -1):
            beta_end[pos] = np.logaddexp.reduce(
                self.transitions + beta_start[pos], axis=1
            )
            beta_start[pos - 1, _OUTSIDE] = beta_end[pos, _OUTSIDE]
            starts = lattice.starts[ending_at[pos]]
            suffix_scores = scores[ending_at[pos]] + beta_end[pos, :-1]
            beta_start[starts, :-1] = np.logaddexp(
                beta_start[starts, :-1], suffix_scores
            )

        log_z = alpha_start[-1, _OUTSIDE]
        segment_scores = (
            alpha_start[lattice.starts, :-1] + scores + beta_end[lattice.ends, :-1]
        )
        transition_scores = (
            alpha_end[:, :, None] + self.transitions + beta_start[:, None, :]
        )
        return np.exp(segment_scores - log_z), np.exp(transition_scores - log_z).sum(
            axis=0
        )

    def improved(
        self, examples: Iterable[tuple[Lattice, list[Segment]]], learning_rate: float
    ) -> "SemiCRF":
        """Return a new model after one log-likelihood gradient ascent step per labelled example."""
        model = SemiCRF(self.weights.copy(), self.transitions.copy())
        for lattice, gold_segments in examples:
            segment_grad, transition_grad = model.expectations(lattice)
            for segment in gold_segments:
                segment_grad[segment] -= 1
            labels = _label_sequence(lattice, gold_segments)
            np.subtract.at(transition_grad, (labels[:-1], labels[1:]), 1)
            np.subtract.at(
                model.weights,
                lattice.features,
                learning_rate * segment_grad[:, None, :],
            )
            model.transitions[:] -= learning_rate * transition_grad / lattice.tokens
        return model

    def _scores(self, lattice: Lattice) -> np.ndarray:
        return sum(self.weights.take(indices, axis=0) for indices in lattice.features.T)

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, reduce_op: np.ufunc
    ) -> tuple:
        """Return forward scores per boundary, indexed by the ending and by the starting label."""
        alpha_end = np.full((lattice.tokens + 1, len(self.transitions)), -np.inf)
        alpha_start = np.empty_like(alpha_end)
        for pos, candidates in enumerate(lattice.ending_at()):
            alpha_end[pos, _OUTSIDE] = alpha_start[pos - 1, _OUTSIDE] if pos else 0
            if candidates.start < candidates.stop:
                path_scores = (
                    alpha_start[lattice.starts[candidates], :-1] + scores[candidates]
                )
                alpha_end[pos, :-1] = reduce_op.reduce(path_scores)
            alpha_start[pos] = reduce_op.reduce(
                alpha_end[pos, :, None] + self.transitions
            )
        return alpha_end, alpha_start


def _label_sequence(lattice: Lattice, segments: list[Segment]) -> list[int]:
    """Return a segmentation's labels in order, padded with an outside label at each end."""
    labels, pos = [_OUTSIDE], 0
    for candidate, kind in segments:
        labels += [_OUTSIDE] * (lattice.starts[candidate] - pos) + [kind]
        pos = lattice.ends[candidate]
    return labels + [_OUTSIDE] * (lattice.tokens - pos + 1)
