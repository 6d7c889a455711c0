"""A semi-Markov conditional random field, which labels whole segments instead of single tokens.

See Sarawagi and Cohen, "Semi-Markov conditional random fields for information extraction" (2004).
Label 0 means "outside" and is valid only for single-token segments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = 0


class Segment(NamedTuple):
    """The token span `[start, end)` and its segment-level features."""

    start: int
    end: int
    features: Sequence[str]


class Lattice:
    """Candidate segments of a sequence, sorted by end. Must include every single-token segment."""

    def __init__(self, segments: Sequence[Segment], feature_ids: dict[str, int]):
        self.starts = np.array([segment.start for segment in segments])
        self.ends = np.array([segment.end for segment in segments])
        self.size = segments[-1].end
        bounds = np.searchsorted(
            self.ends, np.arange(self.size + 1), side="right"
        ).tolist()
        self.by_end = list(enumerate(map(slice, bounds, bounds[1:]), 1))
        feature_names = chain.from_iterable(segment.features for segment in segments)
        self.features = np.array([feature_ids.get(name, -1) for name in feature_names])
        self.counts = np.array([len(segment.features) for segment in segments])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the score of every (segment, label) pair."""
        scores = np.add.reduceat(
            weights[self.features], np.cumsum(self.counts) - self.counts
        )
        scores[self.ends - self.starts > 1, OUTSIDE_LABEL] = -np.inf
        return scores


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF model. `weights` has one row per feature and a final zero row for unknown ones."""

    numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, combine: np.ufunc
    ) -> tuple:
        """Compute forward scores for ending and starting a segment at each position and label."""
        alpha_end = np.zeros((lattice.size + 1, len(self.transitions)))
        alpha_start = np.zeros_like(alpha_end)
        alpha_start[0] = self.transitions[OUTSIDE_LABEL]
        for end, rows in lattice.by_end:
            alpha_end[end] = combine.reduce(
                alpha_start[lattice.starts[rows]] + scores[rows]
            )
            alpha_start[end] = combine.reduce(
                alpha_end[end, :, None] + self.transitions
            )
        return alpha_end, alpha_start

    def decode(self, segments: Sequence[Segment]) -> list[tuple[int, int, int]]:
        """Return `(start, end, label)` for each entity on the highest-scoring (Viterbi) path."""
        lattice = Lattice(segments, self.numbers)
        scores = lattice.scores(self.weights)
        alpha_end, alpha_start = self._forward(lattice, scores, np.maximum)
        entities = []
        end = lattice.size
        label = int(alpha_end[-1].argmax())
        while end:
            rows = lattice.by_end[end - 1][1]
            starts = lattice.starts[rows]
            start = int(
                starts[(alpha_start[starts, label] + scores[rows, label]).argmax()]
            )
            if label != OUTSIDE_LABEL:
                entities.append((start, end, label))
            end = start
            label = int((alpha_end[start] + self.transitions[:, label]).argmax())
        return entities[::-1]

    def marginals(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return (segment, label) probabilities and expected transition counts (forward-backward)."""
        scores = lattice.scores(self.weights)
        alpha_end, alpha_start = self._forward(lattice, scores, np.logaddexp)
        log_z = np.logaddexp.reduce(alpha_end[-1])
        beta_end = np.zeros_like(alpha_end)
        beta_start = np.full_like(alpha_end, -np.inf)
        for end, rows in reversed(lattice.by_end):
            if end < lattice.size:
                beta_end[end] = np.logaddexp.reduce(
                    self.transitions + beta_start[end], 1
                )
            starts = lattice.starts[rows]
            backward_scores = scores[rows] + beta_end[end]
            beta_start[starts] = np.logaddexp(beta_start[starts], backward_scores)
        alpha_end[0, OUTSIDE_LABEL + 1 :] = -np.inf
        transition_scores = (
            alpha_end[:, :, None] + self.transitions + beta_start[:, None, :]
        )
        segment_scores = alpha_start[lattice.starts] + scores + beta_end[lattice.ends]
        return np.exp(segment_scores - log_z), np.exp(transition_scores - log_z).sum(
            axis=0
        )


def fit(
    examples: Sequence[tuple[Sequence[Segment], Sequence[tuple[int, int]]]],
    num_labels: int,
    epochs: int = 3,
    learning_rate: float = 0.5,
) -> SemiCrf:
    """Train a model by maximizing the conditional likelihood with AdaGrad.

    Each example pairs its candidate segments with the gold path, given as `(segment index, label)`
    tuples in text order.
    """
    feature_names = sorted(
        {
            name
            for segments, _ in examples
            for segment in segments
            for name in segment.features
        }
    )
    feature_ids = {name: index for index, name in enumerate(feature_names)}
    model = SemiCrf(
        feature_ids,
        np.zeros((len(feature_names) + 1, num_labels)),
        np.zeros((num_labels, num_labels)),
    )
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    training_data = [
        (Lattice(segments, feature_ids), *np.array(path).T)
        for segments, path in examples
    ]
    for lattice, gold_segments, gold_labels in training_data * epochs:
        segment_grad, transition_grad = model.marginals(lattice)
        segment_grad[gold_segments, gold_labels] -= 1
        np.subtract.at(
            transition_grad,
            (np.append(OUTSIDE_LABEL, gold_labels[:-1]), gold_labels),
            1,
        )
        active_features, inverse = np.unique(lattice.features, return_inverse=True)
        weight_grad = np.zeros((len(active_features), num_labels))
        np.add.at(weight_grad, inverse, np.repeat(segment_grad, lattice.counts, axis=0))
        weight_grad_sq[active_features] += weight_grad**2
        model.weights[active_features] -= (
            learning_rate * weight_grad / np.sqrt(weight_grad_sq[active_features])
        )
        transition_grad_sq += transition_grad**2
        model.transitions[:] -= (
            learning_rate * transition_grad / np.sqrt(transition_grad_sq)
        )
    return model
