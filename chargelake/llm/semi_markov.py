"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into segments: single outside (non-entity) tokens and entities of bounded length.
Each entity is scored from span-level features and the previous label, and dynamic programming over
segment end positions chooses all boundaries and labels jointly.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# For each token, the candidate segments ending there, as (length in tokens, features). All have the same feature count.
Lattice = Iterable[Sequence[tuple[int, Sequence[str]]]]

# (label, start token index, exclusive end token index)
Entity = tuple[str, int, int]

OUTSIDE_LABEL = 0

_IMPOSSIBLE_SCORE = -1e4
_BATCH_SIZE = 32


@dataclass(frozen=True)
class SegmentModel:
    """Feature weights per label and label transition weights. Feature id 0 is reserved for unknown features."""

    labels: list[str | None]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Lattice, Sequence[Entity]]],
        epochs: int = 8,
        learning_rate: float = 0.3,
    ) -> "SegmentModel":
        """Maximise the conditional likelihood with AdaGrad. Every entity must be a candidate in its lattice."""
        labels = [
            None,
            *sorted({label for _, entities in examples for label, _, _ in entities}),
        ]
        feature_counts = Counter()
        for lattice, _ in examples:
            feature_counts.update(
                {
                    name
                    for candidates in lattice
                    for _, names in candidates
                    for name in names
                }
            )
        features = {
            name: i
            for i, name in enumerate(
                sorted(name for name in feature_counts if feature_counts[name] > 1), 1
            )
        }
        model = cls(
            labels,
            features,
            np.zeros((len(features) + 1, len(labels))),
            np.zeros((len(labels),) * 2),
        )

        by_length = sorted(
            (example for example in examples if any(example[0])),
            key=lambda example: len(example[0]),
        )
        batches = [
            _Batch(model, by_length[start : start + _BATCH_SIZE])
            for start in range(0, len(by_length), _BATCH_SIZE)
        ]
        parameters = (model.weights, model.transitions)
        squared_grad_sums = [np.ones_like(param) for param in parameters]
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for i in rng.permutation(len(batches)):
                for param, gradient, squared_grad_sum in zip(
                    parameters, batches[i].gradients(model), squared_grad_sums
                ):
                    squared_grad_sum += gradient**2
                    param += learning_rate * gradient / np.sqrt(squared_grad_sum)
        return model

    def feature_ids(
        self, candidates: Sequence[tuple[int, Sequence[str]]]
    ) -> list[list[int]]:
        return [
            [self.features.get(name, 0) for name in names] for _, names in candidates
        ]

    def decode(self, lattice: Lattice) -> list[Entity]:
        """Return the entities of the best segmentation using Viterbi decoding.

        The path starts and ends in the outside state. The lattice is iterated only once.
        """
        num_labels = len(self.labels)
        entry_scores = [self.transitions[OUTSIDE_LABEL]]
        backpointers = [np.full(num_labels, OUTSIDE_LABEL)]
        lengths = [None]
        for end, candidates in enumerate(lattice, 1):
            best_scores = np.full(num_labels, -np.inf)
            best_lengths = np.ones(num_labels, int)
            if candidates:
                sizes = np.array([size for size, _ in candidates])
                scores = self.weights[self.feature_ids(candidates)].sum(axis=1) + [
                    entry_scores[end - size] for size in sizes
                ]
                best_scores = scores.max(axis=0)
                best_lengths = sizes[scores.argmax(axis=0)]
            best_scores[OUTSIDE_LABEL], best_lengths[OUTSIDE_LABEL] = (
                entry_scores[-1][OUTSIDE_LABEL],
                1,
            )
            next_scores = best_scores[:, None] + self.transitions
            entry_scores.append(next_scores.max(axis=0))
            backpointers.append(next_scores.argmax(axis=0))
            lengths.append(best_lengths)

        entities, end, label = [], len(lengths) - 1, OUTSIDE_LABEL
        while end:
            label = backpointers[end][label]
            start = end - int(lengths[end][label])
            if label != OUTSIDE_LABEL:
                entities.append((self.labels[label], start, end))
            end = start
        return entities[::-1]


class _Batch:
    """A batch of lattices as arrays indexed by (example, last token, length - 1, label), padded with outside tokens."""

    def __init__(
        self, model: SegmentModel, examples: Sequence[tuple[Lattice, Sequence[Entity]]]
    ):
        entries = [
            (row, *entry)
            for row, (lattice, _) in enumerate(examples)
            for entry in enumerate(lattice)
        ]
        self.places = tuple(
            np.array(
                [
                    (row, pos, size - 1)
                    for row, pos, candidates in entries
                    for size, _ in candidates
                ]
            ).T
        )
        self.features = np.array(
            [
                ids
                for _, _, candidates in entries
                for ids in model.feature_ids(candidates)
            ]
        )
        num_tokens = max(pos for _, pos, _ in entries) + 2
        num_labels = len(model.labels)
        self.shape = (len(examples), num_tokens, self.places[2].max() + 1, num_labels)

        true_segment_mask = np.zeros(self.shape)
        self.true_transitions = np.zeros((num_labels, num_labels))
        for row, (_, entities) in enumerate(examples):
            path = [OUTSIDE_LABEL] * num_tokens
            for label, start, end in sorted(entities, key=lambda entity: -entity[1]):
                path[start:end] = [model.labels.index(label)]
                true_segment_mask[row, end - 1, end - start - 1, path[start]] = 1
            np.add.at(self.true_transitions, ([OUTSIDE_LABEL, *path[:-1]], path), 1)
        self.true_segments = true_segment_mask[self.places]

    def gradients(self, model: SegmentModel) -> tuple[np.ndarray, np.ndarray]:
        """Compute feature and transition gradients (observed minus expected counts) using forward-backward."""
        batch_size, num_tokens, max_length, num_labels = self.shape
        scores = np.full(self.shape, _IMPOSSIBLE_SCORE)
        scores[self.places] = model.weights[self.features].sum(axis=1)
        scores[..., OUTSIDE_LABEL] = _IMPOSSIBLE_SCORE
        scores[:, :, 0, OUTSIDE_LABEL] = 0

        entry_scores = np.full(
            (batch_size, max_length + num_tokens, num_labels), _IMPOSSIBLE_SCORE
        )
        entry_scores[:, max_length - 1] = model.transitions[OUTSIDE_LABEL]
        length_probs, label_probs = [], []
        for pos in range(num_tokens):
            end_scores, probs = _logsumexp_and_softmax(
                scores[:, pos] + entry_scores[:, pos : pos + max_length][:, ::-1]
            )
            length_probs.append(probs)
            entry_scores[:, max_length + pos], probs = _logsumexp_and_softmax(
                end_scores[:, :, None] + model.transitions
            )
            label_probs.append(probs)

        entry_probs = np.zeros_like(entry_scores)
        segment_probs = np.zeros(self.shape)
        expected_transitions = np.zeros_like(model.transitions)
        end_probs = np.eye(num_labels)[[OUTSIDE_LABEL] * batch_size]
        for pos in reversed(range(num_tokens)):
            if pos < num_tokens - 1:
                pair_probs = label_probs[pos] * entry_probs[:, max_length + pos, None]
                expected_transitions = expected_transitions + pair_probs.sum(axis=0)
                end_probs = pair_probs.sum(axis=2)
            segment_probs[:, pos] = length_probs[pos] * end_probs[:, None]
            entry_probs[:, pos : pos + max_length] += segment_probs[:, pos, ::-1]
        expected_transitions[OUTSIDE_LABEL] += entry_probs[:, max_length - 1].sum(
            axis=0
        )

        feature_gradient = np.zeros_like(model.weights)
        np.add.at(
            feature_gradient,
            self.features,
            (self.true_segments - segment_probs[self.places])[:, None],
        )
        feature_gradient[0] = feature_gradient[:, OUTSIDE_LABEL] = 0
        return feature_gradient, self.true_transitions - expected_transitions


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of `scores` along axis 1."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(scores - max_scores, -60))
    exp_sum = exp_scores.sum(axis=1, keepdims=True)
    return (max_scores + np.log(exp_sum))[:, 0], exp_scores / exp_sum
