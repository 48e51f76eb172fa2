"""The forward-backward algorithm, vectorized over a batch of word sequences."""

import numpy as np

from reelmill.llm.batches import lengths_to_offsets, positions_within_lists


class ChainDistribution:
    """Linear-chain CRF distribution over the labels of concatenated word sequences.

    `scores` has one row per word and one column per label, and `lengths` gives the word count of each sequence.
    `transitions[a, b]` is the score of a transition from label a to label b.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        self._steps = positions_within_lists(lengths)
        self._passage = np.exp(transitions - transitions.max()).astype(np.float32)
        self._evidence = np.exp(
            scores - scores.max(axis=1, keepdims=True), dtype=np.float32
        )

        # Pack the words by time step, longest sequence first, so that one slice advances all sequences.
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        offsets = lengths_to_offsets(np.bincount(self._steps))
        packed_indices = offsets[self._steps] + np.repeat(rank, lengths)
        emissions = np.empty_like(self._evidence)
        emissions[packed_indices] = self._evidence
        step_slices = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                offsets.tolist(), offsets[1:].tolist(), offsets[2:].tolist()
            )
        ]

        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        for prev, curr in step_slices:
            forward[curr] = _normalize_rows(
                forward[prev] @ self._passage * emissions[curr]
            )
        for prev, curr in reversed(step_slices):
            backward[prev] = _normalize_rows(
                backward[curr] * emissions[curr] @ self._passage.T
            )
        self._forward = forward[packed_indices]
        self._backward = backward[packed_indices]

    def marginals(self) -> np.ndarray:
        """Return each word's marginal label probabilities, given its whole sequence."""
        return _normalize_rows(self._forward * self._backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        non_initial = np.flatnonzero(self._steps)
        alpha = self._forward[non_initial - 1]
        beta = self._backward[non_initial] * self._evidence[non_initial]
        normalizers = (alpha @ self._passage * beta).sum(axis=1, keepdims=True)
        return (alpha / normalizers).T @ beta * self._passage


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.add.reduce(matrix, axis=1, keepdims=True)
