"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Chains are concatenated into one array and indexed by their start offsets. The emission score of a label at a
position is the sum of its feature weights, and each pair of adjacent labels adds a transition weight.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np

from marketsift.llm.tasks import sizes_to_offsets, concat_ranges

# Longer chains are split into blocks of this many positions, which are processed as one batch.
BLOCK_SIZE = 1024

# Computing a block's transfer matrix is cubic in the number of labels. Above this limit, splitting saves no time.
_MAX_LABELS_FOR_SPLIT = 32

# Maximum number of weights gathered per chunk, regardless of how many features a single item has.
_GATHERED = 1 << 24


class Posterior(NamedTuple):
    """Marginal label probabilities per position and expected transition counts per label pair."""

    marginals: np.ndarray
    transitions: np.ndarray


def _count_active_chains(lengths: np.ndarray) -> np.ndarray:
    """Count the chains that are still active at each time step."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def _evidence(scores: np.ndarray) -> np.ndarray:
    # In NumPy, an element-wise maximum across columns is much faster than reducing each short row.
    return np.exp(scores - reduce(np.maximum, scores.T)[:, None])


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the exact posterior for a batch of variable-length chains.

    Positions are packed in time-major order, with the longest chain first within each time step, so a single
    matrix multiplication advances all active chains.
    """
    lengths = np.diff(offsets)
    n_active = _count_active_chains(lengths)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    positions = starts[concat_ranges(np.zeros_like(n_active), n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    bounds = sizes_to_offsets(n_active).tolist()
    steps = list(zip(bounds, bounds[1:], bounds[2:]))

    emissions = _evidence(scores.take(positions, axis=0))
    exp_trans = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(exp_trans), 1), scores.dtype)
    alpha = emissions / (emissions @ ones)
    beta = np.ones_like(emissions)
    expected = np.zeros_like(exp_trans)
    for prev_start, start, stop in steps:
        forward = (
            alpha[prev_start : prev_start + stop - start]
            @ exp_trans
            * emissions[start:stop]
        )
        normalizer = forward @ ones
        alpha[start:stop] = forward / normalizer
        emissions[start:stop] /= normalizer
    for prev_start, start, stop in reversed(steps):
        backward = emissions[start:stop] * beta[start:stop]
        beta[prev_start : prev_start + stop - start] = backward @ exp_trans.T
        expected += alpha[prev_start : prev_start + stop - start].T @ backward

    marginals = np.empty_like(emissions)
    marginals[positions] = alpha * beta
    return Posterior(marginals / (marginals @ ones), expected * exp_trans)


def _transfer_matrices(
    scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, exp_trans: np.ndarray
) -> np.ndarray:
    """Compute each block's transfer matrix: the relative weight of all paths for each (first, last) label pair."""
    order = np.argsort(-lengths, kind="stable")
    starts, n_labels = starts[order], len(exp_trans)
    transfers = np.eye(n_labels)[:, :, None] * _evidence(scores[starts]).T
    for step, n_active in enumerate(_count_active_chains(lengths)[1:].tolist(), 1):
        forward = (
            exp_trans.T
            @ transfers[:, :, :n_active]
            * _evidence(scores.take(starts[:n_active] + step, axis=0)).T
        )
        transfers[:, :, :n_active] = forward / forward.sum(axis=(0, 1))
    return transfers.transpose(2, 0, 1)[np.argsort(order)]


def label_marginals(
    scores: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    block_size: int = BLOCK_SIZE,
) -> np.ndarray:
    """Compute the same exact marginals as ``forward_backward``, in far fewer steps for long chains.

    Long chains are split into blocks, each reduced to a transfer matrix, so the forward and backward messages advance
    one block per step. Adding the messages to a block's boundary scores lets it be treated as an independent chain.
    """
    block_counts = -(-np.diff(offsets) // block_size)
    if block_counts.max(initial=0) <= 1 or len(transitions) > _MAX_LABELS_FOR_SPLIT:
        return forward_backward(scores, offsets, transitions).marginals
    block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
    bounds = np.append(
        np.repeat(offsets[:-1], block_counts) + block_indices * block_size, offsets[-1]
    )
    split_ids = np.flatnonzero(np.repeat(block_counts > 1, block_counts))
    starts = bounds[split_ids]
    stops = bounds[split_ids + 1]
    exp_trans = np.exp(transitions - transitions.max(), dtype=np.float64)
    transfers = _transfer_matrices(scores, starts, stops - starts, exp_trans)
    successors = np.flatnonzero(block_indices[split_ids]).tolist()

    alpha, beta = np.ones((2, len(split_ids), len(exp_trans)))
    for i in successors:
        forward = alpha[i - 1] @ transfers[i - 1] @ exp_trans
        alpha[i] = forward / forward.sum()
    for i in reversed(successors):
        backward = exp_trans @ (transfers[i] @ beta[i])
        beta[i - 1] = backward / backward.sum()
    adjusted_scores = scores.copy()
    adjusted_scores[starts] += np.log(alpha)
    adjusted_scores[stops - 1] += np.log(beta)
    return forward_backward(adjusted_scores, bounds, transitions).marginals


class Features(NamedTuple):
    """Sparse features in CSR layout: concatenated feature ids and each item's start offset."""

    numbers: np.ndarray
    offsets: np.ndarray

    def take(self, items: np.ndarray) -> "Features":
        """Select the features of the items at the given indices."""
        sizes = np.diff(self.offsets)[items]
        return Features(
            self.numbers[concat_ranges(self.offsets[items], sizes)],
            sizes_to_offsets(sizes),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights per item and label. Every item must have at least one feature."""
        sums = np.zeros((len(self.offsets) - 1, weights.shape[1]), weights.dtype)
        chunk_size = _GATHERED // weights.shape[1]
        for start in range(0, len(self.numbers), chunk_size):
            chunk = weights.take(self.numbers[start : start + chunk_size], axis=0)
            low, high = np.searchsorted(self.offsets, [start + 1, start + len(chunk)])
            sums[low - 1 : high] += np.add.reduceat(
                chunk, np.maximum(self.offsets[low - 1 : high] - start, 0)
            )
        return sums


class CrfTrainer:
    """Maximizes the conditional likelihood of labelled chains using mini-batch AdaGrad with L2 regularization."""

    def __init__(
        self,
        n_features: int,
        n_labels: int,
        learning_rate: float,
        transition_rate: float,
        l2_penalty: float,
    ):
        self.weights = np.zeros((n_features, n_labels), np.float32)
        self.transitions = np.zeros((n_labels, n_labels), np.float32)
        self._squares, self._transition_squares = np.ones_like(
            self.weights
        ), np.ones_like(self.transitions)
        self._rate = learning_rate
        self._transition_rate = transition_rate
        self._penalty = l2_penalty

    def step(self, features: Features, offsets: np.ndarray, labels: np.ndarray) -> None:
        """Apply one AdaGrad update, using observed minus expected counts as the log-likelihood gradient."""
        posterior = forward_backward(
            features.scores(self.weights), offsets, self.transitions
        )
        residuals = (
            np.eye(len(self.transitions), dtype=np.float32)[labels]
            - posterior.marginals
        )
        feature_ids, inverse = np.unique(features.numbers, return_inverse=True)
        sizes = np.diff(features.offsets)
        gradient = np.stack(
            [
                np.bincount(inverse, np.repeat(residual, sizes))
                for residual in residuals.T
            ],
            axis=1,
        )
        gradient -= self._penalty * self.weights[feature_ids]
        self._squares[feature_ids] += gradient**2
        self.weights[feature_ids] += (
            self._rate * gradient / np.sqrt(self._squares[feature_ids])
        )

        successors = concat_ranges(offsets[:-1] + 1, np.diff(offsets) - 1)
        gradient = -posterior.transitions
        np.add.at(gradient, (labels[successors - 1], labels[successors]), 1)
        self._transition_squares += gradient**2
        self.transitions += (
            self._transition_rate * gradient / np.sqrt(self._transition_squares)
        )
