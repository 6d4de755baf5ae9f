"""Gradient-boosted decision trees for binary classification on binned integer features in ``[0, N_BINS)``."""

from dataclasses import dataclass

import numpy as np

from gistmill.llm.logistic import sigmoid

N_BINS = 64

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per row. A sample goes right if its feature exceeds the threshold."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.3,
    ):
        """Grow each tree level by level using the gradient and Hessian of the log loss (Chen and Guestrin, 2016)."""
        model = cls(
            *np.zeros((2, trees, 1 << depth), np.int64), np.zeros((trees, 1 << depth))
        )
        margins = np.zeros(len(samples))
        row_indexes = np.arange(len(samples))
        bins = np.arange(samples.shape[1]) * N_BINS + samples
        for features, thresholds, leaves in zip(
            model.features, model.limits, model.leaves
        ):
            probs, nodes = sigmoid(margins), np.ones(len(samples), np.int64)
            grad, hess = labels - probs, probs * (1 - probs)
            for n_nodes in 1 << np.arange(depth):
                level = slice(n_nodes, 2 * n_nodes)
                features[level], thresholds[level] = _find_best_splits(
                    bins, nodes - n_nodes, n_nodes, grad, hess
                )
                nodes = 2 * nodes + (
                    samples[row_indexes, features[nodes]] > thresholds[nodes]
                )
            nodes -= len(leaves)
            grad_sum, hess_sum = (
                np.bincount(nodes, values, len(leaves)) for values in (grad, hess)
            )
            leaves[:] = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
            margins += leaves[nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each sample."""
        log_odds = np.zeros(len(samples))
        row_indexes = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.limits, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_indexes, features[nodes]] > thresholds[nodes]
                )
            log_odds += leaves[nodes - len(leaves)]
        return log_odds


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
):
    """Find the best feature and threshold for each node in a level, building all feature histograms at once."""
    n_features = bins.shape[1]
    shape = n_nodes, n_features, N_BINS
    hist_indexes = (bins + nodes[:, None] * n_features * N_BINS).ravel()
    cum_grad, cum_hess = (
        np.bincount(hist_indexes, np.repeat(values, n_features), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (grad, hess)
    )
    gain = cum_grad**2 / (cum_hess + _L2_PENALTY) + (
        cum_grad[..., -1:] - cum_grad
    ) ** 2 / (cum_hess[..., -1:] - cum_hess + _L2_PENALTY)
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), N_BINS)
