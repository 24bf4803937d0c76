"""Gradient-boosted decision trees for binary classification, small enough to serialize in a task closure.

The trees are symmetric (oblivious): all nodes at a level split on the same feature and threshold, so a tree is
evaluated on a whole batch with one comparison per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 16


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Each tree stores one `(feature, threshold)` split per level and its leaf values."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample from `features` of shape `(n_features, n_samples)`."""
        scores = np.zeros(features.shape[1])
        for splits, leaf_values in self.trees:
            leaves = np.zeros(features.shape[1], np.uint8)
            for feature, threshold in splits:
                leaves += leaves + (features[feature] > threshold)
            scores += leaf_values.take(leaves)
        return scores

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 120,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Train by minimizing the logistic loss with Newton steps, using histogram-based split finding."""
        quantiles = np.quantile(
            features, np.arange(_N_BINS - 1) / (_N_BINS - 1), axis=1, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(quantiles, features)
            ],
            np.uint8,
        )
        rng = np.random.default_rng(0)
        scores = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-scores))
            # Importance sampling: downsample well-predicted examples and reweight by inverse sampling probability.
            sampling_probs = (3 * np.abs(labels - probs)).clip(0.02, 1)
            sample_indices = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            gradients, hessians = ((labels - probs) / sampling_probs)[sample_indices], (
                probs * (1 - probs) / sampling_probs
            )[sample_indices]
            sampled_bins, leaves, splits = (
                bins[:, sample_indices],
                np.zeros(len(sample_indices), np.int64),
                [],
            )
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    sampled_bins, leaves, 2**level, gradients, hessians
                )
                splits.append((feature, float(quantiles[feature, split_bin])))
                leaves = 2 * leaves + (sampled_bins[feature] > split_bin)
            grad_sums, hess_sums = (
                np.bincount(leaves, weights, 2**depth)
                for weights in (gradients, hessians)
            )
            trees.append((splits, learning_rate * grad_sums / (hess_sums + 1)))
            scores += cls(trees[-1:]).log_odds(features)
        return cls(trees)


def _find_best_split(
    bins: np.ndarray,
    leaves: np.ndarray,
    n_leaves: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and the last left-side bin of the split with the highest total gain across all leaves."""
    histogram_indices = leaves * _N_BINS + bins
    grad_sums, hess_sums = (
        np.array(
            [np.bincount(row, weights, n_leaves * _N_BINS) for row in histogram_indices]
        )
        .reshape(-1, n_leaves, _N_BINS)
        .cumsum(2)
        for weights in (gradients, hessians)
    )
    gains = grad_sums**2 / (hess_sums + 1) + (
        grad_sums[..., -1:] - grad_sums
    ) ** 2 / (hess_sums[..., -1:] - hess_sums + 1)
    return divmod(int(gains.sum(axis=1)[:, :-1].argmax()), _N_BINS - 1)
