"""Gradient-boosted trees and isotonic calibration, fitted on a bounded sample and applied inside Spark tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    # L2 regularization, added to each leaf's Hessian sum. It shrinks the values of leaves with few rows.
    ridge: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one tree per row of each array.

    Node 1 is the root, and the children of node ``n`` are ``2n`` and ``2n + 1``.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> BoostedTrees:
        """Minimize logistic loss with Newton steps and histogram splits (Friedman, 2001; Chen and Guestrin, 2016).

        The model has no trees unless both classes are present. With no training rows, it predicts a probability of 0.5.
        """
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        shape = params.trees if 0 < labels.sum() < len(labels) else 0, 1 << params.depth
        model = cls(prior, np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        if not len(model.leaves):
            return model

        edges = np.array([_compute_bin_edges(column) for column in x.T])
        bins = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, x.T)
            ]
        )
        margins = np.full(len(x), prior)
        row_indices = np.arange(len(x))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probs = logistic(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(x), np.int64)
            for num_nodes in (1 << level for level in range(params.depth)):
                feature, split_bin = _find_best_splits(
                    bins, nodes, num_nodes, residuals, hessians, params.ridge
                )
                (
                    features[num_nodes : 2 * num_nodes],
                    thresholds[num_nodes : 2 * num_nodes],
                ) = (feature, edges[feature, split_bin])
                nodes = 2 * nodes + (
                    bins[feature[nodes], row_indices] > split_bin[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, weights, len(leaves))
                for weights in (residuals, hessians)
            )
            leaves[:] = (
                params.learning_rate * residual_sum / (hessian_sum + params.ridge)
            )
            margins += leaves[nodes]
        return model

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row."""
        margins = np.full(len(x), self.prior)
        row_indices = np.arange(len(x))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(x), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    x[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - len(leaves)]
        return margins


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression: the non-decreasing map from scores to positive rates that minimizes squared error."""

    scores: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm (PAVA)."""
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for score, positives, count in zip(
            unique_scores, np.bincount(inverse, labels, len(unique_scores)), counts
        ):
            min_score = score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_score, score, positives, count))
        pool_stats = np.array(pools or [(0, 0, 0, 1)], np.float64)
        return cls(
            pool_stats[:, :2].ravel(), (pool_stats[:, 2] / pool_stats[:, 3]).repeat(2)
        )

    def calibrate(self, scores: np.ndarray) -> np.ndarray:
        """Map scores to probabilities, interpolating linearly between pools and clamping outside the fitted range.

        Returns zeros if the calibrator was fitted on no rows.
        """
        return np.interp(scores, self.scores, self.shares).clip(0, 1)


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows, keeping those with the lowest hash of ``key``, whose values must be distinct.

    Rows are prefiltered by hash, so the tasks together send little more data to the final sort than is kept.
    """
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / (1 << 53)
    return (
        df.filter(uniform_hash * df.count() < 2 * limit + 100)
        .orderBy(uniform_hash, key)
        .limit(limit)
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges, placed midway between adjacent distinct values.

    Half come from quantiles of the rows and half from quantiles of the distinct values, so rare values get bins too.
    """
    values = np.unique(column)
    quantile_levels = np.linspace(0, 1, BINS // 2 - 1, endpoint=False)
    quantiles = np.concatenate(
        [
            np.quantile(data, quantile_levels, method="lower")
            for data in (column, values)
        ]
    )
    indices = (
        np.arange(len(values))
        if len(values) <= BINS
        else np.unique(np.searchsorted(values, quantiles))
    )
    indices = indices[indices < len(values) - 1]
    return np.pad(
        (values[indices] + values[indices + 1]) / 2,
        (0, BINS - len(indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child. Bin ``BINS - 1`` means no split."""
    hist_indices = nodes * BINS + bins
    left_residual, left_hessian = (
        np.array(
            [
                np.bincount(indices, weights, num_nodes * BINS)
                for indices in hist_indices
            ]
        )
        .reshape(-1, num_nodes, BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (left_hessian + ridge) + right_residual**2 / (
        right_hessian + ridge
    )
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), BINS
    )
