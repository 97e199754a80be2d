"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spokeline.llm.training import sigmoid

_MAX_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. A leaf's child indices point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict log-odds with a level-by-level traversal, vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(rows, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    *,
    trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 5,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss and histogram-based split finding.

    `monotone_constraints` has one entry per feature: 1 makes the score non-decreasing in that
    feature, -1 non-increasing, and 0 unconstrained. With no training rows, the log-odds are 0.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        rows, np.array(monotone_constraints), learning_rate, min_leaf_rows
    )
    scores = np.full(len(labels), bias)
    roots = [builder.add_tree(labels, scores, depth) for _ in range(trees)]
    return Forest(
        *map(np.array, zip(*builder.nodes, strict=True)), np.array(roots), depth, bias
    )


class _TreeBuilder:
    def __init__(
        self,
        rows: np.ndarray,
        constraints: np.ndarray,
        learning_rate: float,
        min_leaf_rows: int,
    ):
        self._cuts = [_compute_bin_thresholds(column) for column in rows.T]
        binned = [
            thresholds.searchsorted(column)
            for thresholds, column in zip(self._cuts, rows.T)
        ]
        self._bins = np.column_stack(binned)
        self._directions = constraints
        self._rate = learning_rate
        self._min_leaf_rows = min_leaf_rows
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, labels: np.ndarray, scores: np.ndarray, depth: int) -> int:
        """Fit a tree to the residuals, update `scores` in place, and return the root index."""
        probs = sigmoid(scores)
        grad_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )

        def build_node(
            row_ids: np.ndarray, remaining_depth: int, lower: float, upper: float
        ) -> int:
            node = len(self.nodes)
            value = (
                self._rate
                * _optimal_leaf_value(grad_stats[:, row_ids].sum(axis=1), lower, upper)[
                    0
                ]
            )
            self.nodes.append((0, 0.0, node, node, value))
            split = remaining_depth and self._best_split(
                row_ids, grad_stats[:, row_ids], lower, upper
            )
            if not split:
                scores[row_ids] += value
                return node
            # For a constrained feature, bound both subtrees at the midpoint of the child values
            # so that later splits cannot violate monotonicity.
            feature, split_bin, midpoint = split
            halves = [(lower, midpoint), (midpoint, upper)]
            bounds = {1: halves, -1: halves[::-1], 0: [(lower, upper)] * 2}[
                self._directions[feature]
            ]
            left_mask = self._bins[row_ids, feature] <= split_bin
            left = build_node(row_ids[left_mask], remaining_depth - 1, *bounds[0])
            right = build_node(row_ids[~left_mask], remaining_depth - 1, *bounds[1])
            self.nodes[node] = (
                feature,
                self._cuts[feature][split_bin],
                left,
                right,
                0.0,
            )
            return node

        return build_node(np.arange(len(labels)), depth, -np.inf, np.inf)

    def _best_split(
        self, row_ids: np.ndarray, grad_stats: np.ndarray, lower: float, upper: float
    ) -> tuple[int, int, float] | None:
        bins = self._bins[row_ids].T
        histograms = np.array(
            [[np.bincount(b, stat, _MAX_BINS) for b in bins] for stat in grad_stats]
        )
        left = histograms.cumsum(axis=2)
        total = left[:, :, -1:]
        left_value, left_gain = _optimal_leaf_value(left, lower, upper)
        right_value, right_gain = _optimal_leaf_value(total - left, lower, upper)
        is_valid = np.minimum(left[2], (total - left)[2]) >= self._min_leaf_rows
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid,
            left_gain + right_gain - _optimal_leaf_value(total, lower, upper)[1],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 1e-9:
            return None
        return int(best[0]), int(best[1]), (left_value[best] + right_value[best]) / 2


def _optimal_leaf_value(
    grad_stats: np.ndarray, lower: float, upper: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step clipped to `[lower, upper]` and the resulting loss reduction."""
    residual = grad_stats[0]
    hessian = grad_stats[1] + _L2_PENALTY
    value = np.clip(residual / hessian, lower, upper)
    return value, residual * value - hessian * value**2 / 2


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return fewer than `_MAX_BINS` thresholds, each midway between adjacent distinct values.

    Half the candidates are quantiles and half are evenly spaced, so that a gap before a sparse
    tail also gets a threshold.
    """
    values = np.unique(column)
    if len(values) < 2:
        return values[:0]
    fractions = np.linspace(0, 1, _MAX_BINS // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(column, fractions), values[0] + fractions[1:] * np.ptp(values)]
    )
    lower_idx = (
        np.unique(values.searchsorted(candidates, "right").clip(1, len(values) - 1)) - 1
    )
    return (values[lower_idx] + values[lower_idx + 1]) / 2
