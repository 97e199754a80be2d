"""Train small models on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.runtime import repartition_across_cores

MAX_TRAINING_ROWS = 10_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct texts of any length, with an integer `label` and a `digest`.

    Sampling is deterministic, based on a hash of `doc_id`. Rows with a null id, text or label are
    dropped, and a text with multiple labels gets the lowest one.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("long").alias("label")
    ).dropna()
    min_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    matched_labels = min_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", "text").dropna()
    grouped_by_doc = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    hashed = grouped_by_doc.agg(F.min("text").alias("text")).withColumn(
        "digest", F.sha2("text", 256)
    )
    deduplicated = hashed.groupBy("digest").agg(
        F.min("text").alias("text"), F.min("label").alias("label")
    )
    return repartition_across_cores(deduplicated, "digest")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.count)

    def only(self, mask: np.ndarray) -> "SparseRows":
        """Return a matrix with the same rows, keeping only the entries selected by `mask`."""
        return SparseRows(
            self.count, self.rows[mask], self.columns[mask], self.values[mask]
        )


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `P(level > k) = sigmoid(features @ weights - thresholds[k])` with an L2 penalty.

    `levels` must be consecutive integers from 0; with two levels this is logistic regression.
    Thresholds stay ordered because all but the first are parameterized as log increments.
    """
    weights = np.zeros(n_features)
    n_thresholds = int(levels.max(initial=0))
    if not n_thresholds:
        return weights, np.zeros(0)
    active_cols, columns = np.unique(features.columns, return_inverse=True)
    active_features = SparseRows(
        features.count, features.rows, columns, features.values
    )

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds].clip(max=30))])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[n_thresholds:]
        edges = np.array([-np.inf, *compute_thresholds(params), np.inf])
        scores = active_features.times(coefs)
        lower = edges[levels] - scores
        upper = edges[levels + 1] - scores
        # P(level) = sigmoid(upper) * sigmoid(-lower) * gap_factor is numerically stable in the tails.
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = 1 / gap_factor - 1 + sigmoid(lower)
        grad_edges = np.bincount(levels + 1, grad_upper) + np.bincount(
            levels, grad_lower, n_thresholds + 2
        )
        grad_gaps = np.cumsum(grad_edges[n_thresholds:0:-1])[::-1] * [
            1,
            *np.diff(edges[1:-1]),
        ]
        grad_terms = (grad_upper + grad_lower)[
            active_features.rows
        ] * active_features.values
        grad_coefs = penalty * coefs - np.bincount(
            columns, grad_terms, len(active_cols)
        )
        return loss + penalty / 2 * coefs @ coefs, np.concatenate(
            [grad_gaps, grad_coefs]
        )

    best_params = _minimize_lbfgs(
        loss_and_gradient, np.zeros(n_thresholds + len(active_cols))
    )
    weights[active_cols] = best_params[n_thresholds:]
    return weights, compute_thresholds(best_params)


def fit_logistic(
    features: SparseRows,
    target_probs: np.ndarray,
    prior: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit `sigmoid(features @ weights)` to `target_probs`, with L2 `penalties` toward `prior`."""
    active_cols, columns = np.unique(features.columns, return_inverse=True)
    active_features = SparseRows(
        features.count, features.rows, columns, features.values
    )

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        scores = active_features.times(coefs)
        delta = coefs - prior[active_cols]
        loss = (
            np.sum(np.logaddexp(0, scores) - target_probs * scores)
            + penalties[active_cols] @ delta**2 / 2
        )
        grad_terms = (sigmoid(scores) - target_probs)[
            active_features.rows
        ] * active_features.values
        return (
            loss,
            np.bincount(columns, grad_terms, len(active_cols))
            + penalties[active_cols] * delta,
        )

    weights = prior.copy()
    weights[active_cols] = _minimize_lbfgs(loss_and_gradient, prior[active_cols])
    return weights


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until relative improvement is within `tolerance`."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if not improvement > tolerance * max(loss, 1):
            return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        vector = vector + step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector
