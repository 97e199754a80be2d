"""Z-score standardization and multi-start k-means.

MLlib fits one start at a time, so ten starts for each of seven values of k would scan the data over
a thousand times. Here all starts share each scan, during both initialization and Lloyd's algorithm.
"""

import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.runtime import materialize, get_parallelism

SEED = 42
NUM_STARTS = 10
MAX_ITERATIONS = 300

# A start has converged once updating its centres reduces its cost by at most this fraction.
TOLERANCE = 1e-4

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class ConvergenceWarning(UserWarning):
    """Some k-means starts did not converge within the iteration limit."""


@dataclass(frozen=True)
class Clustering:
    """A k-means fit, with sorted centres and the within-cluster sum of squares as `cost`."""

    centres: np.ndarray
    cost: float
    converged: bool = True

    def assign(self, features: Sequence[str]) -> Column:
        """Return the zero-based index of the centre nearest to each row."""
        vector = F.array(*features)

        def squared_distance(centre: np.ndarray) -> Column:
            squares = F.zip_with(
                vector, F.lit(centre.tolist()), lambda a, b: (a - b) * (a - b)
            )
            return F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)

        candidates = [
            F.struct(
                squared_distance(centre).alias("gap"), F.lit(index).alias("cluster")
            )
            for index, centre in enumerate(self.centres)
        ]
        return F.array_min(F.array(*candidates))["cluster"]


def standardize(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add z-score columns, using the population standard deviation.

    `features` maps each output column to its source column. A constant column scores 0.
    """
    stat_exprs = [
        F.struct(
            F.avg(source), F.stddev_pop(source), F.min(source) < F.max(source)
        ).alias(name)
        for name, source in features.items()
    ]
    stats = df.agg(*stat_exprs).first()

    def z_score(name: str) -> Column:
        mean, stddev, varies = stats[name]
        return (
            (F.col(features[name]) - mean) / stddev if varies and stddev else F.lit(0.0)
        )

    return df.withColumns({name: z_score(name) for name in features})


def fit_kmeans(
    df: DataFrame, features: Sequence[str], k_values: Sequence[int], **options: int
) -> dict[int, Clustering]:
    """For each k, return the lowest-cost fit from `fit_starts` with at most k centres."""
    fits = fit_starts(df, features, k_values, **options)
    return {
        k: min(
            (fit for fit in fits if len(fit.centres) <= k),
            key=lambda fit: np.float32(fit.cost),
        )
        for k in k_values
    }


def fit_starts(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seed: int = SEED,
    starts: int = NUM_STARTS,
    max_passes: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run k-means `starts` times for each k, initializing and fitting on the full dataset.

    The result does not depend on partitioning. Starts that have not converged after `max_passes`
    are returned with `converged=False` and trigger a `ConvergenceWarning`.
    """
    # Hash in single precision to ignore the last digits, which can vary with summation order.
    row_hash = F.xxhash64(
        F.lit(seed), *[F.col(name).cast("float") for name in features]
    )
    weighted = df.groupBy(*features).agg(F.count("*").cast("double").alias("_weight"))
    rows = materialize(weighted.withColumn("_lot", row_hash)).coalesce(
        get_parallelism(df.sparkSession)
    )
    if rows.isEmpty():
        return [Clustering(np.zeros((1, len(features))), 0.0)]

    seeds = _init_kmeans_plus_plus(rows, len(features), max(k_values), starts)
    active, fits = (
        dict(enumerate(centres[:k] for k in k_values for centres in seeds)),
        {},
    )
    for _ in range(max_passes):
        all_stats = _aggregate_partitions(
            rows, partial(_cluster_stats_per_start, list(active.values())), np.add
        )
        ends = np.cumsum([len(centres) for centres in active.values()])
        for start, stats in zip(
            list(active), np.split(all_stats.reshape(ends[-1], -1), ends[:-1])
        ):
            new_centres, cost, gain = _update_centres(active[start], stats)
            fits[start] = Clustering(
                _sort_centres(active[start]), cost, bool(gain <= TOLERANCE * cost)
            )
            active[start] = new_centres
        active = {
            start: centres
            for start, centres in active.items()
            if not fits[start].converged
        }
        if not active:
            break
    else:
        message = f"{len(active)} of {len(fits)} starts did not converge in {max_passes} passes"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return list(fits.values())


def _aggregate_partitions(
    df: DataFrame, map_fn: Callable, merge_fn: Callable
) -> np.ndarray:
    """Aggregate in one scan. Each task returns one small array, regardless of its input size."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        *coords, weights, row_hashes = (column.to_numpy() for column in batch.columns)
        return map_fn(
            np.column_stack(coords), weights, row_hashes.view(np.uint64)
        ).ravel()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = map(aggregate_batch, batches)
        if (first := next(summaries, None)) is not None:
            yield pa.record_batch(
                {"summary": [reduce(merge_fn, summaries, first).tobytes()]}
            )

    partials = df.mapInArrow(aggregate_partition, "summary binary").collect()
    return reduce(merge_fn, (np.frombuffer(row.summary) for row in partials))


def _init_kmeans_plus_plus(
    df: DataFrame, dimensions: int, max_k: int, starts: int
) -> list[np.ndarray]:
    """Choose up to `max_k` initial centres per start with k-means++.

    Each new centre is a row sampled in proportion to its squared distance from the nearest existing
    centre, so a start's first k centres initialize its fit for k clusters. Fewer centres are
    returned if there are not enough distinct rows.
    """

    def merge_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left.reshape(starts, -1)
        right = right.reshape(starts, -1)
        return np.where(left[:, :1] >= right[:, :1], left, right)

    seeds = [np.zeros((0, dimensions))] * starts
    for _ in range(max_k):
        candidates = _aggregate_partitions(
            df, partial(_sample_centre_candidates, seeds), merge_candidates
        )
        seeds = [
            np.vstack([centres, candidate[1:]]) if candidate[0] > 0 else centres
            for centres, candidate in zip(seeds, candidates.reshape(starts, -1))
        ]
    return seeds


def _sample_centre_candidates(
    seeds: list[np.ndarray], points: np.ndarray, weights: np.ndarray, lots: np.ndarray
) -> np.ndarray:
    """Return the highest sampling priority and its point for each start.

    A row's priority is its sampling weight divided by an exponential variate derived from its hash
    in `lots`, so it is selected with probability proportional to that weight.
    """
    candidates = []
    for start, centres in enumerate(seeds):
        sq_dists = [((points - centre) ** 2).sum(axis=1) for centre in centres] or [1.0]
        hashes = lots + np.uint64(start << 32 | len(centres))
        for _ in range(3):
            hashes = (hashes ^ hashes >> np.uint64(32)) * _GOLDEN_RATIO
        priorities = (
            weights
            * np.min(sq_dists, axis=0)
            / -np.log(((hashes >> np.uint64(12)) + 0.5) / 2**52)
        )
        candidates.append([priorities.max(), *points[priorities.argmax()]])
    return np.array(candidates)


def _cluster_stats_per_start(
    starts: list[np.ndarray], points: np.ndarray, weights: np.ndarray, _: np.ndarray
) -> np.ndarray:
    return np.vstack(
        [_compute_cluster_stats(points, weights, centres) for centres in starts]
    )


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and offsets."""
    # Unlike a matrix product, einsum starts no threads to compete with the other tasks.
    scores = np.einsum("nd,kd->nk", points, centres) - (centres**2).sum(axis=1) / 2
    nearest = scores.argmax(axis=1)
    offsets = points - centres[nearest]
    terms = [1.0, (offsets**2).sum(axis=1), *offsets.T]
    return np.column_stack(
        [np.bincount(nearest, weights * term, len(centres)) for term in terms]
    )


def _update_centres(
    centres: np.ndarray, stats: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the cluster means, the cost around those means, and the reduction in cost."""
    weights = stats[:, :1]
    shifts = stats[:, 2:] / np.where(weights > 0, weights, 1.0)
    gain = (weights * shifts**2).sum()
    return centres + shifts, max(float(stats[:, 1].sum() - gain), 0.0), gain


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.round(9).T[::-1])]
