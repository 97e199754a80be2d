"""Clustering of grid cells into territory types by surrounding population and built area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.numbers import safe_divide
from spokeline.models.buildings import MAIN_USAGES
from spokeline.models.grid import cell_centroids, cell_neighbourhood_features
from spokeline.operators.clustering import fit_kmeans, standardize
from spokeline.runtime import materialize

NUM_TERRITORY_TYPES = 4

# Maps each z-score column to its source feature column.
FEATURES = {
    "z_population": "population_totale",
    "z_residentiel": "usage_residentiel",
    "z_commercial": "usage_commercial",
}
CLUSTERED_USAGES = {
    suffix: MAIN_USAGES[suffix] for suffix in ("residentiel", "commercial")
}


def cell_features(
    grid: DataFrame, points: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Compute and materialize the three clustering features for every cell."""
    return materialize(
        cell_neighbourhood_features(
            cell_centroids(grid), points, buildings, CLUSTERED_USAGES
        )
    )


def with_territory_type(features: DataFrame, k: int = NUM_TERRITORY_TYPES) -> DataFrame:
    """Add each cell's `cluster`, numbered from the least to the most populous."""
    z_cols = list(FEATURES)
    scaled = standardize(features, FEATURES)
    model = fit_kmeans(scaled, z_cols, [k])[k]
    return scaled.select(*features.columns, model.assign(z_cols).alias("cluster"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's cell count and unscaled feature means, to help label the clusters."""
    means = [F.bround(F.avg(name), 3).alias(name) for name in FEATURES.values()]
    return clustered.groupBy("cluster").agg(F.count("*").alias("cells"), *means)


def sweep_cluster_counts(
    features: DataFrame, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Return the sums of squares and the share of variance explained for each cluster count."""
    scaled = standardize(features, FEATURES)
    fits = [
        F.struct(F.lit(k).alias("k"), F.lit(fit.cost).alias("within_ss"))
        for k, fit in fit_kmeans(scaled, list(FEATURES), k_values).items()
    ]
    total_ss = F.sum(sum(F.col(name) * F.col(name) for name in FEATURES))
    totals = scaled.agg(
        F.count("*").alias("cells"), F.coalesce(total_ss, F.lit(0.0)).alias("total_ss")
    )
    return totals.select("*", F.inline(F.array(*fits))).select(
        "k",
        "cells",
        "total_ss",
        "within_ss",
        (1 - safe_divide("within_ss", "total_ss")).alias("explained_share"),
    )
