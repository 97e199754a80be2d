"""Population and land use features within walking distance of each analysis grid cell.

Functions take `cells` from `cell_centroids` and population `points` from staging.
"""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import centroid
from spokeline.functions.numbers import (
    quantize_for_exact_sum,
    safe_divide,
    split_stable_parts,
    combine_stable_parts,
)
from spokeline.models import WALK_RADIUS
from spokeline.models.buildings import (
    MAIN_USAGES,
    USAGE_TEXT_COLUMN,
    usage_columns,
    with_usage,
)
from spokeline.models.geography import aggregate_population_by_position
from spokeline.operators.joins import attach_metrics
from spokeline.operators.proximity import (
    DENSE_CELL_RADII,
    POSITION_COLUMNS,
    distinct_positions,
    radius_sums,
    shape_radius_join,
    shape_radius_sums,
)
from spokeline.runtime import run_concurrently, materialize, repartition_across_cores


def cell_centroids(grid: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each cell's `id` and its centroid as `x` and `y`."""
    centroids = repartition_across_cores(grid, "id").select(
        "id", centroid("geometry").alias("centre")
    )
    return materialize(centroids.select("id", "centre.*"))


def with_population(cells: DataFrame, points: DataFrame) -> DataFrame:
    """Add `population_totale` and `point_count` for the points strictly within `WALK_RADIUS`."""
    sum_parts = dict(zip(("coarse", "remainder"), split_stable_parts("population")))
    aggregated = (
        materialize(aggregate_population_by_position(points))
        .withColumns(sum_parts)
        .drop("population")
    )
    totals = radius_sums(
        distinct_positions(cells), aggregated, WALK_RADIUS, inclusive=False
    ).select(
        *POSITION_COLUMNS,
        combine_stable_parts(*sum_parts).alias("population_totale"),
        F.col("points").cast("long").alias("point_count"),
    )
    return attach_metrics(cells, totals, POSITION_COLUMNS)


def estimate_population(
    cells: DataFrame, points: DataFrame, tolerance: float = 39.0
) -> DataFrame:
    """Estimate the population around each cell, with a distance error of at most `tolerance` metres.

    Points are snapped to the centres of square bins whose half-diagonal is `tolerance`. By default,
    a cell then matches at most about 260 bins, regardless of the population data's resolution.
    """
    bin_size = tolerance * math.sqrt(2)
    bin_centres = {
        axis: (F.floor(F.col(axis) / bin_size) + 0.5) * bin_size
        for axis in POSITION_COLUMNS
    }
    snapped_points = points.filter(F.col("population") > 0).withColumns(bin_centres)
    estimate = F.col("population_totale").alias("population_estimate")
    return with_population(cells, snapped_points).select("id", estimate)


def _deduplicate_footprints(buildings: DataFrame) -> DataFrame:
    """Merge duplicate buildings, with their count in `buildings` and total area in `area_m2`."""
    deduplicated = buildings.groupBy("geometry", USAGE_TEXT_COLUMN).agg(
        F.count("*").alias("buildings")
    )
    footprints = with_usage(repartition_across_cores(deduplicated, "geometry"))
    return footprints.withColumn(
        "area_m2", quantize_for_exact_sum(F.col("area_m2")) * F.col("buildings")
    )


def land_use(cells: DataFrame, buildings: DataFrame) -> DataFrame:
    """Count buildings at least partly within `WALK_RADIUS` and sum their full area, per cell and label."""
    footprints = _deduplicate_footprints(buildings).select(
        "geometry", "labels", "buildings", "area_m2"
    )
    pairs = shape_radius_join(
        distinct_positions(cells), footprints, WALK_RADIUS, DENSE_CELL_RADII
    )
    totals = (
        pairs.withColumn("label", F.explode_outer("labels"))
        .groupBy(*POSITION_COLUMNS, "label")
        .agg(
            F.sum("buildings").alias("building_count"),
            F.sum("area_m2").alias("area_m2"),
        )
    )
    return cells.join(totals, list(POSITION_COLUMNS)).drop(*POSITION_COLUMNS)


def _usage_areas(
    cells: DataFrame, buildings: DataFrame, usages: Mapping[str, str]
) -> DataFrame:
    """Sum the full area of buildings at least partly within `WALK_RADIUS`, per centroid and usage."""
    footprints = _deduplicate_footprints(buildings).filter(
        F.arrays_overlap("labels", F.lit(list(usages.values())))
    )
    weighted = footprints.select("geometry", *usage_columns(usages))
    return shape_radius_sums(distinct_positions(cells), weighted, WALK_RADIUS)


def cell_neighbourhood_features(
    cells: DataFrame,
    points: DataFrame,
    buildings: DataFrame,
    usages: Mapping[str, str] = MAIN_USAGES,
) -> DataFrame:
    """Return each cell's `id` with its nearby population, point count and built area per usage."""
    jobs = partial(with_population, cells, points), partial(
        _usage_areas, cells, buildings, usages
    )
    population_df, usage_areas_df = run_concurrently(cells.sparkSession, jobs)
    return attach_metrics(population_df, usage_areas_df, POSITION_COLUMNS).drop(
        *POSITION_COLUMNS
    )


def with_usage_shares(features: DataFrame) -> DataFrame:
    """Add `surface_totale` over the main usages and a `ratio_` column for each, 0 if the total is 0."""
    total_area = sum((F.col(f"usage_{suffix}") for suffix in MAIN_USAGES), F.lit(0.0))
    shares = {
        f"ratio_{suffix}": F.coalesce(
            safe_divide(f"usage_{suffix}", "surface_totale"), F.lit(0.0)
        )
        for suffix in MAIN_USAGES
    }
    return features.withColumn("surface_totale", total_area).withColumns(shares)


def build_enriched_grid(
    grid: DataFrame, points: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Build the grid's feature table: population, built area and share per usage, and geometry."""
    features = with_usage_shares(
        cell_neighbourhood_features(cell_centroids(grid), points, buildings)
    )
    return features.join(grid.select("id", "geometry"), "id")
