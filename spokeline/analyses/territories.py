"""Station statistics and map outlines for the territory type clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import area, to_geojson, vertices
from spokeline.functions.numbers import safe_divide, stable_sum
from spokeline.functions.projection import (
    WGS84_SRID,
    LAMBERT93_SRID,
    reproject,
    with_projected_coordinates,
)
from spokeline.models.geography import with_nearby_population
from spokeline.operators.containment import point_in_polygon_join
from spokeline.operators.dissolve import PIECE_KEY, dissolve
from spokeline.operators.joins import lookup_join
from spokeline.operators.proximity import POSITION_COLUMNS
from spokeline.runtime import materialize, repartition_across_cores

MAP_TILE_METRES = 4000.0

# Large enough to smooth the jagged edges of 50 m hexagons, small enough not to collapse a cell.
OUTLINE_TOLERANCE = 15.0

_OUTSIDE_GRID_TYPE = -1


def population_per_dock_by_type(
    current_stations: DataFrame,
    population_points: DataFrame,
    grid: DataFrame,
    clustered_cells: DataFrame,
) -> DataFrame:
    """Return each station with its grid cell's cluster and that cluster's population per dock.

    Stations outside the grid are aggregated as a separate group.
    """
    cells = repartition_across_cores(grid, "id").select(
        F.col("id").alias("cell_id"), "geometry"
    )
    station_cells = point_in_polygon_join(
        with_projected_coordinates(current_stations),
        cells,
        POSITION_COLUMNS,
        "cell_id",
        "inner",
        lowest_only=True,
    )
    cell_clusters = clustered_cells.select(F.col("id").alias("cell_id"), "cluster")
    stations = materialize(
        with_nearby_population(current_stations, population_points)
        .select("station_id", "capacity", "population_500m")
        .join(
            station_cells.select("station_id", "cell_id").join(
                cell_clusters, "cell_id"
            ),
            "station_id",
            "left",
        )
        .withColumn("peers", F.coalesce("cluster", F.lit(_OUTSIDE_GRID_TYPE)))
    )
    has_docks = F.col("capacity") > 0
    total_population = stable_sum(F.when(has_docks, F.col("population_500m")))
    total_docks = F.sum(F.when(has_docks, F.col("capacity")))
    cluster_stats = stations.groupBy("peers").agg(
        F.count("*").alias("cluster_stations"),
        safe_divide(total_population, total_docks).alias("cluster_population_per_dock"),
    )
    return lookup_join(stations, cluster_stats, ["peers"]).drop("peers")


def build_zone_outlines(grid: DataFrame, clustered_cells: DataFrame) -> DataFrame:
    """Dissolve adjacent cells of the same cluster into zones, as WGS84 GeoJSON per map tile."""
    cells = grid.select("id", "geometry").join(
        clustered_cells.select("id", "cluster"), "id"
    )
    return dissolve(cells, "cluster", MAP_TILE_METRES, OUTLINE_TOLERANCE).select(
        *PIECE_KEY,
        "cluster",
        "cells",
        area("geometry").alias("area_m2"),
        F.size(vertices("geometry")).alias("vertex_count"),
        to_geojson(reproject("geometry", LAMBERT93_SRID, WGS84_SRID)).alias(
            "outline_geojson"
        ),
    )
