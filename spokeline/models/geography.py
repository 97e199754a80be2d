"""Spatial joins of stations and population to communes. Communes and population come from staging."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import Box, area, centroid, perimeter, point
from spokeline.functions.numbers import safe_divide, stable_sum
from spokeline.functions.projection import (
    WGS84_SRID,
    LAMBERT93_SRID,
    reproject,
    with_projected_coordinates,
)
from spokeline.models import VERSION_KEY, WALK_RADIUS
from spokeline.models.staging import deduplicate_versions
from spokeline.operators.containment import (
    point_in_polygon_join,
    filter_candidate_zones,
)
from spokeline.operators.joins import attach_metrics, lookup_join
from spokeline.operators.proximity import (
    POSITION_COLUMNS,
    grid_cell_key,
    explode_to_cells,
    distinct_positions,
    radius_join,
)
from spokeline.runtime import run_concurrently, materialize

LON_LAT = ("lon", "lat")

# Paris and the three departments around it.
INNER_DEPARTMENTS = (75, 92, 93, 94)

# Sentinel for a missing commune or department in reports keyed by those codes.
UNKNOWN_AREA_CODE = -1

COMMUNE_COLUMNS = {
    "nomcom": "commune_name",
    "insee": "commune_code",
    "numdep": "department_number",
}


def area_code(column: str) -> Column:
    """Return a commune or department code as a non-null report key."""
    return F.coalesce(F.col(column).cast("long"), F.lit(UNKNOWN_AREA_CODE))


def with_commune(points: DataFrame, communes: DataFrame, *attributes: str) -> DataFrame:
    """Add `commune_code`, and the commune's `attributes`, to rows with a `lon` and `lat`.

    Where communes overlap, the lowest code is used, so the join never duplicates rows.
    """
    zones = communes.select("insee", *attributes, "geometry")
    joined = point_in_polygon_join(points, zones, LON_LAT, "insee", lowest_only=True)
    return joined.withColumnsRenamed(COMMUNE_COLUMNS)


def _join_communes_and_population(
    stations: DataFrame, communes: DataFrame, population: DataFrame
) -> DataFrame:
    joined = point_in_polygon_join(stations, communes, LON_LAT, "insee")
    return joined.join(population.select("nomcom", "population"), "nomcom", "left")


def current_geography(
    current_stations: DataFrame, communes: DataFrame, population: DataFrame
) -> DataFrame:
    """Join current stations to every containing commune and every population row with its name."""
    stations = current_stations.select("station_id", "name", "capacity", *LON_LAT)
    return _join_communes_and_population(stations, communes, population).select(
        *stations.columns,
        "nomcom",
        "insee",
        F.col("numdep").alias("department_number"),
        "population",
    )


def historical_geography(
    versions: DataFrame, communes: DataFrame, population: DataFrame
) -> DataFrame:
    """Join all station versions to every containing commune and every population row with its name."""
    stations = versions.select(
        "station_id",
        "station_code",
        "name",
        "capacity",
        *LON_LAT,
        "rental_methods",
        "valid_from",
        "valid_to",
        "current_validity",
    )
    renames = {**COMMUNE_COLUMNS, "population": "commune_population"}
    matches = _join_communes_and_population(stations, communes, population).select(
        *stations.columns, *renames
    )
    return matches.withColumnsRenamed(renames)


def count_name_matches(communes: DataFrame, population: DataFrame) -> DataFrame:
    """Count communes and population rows per name, which is a safe join key only if one-to-one."""
    names = communes.select("nomcom", F.lit(True).alias("is_commune")).union(
        population.select("nomcom", F.lit(False))
    )
    commune_count = F.count_if("is_commune")
    population_row_count = F.count_if(~F.col("is_commune"))
    return (
        names.dropna()
        .groupBy("nomcom")
        .agg(
            commune_count.alias("communes"),
            population_row_count.alias("population_rows"),
            ((commune_count == 1) & (population_row_count == 1)).alias("is_one_to_one"),
        )
    )


def clip_to_departments(
    points: DataFrame,
    communes: DataFrame,
    departments: Collection[int] = INNER_DEPARTMENTS,
) -> DataFrame:
    """Return the population points within `departments`, with one row per containing commune."""
    zones = communes.filter(F.col("numdep").isin(*departments)).select(
        "insee", "geometry"
    )
    clipped = point_in_polygon_join(points, zones, LON_LAT, "insee", "inner")
    geometry = point(*LON_LAT).alias("geometry")
    return clipped.select("point_id", "insee", "lat", "lon", "population", geometry)


def aggregate_population_by_position(points: DataFrame) -> DataFrame:
    """Sum `population` and count staged `points` per position, ignoring null populations."""
    grouped = points.filter(F.isnotnull("population")).groupBy(*POSITION_COLUMNS)
    return grouped.agg(
        stable_sum("population").alias("population"), F.count("*").alias("points")
    )


def with_nearby_population(stations: DataFrame, points: DataFrame) -> DataFrame:
    """Add `population_500m` and `pop_point_count_500m` to rows with a `lon` and `lat`."""
    projected = with_projected_coordinates(stations)
    # There are far fewer stations than population points, so replicate the station side.
    join_sides = aggregate_population_by_position(points), distinct_positions(projected)
    # Measure density on the unaggregated points, so that they are shuffled only once.
    pairs = radius_join(*join_sides, WALK_RADIUS, at_most=(points, join_sides[1]))
    totals = pairs.groupBy(
        F.col("other_x").alias("x"), F.col("other_y").alias("y")
    ).agg(
        stable_sum("population").alias("population_500m"),
        F.sum("points").alias("pop_point_count_500m"),
    )
    return attach_metrics(projected, totals, POSITION_COLUMNS).drop(*POSITION_COLUMNS)


def version_population(versions: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the population within walking distance of each station version."""
    stations = deduplicate_versions(
        versions.select("id", *VERSION_KEY, "current_validity", *LON_LAT)
    )
    return with_nearby_population(stations, points).drop("id", *LON_LAT)


def enrich_positions(
    positions: DataFrame, communes: DataFrame, points: DataFrame
) -> DataFrame:
    """Add the commune and nearby population to distinct pairs of `lon` and `lat`.

    Only communes and points near the positions are indexed and shuffled, so small inputs are cheap.
    """

    def join_communes() -> DataFrame:
        candidate_communes = materialize(
            filter_candidate_zones(positions, communes, LON_LAT, "insee")
        )
        return with_commune(positions, candidate_communes, "nomcom", "numdep")

    def join_population() -> DataFrame:
        search_box = Box.at(*POSITION_COLUMNS).grown(WALK_RADIUS)
        cell_size = (WALK_RADIUS, WALK_RADIUS)
        cells = explode_to_cells(
            with_projected_coordinates(positions), search_box, *cell_size
        ).select("_reached")
        keyed_points = points.withColumn(
            "_reached", grid_cell_key(*map(F.col, POSITION_COLUMNS), *cell_size)
        )
        candidate_points = materialize(
            lookup_join(keyed_points, cells, ["_reached"], how="semi").drop("_reached")
        )
        return with_nearby_population(positions, candidate_points)

    commune_df, population_df = run_concurrently(
        positions.sparkSession, [join_communes, join_population]
    )
    return commune_df.join(population_df, list(LON_LAT))


def communes_in_metres(communes: DataFrame) -> DataFrame:
    """Reproject source commune geometries from WGS84 to Lambert-93, in metres."""
    return communes.withColumn(
        "geometry", reproject("geometry", WGS84_SRID, LAMBERT93_SRID)
    )


def commune_measures(projected_communes: DataFrame) -> DataFrame:
    """Compute each commune's area, perimeter, centroid and ratio to the published area.

    Geometries must be in metres.
    """
    has_geometry = F.size("geometry") > 0
    with_metrics = projected_communes.withColumns(
        {
            "area_m2": F.when(has_geometry, area("geometry")),
            "perimeter_m": F.when(has_geometry, perimeter("geometry")),
            "centre": centroid("geometry"),
        }
    )
    return with_metrics.select(
        "insee",
        "nomcom",
        "numdep",
        "area_m2",
        "perimeter_m",
        F.col("centre.x").alias("centroid_x"),
        F.col("centre.y").alias("centroid_y"),
        safe_divide("area_m2", "st_areasha").alias("area_ratio"),
    )
