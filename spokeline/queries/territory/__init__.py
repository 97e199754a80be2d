"""Queries that derive territory types from building footprints and population points."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.analyses import land_use, territories
from spokeline.functions.projection import LAMBERT93_SRID
from spokeline.models import buildings, grid, staging, typology
from spokeline.operators.clustering import standardize
from spokeline.plans.territory import (
    publish_enriched_grid,
    publish_grid,
    publish_typology,
)
from spokeline.sources.assets import read_layer_files
from spokeline.sources.stored import read_table, read_tables
from spokeline.sources.warehouse import Warehouse


def _read_territory_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the grid cells, staged population points and buildings."""
    table_names = ("grid_cells", "population_points", "buildings")
    cells, points, footprints = read_tables(spark, data_dir, *table_names)
    return cells, staging.stage_population_points(points), footprints


def building_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and centroid of every building."""
    return buildings.footprint_metrics(read_table(spark, data_dir, "buildings"))


def building_usage_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building count and total area for each usage label."""
    return buildings.usage_vocabulary(read_table(spark, data_dir, "buildings"))


def stacked_building_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage vocabulary for the union of stored and newly delivered buildings."""
    stored_df, files = read_tables(spark, data_dir, "buildings", "asset_files")
    column_types = {buildings.USAGE_TEXT_COLUMN: "string"}
    delivered_df = read_layer_files(
        files, buildings.BUILDING_LAYER, column_types, LAMBERT93_SRID
    )
    return buildings.usage_vocabulary(
        buildings.union_building_layers(stored_df, delivered_df)
    )


def building_usage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each building's area by usage label, and return the areas for the common labels."""
    encoded_df = buildings.encode_usages(read_table(spark, data_dir, "buildings"))
    published_df = Warehouse.empty(spark, "usages").rebuild(
        "territory.building_usages", encoded_df
    )
    return published_df.drop("area_by_label")


def commune_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's built area by usage, splitting footprints that cross a boundary."""
    return land_use.built_area_by_commune(
        *read_tables(spark, data_dir, "communes", "buildings")
    )


def build_analysis_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 50 m hexagonal grid over the inner departments, with each cell's commune."""
    communes = read_table(spark, data_dir, "communes")
    return publish_grid(communes, Warehouse.empty(spark, "lattice")).drop("geometry")


def grid_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population within walking distance of each grid cell's centroid."""
    cells, points, _ = _read_territory_inputs(spark, data_dir)
    population_df = grid.with_population(grid.cell_centroids(cells), points)
    return population_df.withColumnsRenamed({"x": "centroid_x", "y": "centroid_y"})


def approx_grid_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population around each grid cell at bounded cost (40 m radius tolerance)."""
    cells, points, _ = _read_territory_inputs(spark, data_dir)
    return grid.estimate_population(grid.cell_centroids(cells), points)


def grid_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building count and built area by label within walking distance of each grid cell."""
    cells, _, footprints = _read_territory_inputs(spark, data_dir)
    return grid.land_use(grid.cell_centroids(cells), footprints)


def enrich_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the grid's feature table: population, and built area and share per usage."""
    warehouse = Warehouse.empty(spark, "grid")
    return publish_enriched_grid(
        *_read_territory_inputs(spark, data_dir), warehouse
    ).drop("geometry", "point_count")


def grid_features_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three clustering features of every grid cell as z-scores."""
    features = typology.cell_features(*_read_territory_inputs(spark, data_dir))
    return standardize(features, typology.FEATURES).select("id", *typology.FEATURES)


def territory_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the grid clustered into four territory types, with a profile of each type."""
    clustered_df = publish_typology(
        *_read_territory_inputs(spark, data_dir), Warehouse.empty(spark, "typology")
    )
    return clustered_df.select("id", *typology.FEATURES.values(), "cluster")


def territory_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean feature values of each territory type."""
    features = typology.cell_features(*_read_territory_inputs(spark, data_dir))
    return typology.cluster_profiles(typology.with_territory_type(features))


def territory_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance for 2 to 8 clusters, to help choose the cluster count."""
    return typology.sweep_cluster_counts(
        typology.cell_features(*_read_territory_inputs(spark, data_dir))
    )


def pressure_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current station's territory type and that type's population per dock."""
    cells, points, footprints = _read_territory_inputs(spark, data_dir)
    clustered_df = typology.with_territory_type(
        typology.cell_features(cells, points, footprints)
    )
    current_stations = staging.current_stations(
        read_table(spark, data_dir, "stations_scd")
    )
    return territories.population_per_dock_by_type(
        current_stations, points, cells, clustered_df
    )


def territory_zone_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve adjacent cells of the same territory type into simplified outlines for mapping."""
    cells, points, footprints = _read_territory_inputs(spark, data_dir)
    clustered_df = typology.with_territory_type(
        typology.cell_features(cells, points, footprints)
    )
    return territories.build_zone_outlines(cells, clustered_df)
