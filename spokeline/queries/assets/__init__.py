"""Queries that load geospatial files and export map layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.geometry import bounds, point, rings, vertices
from spokeline.functions.projection import WGS84_SRID, LAMBERT93_SRID
from spokeline.models import geography
from spokeline.models.buildings import BUILDING_LAYER, USAGE_TEXT_COLUMN
from spokeline.models.staging import stage_population_points
from spokeline.models.typology import FEATURES
from spokeline.plans.assets import load_assets, publish_dimension_from_files
from spokeline.plans.territory import publish_inner_population, publish_typed_layer
from spokeline.sources.assets import read_csv_files, read_layer_files
from spokeline.sources.export import export_layer
from spokeline.sources.stored import read_table, read_tables
from spokeline.sources.warehouse import Warehouse


def _geometry_summary_columns() -> list[Column]:
    """Return the polygon, ring and vertex counts and the bounding box of a WGS84 `geometry`."""
    parts = {
        "polygon": "geometry",
        "ring": rings("geometry"),
        "vertex": vertices("geometry"),
    }
    counts = [
        F.coalesce(F.array_size(v), F.lit(0)).alias(f"{k}_count")
        for k, v in parts.items()
    ]
    named_bounds = zip(bounds("geometry"), ("min_lon", "min_lat", "max_lon", "max_lat"))
    return [*counts, *[bound.alias(name) for bound, name in named_bounds]]


def load_geo_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered CSV and GeoPackage into a table named after it, and report per file."""
    files = read_table(spark, data_dir, "asset_files")
    return load_assets(files, Warehouse.empty(spark, "assets")).drop("error")


def assets_to_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from delivered population and district files."""
    tables = read_tables(spark, data_dir, "asset_files", "stations_scd")
    return publish_dimension_from_files(
        *tables, Warehouse.empty(spark, "deliveries")
    ).select(
        "station_id",
        "valid_from",
        "valid_to",
        "current_validity",
        "capacity",
        "lon",
        "lat",
        F.col("commune_name").alias("district_name"),
        "department_number",
        "population_500m",
        "local_population_per_bike",
        "station_size_category",
        "population_density_500m",
    )


def read_csv_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered population CSVs into one typed table, tolerating header differences."""
    column_types = {
        "lat": "double",
        "lon": "double",
        "population": "double",
        "note": "string",
    }
    return read_csv_files(
        read_table(spark, data_dir, "asset_files"), "pop_survey", column_types
    )


def read_geopackage_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the buildings from all delivered GeoPackages and summarize their WGS84 geometries."""
    column_types = {USAGE_TEXT_COLUMN: "string", "nb_niveau": "int"}
    features = read_layer_files(
        read_table(spark, data_dir, "asset_files"), BUILDING_LAYER, column_types
    )
    return features.select(
        "file_path", "fid", *column_types, *_geometry_summary_columns()
    )


def publish_territory_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed grid as a map layer and load it as a WGS84 reference table."""
    table_names = ("grid_cells", "population_points", "buildings")
    grid, points, buildings = read_tables(spark, data_dir, *table_names)
    warehouse = Warehouse.empty(spark, "layer")
    return publish_typed_layer(
        grid, stage_population_points(points), buildings, warehouse
    ).select(
        "id",
        "row_index",
        "cluster",
        *FEATURES.values(),
        *_geometry_summary_columns(),
        "source_srid",
        *[f"layer_{bound}_{axis}" for bound in ("min", "max") for axis in "xy"],
    )


def export_geo_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the grid and the population points for GIS tools, and return them as hex WKB."""
    warehouse = Warehouse.empty(spark, "export")
    grid, points = read_tables(spark, data_dir, "grid_cells", "population_points")

    def export_named_layer(name: str, features: DataFrame, srid: int) -> DataFrame:
        layer = export_layer(features, warehouse.path(f"layers.{name}"), srid)
        return layer.withColumn("layer_name", F.lit(name))

    cells = grid.select(F.col("id").alias("feature_id"), "geometry")
    population = points.select(
        F.col("point_id").alias("feature_id"),
        "population",
        point("lon", "lat").alias("geometry"),
    )
    layers = export_named_layer("grid", cells, LAMBERT93_SRID).unionByName(
        export_named_layer("population", population, WGS84_SRID),
        allowMissingColumns=True,
    )
    hex_geometry = F.hex("geometry").alias("wkb_hex")
    return layers.select("layer_name", "feature_id", "srid", "population", hex_geometry)


def clip_population_to_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inner departments' population points as a layer, one row per point and commune."""
    tables = read_tables(spark, data_dir, "population_points", "communes")
    layer = publish_inner_population(*tables, Warehouse.empty(spark, "clip"))
    return layer.drop("geometry", "srid")


def reproject_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the commune boundaries in metres and compute their area, perimeter and centroid."""
    projected = geography.communes_in_metres(read_table(spark, data_dir, "communes"))
    saved = Warehouse.empty(spark, "communes").rebuild(
        "staging.communes_in_metres", projected
    )
    return geography.commune_measures(saved)
