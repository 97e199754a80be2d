"""Offline territory jobs that clip the population and cluster the grid into territory types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.numbers import parse_number
from spokeline.functions.projection import WGS84_SRID, LAMBERT93_SRID
from spokeline.models.buildings import BUILDING_LAYER, USAGE_TEXT_COLUMN
from spokeline.models.geography import clip_to_departments
from spokeline.models.grid import build_enriched_grid
from spokeline.models.lattice import build_hexagonal_grid
from spokeline.models.staging import stage_population_points
from spokeline.models.typology import (
    NUM_TERRITORY_TYPES,
    cluster_profiles,
    with_territory_type,
)
from spokeline.operators.joins import attach_metrics
from spokeline.operators.ordering import with_row_number
from spokeline.runtime import materialize
from spokeline.sources.assets import (
    CSV,
    GEOPACKAGE,
    reproject_geometry,
    has_extension,
    read_large_csv,
    read_large_layers,
)
from spokeline.sources.export import export_layer, read_layer
from spokeline.sources.files import list_files
from spokeline.sources.warehouse import DuplicateKeyError, Warehouse

INNER_POPULATION = "layers.inner_population"
GRID_LAYER = "layers.enriched_grid"
TERRITORY_TYPES_LAYER = "layers.territory_types"
TERRITORY_TYPES_REFERENCE = "assets.territory_types"
DOWNLOAD_AUDIT_TABLE = "audit.downloads"
GRID_CELLS = "territory.grid_cells"
ENRICHED_GRID = "territory.enriched_grid"
TYPED_CELLS = "territory.typed_cells"
TYPE_PROFILES = "territory.type_profiles"


def publish_inner_population(
    points: DataFrame, communes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Clip the population `points` (WGS84) to the inner departments and overwrite their layer."""
    clipped = clip_to_departments(points, communes)
    return export_layer(clipped, warehouse.path(INNER_POPULATION), WGS84_SRID)


def publish_grid(communes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the hexagonal analysis grid over the communes of the inner departments."""
    return warehouse.rebuild(GRID_CELLS, build_hexagonal_grid(communes), ["id"])


def publish_enriched_grid(
    grid: DataFrame, points: DataFrame, buildings: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the grid's feature table. `points` must be staged population points."""
    return warehouse.rebuild(
        ENRICHED_GRID, build_enriched_grid(grid, points, buildings)
    )


def prepare_grid(
    population_csv: str,
    building_folder: str,
    communes: DataFrame,
    grid: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Build the inner population and enriched grid map layers from downloaded files of any size.

    `population_csv` has `Lat`, `Lon` and `Population` columns, and `building_folder` contains one
    building register GeoPackage per department. Each file is split across tasks, and its record
    count is written to `DOWNLOAD_AUDIT_TABLE`.
    """
    spark = warehouse.spark
    points = materialize(
        read_large_csv(spark, population_csv, infer_types=False).select(
            F.regexp_replace("_metadata.file_path", "^file:/+", "file:///").alias(
                "file_path"
            ),
            F.monotonically_increasing_id().alias("point_id"),
            *[parse_number(name).alias(name) for name in ("lat", "lon", "population")],
        )
    )
    geopackages = list_files(spark, building_folder).filter(has_extension(GEOPACKAGE))
    column_types = {USAGE_TEXT_COLUMN: "string"}
    buildings = materialize(
        read_large_layers(geopackages, BUILDING_LAYER, column_types, LAMBERT93_SRID)
    )
    records = points.select("file_path").union(buildings.select("file_path"))
    counts = records.groupBy("file_path").agg(F.count("*").alias("records"))
    files = (
        list_files(spark, population_csv).filter(has_extension(CSV)).union(geopackages)
    )
    warehouse.rebuild(
        DOWNLOAD_AUDIT_TABLE, attach_metrics(files, counts, ["file_path"])
    )

    inner_points = stage_population_points(
        publish_inner_population(points, communes, warehouse)
    )
    return export_layer(
        build_enriched_grid(grid, inner_points, buildings),
        warehouse.path(GRID_LAYER),
        LAMBERT93_SRID,
    )


def publish_typology(
    grid: DataFrame,
    points: DataFrame,
    buildings: DataFrame,
    warehouse: Warehouse,
    types: int = NUM_TERRITORY_TYPES,
) -> DataFrame:
    """Rebuild the feature table, typed cells and cluster profiles from raw building footprints."""
    features = publish_enriched_grid(grid, points, buildings, warehouse)
    typed_cells = warehouse.rebuild(TYPED_CELLS, with_territory_type(features, types))
    warehouse.rebuild(TYPE_PROFILES, cluster_profiles(typed_cells))
    return typed_cells


def publish_typed_layer(
    grid: DataFrame, points: DataFrame, buildings: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Export the typed cells as a Lambert-93 map layer and load it as a WGS84 reference table.

    The table is built solely from the exported files, and is published only if it contains every
    cell exactly once. It adds a `row_index` ordered by `id`, plus the SRID and overall bounding box
    declared in the files.
    """
    folder = warehouse.path(TERRITORY_TYPES_LAYER)
    export_layer(
        publish_typology(grid, points, buildings, warehouse), folder, LAMBERT93_SRID
    )
    cells = with_row_number(read_layer(warehouse.spark, folder), ["id"], "row_index")
    bound_aggs = {"min_x": F.min, "min_y": F.min, "max_x": F.max, "max_y": F.max}
    bound_exprs = [
        agg_fn(F.col("file_bounds")[i]) for i, agg_fn in enumerate(bound_aggs.values())
    ]
    cell_count, *bbox = cells.agg(F.count("*"), *bound_exprs).first()
    if cell_count != grid.count() or not grid.join(cells, "id", "anti").isEmpty():
        raise DuplicateKeyError(f"{folder} does not hold every cell of the grid once")
    reference = cells.withColumns(
        {
            "row_index": F.col("row_index") - 1,
            "geometry": reproject_geometry(WGS84_SRID),
            "source_srid": F.col("srid"),
            **{
                f"layer_{bound}": F.lit(value).cast("double")
                for bound, value in zip(bound_aggs, bbox)
            },
        }
    )
    return warehouse.rebuild(
        TERRITORY_TYPES_REFERENCE, reference.drop("srid", "file_bounds"), ["id"]
    )
