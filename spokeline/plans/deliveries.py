"""Incremental updates of the territory types from delivered building and population files."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.projection import LAMBERT93_SRID, with_projected_coordinates
from spokeline.models import WALK_RADIUS
from spokeline.models.buildings import BUILDING_LAYER, USAGE_TEXT_COLUMN
from spokeline.models.grid import cell_centroids, cell_neighbourhood_features
from spokeline.models.typology import CLUSTERED_USAGES, FEATURES
from spokeline.operators.clustering import Clustering
from spokeline.plans.territory import publish_typology
from spokeline.runtime import get_parallelism
from spokeline.sources import assets
from spokeline.sources.geopackage import MissingLayerError
from spokeline.sources.warehouse import Warehouse

CURRENT_CELLS_TABLE = "territory.current_cells"
TYPE_MODEL_TABLE = "territory.type_model"
DELIVERIES_TABLE = "audit.deliveries"

# The name of the CSV files that hold population counts.
SURVEY = "pop_survey"

_UPDATE = "update"


def initialize_territory(
    grid: DataFrame, points: DataFrame, buildings: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Cluster the grid cells and save the cells and the model as the baseline for updates.

    The model has one row per non-empty cluster: its mean z-scores, and each feature's overall mean
    and standard deviation. Reinitializing resets the record of which files have been applied.
    """
    typed_cells = publish_typology(grid, points, buildings, warehouse)
    features = FEATURES.values()
    stddevs = [
        F.when(F.min(n) < F.max(n), F.stddev_pop(n)).otherwise(0.0) for n in features
    ]
    scaling = typed_cells.agg(F.array(*map(F.avg, features)), F.array(*stddevs)).first()
    means, stddevs = (F.lit(values).cast("array<double>") for values in scaling)
    model = typed_cells.groupBy("cluster").agg(
        F.array(*map(F.avg, _z_scores(*scaling))).alias("centre")
    )
    warehouse.rebuild(
        TYPE_MODEL_TABLE, model.withColumns({"means": means, "deviations": stddevs})
    )
    cells = typed_cells.select(
        "id",
        *[F.col(name).alias(f"old_{name}") for name in (*features, "cluster")],
        *features,
        F.lit(False).alias("is_affected"),
        "cluster",
        "geometry",
    )
    return warehouse.table(CURRENT_CELLS_TABLE).replace(cells, ["id"], {_UPDATE: 0})


def apply_deliveries(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add unprocessed files to the cell features and reassign the affected cells to clusters.

    `files` has the input schema of `sources.assets.decode_files`, and files are identified by path.
    The model is not refitted, and large layers are only read within the grid's buffered bounding
    box. Unreadable files are logged in `DELIVERIES_TABLE`, add no data and are retried on the next
    run. A file counts as applied only once the cells are committed with its update number, so an
    interrupted run neither skips it nor applies it twice.
    """
    table, audit_table = (
        warehouse.table(name).pinned()
        for name in (CURRENT_CELLS_TABLE, DELIVERIES_TABLE)
    )
    cells = table.read()
    update_id = table.progress(_UPDATE) + 1
    is_survey = assets.has_extension(assets.CSV) & (assets.table_name() == SURVEY)
    pending = files.filter(is_survey | assets.has_extension(assets.GEOPACKAGE))
    applied = None
    if audit_table.exists():
        applied = audit_table.read().filter(
            (F.col(_UPDATE) < update_id) & F.isnull("error")
        )
        pending = pending.join(applied, "file_path", "anti")

    centroids = cell_centroids(cells)
    rows = assets.decode_files(pending, BUILDING_LAYER, _reach(centroids))
    # Small files produce many near-empty partitions, each costing a task in every later stage.
    rows = rows.coalesce(get_parallelism(warehouse.spark))
    read_error = F.when(
        ~F.col("error").startswith(MissingLayerError.__name__), F.col("error")
    )
    report = rows.groupBy("file_path").agg(
        F.count("row_index").alias("rows"),
        F.max(read_error).alias("error"),
        F.lit(update_id).alias(_UPDATE),
    )
    audit_table.replace(report if applied is None else report.union(applied))

    data = rows.filter(assets.is_data_row())
    survey_cols = assets.cast_attributes(
        dict.fromkeys(("lon", "lat", "population"), "double")
    )
    points = with_projected_coordinates(
        data.filter(is_survey).select(*survey_cols)
    ).filter(F.col("population") != 0)
    building_cols = *assets.cast_attributes(
        {USAGE_TEXT_COLUMN: "string"}
    ), assets.reproject_geometry(LAMBERT93_SRID)
    new_features = cell_neighbourhood_features(
        centroids,
        points,
        data.filter(~is_survey).select(*building_cols),
        CLUSTERED_USAGES,
    )
    change_cols = [
        F.col(name)
        for name in new_features.columns
        if name.startswith(("usage_", "point_count"))
    ]
    deltas = new_features.select(
        "id",
        F.struct("*").alias("gain"),
        (F.greatest(*change_cols) > 0).alias("changes"),
    )
    updated = cells.join(deltas, "id").withColumns(
        {name: F.col(name) + F.col("gain")[name] for name in FEATURES.values()}
    )
    cluster = F.when(F.col("changes"), _nearest_cluster(warehouse)).otherwise(
        F.col("cluster")
    )
    is_affected = F.col("is_affected") | F.col("changes")
    reassigned = updated.withColumns({"is_affected": is_affected, "cluster": cluster})
    return table.replace(
        reassigned.select(*cells.columns), ["id"], {_UPDATE: update_id}
    )


def _z_scores(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES.values(), means, stddevs, strict=True)
    ]


def _nearest_cluster(warehouse: Warehouse) -> Column:
    clusters = sorted(warehouse.table(TYPE_MODEL_TABLE).read().collect())
    if not clusters:
        return F.lit(None)
    model = Clustering(np.array([row.centre for row in clusters]), cost=0.0)
    nearest_index = model.assign(_z_scores(clusters[0].means, clusters[0].deviations))
    return F.lit([row.cluster for row in clusters])[nearest_index]


def _reach(centroids: DataFrame) -> list[float] | None:
    """Return the bounding box of the centroids buffered by `WALK_RADIUS`, in metres."""
    bound_exprs = [
        agg_fn(axis) + sign * WALK_RADIUS
        for agg_fn, sign in ((F.min, -1), (F.max, 1))
        for axis in "xy"
    ]
    bbox = list(centroids.agg(*bound_exprs).first())
    return None if None in bbox else bbox
