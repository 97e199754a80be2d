"""Point-in-polygon joins using a quadtree cover of each zone as a spatial index.

Points are equi-joined to cells. An interior cell matches immediately and a boundary cell tests only
the few edges it stores, so no polygon is ever copied or scanned in full. A small cover is
broadcast. A large one is shuffled, with the points in skewed cells salted across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import Box, bounds
from spokeline.operators.joins import lookup_join, estimate_row_bytes
from spokeline.operators.proximity import cell_join, grid_cell_key, explode_to_cells
from spokeline.operators.quadtree import (
    Cover,
    cell_contains,
    grid_width_for,
    zone_contains,
)
from spokeline.runtime import materialize_with_metrics


def find_containing_zones(
    points: DataFrame, zones: DataFrame, coord_cols: Sequence[str], zone_key: str
) -> DataFrame:
    """Pair each distinct position with the key of every zone whose `geometry` strictly contains it.

    Points on a boundary or in a hole do not match. `zone_key` must be unique.
    """
    cover, (x, y) = Cover.of(zones, zone_key), map(F.col, coord_cols)
    grid_args = (F.col("_grid"), F.col("_grid"), "_grid")
    cells = cover.cells.withColumn(
        "_cell", grid_cell_key(F.col("west"), F.col("south"), *grid_args)
    )
    probes = _index_positions(points, coord_cols, cover.grids)
    joined = lookup_join(
        probes, cells, ["_cell"], cell_contains(x, y), "inner", table_bytes=cover.size
    )
    # As a filter, the edge test would be pushed into the join and disable its whole-stage codegen.
    return joined.select(
        x, y, F.explode(F.when(zone_contains(x, y), F.array(zone_key))).alias(zone_key)
    )


def _index_positions(
    points: DataFrame, coord_cols: Sequence[str], grid_widths: list[float]
) -> DataFrame:
    """Return each distinct non-null position with its `_cell` key at each grid width."""
    (x, y), width = map(F.col, coord_cols), F.col("_grid")
    probes = points.select(*coord_cols).dropna().distinct()
    probes = probes.withColumn(
        "_grid", F.explode(F.lit(grid_widths).cast("array<double>"))
    )
    return probes.select(x, y, grid_cell_key(x, y, width, width, width).alias("_cell"))


def filter_candidate_zones(
    points: DataFrame, zones: DataFrame, coord_cols: Sequence[str], zone_key: str
) -> DataFrame:
    """Keep the zones whose bounding box contains a point, as only these need to be indexed."""
    box, width = Box.stored("_"), F.col("_grid")
    extent = F.greatest(box.xmax - box.xmin, box.ymax - box.ymin)
    boxes = zones.select(zone_key, "geometry").withColumns(
        bounds("geometry").columns("_")
    )
    boxes = boxes.withColumn(
        "_grid", F.when(extent < float("inf"), grid_width_for(extent))
    )
    boxes, metrics = materialize_with_metrics(
        boxes.drop("geometry"), grids=F.collect_set(width)
    )
    cells = explode_to_cells(boxes, box, width, width, width).withColumnRenamed(
        "_reached", "_cell"
    )
    probes = _index_positions(points, coord_cols, metrics["grids"]).withColumnRenamed(
        "_cell", "_reached"
    )
    matched = cell_join(cells, probes, box.holds(*map(F.col, coord_cols)), "semi")
    return zones.join(matched.select(zone_key), zone_key, "semi")


def point_in_polygon_join(
    points: DataFrame,
    zones: DataFrame,
    coord_cols: Sequence[str],
    zone_key: str,
    how: str = "left",
    *,
    lowest_only: bool = False,
) -> DataFrame:
    """Join each point to the non-geometry columns of the zones that strictly contain it.

    Overlapping zones produce one row per match, unless `lowest_only` keeps only the lowest key.
    """
    matches = find_containing_zones(points, zones, coord_cols, zone_key)
    if lowest_only:
        matches = matches.groupBy(*coord_cols).agg(F.min(zone_key).alias(zone_key))
    attributes = zones.drop("geometry")
    if attributes.columns != [zone_key]:
        matches = matches.join(attributes, zone_key)
    matches, metrics = materialize_with_metrics(
        matches, size=F.sum(estimate_row_bytes(matches))
    )
    joined = lookup_join(
        points, matches, list(coord_cols), how=how, table_bytes=metrics["size"] or 0
    )
    return joined.select(*points.columns, *attributes.columns)
