"""The analysis grid: regular pointy-top hexagons covering a set of communes."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import vertex
from spokeline.models.geography import INNER_DEPARTMENTS, communes_in_metres
from spokeline.operators.quadtree import (
    OUTSIDE,
    cell_box,
    cell_contains,
    quadtree_cells,
    zone_contains,
)
from spokeline.runtime import repartition_across_cores

# The distance between a cell's opposite sides, in metres.
CELL_WIDTH = 50.0

# Vertex offsets from a hexagon's centre, in half widths (east) and thirds of a row height (north).
_HEXAGON_VERTEX_OFFSETS = ((0, 2), (-1, 1), (-1, -1), (0, -2), (1, -1), (1, 1), (0, 2))


def build_hexagonal_grid(
    communes: DataFrame,
    departments: Collection[int] = INNER_DEPARTMENTS,
    width: float = CELL_WIDTH,
) -> DataFrame:
    """Build the unclipped hexagons whose centres lie strictly inside a commune of `departments`.

    The lattice is fixed in projected coordinates, with odd rows shifted east by half a cell, so a
    cell's `id` does not depend on the input communes. Each cell gets the lowest code among the
    communes containing its centre. Candidate centres come from the communes' quadtree cells, so none
    is generated far outside and only those near a boundary need a point-in-polygon test.
    """
    zones = communes_in_metres(communes.filter(F.col("numdep").isin(*departments)))
    quad_cells = quadtree_cells(zones, "insee").filter(F.col("state") != OUTSIDE)
    bbox = cell_box()
    grid_row = F.col("grid_row")
    grid_col = F.col("grid_col")
    half_width = width / 2
    row_height = width / 2 * math.sqrt(3)
    x_steps = 2 * grid_col + F.pmod(grid_row, F.lit(2))
    x, y = half_width * x_steps, row_height * grid_row

    def explode_indices(low: Column, high: Column, step: float) -> Column:
        return F.explode(F.sequence(F.floor(low / step), F.floor(high / step)))

    candidate_rows = repartition_across_cores(
        quad_cells.withColumn(
            "grid_row", explode_indices(bbox.ymin, bbox.ymax, row_height)
        ),
        grid_row,
        "west",
    )
    candidate_centres = candidate_rows.withColumn(
        "grid_col", explode_indices(bbox.xmin, bbox.xmax, width)
    )
    contained_centres = candidate_centres.filter(
        cell_contains(x, y) & zone_contains(x, y)
    )
    unique_centres = contained_centres.groupBy(grid_row, grid_col).agg(
        F.min("insee").alias("insee")
    )
    # Compute vertices from integer steps, so that adjacent hexagons share identical coordinates.
    ring = [
        vertex(half_width * (x_steps + dx), row_height / 3 * (3 * grid_row + dy))
        for dx, dy in _HEXAGON_VERTEX_OFFSETS
    ]
    return unique_centres.join(zones.select("insee", "numdep"), "insee").select(
        grid_row,
        grid_col,
        (grid_row * 2**32 + grid_col).alias("id"),
        x.alias("centre_x"),
        y.alias("centre_y"),
        F.col("insee").alias("commune_code"),
        F.col("numdep").alias("department_number"),
        F.array(F.array(F.array(*ring))).alias("geometry"),
    )
