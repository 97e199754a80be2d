"""Intersection areas between shapes and zones, without constructing intersection geometries.

A shape whose bounding box intersects only interior cells of a zone's cover is fully contained in
the zone. The few on a border use a scanline formula. Along a horizontal line heading east, give
each crossing the sign +1 where it exits a polygon and -1 where it enters. The overlap length of two
polygons on that line is minus half the signed sum of the distances between a crossing of one and a
crossing of the other. Integrating over y reduces the area to a sum over edge pairs, regardless of
holes and concavities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import (
    Box,
    Edge,
    area,
    bounds,
    ring_edges,
    signed_area,
    vertices,
)
from spokeline.functions.numbers import stable_sum
from spokeline.operators.joins import lookup_join
from spokeline.operators.proximity import grid_cell_key, explode_to_cells
from spokeline.operators.quadtree import BORDER, Cover, cell_box, grid_width_for
from spokeline.runtime import materialize, repartition_across_cores

_EDGES_PER_STRIP = 4


def intersection_areas(
    shapes: DataFrame, shape_key: str, zones: DataFrame, zone_key: str
) -> DataFrame:
    """Return both keys and the `shared_area` for every overlapping shape and zone.

    Both inputs need a planar `geometry` and a unique key. Pairs that only touch or nearly touch may
    also appear, with an area of about 0. A null or empty geometry overlaps nothing.
    """
    box_and_area = {**bounds("geometry").columns("_"), "_area": area("geometry")}
    non_empty_shapes = repartition_across_cores(
        shapes.filter(F.size("geometry") > 0).select(shape_key, "geometry"), shape_key
    )
    boxes = materialize(non_empty_shapes.withColumns(box_and_area).drop("geometry"))
    pairs = materialize(
        _join_boxes_to_cells(boxes, Cover.of(zones, zone_key))
        .groupBy(shape_key, zone_key, "_area")
        .agg(F.bool_or(F.col("state") == BORDER).alias("_is_cut"))
    )
    contained_pairs = pairs.filter(~F.col("_is_cut")).select(
        shape_key, zone_key, "_area"
    )
    border_pairs = pairs.filter("_is_cut").join(
        shapes.select(shape_key, "geometry"), shape_key
    )
    return _intersection_areas_by_strip(border_pairs, shape_key, zones, zone_key).union(
        contained_pairs
    )


def _join_boxes_to_cells(boxes: DataFrame, cover: Cover) -> DataFrame:
    """Join boxes to the cells they intersect, using the grid of whichever of the two is larger.

    This replicates each side to at most four cells per grid, however much their sizes differ.
    """
    box = Box.stored("_")
    join_grid = F.col("_on")
    native_grid = F.col("_grid")
    boxes = boxes.withColumn(
        "_grid", grid_width_for(F.greatest(box.xmax - box.xmin, box.ymax - box.ymin))
    )
    box_grids = boxes.agg(F.collect_set("_grid")).first()[0]

    def replicate_to_grids(
        df: DataFrame, other_grids: list[float], is_cell_side: bool
    ) -> DataFrame:
        native_df = df.withColumns(
            {"_on": native_grid, "_of_cells": F.lit(is_cell_side)}
        )
        replicated_df = df.withColumn(
            "_on", F.explode(F.lit(other_grids).cast("array<double>"))
        )
        replicated_df = replicated_df.filter(
            join_grid > native_grid if is_cell_side else join_grid >= native_grid
        )
        return native_df.union(
            replicated_df.withColumn("_of_cells", F.lit(not is_cell_side))
        ).drop("_grid")

    grid_args = (join_grid, join_grid, "_on", "_of_cells")
    probes = explode_to_cells(
        replicate_to_grids(boxes, cover.grids, False), box, *grid_args
    )
    cells = replicate_to_grids(cover.cells.drop("edges"), box_grids, True)
    cells = cells.withColumn(
        "_reached", grid_cell_key(F.col("west"), F.col("south"), *grid_args)
    )
    intersects = box.squared_gap(cell_box()) == 0
    return lookup_join(
        probes, cells.drop("_on", "_of_cells"), ["_reached"], intersects, "inner"
    )


def _intersection_areas_by_strip(
    pairs: DataFrame, shape_key: str, zones: DataFrame, zone_key: str
) -> DataFrame:
    """Compute areas by joining edges per horizontal strip. `pairs` must have the shape geometry."""
    box = bounds("geometry")
    strip_height = (
        (box.ymax - box.ymin) * _EDGES_PER_STRIP / F.size(vertices("geometry"))
    )
    zones_with_strips = zones.filter(F.size("geometry") > 0).select(
        zone_key,
        "geometry",
        box.ymin.alias("_bottom"),
        box.ymax.alias("_top"),
        F.pow(2.0, F.floor(F.log2(strip_height))).alias("_height"),
    )
    shapes = lookup_join(
        pairs, zones_with_strips.drop("geometry"), [zone_key], how="inner"
    )
    shape_edges = _edges_by_strip(shapes, "own", shape_key, zone_key, "_height")
    zone_edges = _edges_by_strip(zones_with_strips, "other", zone_key)

    edges = [Edge.of(F.col(name)) for name in ("own", "other")]
    strip = F.col("_strip")
    strip_height = F.col("_height")
    y_low = F.greatest(strip * strip_height, *[edge.box().ymin for edge in edges])
    y_high = F.least((strip + 1) * strip_height, *[edge.box().ymax for edge in edges])
    dx_low, dx_high = (
        _edge_x_at(edges[0], y) - _edge_x_at(edges[1], y) for y in (y_low, y_high)
    )
    abs_dx_sum = F.abs(dx_low) + F.abs(dx_high)
    mean_gap = (
        F.when(
            dx_low * dx_high < 0, (dx_low * dx_low + dx_high * dx_high) / abs_dx_sum
        ).otherwise(abs_dx_sum)
        / 2
    )
    area_term = (
        -F.col("own.sign") * F.col("other.sign") * mean_gap * (y_high - y_low) / 2
    )
    edge_pairs = lookup_join(
        shape_edges, zone_edges, [zone_key, "_strip"], y_low < y_high, "inner"
    )
    area_terms = edge_pairs.select(shape_key, zone_key, area_term.alias("_part"))
    return area_terms.groupBy(shape_key, zone_key).agg(
        stable_sum("_part").alias("shared_area")
    )


def _edge_x_at(edge: Edge, y: Column) -> Column:
    return edge.ax + (edge.bx - edge.ax) * ((y - edge.ay) / (edge.by - edge.ay))


def _edges_by_strip(df: DataFrame, edge_column: str, *keep_columns: str) -> DataFrame:
    """Return each non-horizontal edge and its `sign`, once per zone strip that it intersects."""
    passthrough_columns = df.drop("geometry").columns
    polygons = df.select(*passthrough_columns, F.explode("geometry").alias("_polygon"))
    rings = polygons.select(
        *passthrough_columns, F.posexplode("_polygon").alias("_hole", "_ring")
    )
    orientation = F.signum(signed_area("_ring")) * F.when(
        F.col("_hole") == 0, 1
    ).otherwise(-1)
    edges = rings.withColumn("_turn", orientation).select(
        *passthrough_columns, "_turn", F.inline(ring_edges("_ring"))
    )
    edge = Edge.inlined()
    y_low = F.greatest(edge.box().ymin, "_bottom")
    y_high = F.least(edge.box().ymax, "_top")
    strips = F.sequence(
        F.floor(y_low / F.col("_height")), F.floor(y_high / F.col("_height"))
    )
    signed_edge = F.struct(
        *edge, (F.col("_turn") * F.signum(edge.by - edge.ay)).alias("sign")
    )
    return edges.filter(y_low < y_high).select(
        *keep_columns, signed_edge.alias(edge_column), F.explode(strips).alias("_strip")
    )
