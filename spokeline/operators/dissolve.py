"""Dissolve the cells of a tessellation into zone polygons.

A zone is a maximal set of cells with the same label that are connected by shared edges. A zone may
span a whole region, so its geometry is split into one piece per map tile. This limits each task to
one tile's edges and lets a map fetch only the tiles in view.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import SHAPE_TYPE, ring_edges, signed_area
from spokeline.functions.numbers import is_true
from spokeline.operators.graph import connected_components
from spokeline.runtime import materialize, repartition_across_cores

PIECE_KEY = ("zone_id", "tile_x", "tile_y")

# Vertices are snapped to whole millimetres for comparison.
_STEPS_PER_METRE = 1000

Vertex = tuple[int, int]


def dissolve(
    cells: DataFrame, label: str, tile_size: float, tolerance: float
) -> DataFrame:
    """Return the simplified `geometry`, `label` and cell count of each zone in each tile.

    `cells` must have an `id` and a `geometry` in metres. Apart from exact duplicates, they must not
    overlap, and must share the vertices of their common edges. A zone's id is its lowest cell id.
    Boundaries deviate at most `tolerance` metres from the cell edges. Adjacent pieces are
    simplified consistently, so there are no gaps between them.
    """
    first_vertex = F.col("geometry")[0][0][0]
    tile_cols = {
        f"tile_{axis}": F.floor(first_vertex[axis] / tile_size) for axis in "xy"
    }
    deduplicated = cells.groupBy("geometry", label).agg(
        F.min("id").alias("id"), F.count("*").alias("cells")
    )
    tiled = materialize(
        repartition_across_cores(deduplicated.withColumns(tile_cols), "id")
    )
    edges = materialize(_shared_edges(tiled, label))
    left, right = F.col("left"), F.col("right")

    same_label = is_true(left["label"] == right["label"])
    adjacency = repartition_across_cores(
        edges.filter(same_label), left["patch"]
    ).select(left["id"], right["id"])
    zones = connected_components(adjacency).withColumnRenamed("node", "id")
    zoned = tiled.drop("geometry").join(zones, "id", "left")
    zoned = materialize(zoned.withColumn("zone_id", F.coalesce("component", "id")))

    def half_edge(cell: Column, neighbour: Column, start: str, end: str) -> Column:
        endpoints = F.col(start).alias("start"), F.col(end).alias("end")
        return F.struct(
            cell["id"].alias("id"), *endpoints, neighbour["patch"].alias("beyond")
        )

    half_edges = F.array(
        half_edge(left, right, "low", "high"), half_edge(right, left, "high", "low")
    )
    boundary_edges = edges.filter(~left["patch"].eqNullSafe(right["patch"])).select(
        F.inline(half_edges)
    )

    def build_geometry(piece: pa.Table) -> pa.Table:
        shape = _trace_boundary(
            piece.select(["start", "end", "beyond"]).to_pylist(), tolerance
        )
        return (
            piece.select(PIECE_KEY)
            .slice(0, 1)
            .append_column("geometry", pa.array([shape]))
        )

    pieces = boundary_edges.join(zoned.select("id", *PIECE_KEY), "id").groupBy(
        *PIECE_KEY
    )
    schema = f"zone_id long, tile_x long, tile_y long, geometry {SHAPE_TYPE}"
    cell_counts = zoned.groupBy(*PIECE_KEY, label).agg(F.sum("cells").alias("cells"))
    return cell_counts.join(
        pieces.applyInArrow(build_geometry, schema), list(PIECE_KEY)
    )


def _shared_edges(cells: DataFrame, label: str) -> DataFrame:
    """Return distinct edges, directed from `low` to `high`, with their `left` and `right` cells."""
    cell = F.struct(
        "id",
        F.col(label).alias("label"),
        F.xxhash64(label, "tile_x", "tile_y").alias("patch"),
    )
    polygons = cells.select(cell.alias("cell"), F.explode("geometry").alias("polygon"))
    rings = polygons.select("cell", F.posexplode("polygon").alias("index", "ring"))
    inside_is_left = (signed_area("ring") > 0) == (F.col("index") == 0)
    edges = rings.withColumn("inside_is_left", inside_is_left).select(
        "cell", "inside_is_left", F.inline(ring_edges("ring"))
    )
    a, b = (
        F.array(
            *[
                F.rint(F.col(f"_{end}{axis}") * _STEPS_PER_METRE).cast("long")
                for axis in "xy"
            ]
        )
        for end in "ab"
    )
    is_left = F.col("inside_is_left") == (a < b)
    return (
        edges.filter(a != b)
        .groupBy(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
        .agg(
            F.min(F.when(is_left, F.col("cell"))).alias("left"),
            F.min(F.when(~is_left, F.col("cell"))).alias("right"),
        )
    )


def _trace_boundary(edges: list[dict], tolerance: float) -> list:
    """Assemble a piece's boundary edges (interior on the left) into a simplified multipolygon."""
    outgoing = defaultdict(list)
    for edge in sorted(edges, key=lambda edge: (edge["start"], edge["end"])):
        outgoing[tuple(edge["start"])].append((tuple(edge["end"]), edge["beyond"]))

    rings = []
    for current in list(outgoing):
        path, visited = [], {}
        while outgoing[current]:
            visited[current] = len(path)
            end, neighbour = outgoing[current].pop()
            path.append((current, neighbour))
            current = end
            if current in visited:
                path, ring = path[: visited[current]], path[visited[current] :]
                visited = {vertex: index for index, (vertex, _) in enumerate(path)}
                rings.append(ring)

    coords = [np.array([vertex for vertex, _ in ring], dtype=float) for ring in rings]
    areas = [_signed_area(ring) for ring in coords]
    polygons = {i: [i] for i in np.argsort(areas) if areas[i] > 0}
    for hole in (i for i, area in enumerate(areas) if area < 0):
        inner_point = coords[hole][:2].mean(axis=0)
        polygons[
            next(i for i in polygons if _ring_contains(coords[i], inner_point))
        ].append(hole)
    return [
        [_simplify_ring(rings[i], tolerance) for i in ring_ids]
        for ring_ids in polygons.values()
    ]


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float((x * np.roll(y, -1) - np.roll(x, -1) * y).sum()) / 2


def _ring_contains(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    next_x, next_y = np.roll(x, -1), np.roll(y, -1)
    crossings = ((y > 0) != (next_y > 0)) & ((x * next_y > next_x * y) == (next_y > 0))
    return crossings.sum() % 2 == 1


def _simplify_ring(
    ring: list[tuple[Vertex, int | None]], tolerance: float
) -> list[dict]:
    """Simplify a ring arc by arc, preserving the junctions where the adjacent piece changes."""
    vertices, neighbours = zip(*ring)
    junctions = [i for i in range(len(ring)) if neighbours[i] != neighbours[i - 1]]
    junctions = junctions or [vertices.index(min(vertices))]
    simplified, wrapped = [], vertices * 2
    for start, end in pairwise([*junctions, junctions[0] + len(ring)]):
        arc = wrapped[start : end + 1]
        # The neighbour traverses this arc in reverse; a canonical direction gives the same result.
        retained = _douglas_peucker(min(arc, arc[::-1]), tolerance * _STEPS_PER_METRE)
        simplified += [vertex for vertex in arc[:-1] if vertex in retained]
    return [
        {"x": x / _STEPS_PER_METRE, "y": y / _STEPS_PER_METRE}
        for x, y in [*simplified, simplified[0]]
    ]


def _douglas_peucker(line: tuple[Vertex, ...], tolerance: float) -> set[Vertex]:
    """Return the vertices to keep: at least three for a non-straight line, so no ring collapses."""
    points = np.array([complex(*vertex) for vertex in line])
    retained = {line[0], line[-1]}
    stack = [(0, len(line) - 1)]
    while stack:
        first, last = stack.pop()
        offsets = points[first:last] - points[first]
        chord = points[last] - points[first]
        projection = np.clip((offsets / chord).real, 0, 1) if chord else 0
        distances = np.abs(offsets - projection * chord)
        if distances.max() > (tolerance if len(retained) >= 3 else 1):
            farthest = first + int(distances.argmax())
            retained.add(line[farthest])
            stack += [(first, farthest), (farthest, last)]
    return retained
