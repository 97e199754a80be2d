"""Quadtree covers: decompose each zone into square cells classified as inside, outside or border.

Only border cells are subdivided, so the interior is covered by a few large cells and the outline by
small cells that list the few edges intersecting them. Cover size is linear in outline size.

Point-in-polygon tests use ray casting: a point is inside a zone if its eastward ray crosses an odd
number of edges. We also count each edge endpoint that lies east of the point's cell and north of
the point. Every vertex is shared by two edges, so this preserves the parity, and an edge that does
not intersect the cell now contributes the same parity for every point in it. One stored parity bit
therefore accounts for all such edges, and a point is tested only against the cell's listed edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import Box, Edge, bounds, edges
from spokeline.runtime import materialize_with_metrics

OUTSIDE = "outside"
INSIDE = "inside"
BORDER = "border"
EDGES_PER_CELL = 8

# Cell lookups use a small number of grids whose widths are powers of this base.
GRID_BASE = 8.0

# Subdivide border cells to this depth even if they have few edges, to keep their total area small.
_USUAL_DEPTH = 5
_MAX_DEPTH = 20
# Cap edge replication, since subdividing may never separate long edges that run close together.
_COPIES_PER_EDGE = 16
# Tolerance, in cell widths, within which a nearby edge is also listed. Far exceeds rounding errors.
_MARGIN = 1e-6
_EDGES_PER_BATCH = 20_000
_CELL_BYTES, _EDGE_BYTES = 160, 48


@dataclass(frozen=True)
class Cover:
    """The inside and border `cells` of a set of zones, their `grids` and their `size` in bytes."""

    cells: DataFrame
    grids: list[float]
    size: int

    @classmethod
    def of(cls, zones: DataFrame, key: str) -> "Cover":
        """Build the cover of each zone's `geometry` and materialize it in the shared directory."""
        cells = quadtree_cells(zones, key).filter(F.col("state") != OUTSIDE)
        cells, metrics = materialize_with_metrics(
            cells.withColumn("_grid", grid_width_for(F.col("width"))),
            grids=F.collect_set("_grid"),
            size=F.sum(_CELL_BYTES + _EDGE_BYTES * F.size("edges")),
        )
        return cls(cells, sorted(metrics["grids"]), metrics["size"] or 0)


def grid_width_for(extent: Column) -> Column:
    """Return the cell width of the lookup grid for an object of the given extent."""
    return F.pow(GRID_BASE, F.ceil(F.log(GRID_BASE, extent) - 1e-9))


def cell_box() -> Box:
    """Return the bounding box of a cover cell."""
    west = F.col("west")
    south = F.col("south")
    width = F.col("width")
    return Box(west, south, west + width, south + width)


def cell_contains(x: Column, y: Column) -> Column:
    """Check whether a point is in a cover cell. Only the west and south bounds are inclusive."""
    box = cell_box()
    return (box.xmin <= x) & (x < box.xmax) & (box.ymin <= y) & (y < box.ymax)


def zone_contains(x: Column, y: Column) -> Column:
    """Check whether a point in a cell is strictly inside the zone. Inside cells skip edge tests."""
    east = cell_box().xmax

    def flips_parity(edge: Edge) -> Column:
        endpoint_parity = ((edge.ax > east) & (edge.ay > y)) != (
            (edge.bx > east) & (edge.by > y)
        )
        return edge.crosses_ray(x, y) != endpoint_parity

    is_odd = F.aggregate(
        "edges", F.col("parity"), lambda acc, edge: acc != flips_parity(Edge.of(edge))
    )
    is_on_border = F.exists("edges", lambda edge: Edge.of(edge).holds(x, y))
    return (F.col("state") == INSIDE) | (is_odd & ~is_on_border)


def quadtree_cells(zones: DataFrame, key: str) -> DataFrame:
    """Return the leaves of each zone's quadtree. A null or empty `geometry` yields no rows.

    Each leaf has the zone's `key`, a `state`, its `west` and `south` bounds, its `width`, the
    `edges` that intersect it and the `parity` of all other edges. Widths are powers of two in the
    units of the input coordinates.
    """
    box = bounds("geometry")
    extent = F.greatest(box.xmax - box.xmin, box.ymax - box.ymin)
    outlines = zones.filter((extent > 0) & (extent < float("inf")))
    outlines = outlines.select(key, edges("geometry").alias("edges"))
    key_type, edges_type = (dtype for _, dtype in outlines.dtypes)

    def build_quadtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                batch["edges"].value_lengths().to_numpy().cumsum() // _EDGES_PER_BATCH
            )
            for offset, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
            ):
                yield from _build_leaves(batch.slice(offset, count))

    cell_schema = (
        "state string, west double, south double, width double, parity boolean"
    )
    return outlines.mapInArrow(
        build_quadtrees, f"{key} {key_type}, edges {edges_type}, {cell_schema}"
    )


class _Cells(NamedTuple):
    """Quadtree cells at a single depth, across multiple zones."""

    zone: np.ndarray
    west: np.ndarray
    south: np.ndarray
    width: np.ndarray
    parity: np.ndarray

    def quarters(self) -> "_Cells":
        zone, west, south, width, parity = (np.repeat(column, 4) for column in self)
        rows, columns = np.divmod(np.arange(len(zone)) % 4, 2)
        return _Cells(
            zone,
            west + columns * width / 2,
            south + rows * width / 2,
            width / 2,
            parity,
        )

    def only(self, mask: np.ndarray) -> "_Cells":
        return _Cells(*[column[mask] for column in self])


def _build_leaves(outlines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Subdivide all zones in a batch level by level, tracking intersecting (cell, edge) pairs."""
    all_edges = outlines["edges"].flatten()
    counts = outlines["edges"].value_lengths().to_numpy()
    endpoints = np.stack([field.to_numpy() for field in all_edges.flatten()])
    offsets = counts.cumsum() - counts
    zones = np.arange(len(counts))
    low, high = (
        op.reduceat(endpoints[:2], offsets, axis=1) for op in (np.minimum, np.maximum)
    )
    width = np.ldexp(1.0, np.frexp((high - low).max(axis=0))[1])
    cells = _Cells(
        zones, *np.floor(low / width) * width, 2 * width, np.zeros(len(zones), bool)
    )
    cell_idx = np.repeat(zones, counts)
    edge_idx = np.arange(len(all_edges))
    target_depth = np.minimum(np.log2(counts) - 2, _USUAL_DEPTH)

    for depth in range(_MAX_DEPTH + 1):
        cells, cell_idx, edge_idx = _subdivide_cells(
            cells, cell_idx, edge_idx, endpoints
        )
        cell_sizes = np.bincount(cell_idx, minlength=len(cells.zone))
        in_budget = (
            np.bincount(cells.zone, cell_sizes, len(zones)) <= _COPIES_PER_EDGE * counts
        )
        max_edges = np.where(depth < target_depth, 0, EDGES_PER_CELL)
        split_mask = (
            (cell_sizes > max_edges[cells.zone])
            & in_budget[cells.zone]
            & (depth < _MAX_DEPTH)
        )
        leaves, sizes = cells.only(~split_mask), cell_sizes[~split_mask]
        leaf_edges = all_edges.take(edge_idx[~split_mask[cell_idx]])
        if len(sizes):
            yield pa.record_batch(
                {
                    outlines.schema.names[0]: outlines[0].take(leaves.zone),
                    "edges": pa.ListArray.from_arrays(
                        np.append(0, sizes.cumsum()), leaf_edges
                    ),
                    "state": np.where(
                        sizes > 0, BORDER, np.where(leaves.parity, INSIDE, OUTSIDE)
                    ),
                    **{name: getattr(leaves, name) for name in _Cells._fields[1:]},
                }
            )
        if not split_mask.any():
            return
        active = split_mask[cell_idx]
        cells = cells.only(split_mask)
        cell_idx = (split_mask.cumsum() - 1)[cell_idx[active]]
        edge_idx = edge_idx[active]


def _subdivide_cells(
    parents: _Cells, parent_idx: np.ndarray, edge_idx: np.ndarray, endpoints: np.ndarray
) -> tuple[_Cells, np.ndarray, np.ndarray]:
    """Split cells into quadrants and return them with their (cell, edge) pairs, sorted by cell.

    A quadrant's parity is set so that its centre has the same containment result as in the parent.
    """
    cells = parents.quarters()
    cell_idx = (4 * parent_idx[:, None] + np.arange(4)).ravel()
    edge_idx = np.repeat(edge_idx, 4)
    (ax, ay, bx, by), half = endpoints[:, edge_idx], cells.width[cell_idx] / 2
    x = cells.west[cell_idx] + half
    y = cells.south[cell_idx] + half
    padded_half = half * (1 + 2 * _MARGIN)
    cross_product = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    intersects = abs(cross_product) <= padded_half * (abs(bx - ax) + abs(by - ay))
    for a, b, centre in ((ax, bx, x), (ay, by, y)):
        intersects &= (np.minimum(a, b) <= centre + padded_half) & (
            np.maximum(a, b) >= centre - padded_half
        )
    crosses_ray = ((ay > y) != (by > y)) & ((cross_product > 0) == (by > y))

    def flips_parity(east: np.ndarray) -> np.ndarray:
        return crosses_ray ^ ((ax > east) & (ay > y)) ^ ((bx > east) & (by > y))

    parity_delta = flips_parity((parents.west + parents.width)[cell_idx // 4]) ^ (
        intersects & flips_parity(x + half)
    )
    parity = cells.parity ^ (
        np.bincount(cell_idx[parity_delta], minlength=len(cells.zone)) % 2 == 1
    )
    order = np.argsort(cell_idx[intersects], kind="stable")
    return (
        cells._replace(parity=parity),
        cell_idx[intersects][order],
        edge_idx[intersects][order],
    )
