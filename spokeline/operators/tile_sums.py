"""Per-tile NumPy kernels for `proximity.radius_sums` and `proximity.shape_radius_sums`.

A tile's centres are grouped by grid cell. Testing a cell's centres against the candidates in range
of that cell gives a small boolean matrix, which is multiplied by the weights to compute the sums.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.functions.geometry import squared_length

SAMPLED_VERTICES = 4

_PAIRS_PER_BATCH = 1 << 16


def over_points(
    names: Sequence[str],
    radius: float,
    inclusive: bool,
    centres: pa.Table,
    points: pa.Table,
) -> pa.Table:
    """For each centre, sum the `names` columns over the points within `radius`."""
    px, py = _to_float_matrix(points, "other_x", "other_y")
    compare = np.less_equal if inclusive else np.less

    def within_radius(x: np.ndarray, y: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return compare(
            squared_length(x[:, None] - px[indices], y[:, None] - py[indices]),
            radius**2,
        )

    return _sum_nearby_weights(
        centres, points.select(names), np.array([px, py, px, py]), radius, within_radius
    )


def over_shapes(
    names: Sequence[str], radius: float, centres: pa.Table, shapes: pa.Table
) -> pa.Table:
    """For each centre, sum the `names` columns over the summarised shapes within `radius`."""
    boxes = _to_float_matrix(shapes, "_xmin", "_ymin", "_xmax", "_ymax")
    sx, sy = (
        _to_float_matrix(shapes, *[f"_{axis}{i}" for i in range(SAMPLED_VERTICES)])
        for axis in "xy"
    )
    (max_sq_dist,) = _to_float_matrix(shapes, "_squared_reach")
    edges, edge_offsets = _extract_edges(shapes["geometry"].combine_chunks())

    def within_radius(x: np.ndarray, y: np.ndarray, indices: np.ndarray) -> np.ndarray:
        first_vertex_sq_dist = squared_length(
            x[:, None] - sx[0, indices], y[:, None] - sy[0, indices]
        )
        mask = first_vertex_sq_dist <= radius**2
        rows, columns = np.nonzero(
            ~mask & (first_vertex_sq_dist <= max_sq_dist[indices])
        )
        xy = np.array([x[rows], y[rows]])
        shape_idx = indices[columns]
        box_gaps = np.maximum(
            boxes[:2, shape_idx] - xy, xy - boxes[2:, shape_idx]
        ).clip(min=0)
        hits = (
            squared_length(xy[0] - sx[:, shape_idx], xy[1] - sy[:, shape_idx])
            <= radius**2
        ).any(axis=0)
        unresolved = np.flatnonzero(~hits & (squared_length(*box_gaps) <= radius**2))
        starts = edge_offsets[shape_idx[unresolved]]
        stops = edge_offsets[shape_idx[unresolved] + 1]
        hits[unresolved] = _within_distance(
            xy[:, unresolved], edges, starts, stops, radius
        )
        mask[rows, columns] = hits
        return mask

    return _sum_nearby_weights(
        centres, shapes.select(names), boxes, radius, within_radius
    )


def _to_float_matrix(table: pa.Table, *names: str) -> np.ndarray:
    """Return the named columns as the rows of a float matrix, with nulls converted to NaN."""
    return np.array([table[name].to_numpy() for name in names], float)


def _sum_nearby_weights(
    centres: pa.Table,
    weights: pa.Table,
    boxes: np.ndarray,
    radius: float,
    within_radius: Callable,
) -> pa.Table:
    positions = _to_float_matrix(centres, "x", "y")
    weight_matrix = np.array(
        [column.fill_null(0).to_numpy() for column in weights.columns], float
    ).T
    totals = np.zeros((len(centres), weights.num_columns))
    for centre_idx in _group_by_grid_cell(positions, radius):
        xy = positions[:, centre_idx]
        low = xy.min(axis=1, keepdims=True)
        high = xy.max(axis=1, keepdims=True)
        box_gaps = np.maximum(boxes[:2] - high, low - boxes[2:])
        candidates = np.flatnonzero(np.maximum(*box_gaps) <= radius)
        batch_size = _PAIRS_PER_BATCH // len(centre_idx) + 1
        for start in range(0, len(candidates), batch_size):
            batch_idx = candidates[start : start + batch_size]
            mask = within_radius(*xy, batch_idx)
            batch_weights = weight_matrix[batch_idx]
            if np.isfinite(batch_weights).all():
                totals[centre_idx] += mask @ batch_weights
            else:
                # 0 * inf is NaN, so a matrix product would also corrupt out-of-range centres' sums.
                rows, columns = np.nonzero(mask)
                np.add.at(totals, centre_idx[rows], batch_weights[columns])
    return pa.table(
        [centres["x"], centres["y"], *totals.T], ["x", "y", *weights.column_names]
    )


def _group_by_grid_cell(positions: np.ndarray, width: float) -> Iterator[np.ndarray]:
    """Return the indices of the finite positions, grouped by grid cell."""
    finite_idx = np.flatnonzero(np.isfinite(positions).all(axis=0))
    cells = np.floor(positions[:, finite_idx] / width)
    order = np.lexsort(cells)
    starts = np.flatnonzero(np.diff(cells[:, order]).any(axis=0)) + 1
    return filter(len, np.split(finite_idx[order], starts))


def _extract_edges(shapes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all edge endpoints, and each shape's start offset followed by the total edge count."""
    polygons = shapes.flatten()
    rings = polygons.flatten()
    polygon_to_shape, ring_to_polygon, vertex_to_ring = (
        pc.list_parent_indices(array).to_numpy() for array in (shapes, polygons, rings)
    )
    x, y = (
        pc.struct_field(rings.flatten(), axis).to_numpy(zero_copy_only=False)
        for axis in "xy"
    )
    starts = np.flatnonzero(vertex_to_ring[:-1] == vertex_to_ring[1:])
    edge_to_shape = polygon_to_shape[ring_to_polygon[vertex_to_ring[starts]]]
    endpoints = np.array([x[starts], y[starts], x[starts + 1], y[starts + 1]])
    return endpoints, np.searchsorted(edge_to_shape, np.arange(len(shapes) + 1))


def _within_distance(
    points: np.ndarray,
    edges: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Evaluate `geometry.is_within_distance` per point and its edge range, in bounded batches."""
    near_boundary = np.zeros(len(starts), bool)
    crossings = np.zeros(len(starts), np.int64)
    cum_pairs = np.cumsum(stops - starts)
    num_pairs = int((stops - starts).sum())
    for offset in range(0, num_pairs, _PAIRS_PER_BATCH):
        pair_idx = np.arange(offset, min(offset + _PAIRS_PER_BATCH, num_pairs))
        point_idx = np.searchsorted(cum_pairs, pair_idx, "right")
        (x, y), (ax, ay, bx, by) = (
            points[:, point_idx],
            edges[:, pair_idx + (stops - cum_pairs)[point_idx]],
        )
        dx, dy = bx - ax, by - ay
        dot_product = dx * (x - ax) + dy * (y - ay)
        cross_product = dx * (y - ay) - dy * (x - ax)
        near_start = squared_length(x - ax, y - ay) <= radius**2
        near_end = squared_length(x - bx, y - by) <= radius**2
        near_line = abs(cross_product) <= np.sqrt(squared_length(dx, dy)) * radius
        near_line_or_end = np.where(
            dot_product >= squared_length(dx, dy), near_end, near_line
        )
        near_boundary[
            point_idx[np.where(dot_product <= 0, near_start, near_line_or_end)]
        ] = True
        np.add.at(
            crossings,
            point_idx[((ay > y) != (by > y)) & ((cross_product > 0) == (by > y))],
            1,
        )
    return near_boundary | (crossings % 2 == 1)
