"""Planar geometry on nested arrays.

A point is a struct of `x` and `y`. A shape is an array of polygons, each an array of closed rings
of points, the shell first and then the holes. Rings may use either winding order.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, to_column

POINT_TYPE = "struct<x:double,y:double>"
SHAPE_TYPE = f"array<array<array<{POINT_TYPE}>>>"


class Box(NamedTuple):
    """An axis-aligned bounding box."""

    xmin: Column
    ymin: Column
    xmax: Column
    ymax: Column

    @classmethod
    def stored(cls, prefix: str) -> "Box":
        """Build a box from the DataFrame columns added with `columns(prefix)`."""
        return cls(*[F.col(prefix + field) for field in cls._fields])

    @classmethod
    def at(cls, x: ColumnOrName, y: ColumnOrName) -> "Box":
        """Build the bounding box of a single point."""
        return cls(to_column(x), to_column(y), to_column(x), to_column(y))

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return the bounds keyed by prefixed column name, for `withColumns`."""
        return {prefix + field: value for field, value in self._asdict().items()}

    def grown(self, margin: float) -> "Box":
        """Return the box expanded by `margin` on all sides."""
        return Box(
            self.xmin - margin,
            self.ymin - margin,
            self.xmax + margin,
            self.ymax + margin,
        )

    def holds(self, x: Column, y: Column) -> Column:
        """Check whether a point is inside the box or on its boundary."""
        return y.between(self.ymin, self.ymax) & x.between(self.xmin, self.xmax)

    def squared_gap(self, other: "Box") -> Column:
        """Return the squared minimum distance between two boxes."""
        return squared_length(
            F.greatest(self.xmin - other.xmax, other.xmin - self.xmax, F.lit(0.0)),
            F.greatest(self.ymin - other.ymax, other.ymin - self.ymax, F.lit(0.0)),
        )


class Edge(NamedTuple):
    """A line segment from (`ax`, `ay`) to (`bx`, `by`)."""

    ax: Column
    ay: Column
    bx: Column
    by: Column

    @classmethod
    def of(cls, edge: Column) -> "Edge":
        """Build an edge from one element of the `edges` array."""
        return cls(*[edge[f"_{name}"] for name in cls._fields])

    @classmethod
    def inlined(cls) -> "Edge":
        """Build an edge from the columns produced by applying `F.inline` to `edges`."""
        return cls(*[F.col(f"_{name}") for name in cls._fields])

    def side(self, x: Column, y: Column) -> Column:
        """Return twice the signed area of the triangle formed with a point (positive on the left)."""
        return (self.bx - self.ax) * (y - self.ay) - (self.by - self.ay) * (x - self.ax)

    def length(self) -> Column:
        """Return the distance between the endpoints."""
        return F.sqrt(squared_length(self.bx - self.ax, self.by - self.ay))

    def box(self) -> Box:
        """Return the bounding box."""
        xs, ys = (self.ax, self.bx), (self.ay, self.by)
        return Box(F.least(*xs), F.least(*ys), F.greatest(*xs), F.greatest(*ys))

    def holds(self, x: Column, y: Column) -> Column:
        """Check whether a point lies on the edge, including its endpoints."""
        return (self.side(x, y) == 0) & self.box().holds(x, y)

    def crosses_ray(self, x: Column, y: Column) -> Column:
        """Check whether the edge crosses a ray cast from a point in the positive x direction."""
        starts_above = self.ay > y
        ends_above = self.by > y
        return (starts_above != ends_above) & ((self.side(x, y) > 0) == ends_above)

    def passes_within(self, x: Column, y: Column, radius: float) -> Column:
        """Check whether the distance from a point to the edge is at most `radius`."""
        dx, dy = self.bx - self.ax, self.by - self.ay
        dot_product = dx * (x - self.ax) + dy * (y - self.ay)
        near_start = squared_length(x - self.ax, y - self.ay) <= radius**2
        near_end = squared_length(x - self.bx, y - self.by) <= radius**2
        return (
            F.when(dot_product <= 0, near_start)
            .when(dot_product >= squared_length(dx, dy), near_end)
            .otherwise(F.abs(self.side(x, y)) <= self.length() * radius)
        )


def vertex(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a point from two coordinates that are known to be non-null."""
    return F.struct(to_column(x).alias("x"), to_column(y).alias("y"))


def point(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a point, or null if either coordinate is null. In degrees, `x` is the longitude."""
    return F.when(F.isnotnull(x) & F.isnotnull(y), vertex(x, y))


def squared_length(dx: Column, dy: Column) -> Column:
    """Return a vector's squared length. Comparing these avoids a square root per candidate pair."""
    return dx * dx + dy * dy


def rings(shape: ColumnOrName) -> Column:
    """Return all shells and holes of a shape."""
    return F.flatten(shape)


def vertices(shape: ColumnOrName) -> Column:
    """Return all vertices of a shape, including each ring's closing vertex."""
    return F.flatten(rings(shape))


def bounds(shape: ColumnOrName) -> Box:
    """Return the bounding box, with null bounds for a null or empty shape."""
    xs = vertices(shape)["x"]
    ys = vertices(shape)["y"]
    return Box(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))


def ring_edges(ring: ColumnOrName) -> Column:
    """Return a ring's edges as an array of structs that `Edge` can read."""
    ring, count = to_column(ring), F.greatest(F.size(ring) - 1, F.lit(0))
    endpoints = F.arrays_zip(
        *[F.slice(ring[axis], start, count) for start in (1, 2) for axis in "xy"]
    )
    return endpoints.cast("array<struct<_ax:double,_ay:double,_bx:double,_by:double>>")


def edges(shape: ColumnOrName) -> Column:
    """Return the edges of all rings."""
    return F.flatten(F.transform(rings(shape), lambda ring: ring_edges(ring)))


def map_vertices(
    shape: ColumnOrName, convert: Callable[[Column, Column], Column]
) -> Column:
    """Apply `convert(x, y)` to every vertex of a shape."""

    def convert_ring(ring: Column) -> Column:
        return F.transform(ring, lambda v: convert(v["x"], v["y"]))

    return F.transform(shape, lambda polygon: F.transform(polygon, convert_ring))


def to_geojson(shape: ColumnOrName, decimals: int = 7) -> Column:
    """Serialize a shape in degrees as a GeoJSON MultiPolygon. Seven decimals give about 1 cm."""
    coords = map_vertices(
        shape, lambda x, y: F.array(F.round(x, decimals), F.round(y, decimals))
    )
    return F.to_json(
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))
    )


def _array_sum(items: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda acc, item: acc + func(item))


def signed_area(ring: ColumnOrName) -> Column:
    """Return a ring's signed area, positive for anticlockwise winding.

    The fan triangulation starts at the ring's first vertex rather than the origin, because
    northings in the millions would cause precision loss for small footprints.
    """
    apex = to_column(ring)[0]
    return (
        _array_sum(
            ring_edges(ring), lambda edge: Edge.of(edge).side(apex["x"], apex["y"])
        )
        / 2
    )


def _map_rings(shape: ColumnOrName, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(ring, sign)` to every ring, where `sign` is 1 for a shell and -1 for a hole."""

    def apply_with_sign(ring: Column, index: Column) -> Column:
        return func(ring, F.when(index == 0, 1.0).otherwise(-1.0))

    return F.flatten(
        F.transform(shape, lambda polygon: F.transform(polygon, apply_with_sign))
    )


def area(shape: ColumnOrName) -> Column:
    """Return the area of the shells minus their holes, or 0 for a null or empty shape."""
    ring_areas = _map_rings(shape, lambda ring, sign: sign * F.abs(signed_area(ring)))
    return F.coalesce(_array_sum(ring_areas, lambda ring_area: ring_area), F.lit(0.0))


def _weighted_point(weight: Column, x: Column, y: Column) -> Column:
    return F.struct(weight.alias("weight"), x.alias("x"), y.alias("y"))


def _weighted_centroid(
    points: Column, finish: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply `finish(weight, x, y)` to the total weight and weighted centroid of `points`."""
    return F.aggregate(
        points,
        _weighted_point(F.lit(0.0), F.lit(0.0), F.lit(0.0)),
        lambda acc, p: _weighted_point(
            acc["weight"] + p["weight"],
            acc["x"] + p["weight"] * p["x"],
            acc["y"] + p["weight"] * p["y"],
        ),
        lambda acc: finish(
            acc["weight"], *[F.try_divide(acc[axis], acc["weight"]) for axis in "xy"]
        ),
    )


def _ring_weighted_centroid(ring: Column, sign: Column) -> Column:
    apex_x, apex_y = ring[0]["x"], ring[0]["y"]

    def triangle_centroid(endpoints: Column) -> Column:
        edge = Edge.of(endpoints)
        offsets = (edge.ax + edge.bx - 2 * apex_x) / 3, (
            edge.ay + edge.by - 2 * apex_y
        ) / 3
        return _weighted_point(edge.side(apex_x, apex_y), *offsets)

    return _weighted_centroid(
        F.transform(ring_edges(ring), triangle_centroid),
        lambda weight, x, y: _weighted_point(
            sign * F.abs(weight), apex_x + x, apex_y + y
        ),
    )


def centroid(shape: ColumnOrName) -> Column:
    """Return the centroid, which may lie outside the shape, or null for a null or empty shape."""
    return _weighted_centroid(
        _map_rings(shape, _ring_weighted_centroid), lambda _, x, y: point(x, y)
    )


def perimeter(shape: ColumnOrName) -> Column:
    """Return the total length of all rings, including holes."""
    return _array_sum(edges(shape), lambda edge: Edge.of(edge).length())


def is_within(x: Column, y: Column, shape: ColumnOrName) -> Column:
    """Check whether a point lies strictly inside a shape, excluding its boundary and holes."""
    crossings = F.size(
        F.filter(edges(shape), lambda edge: Edge.of(edge).crosses_ray(x, y))
    )
    return (crossings % 2 == 1) & ~F.exists(
        edges(shape), lambda edge: Edge.of(edge).holds(x, y)
    )


def is_within_distance(
    x: Column, y: Column, shape: ColumnOrName, radius: float
) -> Column:
    """Check whether a point is inside a shape or at most `radius` from its boundary."""
    near_boundary = F.exists(
        edges(shape), lambda edge: Edge.of(edge).passes_within(x, y, radius)
    )
    return near_boundary | is_within(x, y, shape)
