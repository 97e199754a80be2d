"""Encoding and decoding of well-known binary (WKB), the geometry format used by GIS tools.

Spark has no built-in expression for the raw bytes of a double, so encoding uses Arrow UDFs.
"""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName
from spokeline.functions.geometry import SHAPE_TYPE

Polygons = list[list[list[tuple[float, float]]]]

# Geometry type codes of the OGC Simple Features standard.
POINT, LINE, POLYGON, MULTIPOLYGON = 1, 2, 3, 6
TYPE_NAMES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
}

_LITTLE_ENDIAN = 1


def point_wkb(point: ColumnOrName) -> Column:
    """Encode a point as a little-endian WKB Point."""
    return F.arrow_udf(_encode_points, "binary")(point)


def shape_wkb(shape: ColumnOrName) -> Column:
    """Encode a shape as a little-endian WKB MultiPolygon, preserving element order."""
    return F.arrow_udf(_encode_shapes, "binary")(shape)


def shape_from_wkb(data: ColumnOrName) -> Column:
    """Decode WKB into a shape, with the same nesting as `decode_wkb`."""
    return F.arrow_udf(_decode_shapes, SHAPE_TYPE)(data)


def _decode_shapes(values: pa.Array) -> pa.Array:
    shapes = [data and decode_wkb(data)[1] for data in values.to_pylist()]
    point = pa.struct({"x": pa.float64(), "y": pa.float64()})
    return pa.array(shapes, pa.list_(pa.list_(pa.list_(point))))


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    fixed_width = pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return fixed_width.cast(pa.binary())


def _encode_coordinates(points: pa.StructArray) -> pa.Array:
    axes = [points.field(axis).to_numpy(zero_copy_only=False) for axis in "xy"]
    return _rows_to_binary(np.column_stack(axes).astype("<f8"))


def _flatten_lists(lists: pa.ListArray) -> pa.Array:
    """Flatten a list array by one level, preserving element order."""
    elements = lists.flatten()
    # Spark sends an empty array of lists without offsets, and Arrow crashes on reading them.
    return elements if len(elements) else pa.array([], elements.type)


def _encode_length_prefixed(
    lists: pa.ListArray, encoded_elements: pa.Array
) -> pa.Array:
    """Encode each list as its length followed by its encoded elements. Null lists stay null."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    grouped = pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()), encoded_elements, mask=lists.is_null()
    )
    length_prefixes = _rows_to_binary(sizes.astype("<u4")[:, None])
    return pc.binary_join_element_wise(
        length_prefixes, pc.binary_join(grouped, b""), b""
    )


def _add_wkb_header(geometry_type: int, bodies: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        struct.pack("<BI", _LITTLE_ENDIAN, geometry_type), bodies, b""
    )


def _encode_points(points: pa.Array) -> pa.Array:
    return pc.if_else(
        points.is_valid(), _add_wkb_header(POINT, _encode_coordinates(points)), None
    )


def _encode_shapes(shapes: pa.Array) -> pa.Array:
    polygons = _flatten_lists(shapes)
    rings = _flatten_lists(polygons)
    encoded_rings = _encode_length_prefixed(
        rings, _encode_coordinates(_flatten_lists(rings))
    )
    encoded_polygons = _add_wkb_header(
        POLYGON, _encode_length_prefixed(polygons, encoded_rings)
    )
    return _add_wkb_header(
        MULTIPOLYGON, _encode_length_prefixed(shapes, encoded_polygons)
    )


def decode_wkb(data: bytes, start: int = 0) -> tuple[str, Polygons, int]:
    """Decode one geometry and return its type name, vertices (nested as a shape) and end offset.

    A point or a line is represented as a ring. Z and M coordinates are dropped.
    """
    byte_order = "<" if data[start] == _LITTLE_ENDIAN else ">"
    offset = start + 1

    def unpack(fmt: str) -> tuple:
        nonlocal offset
        values = struct.unpack_from(byte_order + fmt, data, offset)
        offset += struct.calcsize(byte_order + fmt)
        return values

    zm_flags, geometry_type = divmod(unpack("I")[0], 1000)
    if geometry_type not in TYPE_NAMES or zm_flags > 3:
        raise ValueError("unsupported geometry type")
    dimensions = 2 + zm_flags.bit_count()

    def read_points(count: int) -> list[tuple[float, float]]:
        values = unpack(f"{count * dimensions}d")
        return list(zip(values[0::dimensions], values[1::dimensions]))

    if geometry_type == POINT:
        polygons = [[read_points(1)]]
    elif geometry_type == LINE:
        polygons = [[read_points(*unpack("I"))]]
    elif geometry_type == POLYGON:
        polygons = [[read_points(*unpack("I")) for _ in range(*unpack("I"))]]
    else:
        polygons = []
        for _ in range(*unpack("I")):
            _, child_polygons, offset = decode_wkb(data, offset)
            polygons += child_polygons
    return (
        TYPE_NAMES[geometry_type],
        [polygon for polygon in polygons if any(polygon)],
        offset,
    )
