"""Read a layer from a GeoPackage, an SQLite database with metadata tables and binary geometries."""

import sqlite3
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from spokeline.functions.projection import WGS84_SRID, LAMBERT93_SRID
from spokeline.functions.wkb import decode_wkb

# From the OGC GeoPackage standard: the geometry header size, envelope sizes by indicator code, the
# empty geometry flag, and the numeric column types, mapped to their Spark equivalents.
_HEADER_BYTES = 8
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
_EMPTY_FLAG = 0b10000
_COLUMN_TYPES = {
    "BOOLEAN": "boolean",
    **dict.fromkeys(("TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER"), "bigint"),
    **dict.fromkeys(("FLOAT", "DOUBLE", "REAL"), "double"),
}

# Bytes 18 and 19 of the SQLite header indicate the journal mode.
_JOURNAL_MODE_SLICE = slice(18, 20)
_WRITE_AHEAD, _ROLLBACK = b"\x02\x02", b"\x01\x01"


def open_in_memory_db(data: bytes) -> sqlite3.Connection:
    """Open SQLite file contents in memory, disabling WAL mode, which is unsupported there."""
    if not data:
        raise ValueError("the file is empty")
    if data[_JOURNAL_MODE_SLICE] == _WRITE_AHEAD:
        data = bytearray(data)
        data[_JOURNAL_MODE_SLICE] = _ROLLBACK
    connection = sqlite3.connect(":memory:")
    connection.deserialize(data)
    return connection


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class MissingLayerError(ValueError):
    """Raised when a valid file does not contain the requested layer."""


@dataclass(frozen=True)
class Layer:
    """Metadata for one GeoPackage layer. `attributes` maps column names to Spark types."""

    table: str
    geometry_column: str | None
    srid: int | None
    attributes: dict[str, str]

    @classmethod
    def find(cls, connection: sqlite3.Connection, name: str | None = None) -> "Layer":
        """Look up a layer by case-insensitive name, or return the first layer if `name` is None."""
        layer_row = connection.execute(
            """SELECT contents.table_name, geometry.column_name,
                      coalesce(systems.organization_coordsys_id, geometry.srs_id)
               FROM gpkg_contents contents
               LEFT JOIN gpkg_geometry_columns geometry
                 ON lower(geometry.table_name) = lower(contents.table_name)
               LEFT JOIN gpkg_spatial_ref_sys systems ON systems.srs_id = geometry.srs_id
               WHERE :name IS NULL OR lower(contents.table_name) = lower(:name)
               ORDER BY contents.rowid""",
            {"name": name},
        ).fetchone()
        if layer_row is None:
            raise MissingLayerError(f"no layer {name}" if name else "no layers")
        table, geometry_column, srid = layer_row
        if geometry_column and srid not in (WGS84_SRID, LAMBERT93_SRID):
            raise ValueError(f"unsupported coordinate system EPSG:{srid}")
        columns = connection.execute(
            "SELECT name, type, pk FROM pragma_table_info(?)", [table]
        )
        attributes = {
            column: _COLUMN_TYPES.get(declared_type.upper(), "string")
            for column, declared_type, is_fid in columns
            if not is_fid and column.lower() != (geometry_column or "").lower()
        }
        return cls(table, geometry_column, srid, attributes)

    def heading(self) -> dict:
        """Return the layer's header row, containing its column types and SRID."""
        columns = {
            column.lower(): data_type for column, data_type in self.attributes.items()
        }
        return {"columns": columns, "srid": self.srid}

    def features(self, connection: sqlite3.Connection) -> Iterator[dict]:
        """Read and decode all of the layer's features from an open database."""
        geometry_expr = (
            _quote_identifier(self.geometry_column) if self.geometry_column else "NULL"
        )
        select_list = ", ".join(
            ["rowid", geometry_expr, *map(_quote_identifier, self.attributes)]
        )
        return self.decoded(
            connection.execute(
                f"SELECT {select_list} FROM {_quote_identifier(self.table)}"
            )
        )

    def decoded(self, rows: Iterable[tuple]) -> Iterator[dict]:
        """Decode `(fid, geometry blob, *attributes)` rows into vertices and string attributes."""
        attribute_names = [name.lower() for name in self.attributes]
        for fid, blob, *values in rows:
            geometry_type, polygons = (
                (None, None) if blob is None else _decode_geometry(blob)
            )
            yield {
                "row_index": fid,
                "attributes": dict(zip(attribute_names, map(_as_text, values))),
                "srid": self.srid,
                "geometry_type": geometry_type,
                "geometry": polygons,
            }


def _as_text(value: object) -> str | None:
    if isinstance(value, bytes):
        return value.hex()
    return None if value is None else str(value)


def _decode_geometry(blob: bytes) -> tuple[str, list]:
    if not isinstance(blob, bytes) or blob[:2] != b"GP":
        raise ValueError("not a GeoPackage geometry")
    flags = blob[3]
    geometry_type, polygons, _ = decode_wkb(
        blob, _HEADER_BYTES + _ENVELOPE_BYTES[flags >> 1 & 0b111]
    )
    return geometry_type, [] if flags & _EMPTY_FLAG else polygons
