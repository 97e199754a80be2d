"""The `geopackage` data source: layers of any size, on any storage that Arrow can open.

A large layer is split by ranges of feature ids. Given a window, it is split by the branches of its
R-tree that reach into the window instead, and features outside are neither fetched nor decoded.
"""

import json
import sqlite3
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from spokeline.sources.decoded import (
    SCHEMA,
    DECODE_ERRORS,
    to_record_batches,
    capture_decode_errors,
)
from spokeline.sources.files import open_file
from spokeline.sources.geopackage import Layer
from spokeline.sources.sqlite_file import ALL_ROWS, SqliteFile

ROWS_PER_TASK = 100_000

# From the GeoPackage standard and SQLite's R-tree module: the catalogue, and a node's entries.
_METADATA_TABLES = ("gpkg_contents", "gpkg_geometry_columns", "gpkg_spatial_ref_sys")
_ROOT_NODE = 1
_RTREE_ENTRY_DTYPE = np.dtype(
    [("id", ">i8"), *[(side, ">f4") for side in ("xmin", "xmax", "ymin", "ymax")]]
)

# Small files share a task, which takes about as many bytes as its rows would have at this size.
_BYTES_PER_ROW, _BYTES_PER_OPENING = 200, 500_000


class GeoPackageSource(DataSource):
    """Gives the rows of `sources.decoded`. A damaged part of a file gives a row with the error.

    Options: `layer`, else each file's first; `rowsPerTask`; and `window`, a JSON object from EPSG
    codes to `[xmin, ymin, xmax, ymax]`, which keeps only the features whose box touches it.
    """

    @classmethod
    def name(cls) -> str:
        return "geopackage"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        single = [self.options["path"]] if "path" in self.options else []
        return _GeoPackageReader(
            json.loads(self.options.get("paths", "[]")) or single,
            self.options.get("layer"),
            int(self.options.get("rowsPerTask", ROWS_PER_TASK)),
            json.loads(self.options.get("window", "{}")),
        )


@dataclass(frozen=True)
class LayerPartition:
    """The features with `ids` in a range or else under some R-tree `nodes` of one `height`."""

    ids: tuple[int, int] = ALL_ROWS
    nodes: Sequence[int] | None = None
    height: int = 0


class LayerRangeReader:
    """A layer of an open file, seen through the one of the `windows` that is in its system."""

    def __init__(
        self, file: pa.NativeFile, name: str | None, windows: dict[str, Sequence[float]]
    ):
        self._file = SqliteFile(file)
        with closing(sqlite3.connect(":memory:")) as catalogue:
            for table in _METADATA_TABLES:
                columns = self._file.declare(table, catalogue)
                rows = (
                    _fill_row_values(columns, *row)
                    for row in self._file.rows(table, *ALL_ROWS)
                )
                blanks = ", ".join("?" * len(columns))
                catalogue.executemany(f"INSERT INTO {table} VALUES ({blanks})", rows)
            self._columns = self._file.declare(
                Layer.find(catalogue, name).table, catalogue
            )
            self.layer = Layer.find(catalogue, name)
        self._window = windows.get(str(self.layer.srid))
        self._index = f"rtree_{self.layer.table}_{self.layer.geometry_column}_node"

    def parts(self, rows: int) -> list[LayerPartition]:
        """At least one part, each of roughly `rows` features at most."""
        if not (self._window and self._file.has_table(self._index)):
            return [
                LayerPartition(ids)
                for ids in self._file.id_ranges(self.layer.table, rows)
            ]
        ((_, (_, root)),) = self._file.rows_at(self._index, [_ROOT_NODE])
        nodes, height = [_ROOT_NODE], int.from_bytes(root[:2])
        fan_out = len(root) // _RTREE_ENTRY_DTYPE.itemsize
        while height and fan_out ** (height + 1) > rows:
            nodes, height = self._entries_in_window(nodes), height - 1
        groups = list(batched(nodes, max(rows // fan_out ** (height + 1), 1)))
        return [LayerPartition(nodes=group, height=height) for group in groups or [()]]

    def features(self, part: LayerPartition) -> Iterator[dict]:
        """The decoded features of a part that touch the window."""
        if (ids := part.nodes) is None:
            rows = self._file.rows(self.layer.table, *part.ids)
        else:
            for _ in range(part.height + 1):
                ids = self._entries_in_window(ids)
            rows = self._file.rows_at(self.layer.table, ids)
        names = [name.lower() for name, *_ in self._columns]
        wanted = [
            (name or "").lower()
            for name in (self.layer.geometry_column, *self.layer.attributes)
        ]
        named = (
            (fid, dict(zip(names, _fill_row_values(self._columns, fid, row))))
            for fid, row in rows
        )
        features = self.layer.decoded(
            (fid, *map(values.get, wanted)) for fid, values in named
        )
        return filter(self._touches_window, features) if self._window else features

    def _entries_in_window(self, nodes: Sequence[int]) -> list[int]:
        found = []
        for _, (_, node) in self._file.rows_at(self._index, nodes):
            entries = np.frombuffer(
                node, _RTREE_ENTRY_DTYPE, int.from_bytes(node[2:4]), offset=4
            )
            sides = (
                entries[side].astype(float) for side in ("xmin", "ymin", "xmax", "ymax")
            )
            found += entries["id"][self._overlaps(*sides)].tolist()
        return sorted(found)

    def _touches_window(self, feature: dict) -> bool:
        axes = list(
            zip(*chain.from_iterable(chain.from_iterable(feature["geometry"] or [])))
        )
        return bool(axes) and self._overlaps(*map(min, axes), *map(max, axes))

    def _overlaps(self, xmin, ymin, xmax, ymax):
        west, south, east, north = self._window
        return (xmin <= east) & (xmax >= west) & (ymin <= north) & (ymax >= south)


def _fill_row_values(columns: Sequence[tuple], row_id: int, values: list) -> list:
    """A row's values with its integer key, stored as the row id, and columns added later."""
    padded = chain(values, [None] * len(columns))
    return [
        row_id if value is None and is_key and kind.upper() == "INTEGER" else value
        for (_, kind, is_key), value in zip(columns, padded)
    ]


@dataclass
class _GeoPackageReader(DataSourceReader):
    paths: list[str]
    layer: str | None
    rows_per_task: int
    windows: dict[str, Sequence[float]]

    def partitions(self) -> list[InputPartition]:
        tasks = [[]]
        room = self.rows_per_task * _BYTES_PER_ROW
        with ThreadPoolExecutor() as pool:
            for size, *piece in chain.from_iterable(pool.map(self._pieces, self.paths)):
                if size > room and tasks[-1]:
                    tasks.append([])
                    room = self.rows_per_task * _BYTES_PER_ROW
                tasks[-1].append(piece)
                room -= size
        return [InputPartition(pieces) for pieces in tasks]

    def _pieces(self, path: str) -> list[tuple[int, str, bool, LayerPartition | None]]:
        """The bytes, path, whether it is the file's first, and the part; None for a whole file."""
        task_bytes = self.rows_per_task * _BYTES_PER_ROW
        with open_file(path) as file:
            # A damaged file stays whole, and its task reports on it.
            with suppress(*DECODE_ERRORS):
                if file.size() > task_bytes:
                    parts = LayerRangeReader(file, self.layer, self.windows).parts(
                        self.rows_per_task
                    )
                    return [
                        (task_bytes, path, part is parts[0], part) for part in parts
                    ]
            return [(file.size() + _BYTES_PER_OPENING, path, True, None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path, is_first, part in partition.value:
            yield from capture_decode_errors(
                path, to_record_batches(path, self._rows(path, is_first, part))
            )

    def _rows(
        self, path: str, is_first: bool, part: LayerPartition | None
    ) -> Iterator[dict]:
        with open_file(path) as file:
            ranged = LayerRangeReader(file, self.layer, self.windows)
            if is_first:
                yield ranged.layer.heading()
            for each in [part] if part else ranged.parts(self.rows_per_task):
                yield from ranged.features(each)
