"""The rows into which tasks split delivered files, whatever their format."""

import csv
import sqlite3
import struct
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_POINT_TYPE = pa.struct({"x": pa.float64(), "y": pa.float64()})

# Each file gives one heading row, without a `row_index`, that has its `columns` or its `error`.
ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "columns": _STRING_MAP_TYPE,
        "error": pa.string(),
        "row_index": pa.int64(),
        "attributes": _STRING_MAP_TYPE,
        "srid": pa.int32(),
        "geometry_type": pa.string(),
        "geometry": pa.list_(pa.list_(pa.list_(_POINT_TYPE))),
    }
)
SCHEMA = from_arrow_schema(ARROW_SCHEMA)
BATCH_ROWS = 5000

# What damaged content raises. A failure of the storage is not among these, so its task is retried.
DECODE_ERRORS = (ValueError, LookupError, csv.Error, sqlite3.Error, struct.error)


def to_record_batches(path: str, rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Rows of one file, which name only their filled columns, as batches of bounded size."""
    for chunk in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(
            [{"file_path": path, **row} for row in chunk], ARROW_SCHEMA
        )


def capture_decode_errors(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A file's batches and, where damage ends them, a row with the `error`."""
    try:
        yield from batches
    except DECODE_ERRORS as error:
        yield from to_record_batches(
            path, [{"error": f"{type(error).__name__}: {error}"}]
        )
