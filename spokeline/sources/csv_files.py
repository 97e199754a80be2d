"""Read CSV files with multiline quoted fields, either sequentially or in parallel byte ranges.

A task that starts mid-file cannot distinguish a line break inside a field from a record delimiter.
However, only odd-length runs of quotes affect the quote state. After a comma or line break, such a
run flips the state between quoted and unquoted. After any other character it resets the state to
unquoted, because it either closes a field or is literal text in an unquoted one. A byte is
therefore inside quotes if and only if the number of flips since the last reset is odd.

The first pass counts the flips in each byte range, and its records for both possible initial
states. Cumulative sums over the ranges then give each range's actual initial state and the index of
its first record. The second pass parses the records.
"""

import codecs
import csv
import io
from collections.abc import Iterator
from itertools import batched, chain, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.runtime import repartition_across_cores
from spokeline.sources import decoded
from spokeline.sources.decoded import (
    ARROW_SCHEMA,
    BATCH_ROWS,
    to_record_batches,
    capture_decode_errors,
)
from spokeline.sources.files import open_file

RANGE_BYTES = 16 * 1024 * 1024

_MAX_FIELD_SIZE = 2**31 - 1
_READ_AHEAD_BYTES = 1024 * 1024
_PEEK_BYTES = 4096
_RANGE_SCAN_SCHEMA = """
    file_path string, start long, resets boolean, flips long,
    readings array<struct<first:long,records:long>>"""


def read_csv_batches(
    path: str,
    file: BinaryIO,
    offset: int = 0,
    first_record: int = 0,
    count: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Decode `count` records (all if None), starting with record `first_record` at byte `offset`.

    The header is record 0. Records may omit trailing fields. Extra fields or duplicate column
    names raise an error.
    """
    csv.field_size_limit(_MAX_FIELD_SIZE)
    stream = io.TextIOWrapper(
        io.BufferedReader(file, _READ_AHEAD_BYTES), encoding="utf-8-sig", newline=""
    )
    records = filter(None, csv.reader(stream, strict=True))
    header = [
        name.lower() or f"_c{position}"
        for position, name in enumerate(next(records, []))
    ]
    if not header:
        raise ValueError("the file has no header")
    if len(set(header)) < len(header):
        raise ValueError("the header names a column twice")
    if first_record:
        stream.seek(offset)
    else:
        yield from to_record_batches(path, [{"columns": dict.fromkeys(header)}])
        first_record, count = 1, count and count - 1
    for batch_index, chunk in enumerate(batched(islice(records, count), BATCH_ROWS)):
        field_counts = np.fromiter(map(len, chunk), np.int32)
        if field_counts.max() > len(header):
            raise ValueError("a record has more fields than the header")
        offsets = np.append(0, field_counts.cumsum())
        keys = pa.array(header).take(
            np.arange(offsets[-1]) - np.repeat(offsets[:-1], field_counts)
        )
        fields = pa.array(chain.from_iterable(chunk), pa.string())
        values = pc.if_else(pc.not_equal(fields, ""), fields, None)
        arrays = {
            "file_path": pa.repeat(path, len(chunk)),
            "row_index": pa.array(
                np.arange(len(chunk)) + first_record - 1 + batch_index * BATCH_ROWS
            ),
            "attributes": pa.MapArray.from_arrays(offsets, keys, values),
        }
        columns = [
            arrays.get(f.name, pa.nulls(len(chunk), f.type)) for f in ARROW_SCHEMA
        ]
        yield pa.record_batch(columns, schema=ARROW_SCHEMA)


def decode_csv_ranges(paths_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Decode the CSV file at each `file_path` in parallel, in ranges of `range_bytes`.

    A quote in the middle of an unquoted field is treated as literal text. A malformed range
    produces an error row, and rows from the other ranges are still returned.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in _batches_to_tuples(batches):
            with open_file(path) as file:
                bom_size = len(codecs.BOM_UTF8) * (file.read(3) == codecs.BOM_UTF8)
                starts = np.arange(
                    bom_size, max(file.size(), bom_size + 1), range_bytes
                )
            yield pa.record_batch(
                {"file_path": pa.repeat(path, len(starts)), "start": starts}
            )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, is_first in _batches_to_tuples(batches):
            with open_file(path) as file:
                previous_byte = b"\n" if is_first else file.read_at(1, start - 1)
                content = previous_byte + file.read_at(range_bytes, start)
                # A run of quotes that crosses a boundary belongs to the range where it starts.
                if content.lstrip(b'"').endswith(b'"'):
                    content += b'"' * (
                        _count_consecutive_quotes(file, start + range_bytes) % 2
                    )
            stats = _scan_range(np.frombuffer(content, np.uint8))
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, "start": start, **stats}]
            )

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, *split in _batches_to_tuples(batches):
            with open_file(path) as file:
                yield from capture_decode_errors(
                    path, read_csv_batches(path, file, *split)
                )

    file_window = Window.partitionBy("file_path")
    is_first = F.col("start") == F.min("start").over(file_window)

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(file_window.orderBy("start")) - F.col(column)

    ranges_df = repartition_across_cores(paths_df.select("file_path"), "file_path")
    ranges_df = ranges_df.mapInArrow(
        split_files, "file_path string, start long"
    ).withColumn("is_first", is_first)
    scanned_df = repartition_across_cores(ranges_df, "file_path", "start").mapInArrow(
        scan_ranges, _RANGE_SCAN_SCHEMA
    )
    cumulative_df = scanned_df.withColumn("flips_before", sum_preceding("flips"))
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flips_before_reset = F.max(F.when(F.col("resets"), F.col("flips_before"))).over(
        preceding_window
    )
    starts_in_quotes = (
        F.col("flips_before") - F.coalesce(flips_before_reset, F.lit(0))
    ) % 2
    resolved_df = cumulative_df.withColumn(
        "own", F.col("readings")[starts_in_quotes.cast("int")]
    )
    resolved_df = resolved_df.select("file_path", "start", "own.*")
    is_empty_file = F.sum("records").over(file_window) == 0
    splits_df = resolved_df.select(
        "file_path",
        (F.col("start") + F.col("first")).alias("first"),
        sum_preceding("records").alias("number"),
        F.when(~is_empty_file, F.col("records")).when(~is_first, 0).alias("count"),
    ).filter(~F.col("count").eqNullSafe(0))
    return repartition_across_cores(splits_df, "file_path", "first").mapInArrow(
        parse_splits, decoded.SCHEMA
    )


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _count_consecutive_quotes(file: pa.NativeFile, start: int) -> int:
    """Count the consecutive quote characters starting at byte `start`."""
    for offset in range(start, file.size(), _PEEK_BYTES):
        chunk = file.read_at(_PEEK_BYTES, offset)
        if remainder := chunk.lstrip(b'"'):
            return offset - start + len(chunk) - len(remainder)
    return max(file.size() - start, 0)


def _scan_range(data: np.ndarray) -> dict:
    """Scan a byte range for quote state changes and record boundaries.

    Returns whether the range resets the quote state, the number of flips since the last reset, and
    the first record offset and record count for each initial state (unquoted, then quoted).
    `data` starts with the byte before the range. Offsets are relative to the start of the range.
    """
    is_line_break = (data == ord("\n")) | (data == ord("\r"))
    line_starts = np.flatnonzero(is_line_break[:-1] & ~is_line_break[1:])
    run_boundaries = np.flatnonzero(
        np.diff(data == ord('"'), prepend=False, append=False)
    )
    run_starts, run_ends = run_boundaries.reshape(-1, 2).T
    odd_runs = run_starts[(run_starts > 0) & ((run_ends - run_starts) % 2 == 1)] - 1

    # For each prefix of the odd-length runs, find the last reset and count the flips after it.
    runs_seen = np.arange(len(odd_runs) + 1)
    is_reset = np.append(False, ~np.isin(data[odd_runs], list(b",\r\n")))
    last_reset = np.maximum.accumulate(runs_seen * is_reset)
    flips = runs_seen - last_reset
    runs_before_line = odd_runs.searchsorted(line_starts)

    def summarize_records(starts_in_quotes: int) -> dict:
        record_starts = line_starts[
            (flips + starts_in_quotes * (last_reset == 0))[runs_before_line] % 2 == 0
        ]
        return {"first": int(record_starts[:1].sum()), "records": len(record_starts)}

    summaries = [summarize_records(0), summarize_records(1)]
    return {
        "resets": bool(last_reset[-1]),
        "flips": int(flips[-1]),
        "readings": summaries,
    }
