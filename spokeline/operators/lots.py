"""Group related rows into bounded-size batches for processing as Arrow tables.

In row format, a reading takes several times its stored size in every shuffle, and as much again in
a sort that spills. Here the rows of each batch are packed into compressed columnar blobs, so Spark
shuffles and sorts a few large values whose total size is close to that of the stored table.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.operators.joins import join_slots, aggregate_by_slot
from spokeline.runtime import BATCH_TARGET_ROWS, limit, materialize, get_parallelism

GROUP_COLUMN = "_group"

# Drops redundant rows, e.g. by deduplicating. Must be safe to reapply to its own output.
RowReducer = Callable[[pa.Table], pa.Table]

_SECTION_COLUMN = "_section"
_PARTITION_KEY = (GROUP_COLUMN, _SECTION_COLUMN, "_part")
_PACKED_SCHEMA = f"{GROUP_COLUMN} long, {_SECTION_COLUMN} long, _part long, _count long, _rows binary"
_PACKED_BYTES = 64 * 1024 * 1024
_BATCH_ROWS = 10_000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Lots:
    """Rows batched by `GROUP_COLUMN` and section. Skewed sections are hash-split on `split_by`."""

    parcels: DataFrame
    schema: StructType
    split_by: Sequence[str]
    thin: RowReducer | None
    crowded: DataFrame | None
    tasks: int
    sections: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        split_by: Sequence[str],
        thin: RowReducer | None = None,
        *,
        read_once: bool = True,
        section: Column | None = None,
    ) -> "Lots":
        """Build batches of about `BATCH_TARGET_ROWS` rows. `GROUP_COLUMN` must be a non-null long.

        Rows of a group stay together if they also match on `split_by`, which must be integer or
        timestamp columns. Group sizes are counted from the materialized blobs or, if `read_once`
        is false, in a separate scan.

        `section` is an optional non-null long that subdivides groups up front, e.g. by time range.
        Unlike hash splitting, it keeps similar rows together, which shrinks the blobs and any
        output files.
        """
        spark = rows.sparkSession
        schema = rows.drop(GROUP_COLUMN).schema
        if section is not None:
            rows = rows.withColumn(_SECTION_COLUMN, section)
        packed_df = _pack_rows(rows, thin)
        if read_once:
            packed_df = counts_df = materialize(packed_df)
        else:
            section_id = (
                F.lit(0).cast("long") if section is None else F.col(_SECTION_COLUMN)
            )
            counts_df = rows.select(
                GROUP_COLUMN,
                section_id.alias(_SECTION_COLUMN),
                F.lit(1).alias("_count"),
            )
        size_ratio = (F.sum("_count") / limit(spark, BATCH_TARGET_ROWS)).alias("_share")
        sizes_df = materialize(
            counts_df.groupBy(GROUP_COLUMN, _SECTION_COLUMN).agg(size_ratio)
        )
        num_splits = F.ceil("_share")
        full_batches, num_batches, max_splits = (
            sizes_df.agg(F.sum("_share"), F.sum(num_splits), F.max(num_splits))
            .fillna(1)
            .first()
        )
        skewed_df = None
        if max_splits > 1:
            splits_per_slot = F.max(num_splits).alias("_ways")
            skewed_df = aggregate_by_slot(
                sizes_df.where(num_splits > 1),
                [GROUP_COLUMN, _SECTION_COLUMN],
                splits_per_slot,
            )
        num_tasks = max(
            math.ceil(full_batches), min(2 * num_batches - 1, get_parallelism(spark))
        )
        sections_df = (
            None if section is None else sizes_df.select(GROUP_COLUMN, _SECTION_COLUMN)
        )
        return cls(packed_df, schema, split_by, thin, skewed_df, num_tasks, sections_df)

    def rows(self) -> DataFrame:
        """Return the unpacked, reduced rows, with each batch in a single partition."""
        reducer = self.thin
        conform = _make_schema_conformer(self.schema)
        return self._gathered(self.parcels).applyInArrow(
            lambda packed: conform(_unpack_batches(packed, reducer)),
            self.schema.toNullable(),
        )

    def combine(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, Iterator[pa.Table]], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each batch's reduced rows and to chunks of its group's `other_df` rows.

        `other_df` is hash-split the same way if it has the `split_by` columns. Otherwise it is
        replicated to every batch of the group.
        """
        reducer = self.thin
        conform = _make_schema_conformer(schema)
        empty_table = to_arrow_schema(schema.toNullable()).empty_table()

        def process_batch(packed: pa.Table, other_packed: pa.Table) -> pa.Table:
            if not len(packed):
                return empty_table
            return conform(
                func(
                    _unpack_batches(packed, reducer),
                    map(_unpack, other_packed["_rows"]),
                )
            )

        packed_df = _pack_rows(other_df)
        if self.sections is not None:
            replicated_df = packed_df.drop(_SECTION_COLUMN).join(
                self.sections.hint("shuffle_hash"), GROUP_COLUMN
            )
            # Re-alias to avoid an ambiguous reference: the section column comes from the other side.
            packed_df = replicated_df.select(
                *[F.col(name).alias(name) for name in packed_df.columns]
            )
        cogrouped = self._gathered(self.parcels).cogroup(self._gathered(packed_df))
        return cogrouped.applyInArrow(process_batch, schema.toNullable())

    def join(
        self, other_df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Left- or anti-join `other_df` within each group. `keys` must include `split_by`."""
        added_fields = (
            [] if how == "anti" else other_df.drop(GROUP_COLUMN, *keys).schema.fields
        )
        empty_table = to_arrow_schema(
            other_df.drop(GROUP_COLUMN).schema.toNullable()
        ).empty_table()
        schema = StructType([*self.schema.fields, *added_fields])
        return self.combine(
            other_df, partial(_join_arrow_tables, list(keys), how, empty_table), schema
        )

    def _gathered(self, packed_df: DataFrame) -> GroupedData:
        split_by = list(self.split_by)

        def split_skewed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, num_splits in enumerate(batch["_ways"].to_pylist()):
                    packed = batch.slice(index, 1).drop_columns("_ways")
                    yield from (
                        _split_packed_batch(packed, split_by, num_splits)
                        if num_splits
                        else [packed]
                    )

        if self.crowded is not None:
            with_splits_df = join_slots(
                packed_df, self.crowded, [GROUP_COLUMN, _SECTION_COLUMN]
            )
            packed_df = with_splits_df.mapInArrow(split_skewed, _PACKED_SCHEMA)
        return packed_df.repartition(self.tasks, *_PARTITION_KEY).groupBy(
            *_PARTITION_KEY
        )


def keep_latest_rows(rows: pa.Table, keys: Sequence[str], order_by: str) -> pa.Table:
    """Keep the last row per key by `order_by`, sorting nulls first. Null keys compare equal."""
    sort_indices = pc.array_sort_indices(
        rows[order_by].combine_chunks(), null_placement="at_start"
    )
    sorted_keys = (
        rows.select(keys).take(sort_indices).append_column("_row", sort_indices)
    )
    latest = sorted_keys.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "last")]
    )
    return rows.take(np.sort(latest["_row_last"].to_numpy()))


def _join_arrow_tables(
    keys: list[str],
    how: str,
    blank: pa.Table,
    rows: pa.Table,
    pieces: Iterator[pa.Table],
) -> pa.Table:
    other_table = pa.concat_tables([*pieces] or [blank]).combine_chunks()
    # Arrow joins do not support nested columns, so join only the keys and row indices.
    left = rows.select(keys)
    right = other_table.select(keys).cast(
        pa.schema([field.with_nullable(True) for field in left.schema])
    )
    index_pairs = left.append_column("_row", [np.arange(len(rows))]).join(
        right.append_column("_other", [np.arange(len(other_table))]),
        keys,
        join_type="left anti" if how == "anti" else "left outer",
        use_threads=False,
    )
    joined = rows.take(index_pairs["_row"])
    for name in [] if how == "anti" else other_table.drop_columns(keys).column_names:
        joined = joined.append_column(
            name, other_table[name].take(index_pairs["_other"])
        )
    return joined


def _pack_rows(rows: DataFrame, reducer: RowReducer | None = None) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            for group, group_rows in _split_by_column(table, GROUP_COLUMN):
                for section, section_rows in _split_by_column(
                    group_rows, _SECTION_COLUMN
                ):
                    yield _parcel(
                        (group, section, 0),
                        reducer(section_rows) if reducer else section_rows,
                    )

    return rows.mapInArrow(pack, _PACKED_SCHEMA)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PACKED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_by_column(rows: pa.Table, column: str) -> Iterable[tuple[int, pa.Table]]:
    """Split rows by the value of `column` and drop it. A missing column is treated as all zeros."""
    if column not in rows.column_names:
        return [(0, rows)]
    return _split_by_labels(rows.drop_columns(column), rows[column].to_numpy())


def _split_by_labels(
    rows: pa.Table, labels: np.ndarray
) -> Iterator[tuple[int, pa.Table]]:
    rows = rows.combine_chunks()
    sort_indices = np.argsort(labels, kind="stable")
    unique_labels, offsets = np.unique(labels[sort_indices], return_index=True)
    for label, indices in zip(
        unique_labels.tolist(), np.split(sort_indices, offsets[1:])
    ):
        yield label, rows.take(indices) if len(unique_labels) > 1 else rows


def _split_packed_batch(
    packed: pa.RecordBatch, split_by: list[str], num_splits: int
) -> Iterator[pa.RecordBatch]:
    rows = _unpack(packed["_rows"][0])
    if not set(split_by) <= set(rows.column_names):
        yield from (
            packed.set_column(2, "_part", pa.array([part]))
            for part in range(num_splits)
        )
        return
    hashes = np.zeros(len(rows), np.uint64)
    for name in split_by:
        hashes += rows[name].cast(pa.int64()).fill_null(0).to_numpy().view(np.uint64)
        for _ in range(2):
            hashes = (hashes ^ hashes >> np.uint64(32)) * _GOLDEN_RATIO
    for part, part_rows in _split_by_labels(
        rows, (hashes >> np.uint64(32)) % np.uint64(num_splits)
    ):
        yield _parcel(
            (packed[GROUP_COLUMN][0].as_py(), packed[_SECTION_COLUMN][0].as_py(), part),
            part_rows,
        )


def _parcel(partition_key: tuple[int, int, int], rows: pa.Table) -> pa.RecordBatch:
    """Pack rows into a Parquet blob, avoiding the offsets Arrow stores for every string and list."""
    sink = pa.BufferOutputStream()
    # Byte stream split turns small or increasing integers into long runs. Dictionary encoding
    # would not pay off.
    integer_columns = [
        field.name for field in rows.schema if pa.types.is_integer(field.type)
    ]
    encoding_options = {
        "use_dictionary": False,
        "use_byte_stream_split": integer_columns,
    }
    pq.write_table(
        rows, sink, compression="zstd", write_statistics=False, **encoding_options
    )
    values = *partition_key, len(rows), sink.getvalue().to_pybytes()
    return pa.record_batch(
        [[value] for value in values], names=[*_PARTITION_KEY, "_count", "_rows"]
    )


def _unpack(content: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(use_threads=False)


def _unpack_batches(packed: pa.Table, reducer: RowReducer | None) -> pa.Table:
    rows = pa.concat_tables(map(_unpack, packed["_rows"])).combine_chunks()
    return reducer(rows) if reducer else rows


def _make_schema_conformer(schema: StructType) -> Callable[[pa.Table], pa.Table]:
    target_schema = to_arrow_schema(schema.toNullable())

    def conform(rows: pa.Table) -> pa.Table:
        batches = (
            rows.select(target_schema.names).cast(target_schema).to_batches(_BATCH_ROWS)
        )
        return pa.Table.from_batches(batches, target_schema)

    return conform
