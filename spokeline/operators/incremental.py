"""Incremental loading of published tables: high-water marks, upserts and schema drift."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeline.functions.calendar import timestamp_literal, local_date
from spokeline.operators.joins import lookup_join, get_max_micros
from spokeline.runtime import materialize
from spokeline.sources.warehouse import (
    DAY_COLUMN,
    LOADS_PER_COMPACTION,
    Table,
    get_partition_days,
    source_folder_column,
)

type DriftPolicy = Literal["fail", "sync"]


class SchemaDriftError(ValueError):
    """Raised when a batch's schema differs from the target table's."""

    def __init__(self, added: list[str], removed: list[str], retyped: list[str]):
        super().__init__(
            f"columns added: {added}, removed: {removed}, retyped: {retyped}"
        )
        self.added = added
        self.removed = removed
        self.retyped = retyped


def get_high_water_mark(
    table: Table, time_col: str, reached: int | None = None
) -> int | None:
    """Return the maximum `time_col` in Unix microseconds, or None if the table is missing or empty.

    If the table is partitioned by the day of `time_col`, only the last partition is read. `reached`
    is a likely lower bound that lets the scan skip earlier files; it never changes the result.
    """
    if not table.folders():
        return None
    df = table.read([max(table.days())] if table.by_day else None)
    mark = (
        None
        if reached is None
        else get_max_micros(
            df.filter(F.col(time_col) >= timestamp_literal(reached)), time_col
        )
    )
    return get_max_micros(df, time_col) if mark is None else mark


def filter_newer_than(
    source: DataFrame, time_col: str, high_water_mark: int | None, lookback: int = 0
) -> DataFrame:
    """Keep rows with `time_col` strictly after `high_water_mark - lookback`, or all if it is None.

    The bound is a literal, which enables predicate pushdown and partition pruning.
    """
    if high_water_mark is None:
        return source
    bound = timestamp_literal(high_water_mark - lookback)
    if DAY_COLUMN in source.columns:
        source = source.filter(F.col(DAY_COLUMN) >= local_date(bound))
    return source.filter(F.col(time_col) > bound)


def detect_schema_drift(
    table_schema: StructType, batch_schema: StructType
) -> SchemaDriftError | None:
    """Return an error describing any schema differences, ignoring column order and nullability."""
    old, new = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (table_schema, batch_schema)
    )
    if old == new:
        return None
    return SchemaDriftError(
        added=[name for name in new if name not in old],
        removed=[name for name in old if name not in new],
        retyped=[name for name in new if old.get(name, new[name]) != new[name]],
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls."""
    values = [
        F.col(name) if name in df.columns else F.lit(None) for name in schema.names
    ]
    fields = schema.toNullable()
    return df.select(
        *[value.cast(f.dataType).alias(f.name) for value, f in zip(values, fields)]
    )


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    on_drift: DriftPolicy = "fail",
    verify: bool = False,
    progress: Mapping[str, int] | None = None,
    replacing: DataFrame | None = None,
    grain: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert `batch` into `table` on `keys`, and return the batch as read back from storage.

    The batch is written once. Only folders that contain a colliding key are rewritten, so a batch
    of new keys rewrites nothing. Collision detection is cheapest when `keys` include `day_date` and
    end with a column that increases over time.

    `replacing` holds all the keys to delete, if these extend beyond the batch's own. `verify`
    rejects a batch that is not unique on `keys`, or on `grain` when rows are replaced by coarser
    keys. Schema drift raises `SchemaDriftError`, unless `on_drift="sync"`, in which case the table
    adopts the batch's schema without a backfill.
    """
    table = table.pinned()
    drift = (
        detect_schema_drift(table.schema(), batch.schema) if table.exists() else None
    )
    if drift and on_drift != "sync":
        raise drift
    new_folders = table.write(batch, (grain or keys) if verify else ())
    loaded = table.scan(new_folders, batch.schema)
    incoming_keys = (loaded if replacing is None else replacing).select(*keys)
    affected_days = None
    if table.by_day and DAY_COLUMN in keys:
        affected_days = (
            get_partition_days(new_folders)
            if replacing is None
            else collect_distinct_days(incoming_keys)
        )
    stale_folders, replaced_keys = _find_key_collisions(
        table, table.folders(affected_days), incoming_keys
    )
    # Parquet is read by column name, so older files need a rewrite only if they would be misread.
    if drift and (drift.retyped or any(map(table.has_written, drift.added))):
        stale_folders = table.folders()
    if stale_folders:
        existing = conform_to_schema(
            table.scan(stale_folders, table.schema()), batch.schema
        )
        new_folders += table.write(
            lookup_join(existing, replaced_keys, keys, how="anti")
        )
    unchanged_folders = sorted(set(table.folders()) - set(stale_folders))
    table.publish(unchanged_folders + new_folders, batch.schema, progress)
    table.compact(LOADS_PER_COMPACTION)
    return loaded


def _find_key_collisions(
    table: Table, candidate_folders: list[str], incoming_keys: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the candidate folders containing incoming keys, and the keys that may collide.

    Keys can collide only where the existing and incoming ranges of the last key column overlap,
    which is rare.
    """
    if not candidate_folders:
        return [], incoming_keys.limit(0)
    keys = incoming_keys.columns
    range_key = F.col(incoming_keys.columns[-1])
    existing = table.scan(candidate_folders, table.schema())
    overlapping = existing.filter(
        range_key >= incoming_keys.select(F.min(range_key)).scalar()
    )
    if overlapping.isEmpty():
        return [], incoming_keys.limit(0)
    late_keys = materialize(
        incoming_keys.filter(range_key <= overlapping.select(F.max(range_key)).scalar())
    )
    keys_with_folder = overlapping.select(
        *keys, source_folder_column().alias("_folder")
    )
    folder_names = (
        lookup_join(keys_with_folder, late_keys, keys, how="semi")
        .agg(F.collect_set("_folder"))
        .first()[0]
    )
    return sorted(f"{table.path}/{name}" for name in folder_names), late_keys


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct `day_date` values, which are few enough to fit on the driver."""
    return set(df.agg(F.collect_set(DAY_COLUMN)).first()[0])


def read_matching_rows(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the existing rows that match `batch` on `keys`. See `upsert` for choosing `keys`."""
    range_key = F.col(keys[-1])
    existing = table.read(
        collect_distinct_days(batch) if table.by_day and DAY_COLUMN in keys else None
    )
    overlapping = existing.filter(range_key >= batch.select(F.min(range_key)).scalar())
    late_rows = batch.filter(range_key <= overlapping.select(F.max(range_key)).scalar())
    return lookup_join(
        overlapping, materialize(late_rows.select(*keys).distinct()), keys, how="semi"
    )


def merge_rows(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    progress: Mapping[str, int] | None = None,
) -> DataFrame:
    """Merge a batch with the existing rows that share its `keys`, and return the upserted rows.

    `combine` reduces existing and new rows to one per key. The batch must already be reduced.
    """
    table = table.pinned()
    if table.folders():
        batch = materialize(batch)
        batch = combine(batch.unionByName(read_matching_rows(table, batch, keys)))
    return upsert(table, batch, keys, progress=progress)
