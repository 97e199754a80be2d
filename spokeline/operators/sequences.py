"""Operators over each key's rows in time order.

A window partitioned by key alone would send all rows of a hot key to a single task. These operators
partition by key and time bucket instead, and exchange only boundary rows between buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokeline.functions.calendar import (
    DAY,
    HOUR,
    elapsed_micros,
    floor_time,
    add_micros,
)
from spokeline.functions.numbers import is_true
from spokeline.operators.joins import FIXED_WIDTH_TYPES, join_slots, aggregate_by_slot
from spokeline.runtime import HOT_KEY_ROWS, limit

# An aggregate function that can be reapplied to its partial results, such as `F.sum` or `F.min`.
type Fold = Callable[[str], Column]


@dataclass(frozen=True)
class Buckets:
    """Time bucket widths, in microseconds. They affect performance but never results."""

    width: int
    key: str | None = None
    hot_widths: DataFrame | None = None

    @classmethod
    def fitted(cls, df: DataFrame, key: str, time_col: str) -> "Buckets":
        """Use daily buckets, narrowed for hot keys whose daily rows exceed the per-task limit."""
        max_rows = limit(df.sparkSession, HOT_KEY_ROWS)
        target_width = F.ceil(
            (elapsed_micros(F.min(time_col), F.max(time_col)) + 1)
            / F.count("*")
            * max_rows
        )
        daily = df.groupBy(key, floor_time(time_col, DAY))
        daily = daily.agg(F.count("*").alias("rows"), target_width.alias("width"))
        hot_days = daily.filter(F.col("rows") > max_rows)
        return cls(
            DAY, key, aggregate_by_slot(hot_days, [key], F.min("width").alias("_width"))
        )

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add `_bucket`, the start of the time bucket containing each row."""
        if self.hot_widths is None:
            return df.withColumn("_bucket", floor_time(time_col, self.width))
        start = floor_time(time_col, F.coalesce("_width", F.lit(self.width))).alias(
            "_bucket"
        )
        return join_slots(df, self.hot_widths, [self.key]).select(*df.columns, start)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into keys that use the default bucket width and hot keys, if any."""
        if self.hot_widths is None:
            return df, None
        return tuple(
            join_slots(df, self.hot_widths, [self.key], how) for how in ("anti", "semi")
        )


HOURLY = Buckets(HOUR)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by `order_by`, which must be non-null and unique within a key.

    Rows are deduplicated before the shuffle, so even a heavily duplicated key shuffles one row per
    task. Fixed-width rows use a hash aggregate; others use Spark's sort-based window group limit.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    if len(order_by) == 1 and all(
        isinstance(field.dataType, FIXED_WIDTH_TYPES) for field in value_fields
    ):
        latest = [
            F.max_by(field.name, order_by[0]).alias(field.name)
            for field in value_fields
        ]
        return df.groupBy(*keys).agg(*latest).select(*df.columns)
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        *map(F.desc, order_by)
    )
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def _with_group_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_group`, a hash of keys and bucket that avoids most full comparisons in window sorts."""
    return df.withColumn("_group", F.xxhash64(*keys, "_bucket"))


def _with_bucket(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return _with_group_hash(df.withColumn("_bucket", bucket), keys)


def _bucket_window(keys: Sequence[str], *order_by: str) -> WindowSpec:
    return Window.partitionBy("_group", *keys, "_bucket").orderBy(*order_by)


def _bucket_boundary_flags(window: WindowSpec) -> dict[str, Column]:
    return {
        "_opens": F.lag("_group").over(window).isNull(),
        "_closes": F.lead("_group").over(window).isNull(),
    }


def _regroup_boundary_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move each bucket's first and last rows into one bucket per key, leaving the rest in place."""
    return _with_bucket(
        df, keys, F.when(~(F.col("_opens") | F.col("_closes")), F.col("_bucket"))
    )


def with_adjacent(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    buckets: Buckets = HOURLY,
) -> DataFrame:
    """Add `previous` and `next`: structs of `columns` from the key's adjacent rows, or null.

    `order_by` must start with a time column and be unique within a key. Gaps may be of any length.
    """
    window = _bucket_window(keys, *order_by)
    row = F.struct(*columns)
    prev_row = F.lag(row).over(window)
    next_row = F.lead(row).over(window)
    bucketed = _with_group_hash(buckets.assign(df, order_by[0]), keys).withColumns(
        {"previous": prev_row, "next": next_row} | _bucket_boundary_flags(window)
    )
    return _regroup_boundary_rows(bucketed, keys).select(
        *df.columns,
        F.when(F.col("_opens"), prev_row)
        .otherwise(F.col("previous"))
        .alias("previous"),
        F.when(F.col("_closes"), next_row).otherwise(F.col("next")).alias("next"),
    )


def with_next_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    columns: Sequence[str] = (),
    buckets: Buckets = HOURLY,
) -> DataFrame:
    """Add `next`: a struct of `time_col` and `columns` from the key's next row within `max_gap`.

    Each key must have at most one row per timestamp. Bounding the gap saves a shuffle, because rows
    near the start of a bucket can be replicated into the previous one. Only hot keys fall back to
    `with_adjacent`.
    """
    if max_gap > buckets.width:
        raise ValueError("a bucket must be at least as long as the gap")
    row_bucket = floor_time(time_col, buckets.width)
    lookback_bucket = floor_time(add_micros(time_col, -max_gap), buckets.width)
    target_buckets = F.when(
        row_bucket == lookback_bucket, F.array(row_bucket)
    ).otherwise(F.array(row_bucket, lookback_bucket))
    regular_df, hot_df = buckets.split(df)
    result = (
        _with_bucket(regular_df, keys, F.explode(target_buckets))
        .withColumn(
            "next",
            F.lead(F.struct(time_col, *columns)).over(_bucket_window(keys, time_col)),
        )
        .filter(F.col("_bucket") == row_bucket)
        .select(*df.columns, "next")
    )
    if hot_df is not None:
        hot_df = with_adjacent(hot_df, keys, [time_col], [time_col, *columns], buckets)
        result = result.union(hot_df.drop("previous"))
    return result.withColumn(
        "next",
        F.when(elapsed_micros(time_col, f"next.{time_col}") <= max_gap, F.col("next")),
    )


def first_in_run(column: str) -> Column:
    """Aggregate `column` to its value in the first row of a run."""
    return F.min_by(column, "first_at")


def as_runs(df: DataFrame, time_col: str) -> DataFrame:
    """Convert each row to a single-row run by adding `first_at`, `last_at` and `run_rows`."""
    return df.withColumns(
        {"first_at": F.col(time_col), "last_at": F.col(time_col), "run_rows": F.lit(1)}
    )


def merge_runs(
    runs: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    aggregations: Mapping[str, Fold],
    max_gap: int | None = None,
    buckets: Buckets = HOURLY,
) -> DataFrame:
    """Merge each key's consecutive runs with equal `state_cols`, aggregating the other columns.

    A key's runs must not overlap. If `max_gap` is set, runs separated by a longer gap are not
    merged. Runs are merged within each bucket first, then across bucket boundaries.
    """
    aggregations = {
        "first_at": F.min,
        "last_at": F.max,
        "run_rows": F.sum,
        **aggregations,
    }
    window = _bucket_window(keys, "first_at")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    continues_run = F.lit(True)
    for name in state_cols:
        continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
    if max_gap is not None:
        continues_run &= (
            elapsed_micros(F.lag("last_at").over(window), "first_at") <= max_gap
        )

    def merge(df: DataFrame, aggregations: Mapping[str, Fold]) -> DataFrame:
        numbered = df.withColumn(
            "_run", F.count_if(~is_true(F.col("_goes_on"))).over(running_window)
        )
        groups = numbered.groupBy("_group", *keys, "_bucket", "_run", *state_cols)
        return groups.agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
        )

    bucketed = _with_group_hash(buckets.assign(runs, "first_at"), keys)
    bucketed = bucketed.withColumns(
        {"_goes_on": continues_run} | _bucket_boundary_flags(window)
    )
    partial_runs = _regroup_boundary_rows(
        merge(bucketed, {**aggregations, "_opens": F.max, "_closes": F.max}), keys
    )
    is_adjacent = F.col("_opens") & F.lag("_closes").over(window)
    merged = merge(
        partial_runs.withColumn("_goes_on", is_adjacent & continues_run), aggregations
    )
    return merged.drop("_group", "_bucket", "_run")


def merge_periods(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    aggregations: Mapping[str, Fold],
) -> DataFrame:
    """Merge each key's periods that overlap or are at most `max_gap` apart.

    Periods that start in the same `max_gap`-wide bucket always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, however many rows the key has.
    """
    agg_exprs = [
        agg_fn(name).alias(name)
        for name, agg_fn in {start_col: F.min, end_col: F.max, **aggregations}.items()
    ]
    bucketed = df.groupBy(*keys, floor_time(start_col, max_gap).alias("_span")).agg(
        *agg_exprs
    )
    window = Window.partitionBy(*keys).orderBy("_span")
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("_breaks").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = bucketed.withColumn(
        "_breaks", elapsed_micros(prev_max_end, start_col) > max_gap
    )
    return (
        flagged.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
