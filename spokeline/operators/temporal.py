"""Point-in-time joins between facts and versions valid over `[valid_from, valid_to)`.

The join is an equi-join on the key with the validity period as a residual predicate, so every fact
is compared with every version of its key. To avoid quadratic cost for hot keys with many versions,
their history is split into slices with an equal number of changes, however skewed those are in
time, and the slice ID becomes part of the join key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.numbers import integer_divide
from spokeline.operators.joins import lookup_join, estimate_row_bytes
from spokeline.operators.ordering import with_row_number
from spokeline.operators.sequences import latest_per_key
from spokeline.runtime import materialize

VERSIONS_PER_SLICE = 64

_MAX_SCALE = 62
_SCALE_STEP = 4
_OPEN_END = 2**_MAX_SCALE
# Broadcast a slice index up to this size regardless of the budget, to avoid two shuffles of facts.
_TINY_INDEX_BYTES = 1 << 20
_SLICE_BOUNDS = {"_from": "_since", "_to": "_until"}


def as_periods(versions: DataFrame, *columns: str) -> DataFrame:
    """Return versions of positive duration, with bounds in microseconds as `_from` and `_to`."""
    return versions.select(
        F.unix_micros("valid_from").alias("_from"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(_OPEN_END)).alias("_to"),
        *columns,
    ).filter(F.col("_from") < F.col("_to"))


def validity_columns(start: Column, end: Column) -> list[Column]:
    """Convert a period's bounds back to `valid_from` and `valid_to` timestamps."""
    valid_to = F.when(end < _OPEN_END, F.timestamp_micros(end))
    return [F.timestamp_micros(start).alias("valid_from"), valid_to.alias("valid_to")]


def explode_to_time_cells(periods: DataFrame) -> DataFrame:
    """Explode each period into the cells it overlaps (about two) on the grid for its `_scale`.

    Cells are at most 16 times as long as their periods, which bounds the number of non-overlapping
    periods per cell. To find all periods containing a timestamp, probe its `time_cell` at every
    scale in use.
    """
    scaled = periods.withColumn("_scale", time_scale())
    first, last = (
        _shift_right(bound, F.col("_scale"))
        for bound in (F.col("_from"), F.col("_to") - 1)
    )
    cells = scaled.withColumn("_time_cell", F.explode(F.sequence(first, last)))
    return cells.withColumn("_time_cell", F.xxhash64("_scale", "_time_cell"))


def time_scale() -> Column:
    """Return a period's grid scale: the base-2 logarithm of the cell length in microseconds."""
    steps = F.ceil(F.log2(F.try_subtract("_to", "_from")) / _SCALE_STEP)
    return F.least(steps * _SCALE_STEP, F.lit(_MAX_SCALE)).cast("int")


def time_cell(micros: Column) -> Column:
    """Return the ID of the cell containing a timestamp on the grid for the row's `_scale`."""
    return F.xxhash64("_scale", _shift_right(micros, F.col("_scale")))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _is_valid_at(micros: Column) -> Column:
    return (F.col("_from") <= micros) & (micros < F.col("_to"))


@dataclass(frozen=True)
class Slicing:
    """Slices that cover all time for each hot key, numbered consecutively in time order."""

    key: str
    slices: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, periods: DataFrame, key: str) -> "Slicing":
        """Split each key's history in `periods` into slices of `VERSIONS_PER_SLICE` changes."""
        endpoints = F.array("_from", "_to", F.lit(-_OPEN_END), F.lit(_OPEN_END))
        changes = periods.select(key, F.explode(endpoints).alias("_at")).distinct()
        rank = F.col("_rank")
        adjacent_slices = [
            integer_divide(position, VERSIONS_PER_SLICE)
            for position in (rank - 1, rank)
        ]
        slices = materialize(
            with_row_number(changes, [key, "_at"], "_rank")
            .withColumn("_slice", F.explode(F.array(*adjacent_slices)))
            .groupBy(key, "_slice")
            .agg(F.min("_at").alias("_from"), F.max("_at").alias("_to"))
            .filter(F.col("_from") < F.col("_to"))
        )
        cells = explode_to_time_cells(slices)
        return cls(
            key,
            slices,
            *cells.agg(F.max("_slice") + 1, F.sum(estimate_row_bytes(cells))).first(),
        )

    def locate(
        self, df: DataFrame, micros: Column, output_col: str = "_slice"
    ) -> DataFrame:
        """Add the ID of the slice containing each row's timestamp. Unsliced keys get slice 0."""
        cells = explode_to_time_cells(self.slices)
        scales = cells.groupBy(self.key).agg(F.collect_set("_scale").alias("_scales"))
        probe_scale = F.explode_outer(
            F.when(F.abs(micros) < _OPEN_END, F.col("_scales"))
        )
        join_index = partial(
            lookup_join, table_bytes=self.size, min_budget=_TINY_INDEX_BYTES
        )
        probes = join_index(df, scales, [self.key]).select(
            *df.columns, probe_scale.alias("_scale")
        )
        joined = join_index(
            probes.withColumn("_time_cell", time_cell(micros)),
            cells.drop("_scale").withColumnsRenamed(_SLICE_BOUNDS),
            [self.key, "_time_cell"],
            (F.col("_since") <= micros) & (micros < F.col("_until")),
        )
        resolved = joined.filter(F.isnull("_scale") | F.isnotnull("_slice"))
        return resolved.select(
            *df.columns, F.coalesce("_slice", F.lit(0)).alias(output_col)
        )

    def spanned(self, periods: DataFrame) -> DataFrame:
        """Add `_first` and `_last`, the first and last slices that each period overlaps."""
        with_first = self.locate(periods, F.col("_from"), "_first")
        return materialize(self.locate(with_first, F.col("_to") - 1, "_last"))

    def clip(self, periods: DataFrame) -> DataFrame:
        """Clip each replicated period to the bounds of its `_slice`."""
        bounds = self.slices.withColumnsRenamed(_SLICE_BOUNDS)
        clipped = periods.join(bounds, [self.key, "_slice"], "left").withColumns(
            {"_from": F.greatest("_from", "_since"), "_to": F.least("_to", "_until")}
        )
        return materialize(clipped.drop("_since", "_until", "_first", "_last"))


@dataclass(frozen=True)
class Timeline:
    """Versions prepared for point-in-time joins by `all_versions_timeline` or `priority_timeline`."""

    key: str
    versions: DataFrame
    periods: DataFrame
    slicing: Slicing | None
    size: int

    def attach(
        self,
        facts: DataFrame,
        time_col: str,
        how: str = "left",
        skew_of: DataFrame | None = None,
    ) -> DataFrame:
        """Join each fact to the versions valid at its `time_col`."""
        micros = F.unix_micros(time_col)
        joined = lookup_join(
            self._sliced(facts, micros),
            self.periods,
            [self.key] if self.slicing is None else [self.key, "_slice"],
            _is_valid_at(micros),
            how,
            table_bytes=self.size,
            skew_of=None if skew_of is None else self._sliced(skew_of, micros),
        )
        return joined.drop("_slice", "_from", "_to")

    def spans(self, *columns: str) -> DataFrame:
        """Return the key, `valid_from`, `valid_to` and `columns` of every period."""
        return self.periods.select(
            self.key, *validity_columns(F.col("_from"), F.col("_to")), *columns
        )

    def values_of(self, *columns: str) -> DataFrame:
        """Return the distinct combinations of key and `columns` across all versions."""
        return self.versions.select(self.key, *columns).distinct()

    def _sliced(self, facts: DataFrame, micros: Column) -> DataFrame:
        return facts if self.slicing is None else self.slicing.locate(facts, micros)


def all_versions_timeline(
    versions: DataFrame, key: str, columns: Sequence[str]
) -> Timeline:
    """Build a timeline that matches each fact to every valid version, even if several overlap."""
    periods = as_periods(versions, key, *columns)
    slicing, size_bytes = _profile_periods(periods, key)
    if slicing is not None:
        slice_id = F.explode(F.sequence("_first", "_last"))
        periods = slicing.clip(slicing.spanned(periods).withColumn("_slice", slice_id))
        size_bytes = _estimate_total_bytes(periods)
    return Timeline(key, versions, periods, slicing, size_bytes)


def priority_timeline(
    versions: DataFrame, key: str, columns: Sequence[str], priority_col: str = "id"
) -> Timeline:
    """Build a timeline that matches each fact to only its highest-priority valid version, if any.

    Overlaps are resolved up front on the versions, so the facts need no deduplication pass.
    """
    prioritized = versions.withColumn("_priority", F.col(priority_col))
    periods = as_periods(prioritized, key, *columns, "_priority")
    keys = [key]
    slicing, size_bytes = _profile_periods(periods, key)
    if slicing is not None:
        spanned = slicing.spanned(periods)
        keys = [key, "_slice"]
        boundary_periods = spanned.withColumn(
            "_slice", F.explode(F.array_distinct(F.array("_first", "_last")))
        )
        periods = slicing.clip(
            boundary_periods.unionByName(
                _top_spanning_period_per_slice(spanned, slicing)
            )
        )
        size_bytes = _estimate_total_bytes(periods)
        periods = latest_per_key(periods, [*keys, "_from", "_to"], ["_priority"])

    changes = periods.select(*keys, F.explode(F.array("_from", "_to")).alias("_start"))
    next_change = F.lead("_start").over(Window.partitionBy(*keys).orderBy("_start"))
    intervals = changes.withColumn("_end", next_change).filter(
        F.col("_start") < F.col("_end")
    )
    resolved = (
        intervals.join(periods, keys)
        .filter(_is_valid_at(F.col("_start")))
        .groupBy(*keys, F.col("_start").alias("_from"), F.col("_end").alias("_to"))
        .agg(
            F.max("_priority"),
            *[F.max_by(name, "_priority").alias(name) for name in columns],
        )
        .select(*keys, "_from", "_to", *columns)
    )
    # Each period has two endpoints, so there are fewer than twice as many intervals as periods.
    return Timeline(key, versions, resolved, slicing, 2 * size_bytes)


def _profile_periods(periods: DataFrame, key: str) -> tuple[Slicing | None, int]:
    """Return the slicing for hot keys, if any, and the estimated size of all periods in bytes."""
    key_stats = periods.groupBy(key).agg(
        F.sum(estimate_row_bytes(periods)).alias("_bytes"),
        F.count("*").alias("_versions"),
    )
    size_bytes, max_versions = key_stats.agg(
        F.sum("_bytes"), F.max("_versions")
    ).first()
    if (max_versions or 0) <= VERSIONS_PER_SLICE:
        return None, size_bytes or 0
    hot_keys = key_stats.filter(F.col("_versions") > VERSIONS_PER_SLICE).select(key)
    hot_periods = lookup_join(
        periods, hot_keys, [key], how="semi", min_budget=_TINY_INDEX_BYTES
    )
    return Slicing.of(hot_periods, key), size_bytes


def _estimate_total_bytes(periods: DataFrame) -> int:
    return periods.agg(F.sum(estimate_row_bytes(periods))).first()[0]


def _top_spanning_period_per_slice(spanned: DataFrame, slicing: Slicing) -> DataFrame:
    """Return, for each slice, the highest-priority period that starts before and ends after it.

    As in a segment tree, each period is decomposed into a few aligned blocks of slices, and only
    the highest-priority period of each block is replicated to its slices. This avoids copying every
    open-ended version to every slice.
    """
    level, key = F.col("_level"), slicing.key
    first = _shift_right(F.col("_first"), level) + 1
    stop = _shift_right(F.col("_last"), level)
    blocks = F.array(F.when(first % 2 == 1, first), F.when(stop % 2 == 1, stop - 1))
    candidates = (
        spanned.filter(F.col("_last") > F.col("_first") + 1)
        .withColumn("_level", F.explode(F.lit(list(range(slicing.count.bit_length())))))
        .filter(first < stop)
        .withColumn("_block", F.explode(blocks))
        .dropna(subset="_block")
    )
    start, end = (
        F.call_function("shiftleft", F.col("_block") + offset, level)
        for offset in (0, 1)
    )
    replicated = latest_per_key(
        candidates, [key, "_level", "_block"], ["_priority"]
    ).select(*spanned.columns, F.explode(F.sequence(start, end - 1)).alias("_slice"))
    return latest_per_key(replicated, [key, "_slice"], ["_priority"])
