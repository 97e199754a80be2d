"""Ranks, running totals and exact order statistics without a single-partition window.

Rows are range-partitioned by the sort key. Each partition is ranked independently and then offset
by the totals of the preceding partitions, so only one row per partition is ever collected.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName
from spokeline.functions.numbers import count_or_zero
from spokeline.operators.joins import lookup_join
from spokeline.runtime import materialize

# Bins per search range in `compute_ntile_boundaries`, or per factor of e in its first pass.
_HISTOGRAM_BINS = 512


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add an inclusive running total for each output name and integer column in `totals`.

    `order_by` must uniquely identify each row.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums = {name: F.sum(count_or_zero(value)) for name, value in totals.items()}
    totals_df = partitioned_df.groupBy("_range").agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    partition_totals = {row["_range"]: row for row in totals_df.collect()}

    def partition_offset(name: str) -> Column:
        subtotals = [
            partition_totals[i][name] if i in partition_totals else 0
            for i in range(max(partition_totals, default=0))
        ]
        return F.lit(list(accumulate(subtotals, initial=0)))[F.col("_range")]

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: total.over(window) + partition_offset(name)
        for name, total in sums.items()
    }
    return partitioned_df.withColumns(running_totals).drop("_range")


def with_group_sums(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    count_column: str,
    *,
    split: bool,
) -> DataFrame:
    """Add per-key sums of `count_column`: `before` over preceding rows and `total` over all rows.

    Keys and counts must be non-null, and counts non-negative. With `split`, a key's rows may be
    spread over several tasks, which gives the same result at the cost of extra shuffles.
    """
    df = df.drop("before", "total")
    if not split:
        key_window = Window.partitionBy(key)
        preceding_window = key_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_sum = count_or_zero(F.sum(count_column).over(preceding_window))
        return df.withColumns(
            {"before": preceding_sum, "total": F.sum(count_column).over(key_window)}
        )
    cumulative_df = with_running_totals(
        df, [key, *order_by], {"_reached": count_column}
    )
    offset = F.col("_reached") - F.col(count_column)
    groups_df = cumulative_df.groupBy(key).agg(
        F.min(offset).alias("_start"), F.sum(count_column).alias("total")
    )
    joined_df = lookup_join(cumulative_df, materialize(groups_df), [key])
    return joined_df.select(
        *df.columns, (offset - F.col("_start")).alias("before"), "total"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global 1-based row number. `order_by` must uniquely identify each row."""
    return with_running_totals(df, order_by, {name: F.lit(1)})


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the preceding row with the same `key`, or null.

    Uses a self-join on rank, so a key is spread over tasks even if all its rows share a timestamp.
    Keys must be non-null, and `order_by` must be unique within each key.
    """
    ranked_df = with_row_number(df, [key, *order_by], "_rank")
    next_rank = F.col("_rank") + 1
    lagged_df = ranked_df.select(
        key, next_rank.alias("_rank"), F.struct(*columns).alias("previous")
    )
    joined_df = ranked_df.join(lagged_df.hint("merge"), ["_rank", key], "left")
    return joined_df.select(*df.columns, "previous")


def _ntile_end_ranks(num_rows: int, num_tiles: int) -> list[int]:
    """Return the last rank of every tile but the final one. Earlier tiles take the remainder."""
    tile_size, remainder = divmod(num_rows, num_tiles)
    return [tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)]


def with_ntile(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, num_tiles: int
) -> DataFrame:
    """Add each row's 1-based tile number, equivalent to SQL's NTILE over the whole table."""
    ranked_df = with_row_number(df, order_by, "_rank")
    past_end_flags = [
        (F.col("_rank") > end).cast("int")
        for end in _ntile_end_ranks(ranked_df.count(), num_tiles)
    ]
    return ranked_df.withColumn(name, sum(past_end_flags, F.lit(1))).drop("_rank")


def compute_ntile_boundaries(
    df: DataFrame, columns: Sequence[str], num_tiles: int
) -> dict[str, list[float | None]]:
    """Return, per column, the maximum value of each tile but the last, with nulls ordered last.

    The boundary of an empty or all-null tile is None. Instead of sorting, each pass builds a
    histogram and the next refines only the bins that contain a boundary, until all are exact. Only
    the bins are shuffled and collected, and their number is bounded by the range of doubles.
    """
    values = F.array(
        *[F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in columns]
    )
    unpivoted_df = df.select(F.posexplode(values).alias("column", "value"))
    value = F.col("value")
    log_bin = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _HISTOGRAM_BINS)
    searches = {}
    for column, bins in _collect_histograms(
        unpivoted_df.withColumn("bin", log_bin), "column"
    ).items():
        non_null_bins = [row for row in bins if row.bin is not None]
        num_rows, num_non_null = (
            sum(row.n for row in histogram) for histogram in (bins, non_null_bins)
        )
        for tile, (start, end) in enumerate(
            pairwise([0, *_ntile_end_ranks(num_rows, num_tiles)])
        ):
            if min(end, num_non_null) > start:
                searches[column, tile] = _Search.among(
                    non_null_bins, column, min(end, num_non_null)
                )

    while pending := [
        (key, search) for key, search in searches.items() if search.low < search.high
    ]:
        search_bins = F.posexplode(
            F.array(*[search.bin() for _, search in pending])
        ).alias("search", "bin")
        histograms = _collect_histograms(
            unpivoted_df.select("value", search_bins).dropna(), "search"
        )
        for index, (key, search) in enumerate(pending):
            searches[key] = _Search.among(histograms[index], search.column, search.rank)
    boundaries = {key: search.low for key, search in searches.items()}
    return {
        name: [boundaries.get((i, t)) for t in range(num_tiles - 1)]
        for i, name in enumerate(columns)
    }


class _Search(NamedTuple):
    """Search state: the target has 1-based `rank` among `column`'s values in [`low`, `high`]."""

    column: int
    rank: int
    low: float
    high: float

    @classmethod
    def among(cls, bins: Sequence[Row], column: int, rank: int) -> "_Search":
        """Narrow the search to the bin that contains `rank`, or to that bin's minimum or maximum."""
        for row in sorted(bins, key=lambda row: row.bin):
            if rank <= row.n:
                low = row.high if rank == row.n else row.low
                return cls(column, rank, low, row.low if rank == 1 else row.high)
            rank -= row.n
        raise ValueError("the rows changed between two passes")

    def bin(self) -> Column:
        """Return the bin index of an unpivoted value, or null if it is outside the search range."""
        value = F.col("value")
        is_in_range = (F.col("column") == self.column) & value.between(
            self.low, self.high
        )
        return F.when(
            is_in_range,
            F.floor((value - self.low) / (self.high - self.low) * _HISTOGRAM_BINS),
        )


def _collect_histograms(binned_df: DataFrame, key: str) -> dict[int, list[Row]]:
    min_max = F.min("value").alias("low"), F.max("value").alias("high")
    histograms = defaultdict(list)
    for row in (
        binned_df.groupBy(key, "bin").agg(F.count("*").alias("n"), *min_max).collect()
    ):
        histograms[row[key]].append(row)
    return histograms


def large_group_medians(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute the exact median per group, for groups too large for a single task."""
    histogram_df = df.dropna(subset=[column]).groupBy(*keys, column).count()
    ranked_df = with_running_totals(histogram_df, [*keys, column], {"_last": "count"})
    ranked_df = ranked_df.withColumn("_first", F.col("_last") - F.col("count") + 1)
    median_ranks_df = ranked_df.groupBy(*keys).agg(
        ((F.min("_first") + F.max("_last")) / 2).alias("_middle")
    )
    covers_median = (F.col("_first") <= F.ceil("_middle")) & (
        F.col("_last") >= F.floor("_middle")
    )
    middle_values_df = ranked_df.join(median_ranks_df, list(keys)).filter(covers_median)
    return middle_values_df.groupBy(*keys).agg(F.avg(column).alias(name))
