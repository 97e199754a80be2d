"""Skew-aware joins of a large table to a much smaller lookup table, and related helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from spokeline.functions import ColumnOrName
from spokeline.functions.calendar import timestamp_literal
from spokeline.runtime import BROADCAST_BYTES, HOT_KEY_ROWS, limit

FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)

# Hot-key statistics are stored per hash slot, which bounds their size without dropping any key.
# A key that shares a slot with a hotter one is just split more finely than it needs to be.
NUM_KEY_SLOTS = 1 << 20

_ROW_OVERHEAD = 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's size in bytes when broadcast."""
    size = F.lit(_ROW_OVERHEAD + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name) + 8, F.lit(0))
        elif not isinstance(field.dataType, FIXED_WIDTH_TYPES):
            size += F.coalesce(F.octet_length(F.to_json(field.name)) * 4 + 16, F.lit(0))
    return size


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    how: str = "left",
    *,
    table_bytes: int | None = None,
    min_budget: int = -1,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with few rows per key, by a left, inner, semi or anti join.

    The table's size is estimated unless `table_bytes` is given. It is broadcast if it fits within
    the session's broadcast limit or `min_budget`. Otherwise a sort-merge join is used, with hot
    keys salted across several tasks. `skew_of` is a DataFrame with the same keys as `rows` that is
    cheaper to scan for hot keys. Apart from the join keys, the sides must not share column names.
    """
    if table_bytes is None:
        table_bytes = table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    if table_bytes <= max(limit(rows.sparkSession, BROADCAST_BYTES), min_budget):
        return _equi_join(rows, F.broadcast(table), keys, condition, how)
    skew_source = rows if skew_of is None else skew_of
    hot_slots = None if skew_source.isStreaming else _find_hot_keys(skew_source, keys)
    if hot_slots is None:
        return _equi_join(rows, table.hint("merge"), keys, condition, how)

    num_salts = F.coalesce(F.col("_ways"), F.lit(1))
    # Cast the keys to a common type, because equal numbers of different types hash differently.
    cast_keys = [F.col(key).try_cast(skew_source.schema[key].dataType) for key in keys]
    # Salt by input partition id, which is stable across retries and also spreads identical rows.
    salted = join_slots(rows, hot_slots, cast_keys).select(
        *rows.columns, (F.spark_partition_id() % num_salts).alias("_salt")
    )
    replicated = join_slots(table, hot_slots, cast_keys).select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return _equi_join(
        salted, replicated.hint("merge"), [*keys, "_salt"], condition, how
    ).drop("_salt")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    num_salts = F.ceil(F.count("*") / limit(rows.sparkSession, HOT_KEY_ROWS))
    counts = rows.groupBy(*keys).agg(num_salts.alias("_ways"))
    return aggregate_by_slot(
        counts.filter(F.col("_ways") > 1), keys, F.max("_ways").alias("_ways")
    )


def aggregate_by_slot(
    hot_keys: DataFrame, keys: Sequence[ColumnOrName], *aggs: Column
) -> DataFrame | None:
    """Aggregate hot-key statistics into at most `NUM_KEY_SLOTS` rows, or return None if empty."""
    slots = hot_keys.groupBy(_hash_slot(keys).alias("_slot")).agg(*aggs).toArrow()
    return hot_keys.sparkSession.createDataFrame(slots) if len(slots) else None


def join_slots(
    rows: DataFrame, slots: DataFrame, keys: Sequence[ColumnOrName], how: str = "left"
) -> DataFrame:
    """Broadcast-join the output of `aggregate_by_slot` to `rows` by hash slot, with no shuffle."""
    return rows.join(F.broadcast(slots), _hash_slot(keys) == F.col("_slot"), how).drop(
        "_slot"
    )


def _hash_slot(keys: Sequence[ColumnOrName]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_KEY_SLOTS))


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None,
    how: str,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, predicates), how
    )
    return joined.drop(*aliases.values())


def attach_metrics(
    base: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `metrics`, which must have one row per key, filling missing values with 0."""
    metric_names = [name for name in metrics.columns if name not in keys]
    filled = [F.coalesce(F.col(name), F.lit(0)).alias(name) for name in metric_names]
    return base.join(metrics, list(keys), "left").select(*base.columns, *filled)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def get_max_micros(df: DataFrame, time_col: str) -> int | None:
    """Return the maximum `time_col` in Unix microseconds, or None if there are no rows."""
    return df.agg(F.unix_micros(F.max(time_col))).first()[0]


def max_timestamp_literal(
    df: DataFrame, time_col: str, max_micros: int | None = None
) -> Column:
    """Return the maximum `time_col` as a literal, computing it unless `max_micros` is given."""
    return timestamp_literal(
        get_max_micros(df, time_col) if max_micros is None else max_micros
    )


def filter_latest_extraction(
    df: DataFrame, time_col: str, max_micros: int | None = None
) -> DataFrame:
    """Keep the rows with the latest `time_col`, using a literal to enable predicate pushdown."""
    return df.filter(F.col(time_col) == max_timestamp_literal(df, time_col, max_micros))
