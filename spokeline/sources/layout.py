"""Parquet file layout that supports data skipping, so lookups need no separate index.

A reader skips any row group whose min/max statistics, dictionary or Bloom filter cannot match its
predicate. This is effective when row groups are small and rows queried together are co-located.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from spokeline.functions.calendar import HOUR, local_date
from spokeline.functions.curves import hilbert_index
from spokeline.functions.numbers import integer_divide
from spokeline.runtime import ROW_GROUP_ROWS, limit

# Daily files are sorted by time bands of this length, then by station within each band.
TIME_BAND = 6 * HOUR

# Target number of readings per bucket on the busiest day.
ROWS_PER_BUCKET = 5_000_000

# Keys that are not clustered by the sort order, so only a Bloom filter can prune on them.
BLOOM_FILTER_KEYS = ("id", "point_id")

# Cell size of the Hilbert curve in metres, and the number of bits needed to span the globe.
_SQUARE_METRES, _CURVE_BITS = 32, 20
_STATION_BITS = 40


def station_time_sort_keys(columns: Collection[str]) -> list[Column]:
    """Return sort keys for both station and time lookups, or none if either column is missing."""
    time_columns = [name for name in ("extracted_at", "hour_slot") if name in columns]
    if "station_id" not in columns or not time_columns:
        return []
    band = F.shiftleft(
        integer_divide(F.unix_micros(time_columns[0]), TIME_BAND), _STATION_BITS
    )
    # Packing the key into a single long lets Spark use a radix sort with no row comparisons.
    return [band.bitwiseOR(F.col("station_id").bitwiseAND((1 << _STATION_BITS) - 1))]


def compute_daily_bucket_count(readings: DataFrame) -> int:
    """Return the number of buckets needed for the day with the most readings."""
    daily_counts = readings.groupBy(local_date("extracted_at")).count()
    return math.ceil(
        (daily_counts.agg(F.max("count")).first()[0] or 1) / ROWS_PER_BUCKET
    )


def spark_bucket_id(key_columns: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to a row on write."""
    return F.pmod(F.hash(*key_columns), F.lit(num_buckets))


def day_bucket_key(key_columns: Sequence[str], num_buckets: int) -> Column:
    """Return a hash of the day and bucket id, identifying readings that can share a file."""
    return F.xxhash64(
        local_date("extracted_at"), spark_bucket_id(key_columns, num_buckets)
    )


def sort_by_hilbert_curve(points: DataFrame) -> DataFrame:
    """Sort rows by the Hilbert index of `x` and `y` (in metres) to cluster nearby points."""
    cell_coords = [F.floor(F.col(axis) / _SQUARE_METRES) for axis in "xy"]
    indexed_df = points.withColumn("_place", hilbert_index(*cell_coords, _CURVE_BITS))
    # The hash acts as a salt, so rows in a dense cell can still be split across tasks.
    return indexed_df.orderBy("_place", F.xxhash64(*points.columns)).drop("_place")


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer configured with small row groups and Bloom filters.

    Parquet omits the Bloom filter for column chunks that are fully dictionary-encoded.
    """
    row_group_rows = limit(df.sparkSession, ROW_GROUP_ROWS)
    options = {
        "compression": "zstd",
        "parquet.block.row.count.limit": row_group_rows,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": max(2 << row_group_rows.bit_length(), 1024),
        **{f"parquet.bloom.filter.enabled#{key}": True for key in BLOOM_FILTER_KEYS},
    }
    return df.write.format("parquet").options(**options)
