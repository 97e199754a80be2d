"""Incremental loads, replayed over the stored tables in two runs.

The first run reads a table as of the midpoint of its load history; the second reads it in full.
"""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.calendar import with_day_date
from spokeline.functions.numbers import count_or_zero
from spokeline.models import BIKES, DOCKS, VERSION_KEY
from spokeline.models.staging import stage_population_points
from spokeline.plans import ingestion
from spokeline.runtime import create_small_df
from spokeline.sources.stored import Sources, read_table, read_tables
from spokeline.sources.warehouse import Warehouse

_SMALL_LOAD_COUNT = 8


def is_in_first_half(rows: DataFrame, order_col: Column) -> Column:
    """Return a predicate matching rows in the lower half of the integer range of `order_col`."""
    min_value, max_value = rows.agg(F.min(order_col), F.max(order_col)).first()
    return order_col <= ((min_value or 0) + (max_value or 0)) // 2


def compact_raw_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings in small batches, compact the files, and summarise each day partition."""
    status = with_day_date(read_table(spark, data_dir, "station_status"))
    table = ingestion.get_raw_table(
        Warehouse.empty(spark, "compaction"), ingestion.READINGS_TABLE
    )
    min_id, max_id = status.agg(F.min("id"), F.max("id")).fillna(0).first()
    steps = range(_SMALL_LOAD_COUNT + 1)
    for start, stop in pairwise(
        min_id + (max_id + 1 - min_id) * n // _SMALL_LOAD_COUNT for n in steps
    ):
        table.append(status.filter(F.col("id").between(start, stop - 1)))

    def count_files_by_day() -> list[int]:
        return [table.count_files(table.folders([day])) for day in sorted(table.days())]

    files_before = count_files_by_day()
    table.compact()
    table.discard_own_superseded()
    file_counts = zip(
        sorted(table.days()), files_before, count_files_by_day(), strict=True
    )
    file_counts_df = create_small_df(
        spark, file_counts, "day_date date, files_before long, files_after long"
    )
    grouped_by_day = table.read().groupBy("day_date")
    return grouped_by_day.agg(
        F.count("*").alias("status_rows"),
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct("extracted_at").alias("polls"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(count_or_zero(BIKES)).alias("bikes_sum"),
        F.sum(count_or_zero(DOCKS)).alias("docks_sum"),
    ).join(file_counts_df, "day_date")
