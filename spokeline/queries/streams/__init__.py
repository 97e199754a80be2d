"""Streaming jobs, backfilled from the stored tables.

Stored rows are replayed in several batches, and the stream is stopped and restarted from its
checkpoint between batches. Each query returns the final contents of its job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.models import (
    BIKES,
    COUNTER_COLUMNS,
    DOCKS,
    SNAPSHOT_KEY,
    STATUS_FLAG_COLUMNS,
)
from spokeline.plans import ingestion
from spokeline.sources.stored import read_table, read_tables
from spokeline.sources.warehouse import Warehouse
from spokeline.streaming import feeds, live, stations


def _read_status(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "station_status").select(
        "id", *SNAPSHOT_KEY, *columns
    )


def _make_history_loader(spark: SparkSession, data_dir: str) -> Callable[[], DataFrame]:
    return partial(read_table, spark, data_dir, "stations_scd")
