"""Tests that readings are processed in bounded batches and never shuffled as individual rows."""

import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from spokeline.operators.joins import lookup_join
from spokeline.operators.lots import GROUP_COLUMN, Lots
from spokeline.plans import ingestion
from spokeline.runtime import BATCH_TARGET_ROWS, session_defaults
from spokeline.sources.layout import parquet_writer
from spokeline.sources.stored import Sources
from tests.support import (
    at,
    make_response_body,
    get_query_plan,
    make_polls,
    make_reading,
    collect_sorted_rows,
    make_status_record,
    version,
    write_data_folder,
)

STATIONS, POLLS = 60, 40


@pytest.fixture
def small_lots(spark):
    with session_defaults(spark, {BATCH_TARGET_ROWS: "200"}):
        yield


def bike_count(station, poll):
    return None if (station + poll) % 11 == 0 else (station * 7 + poll) % 20


@pytest.fixture
def line(spark, tmp_path, small_lots):
    """Return sources for stations 400 m apart across multiple tiles. The first poll is loaded twice."""
    station_polls = [
        (station, poll) for poll in range(POLLS) for station in range(STATIONS)
    ]
    status = [make_reading(station, station, 0, 19) for station in range(STATIONS)]
    status += [
        make_reading(100 + n, s, 5 * p, bike_count(s, p))
        for n, (s, p) in enumerate(station_polls)
    ]
    history = [version(n, n, metres=400 * n) for n in range(STATIONS)]
    return Sources.read(
        spark, write_data_folder(tmp_path, station_status=status, stations_scd=history)
    )


def expected_supply():
    neighbours_by_station = {
        s: [n for n in (s - 1, s + 1) if 0 <= n < STATIONS] for s in range(STATIONS)
    }
    return [
        (
            station,
            at(5 * poll),
            sum(bike_count(n, poll) or 0 for n in neighbours),
            len(neighbours),
        )
        for station, neighbours in neighbours_by_station.items()
        for poll in range(POLLS)
    ]


def get_shuffled_columns(df):
    """Return the names of the columns that are input to any shuffle in the query plan."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    assert exchange_inputs
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_skewed_group_is_split_into_bounded_batches(spark, small_lots):
    df = spark.range(4000).select((F.col("id") % 2000).alias("key"))
    batches = Lots.of(df.withColumn(GROUP_COLUMN, F.lit(7).cast("long")), ["key"])
    result_pdf = batches.rows().withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result_pdf.key) == sorted([*range(2000)] * 2)
    assert result_pdf.groupby("key").task.nunique().max() == 1
    assert result_pdf.task.value_counts().max() < 1200


def test_serialized_batches_compress_repeated_strings_and_arrays(spark):
    df = spark.range(50_000, numPartitions=1).withColumns(
        {
            "code": F.lit("04312-00"),
            "methods": F.lit(["CREDITCARD"]),
            GROUP_COLUMN: F.lit(7).cast("long"),
        }
    )
    batches = Lots.of(df, ["id"])
    assert batches.parcels.agg(F.sum(F.length("_rows"))).first()[0] < 50_000
    assert collect_sorted_rows(batches.rows()) == [
        (n, "04312-00", ["CREDITCARD"]) for n in range(50_000)
    ]


@pytest.fixture
def files_per_task(spark, line, tmp_path):
    """Split the readings into many files and record the average input files per task of each write."""
    data_dir, file_counts = tmp_path / "many", []
    line.station_status.repartition(40).write.parquet(
        f"{data_dir}/station_status.parquet"
    )
    line.stations_scd.write.parquet(f"{data_dir}/stations_scd.parquet")

    def parquet_writer_spy(df):
        if any("station_status.parquet" in path for path in df.inputFiles()):
            file_counts.append(len(df.inputFiles()) / df.rdd.getNumPartitions())
        return parquet_writer(df)

    low_parallelism = session_defaults(spark, {"spark.sql.files.minPartitionNum": "1"})
    with low_parallelism, patch(
        "spokeline.sources.warehouse.parquet_writer", parquet_writer_spy
    ):
        yield str(data_dir), file_counts


def test_initial_load_of_readings_limits_files_per_task(files_per_task, warehouse):
    data_dir, file_counts = files_per_task
    ingestion.start_from_stored(warehouse, data_dir, ingestion.READINGS_TABLE)
    assert max(file_counts) <= 8
    assert warehouse.table(ingestion.READINGS_TABLE).read().count() == STATIONS * (
        POLLS + 1
    )


def test_ingestion_cycle_of_both_feeds_limits_files_per_task(
    spark, files_per_task, warehouse
):
    data_dir, file_counts = files_per_task
    ingestion.start_from_stored(
        warehouse, data_dir, ingestion.HISTORY_TABLE, ingestion.READINGS_TABLE
    )
    status_polls_df = make_polls(
        spark, (500, make_response_body(make_status_record(1)))
    )
    audit_df = ingestion.run_ingestion_cycle(
        make_polls(spark), status_polls_df, warehouse
    )
    assert max(file_counts) <= 8
    assert collect_sorted_rows(audit_df, "feed", "valid_records") == [("status", 1)]


@contextmanager
def noting_lookups():
    """Record the number of lookup keys in each join that finds or replaces stored rows."""
    key_counts = []

    def lookup_join_spy(df, lookup_df, *args, **kwargs):
        key_counts.append(lookup_df.count())
        return lookup_join(df, lookup_df, *args, **kwargs)

    with patch("spokeline.operators.incremental.lookup_join", lookup_join_spy):
        yield key_counts
