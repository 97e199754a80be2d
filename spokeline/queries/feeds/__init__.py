"""Queries that ingest landed feed documents into the station history and status tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.models import history
from spokeline.operators.joins import union_all
from spokeline.plans import ingestion
from spokeline.runtime import run_concurrently
from spokeline.sources.feeds import (
    FEEDS,
    INFORMATION,
    STATUS,
    Feed,
    profile_fields,
    parse_records,
    valid_records,
)
from spokeline.sources.stored import read_table, read_tables
from spokeline.sources.warehouse import Warehouse


def _polls(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, f"{feed.name}_polls")


def _read_information_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(_polls(spark, data_dir, INFORMATION), INFORMATION)


def _copy_table_and_parse_feed(
    warehouse: Warehouse, data_dir: str, table_name: str, feed: Feed
) -> DataFrame:
    """Copy a stored table and parse a feed concurrently, then return the feed's valid records."""
    jobs = [
        partial(ingestion.start_from_stored, warehouse, data_dir, table_name),
        partial(
            ingestion.admit, _polls(warehouse.spark, data_dir, feed), feed, warehouse
        ),
    ]
    return valid_records(run_concurrently(warehouse.spark, jobs)[-1])


def parse_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid information feed records into typed rows with a change-detection hash."""
    return _read_information_records(spark, data_dir).select(
        "doc_id",
        "record_index",
        "station_id",
        "station_code",
        "name",
        "lat",
        "lon",
        "capacity",
        F.to_json("rental_methods").alias("rental_methods_json"),
        "station_opening_hours",
        "last_updated_at",
        "extracted_at",
        history.station_fingerprint().alias("hash_diff"),
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records from both feeds and return them with their rejection reasons."""
    warehouse = Warehouse.empty(spark, "rejects")
    detail_columns = ("content", "day_date", "file_path")

    def quarantine_rejects(feed: Feed) -> DataFrame:
        ingestion.admit(_polls(spark, data_dir, feed), feed, warehouse)
        return (
            ingestion.get_quarantine_table(warehouse, feed).read().drop(*detail_columns)
        )

    return union_all(
        run_concurrently(spark, [partial(quarantine_rejects, feed) for feed in FEEDS])
    )


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each feed to detect schema drift."""

    def profile_feed(feed: Feed) -> DataFrame:
        return profile_fields(_polls(spark, data_dir, feed), feed)

    return union_all(
        run_concurrently(spark, [partial(profile_feed, feed) for feed in FEEDS])
    )


def station_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the station history using only the landed documents."""
    return history.backfill_history(_read_information_records(spark, data_dir)).select(
        "station_id",
        "station_code",
        "name",
        "capacity",
        "lon",
        "lat",
        "rental_methods",
        "station_opening_hours",
        "valid_from",
        "valid_to",
        "current_validity",
        "last_extracted_at",
        "polls",
    )


def station_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that each landed information poll would apply to the stored history."""
    history_df = read_table(spark, data_dir, "stations_scd")
    return history.change_counts(history_df, _read_information_records(spark, data_dir))


def ingest_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed information documents into a copy of the history, and return it."""
    warehouse = Warehouse.empty(spark, "information")
    records = _copy_table_and_parse_feed(
        warehouse, data_dir, ingestion.HISTORY_TABLE, INFORMATION
    )
    ingestion.merge_station_information(records, warehouse)
    versions = warehouse.table(ingestion.HISTORY_TABLE).read()
    return versions.drop("id", "hash_diff", "extracted_at", "doc_id")


def ingest_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed status documents to a copy of the readings, and return the new rows."""
    warehouse = Warehouse.empty(spark, "status")
    records = _copy_table_and_parse_feed(
        warehouse, data_dir, ingestion.READINGS_TABLE, STATUS
    )
    ingestion.append_readings(records, warehouse)
    readings = warehouse.table(ingestion.READINGS_TABLE).read()
    return readings.filter(F.isnotnull("doc_id")).drop(
        "id", "doc_id", "record_index", "day_date"
    )


def ingestion_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds on top of the stored tables, and return the audit record of every poll."""
    warehouse = Warehouse.empty(spark, "ingestion")
    ingestion.start_from_stored(
        warehouse, data_dir, ingestion.HISTORY_TABLE, ingestion.READINGS_TABLE
    )
    polls = read_tables(spark, data_dir, "information_polls", "status_polls")
    return ingestion.run_ingestion_cycle(*polls, warehouse)


def feeds_to_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both feeds end to end, from landed documents to the live availability fact table."""
    tables = read_tables(
        spark, data_dir, "information_polls", "status_polls", "stations_scd"
    )
    return ingestion.run_feeds_to_fact(
        *tables, Warehouse.empty(spark, "feeds-to-fact")
    ).select(
        "station_id",
        "extracted_at",
        "num_bikes_available",
        "capacity",
        "lon",
        "lat",
        "is_bike_critical",
        "neighbor_station_count_500m",
        "neighbor_bikes_available_500m",
    )
