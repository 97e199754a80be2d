"""Source data quality checks and feed monitoring."""

from pyspark.sql import DataFrame, SparkSession
from spokeline.quality import monitoring
from spokeline.sources.stored import Sources, read_table, read_tables
from spokeline.sources.warehouse import Warehouse


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each feed's latest data at every refresh run."""
    tables = read_tables(
        spark, data_dir, "refresh_runs", "station_status", "stations_scd"
    )
    return monitoring.compute_feed_freshness(*tables)


def cycle_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ingestion cycle upstream of each refresh run produced any readings."""
    return monitoring.compute_cycle_readiness(
        *read_tables(spark, data_dir, "refresh_runs", "station_status")
    )


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing polls and non-reporting stations for each ingestion cycle."""
    return monitoring.compute_cycle_completeness(
        *read_tables(spark, data_dir, "station_status", "stations_scd")
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station reporting gaps longer than 15 minutes, excluding ongoing ones."""
    return monitoring.detect_outages(read_table(spark, data_dir, "station_status"))


def station_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting lag per station and day to detect stale stations and clock skew."""
    return monitoring.compute_report_lag(read_table(spark, data_dir, "station_status"))
