"""Service-level queries: shortages, station activity and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.analyses import activity, learning, shortages
from spokeline.sources.stored import read_table, read_tables

_STATUS_TABLE = "station_status"
_STATUS_HISTORY_TABLES = (_STATUS_TABLE, "stations_scd")
_STATUS_HISTORY_COMMUNE_TABLES = (*_STATUS_HISTORY_TABLES, "communes")


def shortage_with_nearby_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike shortages with ample supply within walking distance, by location and time."""
    return shortages.count_shortages_with_nearby_supply(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_COMMUNE_TABLES)
    )


def rush_shortage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between bike shortages and rush hours for each commune."""
    return shortages.rush_hour_shortage_correlation(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_COMMUNE_TABLES)
    )


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time and duration of each bike or dock shortage."""
    return shortages.find_shortage_episodes(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_TABLES)
    )


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bike shortage duration per station and hour, accounting for irregular polling."""
    return shortages.time_weighted_hourly_stats(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_TABLES)
    )


def nearest_station_with_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with bikes within walking distance of each empty station."""
    return shortages.find_nearest_available_bikes(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_TABLES)
    )


def approx_critical_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stations with a bike shortage per hour and over the trailing day."""
    return shortages.estimate_critical_station_counts(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_TABLES)
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local day, hour and period of every poll, accounting for DST transitions."""
    return activity.poll_calendar(read_table(spark, data_dir, _STATUS_TABLE))


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rentals and returns per station and day."""
    return activity.estimate_daily_turnover(read_table(spark, data_dir, _STATUS_TABLE))


def resample_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all readings to common 5-minute intervals, filling gaps of up to 30 minutes."""
    return activity.resample(read_table(spark, data_dir, _STATUS_TABLE))


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up availability by hour of day at commune, department and network level."""
    return activity.rollup_availability_by_area(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_COMMUNE_TABLES)
    )


def approx_availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper quantiles of station fill level per hour."""
    return activity.fill_quantiles(read_table(spark, data_dir, _STATUS_TABLE))


def station_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by weekday usage pattern, e.g. emptying every morning."""
    return learning.cluster_stations_by_usage(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_TABLES)
    )


def bike_availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-ahead forecasts of each station's bike count for the last day, with actuals."""
    return learning.forecast_hourly_stock(read_table(spark, data_dir, _STATUS_TABLE))


def shortage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-ahead predictions of bike shortage risk for the last day, with actuals."""
    return learning.predict_shortage_risk(
        *read_tables(spark, data_dir, *_STATUS_HISTORY_TABLES)
    )
