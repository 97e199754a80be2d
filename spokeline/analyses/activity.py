"""Time series of station stock levels and aggregates for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.calendar import (
    POLL_INTERVAL,
    MINUTE,
    ceil_time,
    elapsed_micros,
    is_rush_hour,
    time_period,
    with_calendar_columns,
)
from spokeline.functions.indicators import is_critical
from spokeline.functions.numbers import safe_divide
from spokeline.models import BIKES, DOCKS, MAX_READING_GAP, SNAPSHOT_KEY
from spokeline.models.geography import area_code
from spokeline.models.hourly import hour_slot
from spokeline.models.readings import build_station_timeline, versioned_snapshots
from spokeline.models.staging import deduplicate_snapshots
from spokeline.operators.sequences import Buckets, with_next_within

MAX_FORWARD_FILL_AGE = 30 * MINUTE

# Accuracy for `percentile_approx`; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def poll_calendar(status: DataFrame) -> DataFrame:
    """Return one row per poll timestamp with its local calendar attributes and reading count."""
    polls = status.groupBy("extracted_at").agg(F.count("*").alias("status_rows"))
    return with_calendar_columns(polls, "extracted_at").select(
        "extracted_at",
        "day_date",
        hour_slot(),
        "hour_of_day",
        "day_of_week",
        "day_name",
        "day_type",
        "time_period",
        time_period("hour_of_day", night=True).alias("time_period_with_night"),
        "status_rows",
    )


def estimate_daily_turnover(status: DataFrame) -> DataFrame:
    """Estimate daily rentals and returns per station from deltas between consecutive readings."""
    snapshots = deduplicate_snapshots(status, BIKES).filter(F.col(BIKES) >= 0)
    buckets = Buckets.fitted(status, *SNAPSHOT_KEY)
    with_next = with_next_within(
        snapshots, ["station_id"], "extracted_at", MAX_READING_GAP, [BIKES], buckets
    )
    delta = F.col("next")[BIKES].cast("long") - F.col(BIKES)
    bikes_out = F.greatest(-delta, F.lit(0))
    bikes_in = F.greatest(delta, F.lit(0))
    return (
        with_calendar_columns(with_next.dropna(subset="next"), "next.extracted_at")
        .groupBy("station_id", "day_date")
        .agg(
            F.count("*").alias("step_count"),
            F.sum(bikes_out).alias("bikes_out"),
            F.sum(bikes_in).alias("bikes_in"),
            F.sum(F.when(is_rush_hour("hour_of_day"), bikes_out).otherwise(0)).alias(
                "rush_bikes_out"
            ),
            F.max(F.abs(delta)).alias("largest_change"),
        )
    )


def resample(
    status: DataFrame, step: int = POLL_INTERVAL, max_age: int = MAX_FORWARD_FILL_AGE
) -> DataFrame:
    """Resample each station's readings to a fixed interval, forward-filling up to `max_age`."""
    snapshots = deduplicate_snapshots(status, BIKES, DOCKS)
    buckets = Buckets.fitted(status, *SNAPSHOT_KEY)
    with_next = with_next_within(
        snapshots, ["station_id"], "extracted_at", max_age, buckets=buckets
    )
    fill_start = F.unix_micros(ceil_time("extracted_at", step))
    fill_end = F.least(
        F.unix_micros("next.extracted_at") - 1, F.unix_micros("extracted_at") + max_age
    )
    ticks = F.when(
        fill_start <= fill_end, F.sequence(fill_start, fill_end, F.lit(step))
    )
    resampled = with_next.withColumn("tick", F.explode(ticks))
    slot_at = F.timestamp_micros("tick")
    return resampled.select(
        "station_id",
        slot_at.alias("slot_at"),
        F.col("extracted_at").alias("source_extracted_at"),
        BIKES,
        DOCKS,
        (elapsed_micros("extracted_at", slot_at) >= step).alias("is_filled"),
    )


def rollup_availability_by_area(
    status: DataFrame, history: DataFrame, communes: DataFrame
) -> DataFrame:
    """Roll up availability by day type and hour at the commune, department and network levels.

    Snapshots are pre-aggregated per station, so only those totals are replicated across the three
    levels.
    """
    area_cols = ["commune_code", "department_number"]
    time_cols = ["day_type", "hour_of_day"]
    timeline = build_station_timeline(history, ["capacity", *area_cols], communes)
    snapshots = versioned_snapshots(status, timeline, BIKES, "ebikes_available")
    station_totals = (
        with_calendar_columns(snapshots, "extracted_at")
        .groupBy("station_id", *area_cols, *time_cols)
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(is_critical(BIKES)).alias("critical"),
            F.sum(BIKES).alias("bikes"),
            F.count(BIKES).alias("bikes_known"),
            F.sum("ebikes_available").alias("ebikes"),
            F.count("ebikes_available").alias("ebikes_known"),
        )
    )
    codes_by_level = {
        "commune": area_code("commune_code"),
        "department": area_code("department_number"),
        "network": F.lit(0),
    }
    unpivoted = station_totals.withColumns(codes_by_level).unpivot(
        station_totals.columns, list(codes_by_level), "area_level", "area_code"
    )
    return unpivoted.groupBy("area_level", "area_code", *time_cols).agg(
        F.sum("snapshots").alias("snapshots"),
        F.sum("critical").alias("critical_snapshots"),
        F.count_distinct("station_id").alias("stations"),
        safe_divide(F.sum("bikes"), F.sum("bikes_known")).alias("avg_bikes"),
        safe_divide(F.sum("ebikes"), F.sum("ebikes_known")).alias("avg_ebikes"),
    )


def fill_quantiles(status: DataFrame) -> DataFrame:
    """Compute the approximate p10, p50 and p90 of station fill percentage for each hour."""
    bikes = F.col(BIKES).cast("long")
    docks = F.col(DOCKS)
    valid_readings = status.filter((bikes >= 0) & (docks >= 0) & (bikes + docks > 0))
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        100 * bikes / (bikes + docks),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    return valid_readings.groupBy(hour_slot()).agg(
        F.count("*").alias("readings"),
        *[quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
    )
