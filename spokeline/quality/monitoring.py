"""Feed monitoring: freshness, readiness, completeness and reporting lag."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.calendar import (
    POLL_INTERVAL,
    DAY,
    MINUTE,
    SECOND,
    ceil_time,
    elapsed_micros,
    floor_time,
    add_micros,
    with_day_date,
)
from spokeline.models import MAX_READING_GAP, SNAPSHOT_KEY
from spokeline.models.readings import build_station_timeline
from spokeline.models.staging import deduplicate_snapshots
from spokeline.operators.joins import attach_metrics, lookup_join, union_all
from spokeline.operators.ordering import large_group_medians, with_running_totals
from spokeline.runtime import HOT_KEY_ROWS, run_concurrently, limit, materialize

# Freshness thresholds for the age of a source's latest data, most severe first.
STATUS_AGE_LIMITS = {"error": 30 * MINUTE, "warn": 15 * MINUTE}
HISTORY_AGE_LIMITS = {"warn": DAY}

STALE_READING_THRESHOLD = 30 * MINUTE

_STATION_DAY_KEY = ["station_id", "day_date"]


def cycle_start(at: Column | str = "extracted_at") -> Column:
    """Return the start of the five-minute ingestion cycle that contains a timestamp."""
    return floor_time(at, POLL_INTERVAL).alias("cycle_start")


def _get_latest_time_per_run(runs: DataFrame, source: DataFrame, at: str) -> DataFrame:
    """Return the latest source timestamp at or before each distinct `run_at`, if there is one.

    A single scan reduces the source to the last timestamp in each cycle and before each run.
    """
    run_times = runs.select("run_at", cycle_start("run_at")).distinct()
    source_times = source.select(at, cycle_start(at))
    joined = lookup_join(
        source_times, run_times, ["cycle_start"], F.col(at) <= F.col("run_at")
    )
    candidates = joined.groupBy("cycle_start", "run_at").agg(F.max(at).alias("at"))
    events = candidates.select("at", F.lit(0).alias("is_run")).distinct()
    events = events.union(run_times.select("run_at", F.lit(1)))
    numbered = with_running_totals(
        events, ["at", "is_run"], {"seen": 1 - F.col("is_run")}
    )
    source_events = numbered.filter("is_run = 0").select(
        "seen", F.col("at").alias("newest_at")
    )
    run_events = numbered.filter("is_run = 1").select(
        "seen", F.col("at").alias("run_at")
    )
    return run_events.join(source_events, "seen").drop("seen")


def freshness(
    runs: DataFrame,
    name: str,
    source: DataFrame,
    at: str,
    age_limits: Mapping[str, int],
) -> DataFrame:
    """Compute the age of a source's latest data and its freshness status at each run."""
    age = elapsed_micros("newest_at", "run_at")
    status = F.when(age.isNull(), "no_data")
    for severity, age_limit in age_limits.items():
        status = status.when(age > age_limit, severity)
    return runs.join(
        _get_latest_time_per_run(runs, source, at), "run_at", "left"
    ).select(
        "run_id",
        F.lit(name).alias("source_name"),
        "run_at",
        "newest_at",
        (age / SECOND).alias("age_seconds"),
        status.otherwise("pass").alias("status"),
    )


def compute_feed_freshness(
    runs: DataFrame, status: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the freshness of both feed tables at each run."""
    monitored_sources = (
        ("station_status", status, "extracted_at", STATUS_AGE_LIMITS),
        ("stations_scd", history, "last_extracted_at", HISTORY_AGE_LIMITS),
    )
    jobs = [partial(freshness, runs, *source) for source in monitored_sources]
    return union_all(run_concurrently(runs.sparkSession, jobs))


def compute_cycle_readiness(runs: DataFrame, status: DataFrame) -> DataFrame:
    """Check whether data arrived for the last cycle started at least a minute before each run."""
    run_cycles = runs.select(
        "run_id", "run_at", cycle_start(add_micros("run_at", -MINUTE))
    )
    required_cycles = run_cycles.select("cycle_start").distinct()
    readings = status.select("station_id", cycle_start())
    cycle_counts = (
        lookup_join(readings, required_cycles, ["cycle_start"], how="semi")
        .groupBy("cycle_start")
        .agg(
            F.count("*").alias("status_rows"),
            F.count_distinct("station_id").alias("stations"),
        )
    )
    run_counts = attach_metrics(run_cycles, cycle_counts, ["cycle_start"])
    return run_counts.withColumn("is_ready", F.col("status_rows") > 0)


def compute_cycle_completeness(status: DataFrame, history: DataFrame) -> DataFrame:
    """Compare reporting stations with expected stations for each cycle, including empty cycles.

    This avoids cross joining stations with cycles. The expected count is a running total over the
    starts and ends of their validity periods, and the missing count is derived by subtraction.
    """
    timeline = build_station_timeline(
        history.withColumn("on_record", F.lit(True)), ["on_record"]
    )
    readings = status.select("station_id", cycle_start())
    station_counts = readings.groupBy("station_id", "cycle_start").count()
    cycle_counts = materialize(
        timeline.attach(station_counts, "cycle_start", skew_of=readings)
        .groupBy("cycle_start")
        .agg(
            F.sum("count").alias("status_rows"),
            F.count("*").alias("reporting_stations"),
            F.count("on_record").alias("as_expected"),
        )
    )
    micros = F.unix_micros("cycle_start")
    start, stop = cycle_counts.agg(F.min(micros), F.max(micros) + 1).fillna(0).first()
    cycles = status.sparkSession.range(start, stop, POLL_INTERVAL)
    cycles = cycles.select(F.timestamp_micros("id").alias("cycle_start"))

    boundaries = timeline.spans().select(
        F.stack(F.lit(2), "valid_from", F.lit(1), "valid_to", F.lit(-1))
    )
    effective_cycle = F.greatest(
        ceil_time("at", POLL_INTERVAL), F.timestamp_micros(F.lit(start))
    )
    changes = (
        boundaries.toDF("at", "change")
        .dropna()
        .groupBy(effective_cycle.alias("cycle_start"))
        .agg(F.sum("change").alias("change"))
    )
    for metrics in (cycle_counts, changes):
        cycles = attach_metrics(cycles, metrics, ["cycle_start"])
    return with_running_totals(
        cycles, ["cycle_start"], {"expected_stations": "change"}
    ).select(
        "cycle_start",
        "status_rows",
        "reporting_stations",
        "expected_stations",
        (F.col("expected_stations") - F.col("as_expected")).alias("missing_stations"),
        (F.col("reporting_stations") - F.col("as_expected")).alias(
            "unexpected_stations"
        ),
    )


def detect_outages(status: DataFrame, max_gap: int = MAX_READING_GAP) -> DataFrame:
    """Find gaps longer than `max_gap` between consecutive readings of a station.

    No such gap fits inside a time bucket of that length, so only the first and last reading of
    each bucket are needed.
    """
    buckets = status.groupBy("station_id", floor_time("extracted_at", max_gap)).agg(
        F.min("extracted_at").alias("back_at"), F.max("extracted_at").alias("last_at")
    )
    prev_reading_at = F.lag("last_at").over(
        Window.partitionBy("station_id").orderBy("back_at")
    )
    gaps = buckets.select(
        "station_id", prev_reading_at.alias("silent_since"), "back_at"
    )
    duration = elapsed_micros("silent_since", "back_at")
    return gaps.filter(duration > max_gap).withColumn(
        "silent_seconds", duration / SECOND
    )


def _compute_lags(status: DataFrame) -> DataFrame:
    lag = elapsed_micros("last_reported_at", "extracted_at")
    return with_day_date(deduplicate_snapshots(status, "last_reported_at")).withColumn(
        "lag", lag
    )


def _lag_aggregates(distinct_reports: Column) -> list[Column]:
    return [
        F.count("*").alias("snapshots"),
        distinct_reports.cast("long").alias("distinct_reports"),
        F.count_if(F.col("lag") > STALE_READING_THRESHOLD).alias("stale_snapshots"),
        F.count_if(F.col("lag") < 0).alias("future_snapshots"),
        F.max("lag").alias("max"),
    ]


def _summarize_small_group_lags(status: DataFrame) -> DataFrame:
    grouped = (
        _compute_lags(status).repartition(*_STATION_DAY_KEY).groupBy(*_STATION_DAY_KEY)
    )
    distinct_reports = F.size(F.collect_set("last_reported_at"))
    return grouped.agg(
        *_lag_aggregates(distinct_reports), F.median("lag").alias("median")
    )


def _summarize_large_group_lags(status: DataFrame) -> DataFrame:
    lags = _compute_lags(status)
    daily_stats = lags.groupBy(*_STATION_DAY_KEY).agg(
        *_lag_aggregates(F.count_distinct("last_reported_at"))
    )
    return daily_stats.join(
        large_group_medians(lags, _STATION_DAY_KEY, "lag", "median"), _STATION_DAY_KEY
    )


def compute_report_lag(status: DataFrame) -> DataFrame:
    """Summarize the age of readings at poll time per station and day, with the exact median.

    Small groups are aggregated in memory. Hot keys, found by row count, use a distributed ranking.
    """
    readings = with_day_date(status.select("id", *SNAPSHOT_KEY, "last_reported_at"))
    is_hot_key = F.col("count") > limit(status.sparkSession, HOT_KEY_ROWS)
    hot_keys = materialize(
        readings.groupBy(*_STATION_DAY_KEY).count().filter(is_hot_key).drop("count")
    )
    if hot_keys.isEmpty():
        daily_stats = _summarize_small_group_lags(readings)
    else:
        small_groups = lookup_join(readings, hot_keys, _STATION_DAY_KEY, how="anti")
        large_groups = lookup_join(readings, hot_keys, _STATION_DAY_KEY, how="semi")
        daily_stats = _summarize_small_group_lags(small_groups).unionByName(
            _summarize_large_group_lags(large_groups)
        )
    lag_seconds_cols = {
        f"{name}_lag_seconds": F.col(name) / SECOND for name in ("median", "max")
    }
    return daily_stats.withColumns(lag_seconds_cols).drop("median", "max")
