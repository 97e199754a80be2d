"""Location, timing and duration of bike and dock shortages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.calendar import (
    HOUR,
    SECOND,
    elapsed_micros,
    floor_time,
    hour_of_day,
    is_rush_hour,
    add_micros,
    time_period,
)
from spokeline.functions.indicators import can_rent, is_critical
from spokeline.functions.numbers import safe_divide
from spokeline.models import (
    AMPLE_BIKES,
    BIKES,
    DOCKS,
    MAX_READING_GAP,
    SNAPSHOT_KEY,
    WALK_RADIUS,
)
from spokeline.models.geography import area_code
from spokeline.models.hourly import HOUR_KEY, hour_slot
from spokeline.models.readings import build_station_timeline, versioned_snapshots
from spokeline.operators.joins import attach_metrics, join_slots, aggregate_by_slot
from spokeline.operators.proximity import (
    POSITION_COLUMNS,
    Spans,
    distinct_positions,
    filter_with_position,
    radius_join,
)
from spokeline.operators.sequences import Buckets, as_runs, merge_runs, with_next_within
from spokeline.operators.temporal import Timeline
from spokeline.runtime import materialize, materialize_with_metrics

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_HLL_LG_CONFIG_K = 14


def _commune_code_column() -> Column:
    return area_code("commune_code").alias("commune_code")


def _join_nearby_snapshots(
    location_stock: DataFrame,
    snapshots: DataFrame,
    timeline: Timeline,
    spans: Spans | None = None,
) -> DataFrame:
    """Join per-location stock to snapshots within walking distance at the same timestamp."""
    station_positions = timeline.values_of(*POSITION_COLUMNS)
    upper_bounds = distinct_positions(station_positions), station_positions
    return radius_join(
        location_stock,
        snapshots,
        WALK_RADIUS,
        same="extracted_at",
        spans=spans,
        at_most=upper_bounds,
    )


def count_shortages_with_nearby_supply(
    status: DataFrame,
    history: DataFrame,
    communes: DataFrame,
    min_bikes: int = AMPLE_BIKES,
) -> DataFrame:
    """Count critical snapshots, and those with supply nearby, per commune and time period.

    Supply means a total of at least `min_bikes` at other stations within walking distance. Only the
    few critical snapshots need a neighbor lookup, so they are the replicated side of the join.
    """
    timeline = build_station_timeline(
        history, ["capacity", "commune_code", *POSITION_COLUMNS], communes
    )
    snapshots = materialize(versioned_snapshots(status, timeline, BIKES))
    group_keys = _commune_code_column(), time_period(hour_of_day("extracted_at")).alias(
        "time_period"
    )
    totals = snapshots.groupBy(*group_keys).agg(
        F.count("*").alias("snapshots"),
        F.count_if(is_critical(BIKES)).alias("critical_snapshots"),
    )
    location_stock = snapshots.groupBy("extracted_at", *POSITION_COLUMNS).agg(
        F.sum(BIKES).alias("stock")
    )
    supply_counts = (
        _join_nearby_snapshots(
            location_stock, snapshots.filter(is_critical(BIKES)), timeline
        )
        .groupBy(*SNAPSHOT_KEY, "commune_code", BIKES)
        .agg((F.sum("stock") - F.col(BIKES)).alias("nearby"))
        .groupBy(*group_keys)
        .agg(F.count_if(F.col("nearby") >= min_bikes).alias("critical_with_supply"))
    )
    report = attach_metrics(totals, supply_counts, ["commune_code", "time_period"])
    return report.withColumn(
        "supply_share", safe_divide("critical_with_supply", "critical_snapshots")
    )


def rush_hour_shortage_correlation(
    status: DataFrame, history: DataFrame, communes: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between rush hour and bike shortages for each commune.

    Both variables are binary, so it is derived from four exact counts (the phi coefficient).
    """
    timeline = build_station_timeline(history, ["capacity", "commune_code"], communes)
    flags = versioned_snapshots(status, timeline, BIKES).select(
        _commune_code_column(),
        is_rush_hour(hour_of_day("extracted_at")).alias("rush"),
        is_critical(BIKES).alias("critical"),
    )
    counts = flags.groupBy("commune_code").agg(
        F.count("*").alias("snapshots"),
        F.count_if("rush").alias("rush_snapshots"),
        F.count_if("critical").alias("critical_snapshots"),
        F.count_if(F.col("rush") & F.col("critical")).alias("rush_critical_snapshots"),
    )
    total, rush, critical, rush_critical = (
        F.col(name).cast("double") for name in counts.columns[1:]
    )
    denominator = F.sqrt(rush * (total - rush) * critical * (total - critical))
    return counts.withColumn(
        "correlation", safe_divide(total * rush_critical - rush * critical, denominator)
    )


def find_shortage_episodes(status: DataFrame, history: DataFrame) -> DataFrame:
    """Find each run of consecutive snapshots in which a station was short of bikes or of docks.

    A single pass collapses the snapshots into runs where both shortage flags are constant. This
    much smaller set is then merged separately for each shortage type.
    """
    snapshots = versioned_snapshots(
        status, build_station_timeline(history, ["capacity"]), BIKES, DOCKS
    )
    buckets = Buckets.fitted(status, *SNAPSHOT_KEY)
    flags = {"lacks_bikes": is_critical(BIKES), "lacks_docks": is_critical(DOCKS)}
    single_row_runs = as_runs(snapshots.withColumns(flags), "extracted_at")
    min_aggs = {BIKES: F.min, DOCKS: F.min}
    state_runs = merge_runs(
        single_row_runs, ["station_id"], list(flags), min_aggs, MAX_READING_GAP, buckets
    )

    unpivot_expr = F.stack(
        F.lit(2),
        F.lit("bike"),
        "lacks_bikes",
        BIKES,
        F.lit("dock"),
        "lacks_docks",
        DOCKS,
    )
    state_runs = state_runs.select(
        "*", unpivot_expr.alias("shortage", "critical", "lowest_count")
    )
    keys = ["station_id", "shortage"]
    runs = merge_runs(
        state_runs,
        keys,
        ["critical"],
        {"lowest_count": F.min},
        MAX_READING_GAP,
        buckets,
    )
    return runs.filter("critical").select(
        "station_id",
        "shortage",
        F.col("first_at").alias("started_at"),
        F.col("last_at").alias("ended_at"),
        F.col("run_rows").alias("snapshots"),
        "lowest_count",
        (elapsed_micros("first_at", "last_at") / SECOND).alias("duration_seconds"),
    )


def time_weighted_hourly_stats(status: DataFrame, history: DataFrame) -> DataFrame:
    """Compute covered time, critical time and time-weighted mean stock per station and hour.

    A reading is valid until the next one, capped at `MAX_READING_GAP`, so it overlaps at most two
    hour slots.
    """
    snapshots = versioned_snapshots(
        status, build_station_timeline(history, ["capacity"]), BIKES
    )
    buckets = Buckets.fitted(status, *SNAPSHOT_KEY)
    with_next = with_next_within(
        snapshots, ["station_id"], "extracted_at", MAX_READING_GAP, buckets=buckets
    )
    valid_until = F.coalesce(
        "next.extracted_at", add_micros("extracted_at", MAX_READING_GAP)
    )
    hour_slots = F.array_distinct(
        F.array(floor_time("extracted_at", HOUR), floor_time(valid_until, HOUR))
    )
    hour_end = add_micros("hour_slot", HOUR)
    overlap_micros = elapsed_micros(
        F.greatest("extracted_at", "hour_slot"), F.least(valid_until, hour_end)
    )
    critical_micros = F.when(is_critical(BIKES), F.col("held")).otherwise(0)
    return (
        with_next.filter(F.isnotnull(BIKES))
        .withColumn("hour_slot", F.explode(hour_slots))
        .withColumn("held", overlap_micros)
        .filter(F.col("held") > 0)
        .groupBy(*HOUR_KEY)
        .agg(
            (F.sum("held") / SECOND).alias("covered_seconds"),
            (F.sum(critical_micros) / SECOND).alias("critical_seconds"),
            (F.sum(F.col("held") * F.col(BIKES)) / F.sum("held")).alias("mean_bikes"),
        )
    )


def _first_station_per_location(snapshots: DataFrame, timeline: Timeline) -> DataFrame:
    """Keep the lowest `station_id` and its bike count for each timestamp and location.

    Most locations have only ever had one station, so only snapshots at shared locations are
    aggregated.
    """
    stock = snapshots.select("station_id", *POSITION_COLUMNS, "extracted_at", BIKES)
    station_counts = (
        filter_with_position(timeline.values_of(*POSITION_COLUMNS))
        .groupBy(*POSITION_COLUMNS)
        .count()
    )
    shared_locations = aggregate_by_slot(
        station_counts.filter(F.col("count") > 1),
        POSITION_COLUMNS,
        F.max("count").alias("stations"),
    )
    if shared_locations is None:
        return stock
    unshared, colocated = (
        join_slots(stock, shared_locations, POSITION_COLUMNS, how)
        for how in ("anti", "semi")
    )
    deduplicated = colocated.groupBy("extracted_at", *POSITION_COLUMNS).agg(
        F.min("station_id").alias("station_id"),
        F.min_by(BIKES, "station_id").alias(BIKES),
    )
    return unshared.unionByName(deduplicated)


def find_nearest_available_bikes(status: DataFrame, history: DataFrame) -> DataFrame:
    """For each empty snapshot, find the nearest station in walking distance with a bike for rent.

    Each station's snapshots for an hour are kept contiguous throughout for better compression.
    """
    timeline = build_station_timeline(history, POSITION_COLUMNS)
    snapshots = versioned_snapshots(
        status, timeline, BIKES, "is_renting", split_by=["station_id"]
    )
    sorted_snapshots = snapshots.sortWithinPartitions("station_id")
    materialized, metrics = materialize_with_metrics(
        sorted_snapshots, rows=F.count("*")
    )
    empty_snapshots = materialized.filter(F.col(BIKES) == 0).select(
        *SNAPSHOT_KEY, *POSITION_COLUMNS
    )
    stocked_snapshots = _first_station_per_location(
        materialized.filter(can_rent()), timeline
    ).withColumnsRenamed({"station_id": "nearest_station_id", BIKES: "nearest_bikes"})
    pairs = _join_nearby_snapshots(
        stocked_snapshots, empty_snapshots, timeline, Spans(HOUR, metrics["rows"])
    )
    nearest = F.min(
        F.struct("distance_m", "nearest_station_id", "nearest_bikes")
    ).alias("best")
    joined = empty_snapshots.join(
        pairs.groupBy(*SNAPSHOT_KEY).agg(nearest), list(SNAPSHOT_KEY), "left"
    )
    nearest_fields = ("nearest_station_id", "nearest_bikes", "distance_m")
    return joined.select(*SNAPSHOT_KEY, *[f"best.{name}" for name in nearest_fields])


def estimate_critical_station_counts(
    status: DataFrame, history: DataFrame
) -> DataFrame:
    """Estimate the distinct stations short of bikes in each hour and in the trailing 24 hours.

    One HyperLogLog sketch is built per hour, and the trailing window is the union of 24 sketches.
    """
    snapshots = versioned_snapshots(
        status, build_station_timeline(history, ["capacity"]), BIKES
    )
    critical_station_id = F.when(is_critical(BIKES), F.col("station_id")).alias(
        "station_id"
    )
    snapshot_counts = snapshots.groupBy(hour_slot(), critical_station_id).count()
    hourly_sketches = snapshot_counts.groupBy("hour_slot").agg(
        F.sum(F.when(F.isnotnull("station_id"), F.col("count")).otherwise(0)).alias(
            "critical"
        ),
        F.hll_sketch_agg("station_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    exploded = hourly_sketches.withColumn("age", F.explode(F.lit(list(range(24)))))

    def current_hour_value(column: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, column))

    trailing_counts = exploded.groupBy(
        add_micros("hour_slot", F.col("age") * HOUR).alias("hour_slot")
    ).agg(
        current_hour_value(F.col("critical")).alias("critical_snapshots"),
        current_hour_value(F.hll_sketch_estimate("sketch")).alias("stations_hour"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations_24h"),
    )
    return trailing_counts.filter(F.isnotnull("critical_snapshots"))
