"""Streaming jobs that track each station's latest state, outages and alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokeline.functions.calendar import local_date, add_micros, with_day_date
from spokeline.functions.indicators import is_critical, is_fully_operational
from spokeline.functions.numbers import is_true
from spokeline.models import BIKES, COUNTER_COLUMNS, MAX_READING_GAP, SNAPSHOT_KEY
from spokeline.models.readings import build_station_timeline, versioned_snapshots
from spokeline.operators.incremental import merge_rows
from spokeline.operators.sequences import (
    HOURLY,
    Buckets,
    as_runs,
    first_in_run,
    latest_per_key,
    merge_periods,
    merge_runs,
    with_adjacent,
)
from spokeline.operators.temporal import Timeline
from spokeline.sources.warehouse import LOADS_PER_COMPACTION, Warehouse
from spokeline.streaming.runner import for_each_batch

LATEST_STATE = "live.station_state"
SESSIONS = "live.reporting_sessions"
ALERTS = "live.shortage_alerts"
OPEN_ALERTS = "state.open_alerts"


def add_to_latest_state(batch: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Upsert each station's latest reading and row count, at most once per batch `number`."""
    state_columns = ("last_reported_at", *COUNTER_COLUMNS, "is_fully_operational")

    def aggregate_latest_state(df: DataFrame) -> DataFrame:
        states = df.groupBy("station_id").agg(
            F.max(F.struct("extracted_at", "id", *state_columns)).alias("newest"),
            F.sum("rows_seen").alias("rows_seen"),
        )
        fields = [f"newest.{name}" for name in ("id", "extracted_at", *state_columns)]
        return states.select("station_id", *fields, "rows_seen")

    table = warehouse.table(LATEST_STATE).pinned()
    if table.progress(LATEST_STATE) < number:
        derived_columns = {
            "is_fully_operational": is_fully_operational(),
            "rows_seen": F.lit(1),
        }
        states = aggregate_latest_state(batch.withColumns(derived_columns))
        merge_rows(
            table,
            states,
            ["station_id"],
            aggregate_latest_state,
            {LATEST_STATE: number},
        )


def track_latest_state(readings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each station's latest reading. Late-arriving readings never overwrite newer ones."""

    def process_batch(batch: DataFrame, number: int) -> None:
        add_to_latest_state(batch, number, warehouse)

    return for_each_batch(readings, warehouse, "keep_latest_state", process_batch)


def track_sessions(readings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each station's continuous reporting sessions. A late reading can merge two sessions.

    Sessions are partitioned by end date, so a batch reads only the partitions recent enough to be
    affected by its earliest reading.
    """
    job = "track_sessions"
    table = warehouse.table(SESSIONS, by_day=True)
    aggregations = {"status_rows": F.sum, "not_renting_rows": F.sum}

    def process_batch(periods: DataFrame, batch_id: int) -> None:
        if table.progress(job) >= batch_id:
            return
        cutoff_date = periods.agg(
            local_date(add_micros(F.min("session_start"), -MAX_READING_GAP))
        ).first()[0]
        affected_days = {
            day for day in table.days() if cutoff_date and day >= cutoff_date
        }
        if affected_days:
            periods = periods.unionByName(table.read(affected_days).drop("day_date"))
        sessions = merge_periods(
            periods,
            ["station_id"],
            "session_start",
            "session_end",
            MAX_READING_GAP,
            aggregations,
        )
        table.replace_days(
            with_day_date(sessions, "session_end"), affected_days, {job: batch_id}
        )

    single_reading_sessions = readings.select(
        "station_id",
        F.col("extracted_at").alias("session_start"),
        F.col("extracted_at").alias("session_end"),
        F.lit(1).alias("status_rows"),
        is_true(F.col("is_renting") == 0).cast("int").alias("not_renting_rows"),
    )
    return for_each_batch(single_reading_sessions, warehouse, job, process_batch)


def compute_shortage_transitions(
    snapshots: DataFrame,
    open_alerts: DataFrame | None = None,
    buckets: Buckets = HOURLY,
) -> DataFrame:
    """Return the alerts raised and cleared by snapshots with a `capacity`, given the open alerts."""
    columns = (*SNAPSHOT_KEY, BIKES, "capacity")
    events = snapshots.select(*columns).dropna().withColumn("is_sent", F.lit(False))
    if open_alerts is not None:
        events = events.union(open_alerts.select(*columns, F.lit(True)))
    single_event_runs = as_runs(
        events.withColumn("critical", is_critical(BIKES)), "extracted_at"
    )
    aggregations = dict.fromkeys((BIKES, "capacity", "is_sent"), first_in_run)
    runs = merge_runs(
        single_event_runs, ["station_id"], ["critical"], aggregations, buckets=buckets
    )
    runs_with_adjacent = with_adjacent(
        runs, ["station_id"], ["first_at"], ["first_at"], buckets
    )
    critical = F.col("critical")
    started_at = F.col("first_at")
    return runs_with_adjacent.filter(
        ~F.col("is_sent") & (critical | F.isnotnull("previous"))
    ).select(
        "station_id",
        started_at.alias("extracted_at"),
        F.when(critical, "raised").otherwise("cleared").alias("alert"),
        BIKES,
        "capacity",
        F.when(critical, started_at)
        .otherwise(F.col("previous.first_at"))
        .alias("raised_at"),
    )


def add_alerts(
    batch: DataFrame, number: int, timeline: Timeline, warehouse: Warehouse
) -> None:
    """Append the alerts raised and cleared by a batch, which must hold only complete, new polls.

    Alerts are published before the open alerts are updated, and both commits record the batch
    `number`, so a failure between them neither loses nor duplicates an alert.
    """
    alerts_table, open_alerts_table = (
        warehouse.table(name).pinned() for name in (ALERTS, OPEN_ALERTS)
    )
    if open_alerts_table.progress(ALERTS) >= number:
        return
    open_alerts = open_alerts_table.read() if open_alerts_table.exists() else None
    snapshots = versioned_snapshots(batch, timeline, BIKES)
    transitions = compute_shortage_transitions(
        snapshots, open_alerts, Buckets.fitted(batch, *SNAPSHOT_KEY)
    )
    new_folders = alerts_table.write(transitions)
    if alerts_table.progress(ALERTS) < number:
        alerts_table.publish(
            alerts_table.folders() + new_folders, transitions.schema, {ALERTS: number}
        )
        alerts_table.compact(LOADS_PER_COMPACTION)
    alerts = alerts_table.scan(new_folders, transitions.schema)
    alerts = alerts if open_alerts is None else alerts.union(open_alerts)
    latest = latest_per_key(alerts, ["station_id"], ["extracted_at"])
    open_alerts_table.replace(
        latest.filter(F.col("alert") == "raised"), progress={ALERTS: number}
    )


def raise_shortage_alerts(
    readings: DataFrame, load_history: Callable[[], DataFrame], warehouse: Warehouse
) -> DataStreamWriter:
    """Alert when a station runs low on bikes or recovers. Polls must arrive complete and in order."""

    def process_batch(batch: DataFrame, number: int) -> None:
        add_alerts(
            batch,
            number,
            build_station_timeline(load_history(), ["capacity"]),
            warehouse,
        )

    bike_counts = readings.select("id", *SNAPSHOT_KEY, BIKES)
    return for_each_batch(
        bike_counts, warehouse, "raise_shortage_alerts", process_batch
    )
