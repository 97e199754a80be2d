"""Update all live tables from the raw tables, standalone or downstream of both feed streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spokeline.models import BIKES
from spokeline.models.hourly import HOUR_KEY, hour_slot
from spokeline.models.neighbours import NEIGHBOUR_SUMS
from spokeline.operators.incremental import merge_rows
from spokeline.operators.joins import attach_metrics, lookup_join, get_max_micros
from spokeline.operators.temporal import Timeline
from spokeline.plans import ingestion
from spokeline.runtime import run_concurrently, materialize
from spokeline.sources.feeds import valid_records
from spokeline.sources.warehouse import Warehouse
from spokeline.streaming import marts, stations
from spokeline.streaming.runner import for_each_batch

CURSOR = "state.live_cursor"
FIRST_SEEN = "state.first_heard"


def update_live_tables(timeline: Timeline, warehouse: Warehouse) -> None:
    """Load unprocessed raw readings into the fact, hourly, latest-state and alert tables.

    Each batch's id range is checkpointed before any table is written, so a restart replays the same
    batch. Late readings (at or before the last processed poll) are loaded but raise no alerts.
    Only raw table folders published since the last batch are scanned.
    """
    cursor, raw_table = (
        warehouse.table(name).pinned() for name in (CURSOR, ingestion.READINGS_TABLE)
    )

    def commit_progress(**progress: int) -> None:
        cursor.publish([], StructType(), progress)

    while True:
        batch_id = cursor.progress("finished") + 1
        added_df = raw_table.read_since(cursor.progress("finished_version"))
        pending_df = (
            added_df.filter(F.col("id") > cursor.progress("finished_id"))
            if batch_id
            else added_df
        )
        if cursor.progress("begun") < batch_id:
            last_id = pending_df.agg(F.max("id")).first()[0]
            if last_id is None and batch_id:
                return
            commit_progress(
                begun=batch_id, begun_id=last_id or 0, begun_version=raw_table.version()
            )
        last_id = cursor.progress("begun_id")
        previous_poll = cursor.progress("last_poll")
        batch = materialize(pending_df.filter(F.col("id") <= last_id))
        on_time_df = (
            batch.filter(F.unix_micros("extracted_at") > previous_poll)
            if batch_id
            else batch
        )
        update_tasks = [
            partial(marts.add_to_fact, batch, timeline, warehouse),
            partial(marts.add_to_hours, batch, batch_id, timeline, warehouse),
            partial(stations.add_to_latest_state, batch, batch_id, warehouse),
            partial(stations.add_alerts, on_time_df, batch_id, timeline, warehouse),
        ]
        run_concurrently(warehouse.spark, update_tasks)
        last_poll = get_max_micros(on_time_df, "extracted_at") or previous_poll
        version = cursor.progress("begun_version")
        commit_progress(
            finished=batch_id,
            finished_id=last_id,
            finished_version=version,
            last_poll=last_poll,
        )


def stream_feeds_to_live_tables(
    information_polls: DataFrame,
    status_polls: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Ingest both feeds as they arrive and keep all live tables up to date.

    The feeds are unioned into one stream so that a batch's station information is merged into the
    history before its readings are evaluated. `history` is the station history before the first
    batch.
    """

    def aggregate_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy("station_id").agg(F.min("heard_at").alias("heard_at"))

    def process_batch(batch: DataFrame, _: int) -> None:
        history_table = warehouse.table(ingestion.HISTORY_TABLE)
        first_seen_table = warehouse.table(FIRST_SEEN)
        if not history_table.exists():
            history_table.replace(history)
        load_tasks = [
            partial(ingestion.load_information, batch.filter("describes"), warehouse),
            partial(ingestion.load_status, batch.filter("NOT describes"), warehouse),
        ]
        records = valid_records(run_concurrently(warehouse.spark, load_tasks)[0])
        merge_rows(
            first_seen_table,
            ingestion.first_heard(records, history),
            ["station_id"],
            aggregate_first_seen,
        )
        timeline = ingestion.build_updated_timeline(
            history, history_table.read(), first_seen_table.read()
        )
        update_live_tables(timeline, warehouse)

    all_polls = information_polls.withColumn("describes", F.lit(True)).unionByName(
        status_polls.withColumn("describes", F.lit(False))
    )
    return for_each_batch(all_polls, warehouse, "follow_feeds", process_batch)


def summarize_live_tables(warehouse: Warehouse) -> DataFrame:
    """Summarize the four live tables by station and hour."""
    hourly_df = warehouse.table(marts.HOURLY).read()
    summary = hourly_df.select(
        *HOUR_KEY, F.col("snapshot_count").alias("readings"), "avg_bikes_available"
    )
    aggregates_by_table = {
        marts.FACT: [
            F.count("*").alias("snapshots"),
            F.count_if("is_bike_critical").alias("critical_snapshots"),
            F.sum(NEIGHBOUR_SUMS[BIKES]).alias("neighbor_bikes"),
        ],
        stations.ALERTS: [
            F.count_if(F.col("alert") == alert_type).alias(f"alerts_{alert_type}")
            for alert_type in ("raised", "cleared")
        ],
    }
    for table_name, aggregates in aggregates_by_table.items():
        by_hour = warehouse.table(table_name).read().groupBy("station_id", hour_slot())
        summary = attach_metrics(summary, by_hour.agg(*aggregates), HOUR_KEY)
    latest_df = warehouse.table(stations.LATEST_STATE).read()
    latest_df = latest_df.select(
        "station_id",
        F.col("extracted_at").alias("latest_extracted_at"),
        F.col(BIKES).alias("latest_bikes_available"),
    )
    return lookup_join(summary, latest_df, ["station_id"], skew_of=hourly_df)
