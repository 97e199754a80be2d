"""Streaming jobs that ingest and reconcile landed feed documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokeline.functions.calendar import with_day_date
from spokeline.operators.incremental import merge_rows, upsert
from spokeline.operators.joins import union_all
from spokeline.plans.ingestion import load_information, load_status
from spokeline.quality.consistency import orphan_type
from spokeline.quality.monitoring import cycle_start
from spokeline.sources.feeds import FEEDS, INFORMATION, STATUS, extract_station_ids
from spokeline.sources.warehouse import Warehouse
from spokeline.streaming.runner import for_each_batch

FEED_OBSERVATIONS = "state.feed_sightings"
ORPHANS = "quality.feed_orphans"

_OBSERVATION_KEY = ("day_date", "station_id", "cycle_start")


def ingest_status(polls: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append status documents as they arrive, deduplicating redeliveries no matter how late."""
    return for_each_batch(
        polls,
        warehouse,
        "ingest_status",
        lambda batch, _: load_status(batch, warehouse),
    )


def track_history(polls: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge information polls into the station history table, which is the job's only state."""
    return for_each_batch(
        polls,
        warehouse,
        "track_history",
        lambda batch, _: load_information(batch, warehouse),
    )


def _aggregate_first_seen(sightings: DataFrame) -> DataFrame:
    grouped = sightings.groupBy(*_OBSERVATION_KEY)
    return grouped.agg(*[F.min(feed.name).alias(feed.name) for feed in FEEDS])


def reconcile_feeds(
    information_polls: DataFrame, status_polls: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain a table of orphans: stations that appear in only one feed during a cycle.

    A stream-stream outer join would require a watermark. Instead, the job records when each station
    first appeared in each feed, and removes an orphan once the matching record arrives.
    """
    streams = {INFORMATION.name: information_polls, STATUS.name: status_polls}
    observations_table = warehouse.table(FEED_OBSERVATIONS, by_day=True)
    orphans_table = warehouse.table(ORPHANS, by_day=True)

    def extract_observations(feed: str) -> DataFrame:
        time_columns = [
            F.when(F.lit(name == feed), F.col("extracted_at")).alias(name)
            for name in streams
        ]
        stations_df = with_day_date(extract_station_ids(streams[feed]))
        return stations_df.select(
            "day_date", cycle_start(), "station_id", *time_columns
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        merged_df = merge_rows(
            observations_table,
            _aggregate_first_seen(batch),
            _OBSERVATION_KEY,
            _aggregate_first_seen,
        )
        unmatched_df = merged_df.filter(
            F.isnull(INFORMATION.name) | F.isnull(STATUS.name)
        )
        orphans_df = unmatched_df.select(
            "cycle_start",
            "station_id",
            orphan_type(F.isnotnull(STATUS.name)),
            F.coalesce(*streams).alias("seen_at"),
            "day_date",
        )
        upsert(orphans_table, orphans_df, _OBSERVATION_KEY, replacing=merged_df)

    return for_each_batch(
        union_all(map(extract_observations, streams)),
        warehouse,
        "reconcile_feeds",
        process_batch,
    )
