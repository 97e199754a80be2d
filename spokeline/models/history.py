"""SCD type 2 station history: one row per period in which a station's tracked columns are unchanged.

Any number of polls can be applied in one pass, with the same result as applying them sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.calendar import timestamp_literal
from spokeline.functions.keys import md5_fingerprint, format_plain_decimal
from spokeline.functions.numbers import is_true
from spokeline.models import SNAPSHOT_KEY, VERSION_KEY
from spokeline.operators.joins import lookup_join
from spokeline.operators.ordering import with_previous, with_row_number
from spokeline.operators.sequences import (
    Buckets,
    as_runs,
    first_in_run,
    latest_per_key,
    merge_runs,
    with_adjacent,
)
from spokeline.operators.temporal import all_versions_timeline, priority_timeline
from spokeline.runtime import materialize

# A change in a tracked column opens a new version. Untracked columns keep that first poll's values.
TRACKED_COLUMNS = ("station_code", "name", "capacity", "lat", "lon")
UNTRACKED_COLUMNS = ("rental_methods", "station_opening_hours", "last_updated_at")

_MAX_TIME_SENTINEL = 2**61


def station_fingerprint() -> Column:
    """Return the `hash_diff` of a station's id and tracked columns.

    The hash is stored for downstream consumers. Change detection compares the values directly,
    because the hash input cannot distinguish a null name from the string "None".
    """
    position = format_plain_decimal("lat"), format_plain_decimal("lon")
    return md5_fingerprint("station_id", "station_code", "name", "capacity", *position)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the last ingested record for each station and poll."""
    return latest_per_key(records, SNAPSHOT_KEY, ["doc_id", "record_index"])


def _flag_replays(records: DataFrame, history: DataFrame) -> DataFrame:
    watermarks = history.groupBy("station_id").agg(
        F.max("last_extracted_at").alias("last_seen_at")
    )
    joined = lookup_join(records, materialize(watermarks), ["station_id"])
    is_replay = is_true(F.col("extracted_at") <= F.col("last_seen_at"))
    return joined.select(*records.columns, is_replay.alias("is_replay"))


def filter_new_records(records: DataFrame, history: DataFrame) -> DataFrame:
    """Drop records at or before their station's latest `last_extracted_at` in the history."""
    return _flag_replays(records, history).filter(~F.col("is_replay")).drop("is_replay")


def _prepend_current_versions(records: DataFrame, history: DataFrame) -> DataFrame:
    """Union new records with each station's current version, timestamped at its last known poll."""
    current_versions = history.filter("current_validity").select(
        "station_id",
        F.col("last_extracted_at").alias("extracted_at"),
        *TRACKED_COLUMNS,
        *UNTRACKED_COLUMNS,
        "id",
    )
    new_records = records.select(
        *SNAPSHOT_KEY, *TRACKED_COLUMNS, *UNTRACKED_COLUMNS, "doc_id"
    )
    return current_versions.unionByName(new_records, allowMissingColumns=True)


def _build_versions(records: DataFrame, carried_columns: tuple[str, ...]) -> DataFrame:
    records = materialize(records)
    station_key = ["station_id"]
    buckets = Buckets.fitted(records, *SNAPSHOT_KEY)
    aggregations = dict.fromkeys(carried_columns, first_in_run)
    runs = merge_runs(
        as_runs(records, "extracted_at"),
        station_key,
        TRACKED_COLUMNS,
        aggregations,
        buckets=buckets,
    )
    return with_adjacent(runs, station_key, ["first_at"], ["first_at"], buckets).select(
        "station_id",
        *TRACKED_COLUMNS,
        *carried_columns,
        F.col("first_at").alias("valid_from"),
        F.col("next.first_at").alias("valid_to"),
        F.isnull("next").alias("current_validity"),
        F.col("last_at").alias("last_extracted_at"),
        F.col("run_rows").alias("polls"),
    )


def backfill_history(records: DataFrame) -> DataFrame:
    """Build versions from station information records alone. Values A, B, A yield three versions."""
    return _build_versions(deduplicate_records(records), UNTRACKED_COLUMNS)


def apply_scd2_changes(
    history: DataFrame, new_records: DataFrame, last_id: int
) -> DataFrame:
    """Merge the output of `filter_new_records` into `history`, which must include all current versions.

    An unchanged station only has its `last_extracted_at` advanced, a changed one has its current
    version closed and a new one opened, and an absent one is not modified. New versions get ids above
    `last_id` in chronological order, and the `doc_id` of the record that opened them.
    """
    snapshots = _prepend_current_versions(deduplicate_records(new_records), history)
    versions = materialize(
        _build_versions(snapshots, (*UNTRACKED_COLUMNS, "id", "doc_id"))
    )

    updates = versions.filter(F.isnotnull("id")).select(
        "id",
        F.col("valid_to").alias("closed_at"),
        F.when(F.col("polls") > 1, F.col("last_extracted_at")).alias("confirmed_at"),
    )
    updated_history = history.join(updates, "id", "left").withColumns(
        {
            "valid_to": F.coalesce("closed_at", "valid_to"),
            "current_validity": F.col("current_validity") & F.isnull("closed_at"),
            "last_extracted_at": F.coalesce("confirmed_at", "last_extracted_at"),
        }
    )
    inserts = with_row_number(
        versions.filter(F.isnull("id")), ["valid_from", "station_id"], "number"
    )
    inserts = inserts.withColumns(
        {
            "id": F.col("number") + last_id,
            "hash_diff": station_fingerprint(),
            "extracted_at": F.col("valid_from"),
        }
    )
    return updated_history.select(*history.columns).union(
        inserts.select(*history.columns)
    )


def differs_from_previous(*columns: str) -> Column:
    """Return whether a row has a `previous` row that differs in any of `columns`."""
    current = F.struct(*columns)
    previous = F.struct(*[F.col("previous")[name].alias(name) for name in columns])
    return F.isnotnull("previous") & (current != previous)


def change_counts(history: DataFrame, records: DataFrame) -> DataFrame:
    """Count the stations that loading each poll inserts, updates, leaves unchanged or skips."""
    flagged = materialize(deduplicate_records(_flag_replays(records, history)))
    snapshots = _prepend_current_versions(flagged.filter(~F.col("is_replay")), history)
    buckets = Buckets.fitted(flagged, *SNAPSHOT_KEY)
    linked = with_adjacent(
        snapshots, ["station_id"], ["extracted_at"], TRACKED_COLUMNS, buckets
    )
    action = (
        F.when(F.isnull("previous"), "inserted")
        .when(differs_from_previous(*TRACKED_COLUMNS), "updated")
        .otherwise("unchanged")
    )
    applied = linked.filter(F.isnull("id")).select(
        "extracted_at", action.alias("action")
    )
    skipped = flagged.filter("is_replay").select("extracted_at", F.lit("skipped"))
    actions = ("inserted", "updated", "unchanged", "skipped")
    counts = [F.count_if(F.col("action") == name).alias(name) for name in actions]
    return applied.union(skipped).groupBy("extracted_at").agg(*counts)


def with_previous_version(history: DataFrame) -> DataFrame:
    """Add the tracked columns and `valid_to` of each station's `previous` version."""
    order_by = ["valid_from", "id"]
    columns = [*TRACKED_COLUMNS, "valid_to"]
    buckets = Buckets.fitted(history, *VERSION_KEY)
    unskewed, skewed = buckets.split(history)
    linked = with_adjacent(unskewed, ["station_id"], order_by, columns, buckets).drop(
        "next"
    )
    # Any number of versions may share a `valid_from`, so time buckets cannot split skewed keys.
    return (
        linked
        if skewed is None
        else linked.union(with_previous(skewed, "station_id", order_by, columns))
    )


def effective_intervals(history: DataFrame) -> DataFrame:
    """Return non-overlapping intervals, each with the most recently loaded version valid during it."""
    timeline = priority_timeline(history, "station_id", ["id", *TRACKED_COLUMNS])
    return materialize(timeline.spans("id", *TRACKED_COLUMNS))


def merge_unchanged_intervals(history: DataFrame, intervals: DataFrame) -> DataFrame:
    """Merge contiguous `effective_intervals` with identical tracked columns, preserving gaps.

    Each merged period takes its values from `source_id`, the version effective at its start.
    `source_rows` counts the versions effective during the period.
    """
    runs = as_runs(intervals, "valid_from")
    runs = runs.withColumn(
        "last_at", F.coalesce("valid_to", timestamp_literal(_MAX_TIME_SENTINEL))
    )
    buckets = Buckets.fitted(intervals, *VERSION_KEY)
    periods = materialize(
        merge_runs(
            runs, ["station_id"], TRACKED_COLUMNS, {"id": first_in_run}, 0, buckets
        ).select(
            "station_id",
            F.col("first_at").alias("valid_from"),
            F.nullif(F.col("last_at"), timestamp_literal(_MAX_TIME_SENTINEL)).alias(
                "valid_to"
            ),
            F.col("id").alias("source_id"),
        )
    )
    period_intervals = all_versions_timeline(
        periods, "station_id", ["valid_from"]
    ).attach(
        intervals.select("station_id", "id", F.col("valid_from").alias("since")),
        "since",
        "inner",
    )
    source_counts = period_intervals.groupBy(*VERSION_KEY).agg(
        F.count_distinct("id").alias("source_rows")
    )
    source_attributes = history.select(
        F.col("id").alias("source_id"), *TRACKED_COLUMNS, "rental_methods"
    )
    return (
        lookup_join(periods, source_attributes, ["source_id"], how="inner")
        .join(source_counts, list(VERSION_KEY))
        .select(
            *VERSION_KEY,
            "valid_to",
            F.isnull("valid_to").alias("current_validity"),
            "station_code",
            "name",
            "capacity",
            "lon",
            "lat",
            "rental_methods",
            "source_id",
            "source_rows",
        )
    )
