"""Ingestion of landed documents into the raw layer."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeline.functions.calendar import with_day_date
from spokeline.functions.projection import with_projected_coordinates
from spokeline.models.fact import DAILY_SNAPSHOT_KEY, live_availability
from spokeline.models.history import apply_scd2_changes, filter_new_records
from spokeline.operators.incremental import (
    conform_to_schema,
    read_matching_rows,
    upsert,
)
from spokeline.operators.joins import attach_metrics, lookup_join, union_all
from spokeline.operators.ordering import with_row_number
from spokeline.operators.proximity import POSITION_COLUMNS
from spokeline.operators.temporal import Timeline, priority_timeline
from spokeline.plans.assets import read_delivered_sources
from spokeline.plans.loads import extend_adjacency
from spokeline.runtime import BATCH_TARGET_ROWS, run_concurrently, limit, materialize
from spokeline.sources.feeds import (
    FEEDS,
    INFORMATION,
    STATUS,
    Feed,
    build_document_audit,
    parse_entries,
    build_poll_audit,
    get_rejected_entries,
    valid_records,
)
from spokeline.sources.stored import SCHEMAS, Sources, read_table_in_splits
from spokeline.sources.warehouse import LOADS_PER_COMPACTION, Table, Warehouse
from spokeline.streaming.responses import collect_responses

HISTORY_TABLE = "raw.stations_scd"
READINGS_TABLE = "raw.station_status"
DOCUMENT_AUDIT_TABLE = "audit.documents"
POLL_AUDIT_TABLE = "audit.polls"
FILE_AUDIT_TABLE = "audit.response_files"
LIVE_FACT = "marts.live_availability"
LIVE_FACT_LINKS = "state.live_availability_links"

# Station attributes required by the live tables.
LIVE_COLUMNS = ("capacity", "lon", "lat", *POSITION_COLUMNS)

# Lineage columns record each row's source and are used to detect already loaded documents.
_LINEAGE_COLUMNS = ("doc_id", "record_index")
_RAW_SCHEMAS = {
    HISTORY_TABLE: f"{SCHEMAS['stations_scd']}, doc_id long",
    READINGS_TABLE: f"{SCHEMAS['station_status']}, doc_id long, record_index int, day_date date",
}
_POLL_KEY = ("day_date", "extracted_at")
_LAST_ID, _RUN = "last_id", "run"
_CURRENT, _CLOSED = "current", "closed"
# Each copy task sorts all of its rows, so its input is capped at this many batches.
_BATCHES_PER_COPY = 4


def get_raw_table(warehouse: Warehouse, name: str) -> Table:
    """Return `HISTORY_TABLE` or `READINGS_TABLE`. The latter is partitioned by local day."""
    return warehouse.table(name, by_day=name == READINGS_TABLE)


def start_from_stored(warehouse: Warehouse, data_dir: str, *tables: str) -> None:
    """Bootstrap any missing raw `tables` by copying the stored source tables."""
    rows_per_split = _BATCHES_PER_COPY * limit(warehouse.spark, BATCH_TARGET_ROWS)

    def copy_if_missing(name: str) -> None:
        table = get_raw_table(warehouse, name).pinned()
        if not table.exists():
            stored = read_table_in_splits(
                warehouse.spark, data_dir, name.removeprefix("raw."), rows_per_split
            )
            table.replace(
                conform_to_schema(
                    with_day_date(stored), StructType.fromDDL(_RAW_SCHEMAS[name])
                )
            )

    run_concurrently(
        warehouse.spark, [partial(copy_if_missing, name) for name in tables]
    )


def get_current_sources(warehouse: Warehouse, data_dir: str) -> Sources:
    """Return the stored sources, overridden by any raw and delivered tables in the warehouse."""
    raw_tables = {
        name.removeprefix("raw."): warehouse.table(name)
        for name in (HISTORY_TABLE, READINGS_TABLE)
    }
    overrides = {
        name: table.read() for name, table in raw_tables.items() if table.exists()
    }
    overrides |= read_delivered_sources(warehouse)
    return replace(Sources.read(warehouse.spark, data_dir), **overrides)


def get_quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that stores a feed's rejected entries."""
    return warehouse.table(f"quarantine.{feed.name}", by_day=True)


def admit(polls: DataFrame, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Parse landed documents once, quarantine the rejected entries, and return all entries.

    Rejected entries keep their document's `file_path`, if it has one.
    """
    entries = materialize(parse_entries(polls, feed))
    rejected = with_day_date(get_rejected_entries(entries, feed))
    if "file_path" in polls.columns:
        paths = polls.groupBy("doc_id").agg(F.min("file_path").alias("file_path"))
        rejected = lookup_join(rejected, paths, ["doc_id"])
    else:
        rejected = rejected.withColumn("file_path", F.lit(None).cast("string"))
    key = ["day_date", "record_index", "doc_id"]
    upsert(get_quarantine_table(warehouse, feed), rejected.hint("rebalance"), key)
    return entries


def load_information(polls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Atomically merge information documents into the history and return their entries."""
    entries = admit(polls, INFORMATION, warehouse)
    merge_station_information(valid_records(entries), warehouse)
    return entries


def load_status(polls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the records of new status documents and return the entries of all input documents."""
    entries = admit(polls, STATUS, warehouse)
    append_readings(valid_records(entries), warehouse)
    return entries


def merge_station_information(records: DataFrame, warehouse: Warehouse) -> None:
    """Merge information records into the SCD2 station history.

    Only current versions are rewritten. Closed versions move to append-only folders, so the cost
    of a poll scales with the number of stations rather than the size of the history.
    """
    table = warehouse.table(HISTORY_TABLE).pinned()
    schema = StructType.fromDDL(_RAW_SCHEMAS[HISTORY_TABLE])
    closed_folders = table.folders(label=_CLOSED)
    last_id = _get_max_id(table, schema)
    first_poll = records.select(F.min("extracted_at")).scalar()
    recent = table.scan(table.folders(), schema).filter(
        F.col("last_extracted_at") >= first_poll
    )
    mutable_versions = table.scan(
        sorted(set(table.folders()) - set(closed_folders)), schema
    )
    merged = materialize(
        apply_scd2_changes(
            mutable_versions, filter_new_records(records, recent), last_id
        )
    )

    is_current = F.col("current_validity")
    closed_count, max_id = merged.agg(F.count_if(~is_current), F.max("id")).first()
    writes = [partial(table.write, merged.filter(is_current), ["station_id"], _CURRENT)]
    if closed_count:
        writes.append(partial(table.write, merged.filter(~is_current), label=_CLOSED))
    new_folders = chain.from_iterable(run_concurrently(warehouse.spark, writes))
    table.publish(
        [*closed_folders, *new_folders], schema, {_LAST_ID: max(max_id or 0, last_id)}
    )
    table.compact(LOADS_PER_COMPACTION)


def append_readings(records: DataFrame, warehouse: Warehouse) -> None:
    """Atomically append status records, skipping documents that are already loaded.

    New ids continue the stored sequence in landing order, so later records supersede earlier ones.
    """
    table = get_raw_table(warehouse, READINGS_TABLE).pinned()
    schema = StructType.fromDDL(_RAW_SCHEMAS[READINGS_TABLE])
    records = with_day_date(records)
    if table.folders():
        loaded_doc_ids = (
            read_matching_rows(table, records, ["day_date", "doc_id"])
            .select("doc_id")
            .distinct()
        )
        records = records.join(loaded_doc_ids, "doc_id", "anti")
    numbered = with_row_number(records, _LINEAGE_COLUMNS, "number")
    last_id = _get_max_id(table, schema)
    readings = numbered.withColumn("id", F.col("number") + last_id).select(
        *schema.names
    )
    table.append(readings, {_LAST_ID: last_id + numbered.count()})
    table.compact(LOADS_PER_COMPACTION)


def _get_max_id(table: Table, schema: StructType) -> int:
    if (checkpointed_id := table.progress(_LAST_ID)) >= 0:
        return checkpointed_id
    return table.scan(table.folders(), schema).agg(F.max("id")).first()[0] or 0


def run_ingestion_cycle(
    information_polls: DataFrame, status_polls: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load both feeds concurrently and return the poll audit.

    Each feed commits independently. If one fails, the other is still loaded and audited before the
    failure is raised.
    """

    def try_load(
        load_fn: Callable, polls: DataFrame, feed: Feed
    ) -> DataFrame | Exception:
        try:
            return build_document_audit(load_fn(polls, warehouse), feed)
        except Exception as error:
            error.add_note(f"while loading the {feed.name} feed")
            return error

    load_jobs = [
        partial(try_load, load_information, information_polls, INFORMATION),
        partial(try_load, load_status, status_polls, STATUS),
    ]
    results = run_concurrently(warehouse.spark, load_jobs)
    if audits := [result for result in results if isinstance(result, DataFrame)]:
        _update_poll_audit(union_all(audits), warehouse)
    if failures := [result for result in results if isinstance(result, Exception)]:
        raise ExceptionGroup("the ingestion cycle is incomplete", failures)
    return warehouse.table(POLL_AUDIT_TABLE).read().drop("day_date")


def _update_poll_audit(documents: DataFrame, warehouse: Warehouse) -> None:
    """Recompute the affected polls from the document audit, so late documents count towards them."""
    document_audit, poll_audit = (
        warehouse.table(name, by_day=True)
        for name in (DOCUMENT_AUDIT_TABLE, POLL_AUDIT_TABLE)
    )
    upserted = upsert(
        document_audit, with_day_date(documents), ["day_date", "feed", "doc_id"]
    )
    key = ["feed", *_POLL_KEY]
    upsert(
        poll_audit,
        with_day_date(
            build_poll_audit(read_matching_rows(document_audit, upserted, key))
        ),
        key,
    )


def ingest_responses(folder: str, warehouse: Warehouse) -> DataFrame:
    """Load the responses under `folder/information` and `folder/status` and return the file audit.

    Only files that are new since the last run are read. Each file's added rows are counted from the
    raw tables, so the audit is the same even if the job is interrupted or rerun.
    """
    document_audit, file_audit = (
        warehouse.table(name, by_day=True)
        for name in (DOCUMENT_AUDIT_TABLE, FILE_AUDIT_TABLE)
    )
    run_id = file_audit.progress(_RUN) + 1
    responses = collect_responses(folder, warehouse, "responses", run_id)
    run_ingestion_cycle(responses[INFORMATION], responses[STATUS], warehouse)

    def compute_file_metrics(feed: Feed, target_table: str, *key: str) -> DataFrame:
        files = with_day_date(responses[feed]).withColumn("feed", F.lit(feed.name))
        rows_by_doc = read_matching_rows(
            warehouse.table(target_table), files, key
        ).groupBy("doc_id")
        documents = read_matching_rows(
            document_audit, files, ["day_date", "feed", "doc_id"]
        )
        return attach_metrics(
            documents, rows_by_doc.agg(F.count("*").alias("rows_added")), ["doc_id"]
        )

    file_metrics = compute_file_metrics(INFORMATION, HISTORY_TABLE, "doc_id").union(
        compute_file_metrics(STATUS, READINGS_TABLE, "day_date", "doc_id")
    )
    count_cols = ("valid_records", "rejected_records", "rows_added")
    files = file_metrics.select(
        "feed",
        "doc_id",
        "extracted_at",
        (~F.col("is_bad")).alias("usable"),
        *count_cols,
        "day_date",
    )
    upsert(file_audit, files, ["day_date", "feed", "doc_id"], progress={_RUN: run_id})
    return file_audit.read().drop("day_date")


def first_heard(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return the poll time (`heard_at`) of each station's first record newer than `history`."""
    stations = filter_new_records(records, history).groupBy("station_id")
    return stations.agg(F.min("extracted_at").alias("heard_at"))


def build_updated_timeline(
    before: DataFrame, after: DataFrame, first_seen: DataFrame
) -> Timeline:
    """Build a timeline in which `after` overrides `before` from each station's `heard_at` onwards.

    The latest feed data therefore takes precedence over overlapping stored versions.
    """
    confirmed = (
        lookup_join(after, first_seen, ["station_id"], how="inner")
        .filter(F.col("last_extracted_at") >= F.col("heard_at"))
        .withColumns(
            {
                "valid_from": F.greatest("extracted_at", "heard_at"),
                "valid_to": F.when(~F.col("current_validity"), F.col("valid_to")),
                "rank": F.array(F.lit(1), "id"),
            }
        )
    )
    stored = before.withColumn("rank", F.array(F.lit(0), "id"))
    versions = materialize(
        with_projected_coordinates(stored.union(confirmed.select(*stored.columns)))
    )
    return priority_timeline(versions, "station_id", LIVE_COLUMNS, "rank")


def run_feeds_to_fact(
    information_polls: DataFrame,
    status_polls: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Load both feeds and update the live fact table for the polls they contain.

    `history` is the station history before these documents, and seeds the raw history table if that
    is missing. Each affected poll is rebuilt from all its readings to handle late documents.
    """
    if not warehouse.table(HISTORY_TABLE).exists():
        warehouse.table(HISTORY_TABLE).replace(history)
    load_jobs = [
        partial(load_information, information_polls, warehouse),
        partial(load_status, status_polls, warehouse),
    ]
    information_entries, status_entries = run_concurrently(warehouse.spark, load_jobs)
    updated_history = warehouse.table(HISTORY_TABLE).read()
    first_seen = first_heard(valid_records(information_entries), history)
    readings = read_matching_rows(
        warehouse.table(READINGS_TABLE), with_day_date(status_entries), _POLL_KEY
    )
    timeline = build_updated_timeline(history, updated_history, first_seen)
    adjacency = extend_adjacency(warehouse.table(LIVE_FACT_LINKS), timeline.versions)
    rebuilt = live_availability(readings, timeline, adjacency)
    fact = warehouse.table(LIVE_FACT, by_day=True)
    upsert(fact, rebuilt, DAILY_SNAPSHOT_KEY)
    return fact.read()
