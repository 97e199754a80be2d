"""One scheduled run from the folder of saved responses, through the raw tables, to the marts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.calendar import (
    MINUTE,
    ceil_time,
    timestamp_literal,
    add_micros,
)
from spokeline.models import BIKES, VERSION_KEY
from spokeline.models.neighbours import NEIGHBOUR_SUMS
from spokeline.operators.incremental import filter_newer_than
from spokeline.plans import ingestion, loads, refresh
from spokeline.plans.checks import check_sources
from spokeline.runtime import run_concurrently, create_small_df
from spokeline.sources.feeds import INFORMATION, STATUS, valid_records
from spokeline.sources.stored import Sources
from spokeline.sources.warehouse import LOADS_PER_COMPACTION, Warehouse
from spokeline.streaming.responses import collect_responses

RUN_LOG = "audit.scheduled_runs"

# Runs are scheduled every half hour, at minutes 3 and 33.
RUN_INTERVAL, RUN_OFFSET = 30 * MINUTE, 3 * MINUTE

_RUN_METRICS = (
    "new_files",
    "bad_files",
    "versions_opened",
    "raw_rows",
    "skipped_rows",
    "fact_rows",
    "bike_critical",
    "neighbor_bikes",
    "dimension_rows",
)
_RUN_LOG_SCHEMA = f"run_at timestamp, {', '.join(f'{name} long' for name in _RUN_METRICS)}, checks string"
_RUN = "run"
_RUN_AT = "run_at"
_STAGED_UP_TO = "staged_up_to"
_STAGED_ROWS = "staged_rows"


def next_scheduled_run(landed_at: Column) -> Column:
    """Return the first scheduled run time at or after `landed_at`."""
    return add_micros(
        ceil_time(add_micros(landed_at, -RUN_OFFSET), RUN_INTERVAL), RUN_OFFSET
    )


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed run, with its metrics and the result of the source `checks`."""
    log = warehouse.table(RUN_LOG)
    return (
        log.read()
        if log.exists()
        else create_small_df(warehouse.spark, [], _RUN_LOG_SCHEMA)
    )


def execute_scheduled_run(
    folder: str, stored: Sources, warehouse: Warehouse, run_at: int
) -> None:
    """Load the folder's new files, update the marts, check the sources and log the run.

    `run_at` is in Unix microseconds. A run at or before the last logged run is a no-op.
    `stored` provides the communes, the population and the initial history. The log is written last
    and its metrics are computed relative to the previous entry, so a run resumed after a failure
    logs the same values as an uninterrupted one.
    """
    spark = warehouse.spark
    log = warehouse.table(RUN_LOG).pinned()
    if log.exists() and run_at <= log.progress(_RUN_AT):
        return
    run_id = log.progress(_RUN) + 1
    history = warehouse.table(ingestion.HISTORY_TABLE)
    if not history.exists():
        history.replace(stored.stations_scd)
    responses = collect_responses(folder, warehouse, "scheduled", run_id)
    table_names = (refresh.STATUS, refresh.NEIGHBOURS, refresh.FACT)
    staged, neighbours, fact = (
        warehouse.table(name, by_day=True) for name in table_names
    )
    raw = ingestion.get_raw_table(warehouse, ingestion.READINGS_TABLE)
    prev_staged_rows = max(log.progress(_STAGED_ROWS), 0)
    watermark = log.progress(_STAGED_UP_TO) if prev_staged_rows else None

    def load_and_stage_status() -> DataFrame:
        entries = ingestion.load_status(responses[STATUS], warehouse)
        loads.extend_staged_status(staged, raw.read(), reached=watermark)
        return entries

    information_entries, status_entries = run_concurrently(
        spark,
        [
            partial(ingestion.load_information, responses[INFORMATION], warehouse),
            load_and_stage_status,
        ],
    )
    status = staged.read()
    versions = history.read()
    links = warehouse.table(refresh.LINKS)
    sources = replace(stored, station_status=raw.read(), stations_scd=versions)
    build_dimension = partial(
        refresh.dimension_of, sources, warehouse.table(refresh.SURROUNDINGS)
    )
    build_jobs = [
        lambda: warehouse.rebuild(refresh.DIMENSION, build_dimension(), VERSION_KEY),
        partial(
            loads.extend_neighbours,
            neighbours,
            status,
            versions,
            links,
            reached=watermark,
        ),
    ]
    stations, neighbour_supply = run_concurrently(spark, build_jobs)
    snapshots = loads.extend_fact(
        fact, status, versions, stations, neighbour_supply, reached=watermark
    )

    increments = (
        filter_newer_than(df, "extracted_at", watermark) for df in (status, snapshots)
    )
    audit_jobs = [
        partial(
            _compute_run_metrics,
            information_entries,
            status_entries,
            versions,
            stations,
            *increments,
        ),
        lambda: check_sources(sources, warehouse).first()["verdict"],
    ]
    metrics, verdict = run_concurrently(spark, audit_jobs)
    log_entry = create_small_df(
        spark,
        [(None, *[metrics[name] or 0 for name in _RUN_METRICS], verdict)],
        _RUN_LOG_SCHEMA,
    )
    progress = {
        _RUN: run_id,
        _RUN_AT: run_at,
        _STAGED_ROWS: prev_staged_rows + metrics[_STAGED_ROWS],
    }
    if metrics[_STAGED_ROWS]:
        progress[_STAGED_UP_TO] = metrics[_STAGED_UP_TO]
    log.append(
        log_entry.withColumn("run_at", timestamp_literal(run_at)).coalesce(1), progress
    )
    log.compact(LOADS_PER_COMPACTION)


def _compute_run_metrics(
    described: DataFrame,
    reported: DataFrame,
    versions: DataFrame,
    stations: DataFrame,
    staged: DataFrame,
    snapshots: DataFrame,
) -> dict[str, int | None]:
    """Compute a run's metrics from its parsed entries and the rows it added.

    `described` and `reported` are the entries of the information and status feeds, respectively.
    """

    def flag_bad_documents(entries: DataFrame) -> DataFrame:
        return entries.groupBy("doc_id").agg(
            F.bool_or(F.col("reason") == "bad_document").alias("bad")
        )

    def collect_metrics(df: DataFrame, **agg_exprs: Column) -> dict:
        return (
            df.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .first()
            .asDict()
        )

    count = F.count("*")
    documents = flag_bad_documents(described).union(flag_bad_documents(reported))
    jobs = [
        partial(
            collect_metrics, documents, new_files=count, bad_files=F.count_if("bad")
        ),
        partial(
            collect_metrics,
            versions.join(described, "doc_id", "semi"),
            versions_opened=count,
        ),
        partial(collect_metrics, valid_records(reported), raw_rows=count),
        partial(
            collect_metrics,
            staged,
            staged_rows=count,
            staged_up_to=F.unix_micros(F.max("extracted_at")),
        ),
        partial(
            collect_metrics,
            snapshots,
            fact_rows=count,
            bike_critical=F.count_if("is_bike_critical"),
            neighbor_bikes=F.sum(NEIGHBOUR_SUMS[BIKES]),
        ),
        partial(collect_metrics, stations, dimension_rows=count),
    ]
    results = run_concurrently(versions.sparkSession, jobs)
    metrics = {name: value for result in results for name, value in result.items()}
    return metrics | {"skipped_rows": metrics["raw_rows"] - metrics[_STAGED_ROWS]}
