"""Command-line interface with one subcommand per job, for cron or any workflow scheduler."""

import argparse
import inspect
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spokeline.models.readings import build_station_timeline
from spokeline.models.staging import stage_population_points
from spokeline.plans import deliveries, ingestion, repairs, territory
from spokeline.plans.assets import load_assets
from spokeline.plans.checks import check_sources
from spokeline.plans.publishing import publish_catalog
from spokeline.plans.refresh import refresh
from spokeline.plans.schedule import execute_scheduled_run
from spokeline.queries.catalogue import QUERIES
from spokeline.runtime import build_session
from spokeline.sources.files import list_files
from spokeline.sources.stored import read_table, read_tables, stream_table
from spokeline.sources.warehouse import Warehouse
from spokeline.streaming import feeds, live, marts, stations
from spokeline.streaming.runner import drain

EXIT_INCOMPLETE = 1

_POLL_FEEDS = ("information_polls", "status_polls")


def _ingest(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Load the landed documents of both feeds into the raw layer."""
    ingestion.start_from_stored(
        warehouse, args.data, ingestion.HISTORY_TABLE, ingestion.READINGS_TABLE
    )
    if args.responses:
        ingestion.ingest_responses(args.responses, warehouse)
    else:
        ingestion.run_ingestion_cycle(
            *read_tables(warehouse.spark, args.data, *_POLL_FEEDS), warehouse
        )
    if args.live:
        history = warehouse.table(ingestion.HISTORY_TABLE).read()
        live.update_live_tables(
            build_station_timeline(history, ingestion.LIVE_COLUMNS), warehouse
        )


def _run_streams(
    spark: SparkSession, writers: list[DataStreamWriter], trigger_interval: str | None
) -> None:
    if trigger_interval is None:
        for writer in writers:
            drain(spark, writer)
    else:
        for writer in writers:
            writer.trigger(processingTime=trigger_interval).start()
        spark.streams.awaitAnyTermination()


def _follow(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Load documents as they appear in LANDING/information_polls and LANDING/status_polls."""
    spark = warehouse.spark
    ingestion.start_from_stored(
        warehouse, args.data, ingestion.HISTORY_TABLE, ingestion.READINGS_TABLE
    )
    information, status = (
        stream_table(spark, args.landing, name) for name in _POLL_FEEDS
    )
    if args.live:
        history = read_table(spark, args.data, "stations_scd")
        writers = [
            live.stream_feeds_to_live_tables(information, status, history, warehouse)
        ]
    else:
        writers = [
            feeds.track_history(information, warehouse),
            feeds.ingest_status(status, warehouse),
        ]
    _run_streams(spark, writers, args.every)


def _live(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Keep the live tables current from readings that appear in LANDING/station_status."""

    def load_history() -> DataFrame:
        return ingestion.get_current_sources(warehouse, args.data).stations_scd

    readings = stream_table(warehouse.spark, args.landing, "station_status")
    writers = [
        marts.extend_availability(readings, load_history, warehouse),
        marts.maintain_hourly(readings, load_history, warehouse),
        stations.raise_shortage_alerts(readings, load_history, warehouse),
        stations.track_latest_state(readings, warehouse),
        stations.track_sessions(readings, warehouse),
    ]
    _run_streams(warehouse.spark, writers, args.every)


def _refresh(args: argparse.Namespace, warehouse: Warehouse) -> int:
    """Bring all models up to date, then check the sources."""
    sources = ingestion.get_current_sources(warehouse, args.data)
    status = refresh(sources, warehouse, full=args.full, as_of=args.as_of)
    print(status)
    return 0 if status == "success" else EXIT_INCOMPLETE


def _run(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Load the new files under RESPONSES, update the marts, check the sources and log the run."""
    sources = ingestion.get_current_sources(warehouse, args.data)
    execute_scheduled_run(args.responses, sources, warehouse, time.time_ns() // 1000)


def _publish(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Publish all models under WAREHOUSE/catalog, for any Spark session to query by name."""
    publish_catalog(ingestion.get_current_sources(warehouse, args.data), warehouse)


def _backfill(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Backfill the marts with late-arriving readings that a refresh missed."""
    sources = ingestion.get_current_sources(warehouse, args.data)
    repairs.backfill_readings(
        sources.station_status, sources.stations_scd, warehouse, args.as_of
    )


def _repair(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Publish the station history with cleaned, non-overlapping validity periods."""
    repairs.repair_history(
        ingestion.get_current_sources(warehouse, args.data).stations_scd, warehouse
    )


def _check(args: argparse.Namespace, warehouse: Warehouse) -> int:
    """Check the sources and show the checks that do not pass."""
    report = check_sources(
        ingestion.get_current_sources(warehouse, args.data), warehouse
    )
    report.filter("status != 'pass'").show(report.count(), truncate=False)
    return 0 if report.first()["verdict"] == "success" else EXIT_INCOMPLETE


def _assets(args: argparse.Namespace, warehouse: Warehouse) -> int:
    """Load the CSV and GeoPackage files under DATA as tables."""
    report = load_assets(list_files(warehouse.spark, args.data), warehouse)
    failed_files = report.filter("NOT loaded").select("file_path", "error")
    failed_files.show(truncate=False)
    return 0 if failed_files.isEmpty() else EXIT_INCOMPLETE


def _territory(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Clip the population to the inner departments and cluster the grid into territory types."""
    table_names = ("population_points", "communes", "grid_cells", "buildings")
    points, communes, grid, buildings = read_tables(
        warehouse.spark, args.data, *table_names
    )
    inner_points = territory.publish_inner_population(points, communes, warehouse)
    staged_points = stage_population_points(inner_points if args.clipped else points)
    cells = territory.publish_grid(communes, warehouse) if args.new_grid else grid
    publish = (
        territory.publish_typed_layer if args.layer else territory.publish_typology
    )
    publish(cells, staged_points, buildings, warehouse)


def _deliveries(args: argparse.Namespace, warehouse: Warehouse) -> int:
    """Add the new buildings and population counts under DROP to the grid and reclassify cells."""
    if not warehouse.table(deliveries.CURRENT_CELLS_TABLE).exists():
        table_names = ("grid_cells", "population_points", "buildings")
        grid, points, buildings = read_tables(warehouse.spark, args.data, *table_names)
        deliveries.initialize_territory(
            grid, stage_population_points(points), buildings, warehouse
        )
    deliveries.apply_deliveries(list_files(warehouse.spark, args.drop), warehouse)
    failed_files = (
        warehouse.table(deliveries.DELIVERIES_TABLE).read().dropna(subset="error")
    )
    failed_files.show(truncate=False)
    return 0 if failed_files.isEmpty() else EXIT_INCOMPLETE


def _grid(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Build the grid's map layer from a national population file and departments' buildings."""
    tables = read_tables(warehouse.spark, args.data, "communes", "grid_cells")
    territory.prepare_grid(args.population, args.buildings, *tables, warehouse)


_JOBS = (
    *(_ingest, _follow, _live, _refresh, _run, _publish, _backfill, _repair, _check),
    *(_assets, _territory, _deliveries, _grid),
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokeline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    job_parsers = {}
    for job in _JOBS:
        job_parsers[job] = subparsers.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__
        )
        job_parsers[job].add_argument("data", help="the folder of the inputs")
        job_parsers[job].add_argument(
            "warehouse", help="the folder of the tables to maintain"
        )
        job_parsers[job].set_defaults(job=job)
    for stream_parser in (job_parsers[_follow], job_parsers[_live]):
        stream_parser.add_argument(
            "landing", help="the folder under which new Parquet files land"
        )
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    job_parsers[_refresh].add_argument(
        "--full", action="store_true", help="rebuild incremental models"
    )
    for mart_parser in (job_parsers[_refresh], job_parsers[_backfill]):
        mart_parser.add_argument(
            "--as-of", action="store_true", help="use stations as they were"
        )
    for ingest_parser in (job_parsers[_ingest], job_parsers[_follow]):
        ingest_parser.add_argument(
            "--live", action="store_true", help="also update the live tables"
        )
    job_parsers[_ingest].add_argument(
        "--responses", help="load this folder of saved JSON files instead"
    )
    job_parsers[_grid].add_argument(
        "population", help="a CSV file of Lat, Lon and Population"
    )
    job_parsers[_grid].add_argument("buildings", help="a folder of GeoPackages")
    job_parsers[_run].add_argument(
        "responses", help="the folder in which JSON responses are saved"
    )
    job_parsers[_deliveries].add_argument(
        "drop", help="the folder of delivered CSV and GeoPackage files"
    )
    job_parsers[_territory].add_argument(
        "--new-grid", action="store_true", help="generate the hexagons"
    )
    job_parsers[_territory].add_argument(
        "--layer", action="store_true", help="also save a map layer"
    )
    job_parsers[_territory].add_argument(
        "--clipped", action="store_true", help="count inner points only"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data", help="the folder of the stored tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result; else its first rows are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status, which is 1 if it only partly succeeded."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:35}{inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "query":
        result = QUERIES[args.name](build_session(), args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)
    else:
        return args.job(args, Warehouse(build_session(), args.warehouse)) or 0
    return 0
