"""Tests for incremental file ingestion jobs. All responses and deliveries are synthetic."""

import os
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from spokeline.models.buildings import BUILDING_LAYER
from spokeline.plans import deliveries, ingestion, schedule
from spokeline.runtime import get_parallelism, create_small_df
from spokeline.sources.feeds import INFORMATION, STATUS
from spokeline.sources.files import list_files
from spokeline.sources.stored import Sources
from spokeline.streaming.responses import collect_responses
from tests.brute_force import metres
from tests.support import (
    Stopped,
    at,
    make_response_body,
    position_north,
    make_rectangle,
    collect_sorted_rows,
    make_status_record,
    stopping_at,
    stored,
    version,
    write_data_folder,
)
from tests.test_large_files import build_houses_geopackage


def to_unix_micros(minute):
    return int(at(minute).timestamp()) * 10**6


def write_response_file(directory, doc_id, minute, payload):
    path = directory / f"{doc_id}_{to_unix_micros(minute)}.json"
    directory.mkdir(parents=True, exist_ok=True)
    path.write_text(payload)
    return path


def test_backlog_is_processed_exactly_once_in_bounded_batches(warehouse, tmp_path):
    responses_dir = tmp_path / "saved responses"
    backlog = [
        write_response_file(responses_dir / "status", n, n, f"body {n}" * (n != 3))
        for n in range(1, 6)
    ]
    backlog += [
        write_response_file(responses_dir / "status/again", 5, 5, "body 5"),
        write_response_file(responses_dir / "information", 5, 0, "{}"),
    ]
    injected_failure = stopping_at(warehouse, "state.job_inbox", after=True)
    with injected_failure, pytest.raises(Exception, match="Stopped"):
        collect_responses(str(responses_dir), warehouse, "job", 0, files_per_batch=3)
    first_run = collect_responses(
        str(responses_dir), warehouse, "job", 0, files_per_batch=3
    )
    expected = [(n, at(n), f"body {n}" * (n != 3)) for n in range(1, 6)]
    assert (
        collect_sorted_rows(first_run[STATUS].drop("file_path")) == expected
        and first_run[INFORMATION].count() == 1
    )
    assert len(warehouse.table("state.job_inbox").folders()) == 3

    for path in backlog:
        path.write_text("would show if it were read again")
    os.utime(
        write_response_file(responses_dir / "status", 0, -500_000, "a year late"),
        (1e9, 1e9),
    )
    second_run = collect_responses(str(responses_dir), warehouse, "job", 1)
    assert collect_sorted_rows(second_run[STATUS], "payload") == [("a year late",)]
    assert second_run[INFORMATION].isEmpty()


def test_many_small_files_are_listed_and_read_with_bounded_task_count(
    spark, warehouse, tmp_path
):
    responses_dir = tmp_path / "saved"
    tracker = spark.sparkContext.statusTracker()
    for n in range(3000):
        write_response_file(responses_dir / f"status/{n % 7}", n, n % 7, f"body {n}")
    write_response_file(responses_dir / "status/_unfinished", 3000, 0, "hidden")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "collecting")
    try:
        responses = collect_responses(str(responses_dir), warehouse, "job", 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_rows(responses[STATUS], "doc_id", "payload") == [
        (n, f"body {n}") for n in range(3000)
    ]
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup("collecting"))
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= get_parallelism(spark)

    for run_id in (1, 2):
        write_response_file(responses_dir / "status/0", 3000 + run_id, 0, "later")
        new_responses = collect_responses(str(responses_dir), warehouse, "job", run_id)
        assert collect_sorted_rows(new_responses[STATUS], "doc_id") == [
            (3000 + run_id,)
        ]
    assert warehouse.table("state.job_inbox").read().select("file_path").count() == 3002


def test_runs_are_scheduled_at_minutes_3_and_33(spark):
    arrivals_df = create_small_df(
        spark, [(at(minute),) for minute in (0, 3, 3.01, 40)], "at timestamp"
    )
    assert collect_sorted_rows(
        arrivals_df, schedule.next_scheduled_run(F.col("at"))
    ) == [(at(m),) for m in (3, 3, 33, 63)]


def test_scheduled_run_tracks_files_in_state_table_without_checkpoints(
    spark, warehouse, tmp_path
):
    sources = Sources.read(
        spark, write_data_folder(tmp_path, stations_scd=[version(1, 1)])
    )
    write_response_file(
        tmp_path / "saved/status/first poll",
        1,
        0,
        make_response_body(make_status_record(1)),
    )
    with stopping_at(warehouse, ingestion.READINGS_TABLE, after=True), pytest.raises(
        Stopped
    ):
        schedule.execute_scheduled_run(
            str(tmp_path / "saved"), sources, warehouse, to_unix_micros(3)
        )
    assert collect_sorted_rows(
        warehouse.table(ingestion.READINGS_TABLE).read(), "doc_id", "station_id"
    ) == [(1, 1)]
    assert warehouse.table("state.scheduled_inbox").read().count() == 1
    assert not os.path.exists(warehouse.path("checkpoints"))


def write_small_town_dataset(spark, data_dir, population=40.0, name="A"):
    """Write and load a dataset with a station in one commune and a populated commune to its north."""
    communes = [
        {
            "insee": n,
            "nomcom": commune_name,
            "geometry": [[make_rectangle(2.3, min_lat, 2.4, min_lat + 0.02)]],
        }
        for n, (commune_name, min_lat) in enumerate([(name, 48.84), ("B", 48.86)])
    ]
    population_points = [
        {**position_north(100), "population": population},
        {**position_north(2100), "population": 7.0},
    ]
    station_history = [version(1, 1), version(2, 2, lon=None)]
    data_dir.mkdir()
    tables = {
        "stations_scd": station_history,
        "communes": communes,
        "population_points": population_points,
    }
    return Sources.read(spark, write_data_folder(data_dir, **tables))


def test_deliveries_are_applied_once_and_reclassify_only_affected_cells(
    spark, warehouse, tmp_path
):
    centres = [tuple(map(float, metres(**position_north(2000 * n)))) for n in range(4)]
    cell_shapes = [[[make_rectangle(x - 9, y - 9, x + 9, y + 9)]] for x, y in centres]
    grid_df = stored(
        spark,
        "grid_cells",
        [{"id": n, "geometry": shape} for n, shape in enumerate(cell_shapes)],
    )
    point_rows = [(100.0 * n, *centre) for n, centre in enumerate(centres)]
    points_df = create_small_df(
        spark, point_rows, "population double, x double, y double"
    )
    deliveries.initialize_territory(
        grid_df, points_df, stored(spark, "buildings", []), warehouse
    )

    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    survey_rows = [
        (position_north(0), 180),
        (position_north(2000), 0),
        (position_north(2000), "n/a"),
    ]
    lines = [
        f"{population},{position['lon']},{position['lat']}"
        for position, population in survey_rows
    ]
    (drop_dir / "Pop_Survey.csv").write_text("\n".join(["Population,Lon,Lat", *lines]))
    houses_gpkg = build_houses_geopackage(
        2, BUILDING_LAYER, centres[3], "(1:Résidentiel)"
    )
    (drop_dir / "houses.gpkg").write_bytes(houses_gpkg[:9000])
    (drop_dir / "roads.gpkg").write_bytes(
        build_houses_geopackage(2, "roads", centres[2], "(1:Résidentiel)")
    )

    def apply_and_collect():
        with patch("spokeline.models.typology.fit_kmeans", side_effect=AssertionError):
            cells_df = deliveries.apply_deliveries(
                list_files(spark, str(drop_dir)), warehouse
            )
        return collect_sorted_rows(
            cells_df,
            "id",
            "population_totale",
            F.round("usage_residentiel"),
            "is_affected",
            "cluster",
        )

    with stopping_at(warehouse, deliveries.CURRENT_CELLS_TABLE), pytest.raises(Stopped):
        apply_and_collect()
    unchanged_rows = [(1, 100, 0, False, 1), (2, 200, 0, False, 2)]
    assert apply_and_collect() == [
        (0, 180, 0, True, 2),
        *unchanged_rows,
        (3, 300, 0, False, 3),
    ]
    (failed_delivery,) = (
        warehouse.table(deliveries.DELIVERIES_TABLE).read().dropna().collect()
    )
    assert failed_delivery.file_path.endswith("houses.gpkg")
    (drop_dir / "houses.gpkg").write_bytes(houses_gpkg)
    assert apply_and_collect() == [
        (0, 180, 0, True, 2),
        *unchanged_rows,
        (3, 300, 400, True, 3),
    ]
