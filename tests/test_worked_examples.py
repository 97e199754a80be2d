"""Edge-case tests for queries, using small synthetic tables and hand-computed results.

Minute 0 is a Monday at 01:00 in Paris, so the local day begins at minute -60 and 07:00 is 360.
"""

from datetime import date

import pytest

from spokeline.models.buildings import USAGE_TEXT_COLUMN
from spokeline.queries.catalogue import QUERIES
from tests.support import (
    at,
    make_response_body,
    position_north,
    make_reading,
    make_rectangle,
    collect_sorted_rows,
    stored,
    version,
    write_data_folder,
)

SUNDAY = date(2026, 10, 25)
MONDAY = date(2026, 10, 26)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: QUERIES[query](
        spark, write_data_folder(tmp_path, **tables)
    )


def approx_metres(metres):
    return pytest.approx(metres, rel=1e-3, abs=1e-6)


def make_station_readings(station_id, *samples):
    """Build a station's readings from (minute, bike count) pairs, in ingestion order."""
    return [
        make_reading(100 * station_id + n, station_id, *sample)
        for n, sample in enumerate(samples)
    ]


def make_commune(insee, south, north, name="A", numdep=75):
    """Build a commune between two latitudes, given as `position_north` offsets in metres."""
    outline = make_rectangle(
        2.3, position_north(south)["lat"], 2.4, position_north(north)["lat"]
    )
    defaults = {"objectid": 1, "st_areasha": 1.0, "st_lengths": 1.0}
    return {
        "insee": insee,
        "nomcom": name,
        "numdep": numdep,
        "geometry": [[outline]],
        **defaults,
    }


def make_population_points(*points):
    """Build population points from (metres north, population) pairs."""
    return [
        {"point_id": n, **position_north(m), "population": p}
        for n, (m, p) in enumerate(points)
    ]


def test_completeness_includes_empty_cycles_and_expects_stations_active_at_cycle_start(
    run,
):
    status = [
        *make_station_readings(1, (1, 1), (4.9, 1)),
        *make_station_readings(2, (2, 1), (10, 1)),
    ]
    history = [version(1, 1, end=10), version(2, 2, start=1)]
    assert collect_sorted_rows(
        run("poll_completeness", station_status=status, stations_scd=history)
    ) == [
        (at(0), 3, 2, 1, 0, 1),
        (at(5), 0, 0, 2, 2, 0),
        (at(10), 1, 1, 1, 0, 0),
    ]


def test_report_is_stale_only_when_lag_exceeds_thirty_minutes(run):
    timestamps = [(0, -999), (0, -30), (1, -30), (2, 3), (3, 1)]
    status = [
        make_reading(n, 1, m, last_reported_at=at(reported))
        for n, (m, reported) in enumerate(timestamps)
    ]
    result_df = run("station_report_lag", station_status=status)
    assert collect_sorted_rows(result_df) == [
        (1, MONDAY, 4, 3, 1, 1, (120 + 1800) / 2, 1860)
    ]


def test_outage_requires_gap_over_fifteen_minutes(run):
    status = make_station_readings(
        1, (0, 1), (15, 1), (30.5, 1), (31, 1)
    ) + make_station_readings(2, (0, 1))
    assert collect_sorted_rows(run("station_outages", station_status=status)) == [
        (1, at(15), at(30.5), 930)
    ]


def test_nearby_supply_requires_at_least_ten_bikes_at_same_timestamp(run):
    status = [
        *make_station_readings(1, (359, 1), (360, 1), (365, 1), (370, 2)),
        *make_station_readings(2, (359, 10), (360, 9), (365.1, 19)),
        *make_station_readings(3, (360, 19)),
    ]
    result_df = run(
        "shortage_with_nearby_supply",
        station_status=status,
        stations_scd=[
            version(1, 1),
            version(2, 2, metres=499),
            version(3, 3, metres=-502),
        ],
        communes=[make_commune(7, -100, 100)],
    )
    assert collect_sorted_rows(result_df) == [
        (-1, "Morning Rush", 3, 0, 0, None),
        (-1, "Off-Peak", 1, 0, 0, None),
        (7, "Morning Rush", 3, 2, 0, 0),
        (7, "Off-Peak", 1, 1, 1, 1),
    ]


def test_correlation_is_null_unless_both_flags_vary(run):
    result_df = run(
        "rush_shortage_correlation",
        station_status=make_station_readings(1, (359, 9), (360, 0), (539, 9), (540, 9))
        + make_station_readings(2, (360, 0)),
        stations_scd=[version(1, 1)],
        communes=[make_commune(8, -100, 100), make_commune(7, -50, 50)],
    )
    assert collect_sorted_rows(result_df) == [
        (-1, 1, 1, 0, 0, None),
        (7, 4, 2, 1, 1, pytest.approx(3**-0.5)),
    ]


def test_shortage_episode_ends_at_long_gap_or_null_count(run):
    status = make_station_readings(
        1, (0, 1), (15, 0), (31, 1), (35, None), (40, 1), (45, 2), (50, 19)
    )
    result_df = run(
        "shortage_episodes", station_status=status, stations_scd=[version(1, 1)]
    )
    assert collect_sorted_rows(result_df) == [
        (1, "bike", at(0), at(15), 2, 0, 900),
        (1, "bike", at(31), at(31), 1, 1, 0),
        (1, "bike", at(40), at(40), 1, 1, 0),
        (1, "dock", at(50), at(50), 1, 1, 0),
    ]


def test_reading_duration_is_capped_at_fifteen_minutes_and_split_across_hours(run):
    status = make_station_readings(1, (0, 1), (40, None), (55, 9))
    result_df = run(
        "time_weighted_availability",
        station_status=status,
        stations_scd=[version(1, 1)],
    )
    assert collect_sorted_rows(result_df) == [
        (1, at(0), 1200, 900, (15 + 5 * 9) / 20),
        (1, at(60), 600, 0, 9),
    ]


def test_nearest_station_must_be_renting_and_breaks_ties_by_lowest_id(run):
    offsets_by_station = {1: 0, 2: 10, 4: 300, 3: 300}
    status = [
        *make_station_readings(1, (0, 0), (5, 0)),
        *make_station_readings(4, (0, 8)),
        *make_station_readings(3, (0, 6)),
    ]
    result_df = run(
        "nearest_station_with_bikes",
        station_status=[*status, make_reading(9, 2, 0, is_renting=0)],
        stations_scd=[version(n, n, metres=m) for n, m in offsets_by_station.items()],
    )
    assert collect_sorted_rows(result_df) == [
        (1, at(0), 3, 6, approx_metres(300)),
        (1, at(5), None, None, None),
    ]


def test_turnover_skips_invalid_counts_and_does_not_span_long_gaps(run):
    status = make_station_readings(
        1, (340, 12), (345, 9), (350, -1), (360, 4), (365, 6), (381, 20)
    )
    assert collect_sorted_rows(run("station_turnover", station_status=status)) == [
        (1, MONDAY, 3, 8, 2, 5, 5)
    ]


def test_resampling_forward_fills_for_thirty_minutes(run):
    result_df = run(
        "resample_status",
        station_status=make_station_readings(1, (1, 3), (10, 9), (10, None)),
    )
    assert collect_sorted_rows(
        result_df, "slot_at", "num_bikes_available", "is_filled"
    ) == [
        (at(5), 3, False),
        *[(at(minute), None, minute > 10) for minute in range(10, 41, 5)],
    ]


def test_rollup_counts_relocated_station_once_per_area(run):
    result_df = run(
        "availability_rollup",
        station_status=make_station_readings(1, (0, 1), (10, 4))
        + make_station_readings(2, (0, None)),
        stations_scd=[version(1, 1, end=10), version(2, 1, start=10, metres=200)],
        communes=[make_commune(7, -100, 100), make_commune(8, 100, 300)],
    )
    assert set(collect_sorted_rows(result_df, "day_type", "hour_of_day")) == {
        ("Weekday", 1)
    }
    assert collect_sorted_rows(
        result_df.drop("day_type", "hour_of_day", "avg_ebikes")
    ) == [
        ("commune", -1, 1, 0, 1, None),
        ("commune", 7, 1, 1, 1, 1),
        ("commune", 8, 1, 0, 1, 4),
        ("department", -1, 1, 0, 1, None),
        ("department", 75, 2, 1, 1, 2.5),
        ("network", 0, 3, 1, 2, 2.5),
    ]


def test_network_changes_count_zero_duration_versions_and_treat_null_capacity_as_zero(
    run,
):
    history = [
        version(1, 1, -61, -60),
        version(2, 1, -60, -60, metres=5, name=None),
        version(3, 1, -60, metres=5, name=None, capacity=None),
        version(4, 2, 0, capacity=7),
    ]
    assert collect_sorted_rows(run("network_changes", stations_scd=history)) == [
        (SUNDAY, 1, 0, 0, 0, 20, 1, 20),
        (MONDAY, 1, 1, 1, 1, -13, 2, 7),
    ]


def test_change_counts_skip_replays_and_keep_last_duplicate(run):
    station_1 = {"station_id": 1, "capacity": 20}
    station_2 = {"station_id": "2"}
    payloads = [
        (0, make_response_body(station_1, station_2)),
        (
            5,
            make_response_body(
                station_1 | {"capacity": 9}, station_1, station_2 | {"name": "new"}
            ),
        ),
    ]
    result_df = run(
        "station_change_counts",
        information_polls=[
            {"doc_id": n, "extracted_at": at(m), "payload": payload}
            for n, (m, payload) in enumerate(payloads)
        ],
        stations_scd=[
            version(1, 1, name=None, lon=None, lat=None, last_extracted_at=at(0))
        ],
    )
    assert collect_sorted_rows(result_df) == [(at(0), 1, 0, 0, 1), (at(5), 0, 1, 1, 0)]


def test_pressure_is_ranked_after_rounding_half_up(run):
    capacities = {1: 4, 2: 3, 3: 0, 4: 1}
    history = [version(n, n, capacity=c) for n, c in capacities.items()]
    history.append(version(5, 5, metres=600))
    result_df = run(
        "undersupplied_stations",
        stations_scd=history,
        population_points=make_population_points((0, 10.0)),
    )
    ranks = collect_sorted_rows(
        result_df, "pressure_rank", "station_id", "local_population_per_bike"
    )
    assert ranks == [(1, 4, 10), (2, 1, 3), (3, 2, 3)]


def test_coverage_weights_distances_by_population(run):
    result_df = run(
        "population_coverage",
        population_points=make_population_points(
            (100, 30.0), (900, 10.0), (950, 0.0), (50_000, 1.0)
        ),
        stations_scd=[version(1, 1), version(2, 2, end=0, metres=900)],
        communes=[make_commune(7, 0, 1000)],
    )
    assert collect_sorted_rows(result_df) == [
        (-1, 1, 0, 0, approx_metres(50_000), approx_metres(50_000)),
        (7, 40, 30, 0.75, approx_metres(300), approx_metres(900)),
    ]


def test_residents_are_unserved_unless_nearby_station_has_bikes_half_the_time(run):
    status = make_station_readings(1, (0, 1), (5, 0), (60, 0)) + make_station_readings(
        2, (0, None), (60, 3)
    )
    status += make_station_readings(3, (9000, 3))
    result_df = run(
        "residents_without_bikes",
        station_status=status,
        stations_scd=[version(1, 1), version(2, 2, metres=800)],
        population_points=make_population_points(
            (0, 1e25), (400, 5.0), (800, 2.0), (5000, 9.0)
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (at(0), 1, 1e25, 2),
        (at(60), 1, 1e25, 1e25),
        (at(9000), 0, 1e25, 1e25),
    ]


def test_points_count_in_each_containing_commune_excluding_its_boundary(run):
    declared_populations = [("A", 4.0), ("A", 8.0), ("B", 0.0), ("c", 1.0)]
    result_df = run(
        "commune_population_reconciliation",
        communes=[
            make_commune(1, 0, 200),
            make_commune(2, 100, 300, "B"),
            make_commune(3, 900, 999, "C"),
        ],
        commune_population=[
            {"nomcom": name, "population_total": n} for name, n in declared_populations
        ],
        population_points=make_population_points((50, None), (150, 2.0), (200, 5.0)),
    )
    assert collect_sorted_rows(result_df) == [
        (1, "A", 2, 2, 2, 8, 0.25),
        (2, "B", 2, 7, 1, 0, None),
        (3, "C", 0, 0, 0, None, None),
    ]


def test_rare_usages_are_written_to_sorted_map(spark, run):
    building = {
        USAGE_TEXT_COLUMN: "(3:Sportif, Serre,Sportif)",
        "geometry": [[make_rectangle(0, 0, 2, 3)]],
    }
    result_df = run("building_usage_areas", buildings=[{"building_id": 1, **building}])
    assert collect_sorted_rows(result_df, "usage_sportif", "usage_unknown") == [(6, 0)]
    written_rows = collect_sorted_rows(
        spark.table("territory_building_usages"), "area_by_label"
    )
    assert written_rows == [([("Serre", 6), ("Sportif", 6)],)]
