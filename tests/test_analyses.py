"""Edge-case tests for the analyses, using small synthetic station networks."""

import random

import pytest

from spokeline.analyses import coverage, learning, network
from spokeline.models.staging import current_stations
from spokeline.quality import monitoring
from spokeline.runtime import HOT_KEY_ROWS, session_defaults, create_small_df
from tests.support import at, make_reading, collect_sorted_rows, stored, version


def make_station_line(spark, bike_counts, spacing):
    """Return the latest status and current stations for a line of stations running north."""
    status_rows = [make_reading(i, i, 0, bikes) for i, bikes in enumerate(bike_counts)]
    history_rows = [version(i, i, metres=i * spacing) for i in range(len(bike_counts))]
    return stored(spark, "station_status", status_rows), current_stations(
        stored(spark, "stations_scd", history_rows)
    )


def test_hops_follow_chain_and_break_ties_by_lowest_supply_station_id(spark):
    status_df, stations_df = make_station_line(
        spark, [12, 0, 0, 0, 0, 0, 10, 0, 0], spacing=400
    )
    hops_df = network.compute_hops_to_stock(
        status_df.filter("station_id != 7"), stations_df
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            hops_df, "station_id", "hops", "supply_station_id"
        )
    ]
    assert actual == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (2, 6),
        (1, 6),
        (0, 6),
        (None, None),
    ]


def test_rebalancing_dense_cluster_moves_all_surplus_bikes(spark):
    plan_df = network.build_rebalancing_plan(
        *make_station_line(spark, [13] * 30 + [1] * 20, spacing=1)
    )
    assert plan_df.count() == 30 * 20
    assert {
        n
        for _, n in collect_sorted_rows(
            plan_df.groupBy("from_station_id").sum("bikes_moved")
        )
    } == {3}
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                plan_df.groupBy("to_station_id").sum("bikes_moved")
            )
        )
        <= 9
    )


def test_hot_key_splitting_does_not_change_rebalancing_plan(spark):
    inputs = make_station_line(spark, [40, 25] + [1] * 30, spacing=10)
    baseline = collect_sorted_rows(network.build_rebalancing_plan(*inputs))
    with session_defaults(spark, {HOT_KEY_ROWS: "20"}):
        assert collect_sorted_rows(network.build_rebalancing_plan(*inputs)) == baseline
    assert len(baseline) == 60 and sum(moved for _, _, moved, _ in baseline) == 30 + 15


def test_site_selection_excludes_population_covered_by_earlier_sites(spark):
    cells = [
        (4, 0.0, 0.0),
        (3, 800.0, 0.0),
        (2, 5000.0, 0.0),
        (1, 5010.0, 0.0),
        (9, 1500.0, 0.0),
    ]
    population = [
        (-400.0, 0.0, 5.0),
        (400.0, 0.0, 10.0),
        (1200.0, 0.0, 3.0),
        (5000.0, 0.0, 4.0),
    ]
    sites_df = coverage.select_new_station_sites(
        create_small_df(spark, cells, "id long, x double, y double"),
        create_small_df(spark, population, "x double, y double, population double"),
        current_stations(stored(spark, "stations_scd", [])),
    )
    assert collect_sorted_rows(sites_df) == [(1, 4, 15, 2), (2, 1, 4, 1), (3, 3, 3, 1)]


def test_runs_in_first_minute_of_cycle_check_previous_cycle(spark):
    runs_df = stored(
        spark,
        "refresh_runs",
        [{"run_id": i, "run_at": at(m)} for i, m in enumerate([3, 5.5, 0, 6])],
    )
    status_df = stored(
        spark, "station_status", [make_reading(1, 1, 0), make_reading(2, 1, 4.9)]
    )
    actual = collect_sorted_rows(
        monitoring.compute_cycle_readiness(runs_df, status_df),
        "run_id",
        "cycle_start",
        "status_rows",
    )
    assert actual == [(0, at(0), 2), (1, at(0), 2), (2, at(-5), 0), (3, at(5), 0)]


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark):
    minutes = [-1, 0, 15, 15.01, 30, 30.01]
    runs_df = stored(
        spark,
        "refresh_runs",
        [{"run_id": i, "run_at": at(m)} for i, m in enumerate(minutes)],
    )
    status_df = stored(
        spark, "station_status", [make_reading(1, 1, 0), make_reading(2, 1, 31)]
    )
    freshness_df = monitoring.freshness(
        runs_df, "status", status_df, "extracted_at", monitoring.STATUS_AGE_LIMITS
    )
    statuses = [
        status for _, status in collect_sorted_rows(freshness_df, "run_id", "status")
    ]
    assert statuses == ["no_data", "pass", "pass", "warn", "warn", "error"]


@pytest.mark.parametrize("prediction", ["predicted_bikes", "risk"])
def test_predictions_do_not_leak_future_data(spark, prediction):
    history_df = stored(spark, "stations_scd", [version(s, s) for s in range(4)])
    grid = [
        (station, minute) for minute in range(-3000, 600, 20) for station in range(4)
    ]

    def predict(future_seed):
        past_rng = random.Random(14)
        future_rng = random.Random(future_seed)
        rows = [
            make_reading(i, s, m, (past_rng if m < 300 else future_rng).randint(0, 20))
            for i, (s, m) in enumerate(grid)
        ]
        status_df = stored(spark, "station_status", rows)
        if prediction == "risk":
            predictions_df = learning.predict_shortage_risk(status_df, history_df)
        else:
            predictions_df = learning.forecast_hourly_stock(status_df)
        up_to_cutoff_df = predictions_df.filter(predictions_df.hour_slot <= at(300))
        return collect_sorted_rows(
            up_to_cutoff_df, "station_id", "hour_slot", prediction
        )

    baseline = predict(1)
    assert baseline and baseline == predict(2)


def test_predictors_handle_cold_start(spark):
    status_df = stored(
        spark,
        "station_status",
        [make_reading(1, 1, 0, bikes=8), make_reading(2, 1, 60, bikes=1)],
    )
    assert collect_sorted_rows(
        learning.forecast_hourly_stock(status_df), "predicted_bikes"
    ) == [(8,)]
    risk_df = learning.predict_shortage_risk(
        status_df, stored(spark, "stations_scd", [version(1, 1)])
    )
    assert collect_sorted_rows(risk_df, "became_critical", "risk") == [
        (True, pytest.approx(0.2))
    ]
