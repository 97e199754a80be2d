"""Check queries with no SQL specification against brute force, invariants or holdout accuracy."""

import csv
import io
import json
import sqlite3
import struct
from collections import Counter
from contextlib import closing

import numpy as np
import pandas as pd
import pytest

from spokeline.functions.wkb import decode_wkb
from tests.brute_force import (
    best_kmeans_cost,
    distance_matrix,
    metres,
    within_cluster_cost,
    z_scores,
)
from tests.support import assert_same_rows, database, specified

FEATURE_COLUMNS = ["population_totale", "usage_residentiel", "usage_commercial"]


def parametrize_query(name):
    return pytest.mark.parametrize("query", [name])


def get_step_result(data_dir, name):
    return specified(data_dir, name).to_pandas()


def select(data_dir, sql):
    return database(data_dir).sql(sql).fetchall()


def read_csv_files(data_dir):
    """Map each CSV path to its records with lowercased keys, or None if the file is not UTF-8."""
    files = {}
    for path, data in select(data_dir, "FROM asset_files WHERE file_path LIKE '%.csv'"):
        try:
            reader = csv.DictReader(io.StringIO(data.decode("utf-8-sig"), newline=""))
            files[path] = [
                {key.lower(): text for key, text in row.items()} for row in reader
            ]
        except UnicodeDecodeError:
            files[path] = None
    return files


def read_first_layers(data_dir):
    """Map each GeoPackage path to its first layer's name and rows, or None if it is corrupt."""
    layers = {}
    for path, data in select(
        data_dir, "FROM asset_files WHERE file_path LIKE '%.gpkg'"
    ):
        with closing(sqlite3.connect(":memory:")) as conn:
            try:
                conn.deserialize(data)
                [(name,)] = conn.execute(
                    "SELECT table_name FROM gpkg_contents WHERE rowid = 1"
                )
                layers[path] = name, conn.execute(f"SELECT * FROM {name}").fetchall()
            except sqlite3.DatabaseError:
                layers[path] = None
    return layers


def decode_gpkg_polygons(blob):
    has_envelope = blob[3] & 2
    return decode_wkb(blob, 40 if has_envelope else 8)[1]


@parametrize_query("read_csv_assets")
def test_csv_rows_match_stdlib_reader(result, data_dir):
    def parse_float(text):
        return None if text in ("", "n/a") else float(text)

    expected = Counter(
        (
            path,
            index,
            *map(parse_float, (row["lat"], row["lon"], row["population"])),
            row["note"] or None,
        )
        for path, rows in read_csv_files(data_dir).items()
        for index, row in enumerate(rows or [])
    )
    assert Counter(tuple(row.values()) for row in result.to_pylist()) == expected


@parametrize_query("read_geopackage_layer")
def test_layer_features_are_complete_and_reproject_to_source_bounds(result, data_dir):
    rows_by_key = {(row["file_path"], row["fid"]): row for row in result.to_pylist()}
    for path, layer in read_first_layers(data_dir).items():
        for fid, blob, usage, floors in (
            layer[1] if layer and "batiment" in layer[0] else []
        ):
            row = rows_by_key.pop((path, fid))
            assert (row["bdtopo_bat_l_usage_1"], row["nb_niveau"]) == (usage, floors)
            if blob is None:
                assert (row["vertex_count"], row["min_lon"]) == (0, None)
                continue
            polygons = decode_gpkg_polygons(blob)
            vertices = np.array(
                [v for polygon in polygons for ring in polygon for v in ring]
            )
            assert (row["polygon_count"], row["vertex_count"]) == (
                len(polygons),
                len(vertices),
            )
            assert metres(row["min_lon"], row["min_lat"]) == pytest.approx(
                vertices.min(0), abs=1
            )
            assert metres(row["max_lon"], row["max_lat"]) == pytest.approx(
                vertices.max(0), abs=1
            )
    assert not rows_by_key


@parametrize_query("stacked_building_usage")
def test_stacked_usage_adds_asset_buildings_to_stored_buildings(result, data_dir):
    def ring_area(ring):
        x, y = (np.array(ring) - ring[0]).T
        return abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2

    layers = [
        layer[1]
        for layer in read_first_layers(data_dir).values()
        if layer and "batiment" in layer[0]
    ]
    residential_blobs = [
        blob
        for rows in layers
        for _, blob, usage, _ in rows
        if "Résidentiel" in (usage or "")
    ]
    polygons = [
        polygon
        for blob in residential_blobs
        if blob
        for polygon in decode_gpkg_polygons(blob)
    ]
    area = sum(
        ring_area(shell) - sum(map(ring_area, holes)) for shell, *holes in polygons
    )
    baseline = get_step_result(data_dir, "building_usage_vocabulary").set_index("label")
    added = (result.to_pandas().set_index("label") - baseline).loc["Résidentiel"]
    assert (added.building_count, added.area_m2) == (
        len(residential_blobs),
        pytest.approx(area),
    )


@parametrize_query("load_geo_assets")
def test_asset_report_counts_rows_per_file(result, data_dir):
    layers = {
        path: layer and layer[1] for path, layer in read_first_layers(data_dir).items()
    }
    expected = {
        path: (False, None) if rows is None else (True, len(rows))
        for path, rows in (read_csv_files(data_dir) | layers).items()
    }
    report = result.to_pylist()
    assert {
        row["file_path"]: (row["loaded"], row["row_count"]) for row in report
    } == expected
    assert {
        (row["table_name"], row["column_names"]) for row in report if row["loaded"]
    } == {
        ("pop_survey", "lat,lon,note,population"),
        ("batiments", "bdtopo_bat_l_usage_1,geometry,nb_niveau"),
        ("quartiers", "geometry,nom,numdep"),
    }
    assert all(
        48 < row["min_lat"] < 49 for row in report if row["table_name"] == "quartiers"
    )


@parametrize_query("export_geo_layers")
def test_exported_geometries_match_expected_wkb_exactly(result, data_dir):
    def encode_multipolygon(shape):
        data = struct.pack("<BII", 1, 6, len(shape))
        for polygon in shape:
            data += struct.pack("<BII", 1, 3, len(polygon))
            for ring in polygon:
                data += struct.pack("<I", len(ring))
                data += b"".join(struct.pack("<dd", v["x"], v["y"]) for v in ring)
        return data.hex().upper()

    def encode_point(lon, lat):
        return (
            None
            if None in (lon, lat)
            else struct.pack("<BIdd", 1, 1, lon, lat).hex().upper()
        )

    cells = [
        ("grid", i, 2154, None, encode_multipolygon(s))
        for i, s in select(data_dir, "FROM grid_cells")
    ]
    points = [
        ("population", i, 4326, weight, encode_point(lon, lat))
        for i, lat, lon, weight in select(data_dir, "FROM population_points")
    ]
    assert Counter(tuple(row.values()) for row in result.to_pylist()) == Counter(
        cells + points
    )


@parametrize_query("approx_availability_quantiles")
def test_quantile_rank_error_is_within_one_percent(result, data_dir):
    fill_rates_by_hour = dict(
        select(
            data_dir,
            """SELECT date_trunc('hour', extracted_at), list_sort(list(100 * b / (b + d)))
               FROM (SELECT *, num_bikes_available b, num_docks_available d FROM station_status)
               WHERE b >= 0 AND d >= 0 AND b + d > 0 GROUP BY 1""",
        )
    )
    assert len(result) == len(fill_rates_by_hour)
    for row in result.to_pylist():
        values = fill_rates_by_hour[row["hour_slot"]]
        assert row["readings"] == len(values)
        for percentile in (10, 50, 90):
            min_rank = max(int((percentile - 1) / 100 * len(values)), 1)
            max_rank = min(int((percentile + 1) / 100 * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= row[f"p{percentile}"] <= values[max_rank - 1]


@parametrize_query("approx_grid_population")
def test_population_estimates_are_bounded_by_inner_and_outer_radius_totals(
    result, data_dir
):
    cells = get_step_result(data_dir, "cell_centres").merge(
        result.to_pandas(), how="outer"
    )
    points = (
        get_step_result(data_dir, "located_points").dropna().query("population > 0")
    )
    distances = distance_matrix(cells, points)
    weights = points.population.to_numpy()
    assert ((distances <= 460) @ weights <= cells.population_estimate + 1e-6).all()
    assert ((distances <= 540) @ weights >= cells.population_estimate - 1e-6).all()


@parametrize_query("new_station_sites")
def test_new_sites_match_reference_greedy_search(result, data_dir):
    cells = get_step_result(data_dir, "cell_centres").sort_values("id")
    points = (
        get_step_result(data_dir, "located_points").dropna().query("population > 0")
    )
    points = points[
        ~(
            distance_matrix(points, get_step_result(data_dir, "current_sites")) <= 500
        ).any(axis=1)
    ]
    in_range = distance_matrix(cells, points) <= 500
    unserved = np.full(len(points), True)
    expected = []
    while len(expected) < 10 and (in_range & unserved).any():
        gains = ((in_range & unserved) @ points.population.to_numpy()).round(7)
        newly_served = in_range[gains.argmax()] & unserved
        best_cell_id = cells.id.iloc[gains.argmax()]
        expected.append(
            (
                len(expected) + 1,
                best_cell_id,
                pytest.approx(gains.max()),
                newly_served.sum(),
            )
        )
        unserved &= ~newly_served
    assert [tuple(row.values()) for row in result.to_pylist()] == expected


def assert_good_clustering(points, labels, max_cost_ratio):
    centroids = pd.DataFrame(points).groupby(labels).mean()
    nearest = centroids.index[
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).argmin(axis=1)
    ]
    assert set(labels) == {0, 1, 2, 3}
    assert (nearest == labels).mean() >= 0.98
    assert within_cluster_cost(points, labels) <= max_cost_ratio * best_kmeans_cost(
        points, 4
    )


@parametrize_query("territory_typology")
def test_typology_has_exact_features_and_near_optimal_clusters(result, data_dir):
    assert_same_rows(
        result, specified(data_dir, "enrich_grid").select(["id", *FEATURE_COLUMNS])
    )
    cells = result.to_pandas()
    assert_good_clustering(
        z_scores(cells[FEATURE_COLUMNS]), cells.cluster.to_numpy(), 1.05
    )


@parametrize_query("territory_cluster_profiles")
def test_profile_sizes_match_nearest_centroid_assignment(result, data_dir):
    cells = get_step_result(data_dir, "enrich_grid")[FEATURE_COLUMNS]
    profiles = result.to_pandas()
    centroids = (
        (profiles[FEATURE_COLUMNS] - cells.mean()) / cells.std(ddof=0)
    ).to_numpy()
    sq_distances = ((z_scores(cells)[:, None] - centroids) ** 2).sum(axis=2)
    assert profiles.cells.sum() == len(cells)
    assert np.abs(
        np.bincount(sq_distances.argmin(axis=1)) - profiles.cells
    ).max() <= 0.02 * len(cells)
    assert sq_distances.min(axis=1).sum() <= 1.05 * best_kmeans_cost(z_scores(cells), 4)


@parametrize_query("territory_cluster_count_sweep")
def test_sweep_costs_decrease_and_match_independent_fits(result, data_dir):
    points = z_scores(get_step_result(data_dir, "enrich_grid")[FEATURE_COLUMNS])
    sweep = result.to_pandas()
    assert list(sweep.k) == list(range(2, 9))
    assert sweep.within_ss.is_monotonic_decreasing
    assert (sweep.cells == len(points)).all()
    np.testing.assert_allclose(sweep.total_ss, (points**2).sum())
    np.testing.assert_allclose(
        sweep.explained_share, 1 - sweep.within_ss / sweep.total_ss
    )
    np.testing.assert_allclose(
        sweep.within_ss, [best_kmeans_cost(points, k) for k in sweep.k], 0.08
    )


@parametrize_query("pressure_by_territory")
def test_pressure_assigns_stations_to_cells_and_aggregates_by_cluster(result, data_dir):
    stations = result.to_pandas().merge(
        get_step_result(data_dir, "current_sites"), how="outer"
    )
    catchment_population = (
        get_step_result(data_dir, "current_catchments")
        .groupby("station_id")
        .population.sum()
    )
    np.testing.assert_allclose(
        stations.population_500m,
        stations.station_id.map(catchment_population).fillna(0),
    )

    # Any point inside a hexagonal grid belongs to the cell with the nearest centre.
    cells = get_step_result(data_dir, "cell_centres")
    distances = np.nan_to_num(distance_matrix(stations, cells), nan=np.inf)
    on_grid = stations.cell_id.notna()
    assert (stations.cell_id == cells.id.to_numpy()[distances.argmin(axis=1)])[
        on_grid
    ].all()
    assert (
        on_grid[distances.min(axis=1) < 24.9].all()
        and not on_grid[distances.min(axis=1) > 29].any()
    )
    assert (stations.cluster.notna() == on_grid).all()

    for _, group in stations.groupby("cluster", dropna=False):
        with_docks = group[group.capacity > 0]
        pressure = (
            with_docks.population_500m.sum() / with_docks.capacity.sum()
            if len(with_docks)
            else np.nan
        )
        assert (group.cluster_stations == len(group)).all()
        np.testing.assert_allclose(group.cluster_population_per_dock, pressure)


@parametrize_query("territory_zone_outlines")
def test_zone_outlines_cover_grid_with_few_vertices(result, data_dir):
    cells = get_step_result(data_dir, "planar_measures").query("layer == 'grid'")
    zones = result.to_pandas()
    assert zones.cells.sum() == len(cells)
    assert zones.area_m2.sum() == pytest.approx(cells.area.sum(), rel=0.02)
    assert zones.vertex_count.sum() < len(cells) / 2
    assert (zones.groupby("zone_id").cluster.nunique() == 1).all()
    for outline in map(json.loads, zones.outline_geojson):
        rings = [ring for polygon in outline["coordinates"] for ring in polygon]
        assert rings and all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
        assert all(2 < lon < 3 and 48 < lat < 49 for ring in rings for lon, lat in ring)


def get_last_day_with_lags(hourly_df, data_dir):
    """Return the last local day's rows joined to the previous hour's columns as `*_before`."""
    lagged_df = hourly_df.assign(hour_slot=hourly_df.hour_slot + pd.Timedelta(hours=1))
    joined_df = hourly_df.merge(
        lagged_df, on=["station_id", "hour_slot"], suffixes=("", "_before")
    )
    last_day = get_step_result(data_dir, "snapshot_calendar").day_date.max()
    return joined_df[
        joined_df.hour_slot.dt.tz_convert("Europe/Paris").dt.date == last_day
    ]
