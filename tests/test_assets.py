"""Tests for reading delivered asset files. All files, including corrupt ones, are synthetic."""

import sqlite3
import struct
from contextlib import closing
from pathlib import Path

import numpy as np
import pytest

from spokeline.plans.assets import asset_table, load_assets
from spokeline.runtime import create_small_df
from spokeline.sources import assets
from tests.brute_force import metres
from tests.support import make_ring, collect_sorted_rows

TRIANGLE = make_ring((2.3, 48.8), (2.4, 48.8), (2.3, 48.9))


def make_geopackage(features, srid=2154, byte_order="<", layer="Parcels"):
    """Return GeoPackage bytes for `features`, a mapping of ID to (floors, ring in degrees)."""

    def encode_geometry(vertices):
        vertices = [metres(*vertex) if srid == 2154 else vertex for vertex in vertices]
        little_endian = byte_order == "<"
        coords = [value for vertex in vertices for value in vertex]
        header = struct.pack(
            f"{byte_order}2sBBi4d", b"GP", 0, 2 + little_endian, srid, 0, 0, 0, 0
        )
        return header + struct.pack(
            f"{byte_order}BIII{len(coords)}d",
            little_endian,
            3,
            1,
            len(vertices),
            *coords,
        )

    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            f"""
            CREATE TABLE gpkg_spatial_ref_sys (srs_id, organization_coordsys_id);
            CREATE TABLE gpkg_contents AS SELECT '{layer}' AS table_name;
            CREATE TABLE gpkg_geometry_columns AS
                SELECT '{layer}' AS table_name, 'Outline' AS column_name, {srid} AS srs_id;
            CREATE TABLE "{layer}" (fid INTEGER PRIMARY KEY, outline GEOMETRY, FLOORS INTEGER);"""
        )
        for fid, (floors, vertices) in features.items():
            row = (
                fid,
                encode_geometry(vertices) if isinstance(vertices, list) else vertices,
                floors,
            )
            connection.execute(f'INSERT INTO "{layer}" VALUES (?, ?, ?)', row)
        connection.commit()
        return connection.serialize()


def make_files_df(spark, file_contents):
    return create_small_df(
        spark, file_contents.items(), "file_path string, file_bytes binary"
    )


def test_each_csv_is_parsed_with_its_own_header(spark):
    file_contents = {
        "a/Counts.csv": '﻿"NOTE",N\r\n" x, ""y""\r\nz ",n/a\r\n\r\n,2.5\r\n'.encode(),
        "b/COUNTS.csv": b"n,other\n7\n",
        "c/counts.csv": b'n,note\n1,fine\n2,"never closed',
        "d/counts.CSV": b"n\n1\n",
        "e/recounts.csv": b"n\n1\n",
    }
    counts_df = assets.read_csv_files(
        make_files_df(spark, file_contents), "counts", {"n": "double", "note": "string"}
    )
    assert collect_sorted_rows(counts_df) == [
        ("a/Counts.csv", 0, None, ' x, "y"\r\nz '),
        ("a/Counts.csv", 1, 2.5, None),
        ("b/COUNTS.csv", 0, 7, None),
    ]


def test_rejects_entire_csv_with_duplicate_columns_or_extra_fields(spark, warehouse):
    file_contents = {
        "twice.csv": b"Lat,lat,Note\n1,2,x\n",
        "long.csv": b"a,b\n" + b"1,2\n" * 12_000 + b"1,2,3\n",
        "fine.csv": b"a,b\n" + b"1,2\n" * 12_000,
    }
    report_df = load_assets(make_files_df(spark, file_contents), warehouse)
    assert collect_sorted_rows(report_df, "table_name", "loaded", "row_count") == [
        ("fine", True, 12_000),
        ("long", False, None),
        ("twice", False, None),
    ]
    assert asset_table(warehouse, "long").read().count() == 0


def test_rerun_on_corrupt_file_leaves_no_stale_rows(spark, warehouse):
    valid_gpkg = make_geopackage({1: (3, TRIANGLE)})
    for content, expected_count in ((valid_gpkg, 1), (valid_gpkg[:5000], 0)):
        load_assets(make_files_df(spark, {"parcels.gpkg": content}), warehouse)
        assert asset_table(warehouse, "parcels").read().count() == expected_count


def test_layers_decode_consistently_across_crs_and_byte_order(spark):
    valid_gpkg = make_geopackage({1: (3, TRIANGLE)})
    file_contents = {
        "a.gpkg": valid_gpkg,
        "b.gpkg": make_geopackage({5: (3, TRIANGLE)}, 4326, ">"),
        "journalled.gpkg": valid_gpkg[:18] + b"\x02\x02" + valid_gpkg[20:],
        "cut.gpkg": valid_gpkg[:5000],
        "empty.gpkg": b"",
        "garbled.gpkg": make_geopackage({1: (3, TRIANGLE), 2: (3, b"GP\x00\x01")}),
        "mercator.gpkg": make_geopackage({1: (3, TRIANGLE)}, 3857),
        "other.gpkg": make_geopackage({1: (3, TRIANGLE)}, layer="roads"),
    }
    rows = collect_sorted_rows(
        assets.read_layer_files(
            make_files_df(spark, file_contents), "parcels", {"floors": "int"}
        )
    )
    assert [row[:3] for row in rows] == [
        ("a.gpkg", 1, 3),
        ("b.gpkg", 5, 3),
        ("journalled.gpkg", 1, 3),
    ]
    for *_, [[ring]] in rows:
        np.testing.assert_allclose(
            [(v["x"], v["y"]) for v in ring], TRIANGLE, rtol=1e-9
        )


def test_large_layer_with_sparse_ids_is_split_across_tasks(spark, tmp_path):
    ids = [1, 2, 3, 50, 51, 10**15, 10**15 + 1]
    path = tmp_path / "large file.gpkg"
    path.write_bytes(
        make_geopackage({fid: (1, None if fid == 2 else TRIANGLE) for fid in ids})
    )
    paths_df = create_small_df(spark, [(str(path),)], "file_path string")
    features_df = assets.read_large_layers(
        paths_df, None, {"floors": "int"}, rows_per_task=2
    )
    assert collect_sorted_rows(features_df, "fid", features_df.geometry.isNull()) == [
        (fid, fid == 2) for fid in ids
    ]


def test_read_large_csv_infers_types_and_lowercases_column_names(spark, tmp_path):
    (tmp_path / "points.csv").write_text('Lat,Note\n48.5,"a ""b"""\n')
    points_df = assets.read_large_csv(spark, str(tmp_path / "points.csv"))
    assert (points_df.columns, collect_sorted_rows(points_df)) == (
        ["lat", "note"],
        [(48.5, 'a "b"')],
    )


def test_load_assets_merges_schemas_infers_types_and_overwrites(
    spark, warehouse, tmp_path
):
    file_contents = {
        "1/Counts.csv": b"N,Share,Odd.Name\n1,2,x\nn/a,3,n/a\n",
        "2/counts.csv": b"share,n,open\n0.5,4,TRUE\n",
        "3/counts.csv": b"\xff",
        "3/parcels.gpkg": make_geopackage({1: (None, TRIANGLE), 2: (2, None)}),
        "3/notes.txt": b"ignored",
    }
    for name, content in file_contents.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(content)
    for _ in range(2):
        report_df = load_assets(
            assets.read_drop_folder(spark, str(tmp_path / "drop")), warehouse
        )

    report_rows = collect_sorted_rows(
        report_df, "file_path", "row_count", "column_names", "max_lat"
    )
    assert [row[1:] for row in report_rows] == [
        (2, "n,odd.name,share", None),
        (1, "n,open,share", None),
        (None, None, None),
        (2, "floors,geometry", pytest.approx(48.9)),
    ]
    counts_df = asset_table(warehouse, "counts").read()
    assert dict(counts_df.dtypes) == {
        "row_index": "bigint",
        "n": "bigint",
        "odd.name": "string",
        "open": "boolean",
        "share": "double",
    }
    assert collect_sorted_rows(counts_df) == [
        (0, 1, "x", None, 2),
        (1, None, "n/a", None, 3),
        (2, 4, None, True, 0.5),
    ]
    parcels_df = asset_table(warehouse, "parcels").read()
    assert collect_sorted_rows(parcels_df, "floors", "geometry_type") == [
        (None, "Polygon"),
        (2, None),
    ]


@pytest.mark.parametrize("name", ["..", "", "_hidden", "a.b*", "été"])
def test_asset_table_prevents_path_traversal(warehouse, name):
    table_dir = Path(asset_table(warehouse, name).path)
    assert table_dir.resolve().parent == Path(warehouse.path("assets"))
    assert not table_dir.name.startswith((".", "_"))
