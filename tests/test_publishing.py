"""Tests for outputs read by other sessions and tools: the SQL catalog, file layout and map layers."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spokeline.functions.geometry import POINT_TYPE, SHAPE_TYPE
from spokeline.runtime import ROW_GROUP_ROWS, session_defaults, create_small_df
from spokeline.sources.export import export_layer, read_layer
from spokeline.sources.layout import sort_by_hilbert_curve
from tests.brute_force import metres
from tests.support import (
    assert_same_rows,
    at,
    database,
    make_rectangle,
    collect_sorted_rows,
    specified,
)


def get_scanned_fraction(df, condition):
    """Return the fraction of rows Spark scans for a filter, which must match at least one row."""
    filtered_df = df.where(condition)
    assert filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value() / df.count()


def test_hilbert_sort_lets_bounding_box_filter_skip_most_rows(spark, warehouse):
    x, y = (
        start + F.pmod(F.hash("id", F.lit(start)), F.lit(40_000.0))
        for start in (630e3, 684e4)
    )
    points_df = spark.range(200_000).withColumns(
        {"x": F.when(F.col("id") > 9, x), "y": y}
    )
    with session_defaults(spark, {ROW_GROUP_ROWS: "2000"}):
        table_df = warehouse.rebuild("staging.points", sort_by_hilbert_curve(points_df))
    assert table_df.count() == 200_000
    assert (
        get_scanned_fraction(
            table_df, "x BETWEEN 650e3 AND 651e3 AND y BETWEEN 6860e3 AND 6861e3"
        )
        < 0.06
    )


def get_geometry_metadata(path):
    geo_metadata = json.loads(pq.read_schema(path).metadata[b"geo"])
    assert (geo_metadata["version"], geo_metadata["primary_column"]) == (
        "1.1.0",
        "geometry",
    )
    return geo_metadata["columns"]["geometry"]


def test_each_layer_file_declares_crs_geometry_type_and_bbox(spark, tmp_path):
    rows = [(n, [[make_rectangle(n, -n, n + 2, 5)]]) for n in range(30)] + [
        (30, None),
        (31, []),
    ]
    features_df = create_small_df(
        spark, rows, f"Number int, geometry {SHAPE_TYPE}"
    ).repartition(3)
    export_layer(features_df, f"{tmp_path}/a layer", 2154)
    paths = list(Path(tmp_path, "a layer").glob("*.parquet"))
    assert len(paths) == 3
    for path in paths:
        metadata = get_geometry_metadata(path)
        non_empty_ids = [n for n in pq.read_table(path)[0].to_pylist() if n < 30]
        assert (metadata["encoding"], metadata["geometry_types"]) == (
            "WKB",
            ["MultiPolygon"],
        )
        assert metadata["crs"]["id"] == {"authority": "EPSG", "code": 2154}
        assert metadata["bbox"] == [
            min(non_empty_ids),
            -max(non_empty_ids),
            max(non_empty_ids) + 2,
            5,
        ]
    layer_df = read_layer(spark, f"{tmp_path}/a layer")
    assert layer_df.columns == ["number", "geometry", "srid", "file_bounds"]
    assert collect_sorted_rows(
        layer_df.where("srid = 2154"), "number", "geometry"
    ) == collect_sorted_rows(features_df)


@pytest.mark.parametrize("spots", [[], [None, (float("nan"), 1.0)]])
def test_layer_without_valid_coordinates_omits_bbox(spark, tmp_path, spots):
    export_layer(
        create_small_df(spark, zip(spots), f"geometry {POINT_TYPE}"),
        f"{tmp_path}/layer",
        4326,
    )
    file_metadata = [
        get_geometry_metadata(path)
        for path in Path(tmp_path, "layer").glob("*.parquet")
    ]
    assert file_metadata and all(
        "bbox" not in metadata and metadata["geometry_types"] == ["Point"]
        for metadata in file_metadata
    )


@pytest.mark.parametrize("query", ["publish_territory_layer"])
def test_published_layer_contains_every_cell_with_features_and_geometry(
    result, data_dir
):
    feature_columns = [
        "id",
        "population_totale",
        "usage_residentiel",
        "usage_commercial",
    ]
    assert_same_rows(result, specified(data_dir, "enrich_grid").select(feature_columns))
    geometry_stats_sql = """
        SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_index, 2154 AS source_srid,
            count(*)::INT AS vertex_count, min(min(v.x)) OVER () AS layer_min_x,
            min(min(v.y)) OVER () AS layer_min_y, max(max(v.x)) OVER () AS layer_max_x,
            max(max(v.y)) OVER () AS layer_max_y,
            (min(v.x) + max(v.x)) / 2 AS x, (min(v.y) + max(v.y)) / 2 AS y
        FROM (SELECT id, unnest(flatten(flatten(geometry))) AS v FROM grid_cells)
        GROUP BY id ORDER BY id"""
    expected = database(data_dir).sql(geometry_stats_sql).to_arrow_table()
    assert_same_rows(result, expected.drop_columns(["x", "y"]))
    cells = result.sort_by("id").to_pandas()
    centres = metres(
        (cells.min_lon + cells.max_lon) / 2, (cells.min_lat + cells.max_lat) / 2
    )
    np.testing.assert_allclose(centres, [expected["x"], expected["y"]], rtol=0, atol=1)
    assert set(cells.cluster) == {0, 1, 2, 3}
