"""Compare the adjacency index, quadtree covers and operators using them with brute-force results."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokeline.analyses.land_use import built_area_by_commune
from spokeline.functions.geometry import SHAPE_TYPE
from spokeline.models.buildings import MAIN_USAGES
from spokeline.models.lattice import build_hexagonal_grid
from spokeline.operators.containment import find_containing_zones
from spokeline.operators.overlay import intersection_areas
from spokeline.operators.quadtree import BORDER, EDGES_PER_CELL, INSIDE, quadtree_cells
from spokeline.runtime import (
    HOT_KEY_ROWS,
    materialize_with_metrics,
    session_defaults,
    create_small_df,
)
from tests.brute_force import (
    reference_intersection_area,
    metres,
    shape_area,
    points_in_shape,
)
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.support import (
    assert_same_rows,
    at,
    database,
    make_rectangle,
    make_ring,
    collect_sorted_rows,
    specified,
    stored,
)

OCCUPANTS_SCHEMA = "x double, y double, valid_from timestamp, valid_to timestamp"


def generate_occupant_rows(seed, count):
    """Yield (x, y, start minute, end minute) on a 100 m grid, so many are exactly 500 m apart."""
    rng = random.Random(seed)
    for start in (rng.randrange(10) for _ in range(count)):
        end = rng.choice([None, start, start + 1, start + 4])
        yield 100.0 * rng.randrange(15), 100.0 * rng.randrange(15), start, end


def make_occupants_df(spark, rows):
    return create_small_df(
        spark,
        [(x, y, at(start), at(end)) for x, y, start, end in rows],
        OCCUPANTS_SCHEMA,
    )


def make_star_ring(seed, num_vertices, radius, x=0, y=0, spikes=0.5):
    """Build a random star-shaped ring with integer vertices, which fall on cell boundaries."""
    rng = random.Random(seed)
    polar_coords = [
        (2 * math.pi * i / num_vertices, radius * rng.uniform(1 - spikes, 1))
        for i in range(num_vertices)
    ]
    return make_ring(
        *[
            (round(x + r * math.cos(a)), round(y + r * math.sin(a)))
            for a, r in polar_coords
        ]
    )


ZONES = [
    [[make_star_ring(1, 40, 60), make_star_ring(2, 9, 20)]],
    [[make_star_ring(3, 12, 30, 32, -16)[::-1]], [make_rectangle(-64, 32, -32, 64)]],
    [
        [
            make_ring(
                *[(x, 40 * (x % 2) - 60) for x in range(-60, 61)], (60, -62), (-60, -62)
            )
        ]
    ],
]


def make_geometry_df(spark, geometries, key_col="zone"):
    return create_small_df(
        spark, enumerate(geometries), f"{key_col} int, geometry {SHAPE_TYPE}"
    )


def test_containment_matches_ray_casting_on_cell_boundaries_edges_and_vertices(
    spark, any_size
):
    x, y = (axis.ravel() for axis in np.mgrid[-66:66:0.5, -66:66:1.0])
    points_df = spark.createDataFrame(pa.table({"x": x, "y": y}))
    expected = [
        (*point, zone)
        for zone, shape in enumerate(ZONES)
        for point in np.column_stack([x, y])[points_in_shape(shape, x, y)].tolist()
    ]
    assert collect_sorted_rows(
        find_containing_zones(points_df, make_geometry_df(spark, ZONES), "xy", "zone")
    ) == sorted(expected)


def test_interior_cells_have_no_edges_and_cover_most_of_zone(spark):
    shape = [[make_star_ring(4, 1000, 100_000, spikes=0.01)]]
    cells = (
        quadtree_cells(make_geometry_df(spark, [shape, [], None]), "zone")
        .toArrow()
        .to_pandas()
    )
    edge_counts = cells.edges.map(len)
    area_by_state = (cells.width**2).groupby(cells.state).sum()
    assert (
        (edge_counts > 0) == (cells.state == BORDER)
    ).all() and edge_counts.max() <= EDGES_PER_CELL
    assert 0.88 * shape_area(shape) < area_by_state[INSIDE] < shape_area(shape)
    assert len(area_by_state) == 3 and len(cells) < 1000


def test_skewed_border_cell_is_split_across_partitions(spark):
    points_df = spark.range(40_000).select(
        (1 + F.col("id") / 4e4).alias("x"), F.lit(1.5).alias("y")
    )
    zones_df = make_geometry_df(spark, [[[make_ring((0, 0), (900, 0), (900, 900))]]])
    conf = {
        HOT_KEY_ROWS: "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, NO_BROADCAST_SETTINGS | conf):
        result_df = find_containing_zones(points_df, zones_df, "xy", "zone")
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in result_df.select(F.spark_partition_id()).collect()
        )
    assert (
        partition_sizes.total() == 19_999
        and len(partition_sizes) >= 4
        and max(partition_sizes.values()) < 10_000
    )


def test_intersection_areas_match_polygon_clipping(spark, any_size):
    rng = random.Random(6)
    sites = [
        [[make_star_ring(n, 7, 9, *rng.choices(range(-70, 70), k=2))]]
        for n in range(40)
    ]
    sites += [
        ZONES[0],
        [[make_rectangle(-9e5, -9e5, 9e5, 9e5), make_rectangle(0, 0, 40, 40)]],
    ]
    sites += [
        [[make_rectangle(-32, 32, -20, 40)]],
        [[make_rectangle(-25, 0, -24.999, 0.001)]],
    ]
    overlay_args = (
        make_geometry_df(spark, [*sites, None, []], "site"),
        "site",
        make_geometry_df(spark, [*ZONES, None]),
        "zone",
    )
    actual_areas = {
        (site, zone): area
        for site, zone, area in intersection_areas(*overlay_args).collect()
    }
    for site, zone in np.ndindex(len(sites), len(ZONES)):
        expected = reference_intersection_area(sites[site], ZONES[zone])
        assert actual_areas.pop((site, zone), 0) == pytest.approx(expected, abs=1e-7), (
            site,
            zone,
        )
    assert not actual_areas


def test_hexagons_are_regular_and_neighbours_share_exact_vertices(spark):
    commune = {
        "insee": 1,
        "numdep": 75,
        "geometry": [[make_rectangle(2.3, 48.8, 2.31, 48.805)]],
    }
    cells = build_hexagonal_grid(stored(spark, "communes", [commune])).collect()
    edges = {
        edge for cell in cells for edge in pairwise(map(tuple, cell.geometry[0][0]))
    }
    np.testing.assert_allclose([math.dist(*edge) for edge in edges], 50 / math.sqrt(3))
    centres = [(cell.centre_x, cell.centre_y) for cell in cells]
    adjacent_pair_count = sum(
        0 < math.dist(a, b) < 51 for a in centres for b in centres
    )
    assert sum(edge[::-1] in edges for edge in edges) == adjacent_pair_count > 500


def test_empty_communes_produce_empty_grid_and_land_use(spark):
    communes_df, buildings_df = (
        stored(spark, name, []) for name in ("communes", "buildings")
    )
    assert (
        build_hexagonal_grid(communes_df).count()
        == built_area_by_commune(communes_df, buildings_df).count()
        == 0
    )


def query_geometries(data_dir, sql, transform=lambda x, y: (x, y)):
    """Yield the rows of a query, with the last column as nested lists of transformed points."""
    for *columns, shape in database(data_dir).sql(sql).fetchall():
        yield *columns, [
            [[transform(*v.values()) for v in ring] for ring in polygon]
            for polygon in shape or []
        ]


def box_of(shape):
    vertices = np.array(
        [vertex for polygon in shape for vertex in polygon[0]] or [(np.nan, np.nan)]
    )
    return np.concatenate([vertices.min(axis=0), vertices.max(axis=0)])


@pytest.mark.parametrize("query", ["build_analysis_grid"])
def test_grid_contains_every_cell_centred_in_an_inner_commune(result, data_dir):
    inner_communes_sql = (
        "SELECT insee, numdep, geometry FROM communes WHERE numdep IN (75, 92, 93, 94)"
    )
    expected, row_height = {}, 25 * math.sqrt(3)
    for *codes, shape in query_geometries(
        data_dir, f"{inner_communes_sql} AND len(geometry) > 0 ORDER BY 1", metres
    ):
        west, south, east, north = (
            box_of(shape) // [50, row_height, 50, row_height]
        ).astype(int)
        rows, columns = (
            axis.ravel() for axis in np.mgrid[south : north + 1, west - 1 : east + 1]
        )
        x = 50.0 * columns + 25 * (rows % 2)
        y = row_height * rows
        for i in np.flatnonzero(points_in_shape(shape, x, y)):
            expected.setdefault((rows[i], columns[i]), (x[i], y[i], *codes))
    actual_cells = zip(*result.drop_columns("id").to_pydict().values())
    assert {cell[:2]: cell[2:] for cell in actual_cells} == expected
    assert len(result["id"].unique()) == len(result) == len(expected) > 0


@pytest.mark.parametrize("query", ["commune_land_use"])
def test_land_use_matches_clipping_every_building_to_every_commune(result, data_dir):
    usage_areas = (
        specified(data_dir, "building_usage_areas").to_pandas().set_index("building_id")
    )
    usage_columns = [f"usage_{suffix}" for suffix in MAIN_USAGES]
    ids, footprints = zip(
        *query_geometries(data_dir, "SELECT building_id, geometry FROM buildings")
    )
    building_bboxes = np.array(list(map(box_of, footprints)))
    has_usage = usage_areas.loc[list(ids), usage_columns] > 0
    expected = []
    for insee, zone in query_geometries(
        data_dir, "SELECT insee, geometry FROM communes", metres
    ):
        zone_bbox = box_of(zone)
        overlap_areas = np.zeros(len(ids))
        for i in np.flatnonzero(
            (
                (building_bboxes[:, :2] < zone_bbox[2:])
                & (building_bboxes[:, 2:] > zone_bbox[:2])
            ).all(axis=1)
        ):
            overlap_areas[i] = reference_intersection_area(footprints[i], zone)
        overlap_areas[overlap_areas < 1] = 0
        expected.append(
            {
                "insee": insee,
                "building_count": int((overlap_areas > 0).sum()),
                "built_area_m2": overlap_areas.sum(),
            }
            | dict(zip(usage_columns, overlap_areas @ has_usage.to_numpy()))
            | {"built_ratio": overlap_areas.sum() / shape_area(zone) if zone else None}
        )
    assert result.column_names == list(expected[0])
    assert_same_rows(result, pa.Table.from_pylist(expected), tolerance=1e-3)


@pytest.mark.parametrize("count", [0, 50])
def test_metrics_are_collected_during_materialization(spark, count):
    df = spark.range(100).repartition(7).where(F.col("id") < count)
    metric_exprs = {
        "size": F.sum("id"),
        "widths": F.collect_set(F.pow(8.0, -9 - F.col("id") % 2)),
    }
    for input_df in (df, df.limit(count)):
        materialized_df, metrics = materialize_with_metrics(input_df, **metric_exprs)
        size, widths = materialized_df.agg(*metric_exprs.values()).first()
        assert (metrics["size"], sorted(metrics["widths"])) == (size, sorted(widths))
