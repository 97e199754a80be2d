"""Edge-case tests for column expressions."""

import hashlib
import random
import struct
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeline.functions import (
    calendar,
    geometry,
    indicators,
    keys,
    numbers,
    projection,
    wkb,
)
from spokeline.functions.geometry import SHAPE_TYPE
from spokeline.functions.labels import parse_labels
from spokeline.runtime import create_small_df
from tests.brute_force import metres
from tests.support import make_rectangle, make_ring

POLYGON_WITH_HOLE = [[make_rectangle(0, 0, 10, 10), make_rectangle(4, 4, 6, 6)]]


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on each input row, preserving row order."""

    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return (
            create_small_df(spark, rows, schema)
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def utc_datetime(*fields):
    return datetime(*fields, tzinfo=UTC)


def test_calendar_columns_use_paris_time_across_dst_transitions(spark):
    timestamps = [
        utc_datetime(2026, 10, 24, 21, 59, 59, 999999),
        utc_datetime(2026, 10, 25, 0, 30),
        utc_datetime(2026, 10, 25, 1, 30),
        utc_datetime(2026, 10, 25, 23),
        utc_datetime(2026, 3, 29, 1),
        utc_datetime(1969, 12, 31, 8, 59),
    ]
    calendar_df = calendar.with_calendar_columns(
        create_small_df(spark, zip(timestamps), "t timestamp"), "t"
    )
    assert [tuple(row) for row in calendar_df.drop("t").collect()] == [
        (date(2026, 10, 24), 23, 6, "Saturday ", "Weekend", "Off-Peak"),
        (date(2026, 10, 25), 2, 0, "Sunday   ", "Weekend", "Off-Peak"),
        (date(2026, 10, 25), 2, 0, "Sunday   ", "Weekend", "Off-Peak"),
        (date(2026, 10, 26), 0, 1, "Monday   ", "Weekday", "Off-Peak"),
        (date(2026, 3, 29), 3, 0, "Sunday   ", "Weekend", "Off-Peak"),
        (date(1969, 12, 31), 9, 3, "Wednesday", "Weekday", "Morning Rush"),
    ]


def test_night_hours_are_off_peak_unless_night_period_is_enabled(evaluate):
    def period_initials(include_night):
        return "".join(
            period[0]
            for period in evaluate(
                calendar.time_period("h", include_night), "h int", range(24)
            )
        )

    assert period_initials(False) == "OOOOOOOMMMOOOOOOOEEEOOOO"
    assert period_initials(True) == "NNNNNNNMMMOOOOOOOEEEOONN"


def test_since_yesterday_starts_at_local_midnight(evaluate):
    is_recent = calendar.is_since_yesterday(
        "t", F.lit(utc_datetime(2026, 10, 26, 22, 59))
    )
    timestamps = [
        utc_datetime(2026, 10, 24, 21, 59, 59),
        utc_datetime(2026, 10, 24, 22),
    ]
    assert evaluate(is_recent, "t timestamp", timestamps) == [False, True]


def test_from_epoch_returns_null_when_out_of_range(evaluate):
    assert evaluate(calendar.from_epoch("s"), "s long", [0, 2**62]) == [
        utc_datetime(1970, 1, 1),
        None,
    ]


def test_availability_rate_rounds_half_away_from_zero(evaluate):
    pairs = [
        (bikes, capacity) for capacity in range(1, 201) for bikes in range(-30, 60)
    ]
    expected = [
        float((Decimal(100 * b) / c).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for b, c in pairs
    ]
    assert (
        evaluate(indicators.availability_rate("b"), "b int, capacity int", pairs)
        == expected
    )


def test_indicators_handle_missing_count_or_capacity(evaluate):
    pairs = [(3, 30), (2, 30), (None, 30), (2, None), (2, 0), (2**31 - 1, 1)]
    schema = "b int, capacity int"
    assert (
        evaluate(indicators.is_critical("b"), schema, pairs)
        == [False, True] + [False] * 4
    )
    rates = evaluate(indicators.availability_rate("b"), schema, pairs)
    assert rates == [10, 6.67, None, 0, 0, 214748364700]


def test_bucket_label_skips_null_thresholds_and_maps_nulls_to_last_bucket(evaluate):
    label = indicators.bucket_label("v", [3, None, 8], "abcd")
    assert evaluate(label, "v int", [3, 4, 9, None]) == ["a", "c", "d", "d"]


def test_stable_sum_is_independent_of_row_order(spark):
    values = np.random.default_rng(1).uniform(0, 900, 3000).tolist()
    rows = [
        (n, v) for n in range(8) for v in random.Random(n).sample(values, len(values))
    ]
    sums_df = (
        create_small_df(spark, rows, "n int, v double")
        .groupBy("n")
        .agg(numbers.stable_sum("v"))
    )
    assert len({total for _, total in sums_df.collect()}) == 1


def test_only_plain_numbers_are_parsed(evaluate):
    inputs = ["-12", "007", "1.0", " 1", "+1", "1\n", "", "9223372036854775808"]
    assert (
        evaluate(numbers.parse_integer("t"), "t string", inputs)
        == [-12, 7] + [None] * 6
    )
    inputs = [" 1.5 ", "-.5e1", "n/a", "NaN", "1f", "0x10"]
    assert (
        evaluate(numbers.parse_number("t"), "t string", inputs)
        == [1.5, -5] + [None] * 4
    )


def test_format_plain_decimal_uses_shortest_round_trip_representation(evaluate):
    rng = np.random.default_rng(2)
    values = [
        48.85,
        2.0,
        0.0,
        -0.0001,
        1e7,
        2e23,
        0.1 + 0.2,
        123456789012345.6,
        2.0**-44,
    ]
    values += rng.uniform(-180, 180, 3000).tolist()
    values += (
        rng.uniform(1, 10, 500).round(5) * 10.0 ** rng.integers(-12, 12, 500)
    ).tolist()
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(keys.format_plain_decimal("v"), "v double", values) == expected


def test_fingerprint_serializes_null_as_none(evaluate):
    digest = keys.md5_fingerprint("a", "b", keys.format_plain_decimal("c"))
    expected = hashlib.md5("7|Allée|None".encode()).hexdigest()
    assert evaluate(digest, "a long, b string, c double", [(7, "Allée", None)]) == [
        expected
    ]


def test_parse_labels_unwraps_before_trimming(evaluate):
    inputs = [
        "(2:A, B)",
        "(9:A,A))",
        "A , b",
        "(1:Serre (abri))",
        "(0:)",
        "(1:A) ",
        None,
    ]
    expected = [
        ["A", "B"],
        ["A"],
        ["A", "b"],
        ["Serre (abri"],
        [""],
        ["A)"],
        ["unknown"],
    ]
    assert evaluate(parse_labels("t"), "t string", inputs) == expected


def test_projection_matches_reference_and_round_trips(evaluate):
    positions = [(3.0, 46.5), (2.3522, 48.8566), (-4.5, 43.0), (9.4, 51.0), (0.0, 0.0)]
    forward = F.array(*projection.to_metres(F.col("a"), F.col("b")))
    inverse = F.array(*projection.to_degrees(F.col("a"), F.col("b")))
    projected = evaluate(forward, "a double, b double", positions)
    np.testing.assert_allclose(
        projected, [metres(*p) for p in positions], rtol=0, atol=1e-4
    )
    round_tripped = evaluate(inverse, "a double, b double", map(tuple, projected))
    np.testing.assert_allclose(round_tripped, positions, rtol=0, atol=1e-9)


def test_missing_non_finite_or_polar_coordinates_project_to_null(spark):
    invalid_coords = [
        (None, 48.0),
        (2.0, None),
        (np.nan, 48.0),
        (-np.inf, 48.0),
        (2.0, 90.0),
        (2.0, np.nan),
    ]
    projected_df = projection.with_projected_coordinates(
        create_small_df(spark, invalid_coords, "lon double, lat double")
    )
    assert {tuple(row) for row in projected_df.select("x", "y").collect()} == {
        (None, None)
    }


def test_geometry_measures_handle_reversed_rings_and_large_offsets(evaluate):
    translated = [
        [
            [(x + 650000.125, y + 6860000.25) for x, y in ring[::-1]]
            for ring in POLYGON_WITH_HOLE[0]
        ]
    ]
    multipolygon = [[make_rectangle(0, 0, 2, 2)], [make_rectangle(10, 0, 16, 2)[::-1]]]
    shapes = [POLYGON_WITH_HOLE, translated, multipolygon, [], None]
    schema = f"s {SHAPE_TYPE}"
    assert evaluate(geometry.area("s"), schema, shapes) == [96, 96, 16, 0, 0]
    assert evaluate(geometry.perimeter("s"), schema, shapes) == [48, 48, 24, 0, None]
    centroids = evaluate(geometry.centroid("s"), schema, shapes)
    assert centroids[3:] == [None, None]
    expected = [(5, 5), (650005.125, 6860005.25), (10, 1)]
    np.testing.assert_allclose(
        [list(c.values()) for c in centroids[:3]], expected, rtol=1e-14
    )


def test_boundaries_and_holes_are_outside_but_nearby_points_are_within_distance(
    evaluate,
):
    points = [(1, 1), (0, 5), (10, 10), (5, 5), (4, 5), (10.5, 5), (10.4, 10.4), (1, 4)]
    rows = [(POLYGON_WITH_HOLE, *map(float, point)) for point in points]
    schema = f"s {SHAPE_TYPE}, x double, y double"
    x, y = F.col("x"), F.col("y")
    assert evaluate(geometry.is_within(x, y, "s"), schema, rows) == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    within_distance = evaluate(
        geometry.is_within_distance(x, y, "s", 0.5), schema, rows
    )
    assert within_distance == [1, 1, 1, 0, 1, 1, 0, 1]


def test_shapes_round_trip_through_wkb(evaluate):
    shapes = [
        POLYGON_WITH_HOLE,
        None,
        [],
        [*POLYGON_WITH_HOLE, [make_ring((20, 0), (21.1, 0), (20, 1e-9))]],
    ]
    encoded = evaluate(wkb.shape_wkb("s"), f"s {SHAPE_TYPE}", shapes)
    assert [data and wkb.decode_wkb(data)[1] for data in encoded] == shapes


@pytest.mark.parametrize(
    ("shape", "expected"), [([], struct.pack("<BII", 1, 6, 0)), (None, None)]
)
def test_shape_wkb_encodes_batch_without_vertices(evaluate, shape, expected):
    assert evaluate(wkb.shape_wkb("s"), f"s {SHAPE_TYPE}", [shape]) == [expected]


def test_decode_wkb_drops_z_from_big_endian_linestring():
    line_wkb = struct.pack(">BII6d", 0, 1002, 2, 1, 2, 99, 3, 4, 99)
    assert wkb.decode_wkb(line_wkb) == (
        "LineString",
        [[[(1, 2), (3, 4)]]],
        len(line_wkb),
    )
