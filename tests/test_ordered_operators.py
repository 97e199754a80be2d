"""Compare joins, ranks, runs and timelines with brute-force results on random data with a hot key."""

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokeline.functions.calendar import MINUTE
from spokeline.models.history import TRACKED_COLUMNS, with_previous_version
from spokeline.operators import ordering, sequences, temporal
from spokeline.operators.joins import lookup_join
from spokeline.runtime import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    session_defaults,
    create_small_df,
)
from tests.support import at, get_query_plan, collect_sorted_rows

SERIES_SCHEMA = "key long, t timestamp, value int"


@pytest.fixture(scope="module")
def series():
    """Return sorted rows for a dense, a sparse and a single-row key, with rarely changing values."""
    rng, rows = random.Random(3), []
    for key, count in ((1, 400), (2, 40), (3, 1)):
        value = None
        for minute in sorted(rng.sample(range(-600, 600), count)):
            value = rng.choice([None, 0, 1]) if rng.random() < 0.06 else value
            rows.append((key, at(minute), value))
    return rows


def make_unordered_df(spark, rows, schema):
    return create_small_df(spark, random.Random(4).sample(rows, len(rows)), schema)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    df = create_small_df(
        spark, [(key, 0) for key in [1] * 40 + [None] * 9 + [2, 3]], "k int, v int"
    )
    lookup_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (2, None), (None, "c")], "k int, w string"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["k"], how=how)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


def test_lookup_join_accounts_for_value_size_and_splits_hot_key(spark):
    df = spark.range(0, 800, numPartitions=8).select((F.col("id") * 0).alias("k"))
    small_df, large_df = (
        create_small_df(spark, [(0, "x" * size)], "k long, w string")
        for size in (1, 2000)
    )
    conf = {
        BROADCAST_BYTES: "1000",
        HOT_KEY_ROWS: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, conf):
        assert "SortMergeJoin" not in get_query_plan(lookup_join(df, small_df, ["k"]))
        joined_df = lookup_join(df, large_df, ["k"])
        assert "SortMergeJoin" in get_query_plan(joined_df)
        assert (
            max(
                n
                for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            <= 400
        )


def test_lookup_join_splits_thousands_of_hot_keys(spark):
    df = spark.range(0, 3000 * 8, numPartitions=8).select(
        (F.col("id") % 3000).alias("k")
    )
    lookup_df = spark.range(3000).select(F.col("id").cast("int").alias("k"))
    conf = {
        BROADCAST_BYTES: "-1",
        HOT_KEY_ROWS: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, conf):
        joined_df = lookup_join(df, lookup_df, ["k"], how="inner").select(
            "k", F.spark_partition_id()
        )
        joined_pdf = joined_df.toArrow().to_pandas()
    assert (
        len(joined_pdf) == 3000 * 8
        and joined_pdf.groupby("k").nunique().min().item() > 1
    )


def test_bucket_width_is_fitted_per_hot_key(spark):
    key = F.col("id") % 1500
    second = F.floor(F.col("id") / 1500)
    time_col = F.timestamp_seconds(second * F.when(key == 0, 1).otherwise(600)).alias(
        "t"
    )
    df = spark.range(1500 * 60).select(key.alias("key"), time_col)
    with session_defaults(spark, {HOT_KEY_ROWS: "20"}):
        bucketed_df = sequences.Buckets.fitted(df, "key", "t").assign(df, "t")
    bucket_counts_df = bucketed_df.groupBy("key").agg(
        F.count_distinct("_bucket").alias("spans")
    )
    assert {n for (n,) in collect_sorted_rows(bucket_counts_df, "spans")} <= {3, 4}


@pytest.mark.parametrize("kind", ["int", "string"])
def test_latest_per_key_keeps_entire_row_including_nulls(spark, kind):
    df = create_small_df(
        spark, [(1, 1, 5), (1, 3, None), (1, 2, 7), (2, 1, 9)], "k int, id int, v int"
    )
    latest_df = sequences.latest_per_key(
        df.withColumn("v", F.col("v").cast(kind)), ["k"], ["id"]
    )
    assert collect_sorted_rows(latest_df, "k", "id", F.col("v").cast("int")) == [
        (1, 3, None),
        (2, 1, 9),
    ]


@pytest.fixture(params=["hourly", "fitted"])
def buckets(request, spark, series):
    if request.param == "hourly":
        return sequences.HOURLY
    with session_defaults(spark, {HOT_KEY_ROWS: "30"}):
        return sequences.Buckets.fitted(
            create_small_df(spark, series, SERIES_SCHEMA), "key", "t"
        )


def test_bucket_size_is_bounded_for_dense_key(spark, series, buckets):
    bucketed_df = buckets.assign(create_small_df(spark, series, SERIES_SCHEMA), "t")
    bucket_sizes_df = bucketed_df.groupBy("key", "_bucket").count()
    assert max(size for *_, size in bucket_sizes_df.collect()) < 60


def test_with_adjacent_matches_lag_and_lead_across_gaps(spark, series, buckets):
    df = make_unordered_df(spark, series, SERIES_SCHEMA)
    key_window = Window.partitionBy("key").orderBy("t")
    row_struct = F.struct("t", "value")
    expected_df = df.select(
        "*", F.lag(row_struct).over(key_window), F.lead(row_struct).over(key_window)
    )
    result_df = sequences.with_adjacent(df, ["key"], ["t"], ["t", "value"], buckets)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_with_next_within_treats_max_gap_as_inclusive(spark, series, buckets):
    expected = []
    for row, (next_key, next_time, next_value) in zip(
        series, [*series[1:], (None, None, None)]
    ):
        is_within_gap = next_key == row[0] and next_time - row[1] <= timedelta(
            minutes=15
        )
        expected.append(
            (*row, {"t": next_time, "value": next_value} if is_within_gap else None)
        )
    df = make_unordered_df(spark, series, SERIES_SCHEMA)
    result_df = sequences.with_next_within(
        df, ["key"], "t", 15 * MINUTE, ["value"], buckets
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("minutes", [None, 8])
def test_runs_are_merged_across_buckets(spark, series, buckets, minutes):
    expected = []
    for (key, value), rows in groupby(series, lambda row: (row[0], row[2])):
        runs = []
        for _, time, _ in rows:
            if not runs or (
                minutes and time - runs[-1][-1] > timedelta(minutes=minutes)
            ):
                runs.append([])
            runs[-1].append(time)
        expected += [(key, run[0], run[-1], len(run), value, run[0]) for run in runs]
    single_row_runs_df = sequences.as_runs(
        make_unordered_df(spark, series, SERIES_SCHEMA), "t"
    )
    aggregations = {"t": sequences.first_in_run}
    max_gap = minutes and minutes * MINUTE
    result_df = sequences.merge_runs(
        single_row_runs_df, ["key"], ["value"], aggregations, max_gap, buckets
    )
    assert (
        collect_sorted_rows(
            result_df, "key", "first_at", "last_at", "run_rows", "value", "t"
        )
        == expected
    )


def test_periods_merge_when_nested_or_within_max_gap(spark):
    intervals = [(0, 100), (20, 25), (70, 71), (115, 115), (130.01, 140), (131, 132)]
    periods_df = create_small_df(
        spark,
        [(1, at(start), at(end), 1) for start, end in intervals],
        "k int, a timestamp, b timestamp, n int",
    )
    merged_df = sequences.merge_periods(
        periods_df, ["k"], "a", "b", 15 * MINUTE, {"n": F.sum}
    )
    assert collect_sorted_rows(merged_df) == [
        (1, at(0), at(115), 4),
        (1, at(130.01), at(140), 2),
    ]


@pytest.fixture
def many_ranges(spark):
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize(
    "values",
    [[], [4], [2, None], [1] * 30 + list(range(21)) + [None] * 20, list(range(1, 11))],
)
def test_ntiles_and_boundaries_match_global_window(spark, many_ranges, values):
    df = make_unordered_df(spark, list(enumerate(values)), "id int, v int")
    order_by = [F.asc_nulls_last("v"), "id"]
    expected_df = df.withColumn("tile", F.ntile(4).over(Window.orderBy(*order_by)))
    assert collect_sorted_rows(
        ordering.with_ntile(df, order_by, "tile", 4)
    ) == collect_sorted_rows(expected_df)
    max_by_tile = dict(expected_df.groupBy("tile").max("v").collect())
    assert ordering.compute_ntile_boundaries(df, ["id", "v"], 4)["v"] == [
        max_by_tile.get(t) for t in (1, 2, 3)
    ]


def test_medians_are_exact_for_odd_even_and_repeated_values(spark, many_ranges):
    rng = random.Random(5)
    groups = {
        size: [rng.randint(-9, 40) for _ in range(size)] for size in (1, 2, 7, 8, 500)
    }
    df = make_unordered_df(
        spark, [(k, v) for k in groups for v in [*groups[k], None]], "k int, v long"
    )
    medians_df = ordering.large_group_medians(df, ["k"], "v", "median")
    assert collect_sorted_rows(medians_df) == [
        (k, statistics.median(values)) for k, values in groups.items()
    ]


@pytest.mark.parametrize("busiest", [10, 5 * temporal.VERSIONS_PER_SLICE])
def test_timelines_match_full_scan_of_versions(spark, any_size, busiest):
    rng, versions = random.Random(6), []
    for version_id, key in enumerate([1] * busiest + [2] * 5):
        start = rng.randrange(1000)
        end = (
            None if rng.random() < 0.03 else start + rng.choice([-5, 0, 1, 4, 30, 400])
        )
        versions.append((version_id, key, at(start), at(end), version_id))
    facts = [(key, at(minute)) for key in (1, 2, 3) for minute in range(-10, 1500, 3)]
    valid_ids = {
        (key, t): [
            v[0]
            for v in versions
            if v[1] == key and v[2] <= t and (not v[3] or t < v[3])
        ]
        for key, t in facts
    }
    history_df = create_small_df(
        spark,
        versions,
        "id int, k int, valid_from timestamp, valid_to timestamp, v int",
    )
    facts_df = create_small_df(spark, facts, "k int, t timestamp")

    full_timeline = temporal.all_versions_timeline(history_df, "k", ["v"])
    assert (full_timeline.slicing is not None) == (busiest > 10)
    assert collect_sorted_rows(full_timeline.attach(facts_df, "t")) == [
        (*f, v) for f in facts for v in valid_ids[f] or [None]
    ]
    top_priority_df = temporal.priority_timeline(history_df, "k", ["v"]).attach(
        facts_df, "t"
    )
    assert collect_sorted_rows(top_priority_df) == [
        (*fact, max(valid_ids[fact], default=None)) for fact in facts
    ]


def make_skewed_versions(spark, count, open_ended=False):
    """Build one very old version followed by `count` versions that start one second apart.

    Each version is valid until the next one starts, or indefinitely if `open_ended` is set.
    """
    start = F.when(F.col("id") == 0, 0).otherwise(1_800_000_000 + F.col("id"))
    end = F.when(
        F.lit(not open_ended), F.timestamp_seconds(1_800_000_001 + F.col("id"))
    )
    return spark.range(count + 1).withColumns(
        {"k": F.lit(1), "valid_from": F.timestamp_seconds(start), "valid_to": end}
    )


@pytest.mark.parametrize("left_open", [False, True])
def test_skewed_versions_produce_bounded_slices_without_replication(spark, left_open):
    timeline = temporal.priority_timeline(
        make_skewed_versions(spark, 20_000, left_open), "k", ["id"]
    )
    slice_sizes = [
        size for _, size in timeline.periods.groupBy("_slice").count().collect()
    ]
    assert (
        max(slice_sizes) <= temporal.VERSIONS_PER_SLICE and sum(slice_sizes) == 20_001
    )
    assert timeline.size < 20_000 * 400
    facts_df = spark.range(-5, 20_000, 7).select(
        F.lit(1).alias("k"),
        F.timestamp_seconds(1_800_000_000 + F.col("id")).alias("t"),
        F.greatest("id", F.lit(0)).alias("expected"),
    )
    assert (
        timeline.attach(facts_df, "t").where("id = expected").count()
        == facts_df.count()
    )


@pytest.mark.parametrize("tiles", [4, 25])
def test_ntile_boundaries_are_exact_for_nearly_equal_floats(spark, tiles):
    close_values = [1e6 + n * 2.0**-33 for n in range(300)] + [
        1e6 + n / 7 for n in range(300)
    ]
    extreme_values = [
        float("-inf"),
        -1e308,
        -5e-324,
        0.0,
        5e-324,
        1e308,
        float("inf"),
    ] * 20
    values = sorted([*close_values, *extreme_values, *[-2.5] * 260])
    df = spark.createDataFrame(
        [(value, None) for value in values[::-1]], "v double, gap int"
    )
    tile_size = len(values) // tiles
    expected = {
        "v": values[tile_size - 1 : -1 : tile_size],
        "gap": [None] * (tiles - 1),
    }
    assert ordering.compute_ntile_boundaries(df, ["v", "gap"], tiles) == expected
    assert ordering.compute_ntile_boundaries(df.limit(0), ["v"], tiles) == {
        "v": expected["gap"]
    }


def test_with_previous_version_splits_tied_start_times_across_partitions(spark):
    starts = [(1, 0), *[(1, 5)] * 400, (1, 3), (1, 9), (2, 5), (2, 1), *[(3, 5)] * 60]
    versions = [(n, station, at(minute)) for n, (station, minute) in enumerate(starts)]
    history_df = make_unordered_df(
        spark, versions, "id long, station_id long, valid_from timestamp"
    )
    history_df = history_df.withColumns(
        dict.fromkeys([*TRACKED_COLUMNS, "valid_to"], F.col("id"))
    )
    previous_id = F.lag("id").over(
        Window.partitionBy("station_id").orderBy("valid_from", "id")
    )
    conf = {
        HOT_KEY_ROWS: "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, conf):
        result_df = with_previous_version(history_df)
        actual = collect_sorted_rows(
            result_df, "id", "previous.capacity", F.spark_partition_id()
        )
    assert [row[:2] for row in actual] == collect_sorted_rows(
        history_df, "id", previous_id
    )
    partition_ids = [partition_id for *_, partition_id in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < 120
