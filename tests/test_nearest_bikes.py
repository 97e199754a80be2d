"""Tests for the nearest available bike search: edge cases, data skew and shuffle volume."""

import re

import pytest

from spokeline.analyses.shortages import find_nearest_available_bikes
from spokeline.runtime import HOT_KEY_ROWS, BATCH_TARGET_ROWS, session_defaults
from tests.support import (
    get_query_plan,
    make_reading,
    stored,
    version,
)


def make_station_network(spark, stations, polls):
    """Build stations 300 m apart, polled every five minutes, with one empty station per poll."""
    history = [version(n, n, metres=300 * n) for n in range(stations)]
    status = [
        make_reading(
            poll * stations + n,
            n,
            5 * poll,
            bikes=0 if n == poll % stations else 1 + n % 9,
        )
        for poll in range(polls)
        for n in range(stations)
    ]
    return stored(spark, "station_status", status), stored(
        spark, "stations_scd", history
    )


def sum_shuffle_metric(node, metric_name):
    """Sum a metric over all shuffle exchanges in an executed plan."""
    node_name = node.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return sum_shuffle_metric(node.executedPlan(), metric_name)
    if node_name.endswith("QueryStage"):
        return sum_shuffle_metric(node.plan(), metric_name)
    node_value = (
        node.metrics().apply(metric_name).value() if node_name == "Exchange" else 0
    )
    children = node.children()
    return node_value + sum(
        sum_shuffle_metric(children.apply(i), metric_name)
        for i in range(children.size())
    )


def test_snapshots_are_shuffled_once_and_compactly_for_skewed_hours(spark):
    stations, polls = 2000, 24
    with session_defaults(spark, {BATCH_TARGET_ROWS: "6000"}):
        result_df = find_nearest_available_bikes(
            *make_station_network(spark, stations, polls)
        )
    assert len(result_df.collect()) == polls
    plan = result_df._jdf.queryExecution().executedPlan()
    assert sum_shuffle_metric(plan, "shuffleRecordsWritten") < 1.1 * stations * polls
    assert sum_shuffle_metric(plan, "shuffleBytesWritten") < 12 * stations * polls


def test_partition_count_scales_with_snapshot_count(spark):
    with session_defaults(spark, {HOT_KEY_ROWS: "20"}):
        plan = get_query_plan(
            find_nearest_available_bikes(
                *make_station_network(spark, stations=10, polls=26)
            )
        )
    assert len(re.findall(r", 13\), REPARTITION_BY_NUM", plan)) == 2
