"""Tests for how much stored data incremental runs read, and that shared scans preserve results."""

from dataclasses import replace

import pytest

from spokeline.functions.calendar import with_day_date
from spokeline.operators.incremental import get_high_water_mark, read_matching_rows
from tests.support import make_reading, collect_sorted_rows, stored, version
from tests.test_folder_jobs import to_unix_micros


def measure_rows_read(spark, job_group, action):
    """Run an action and return its result with the number of rows its jobs read from files."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    status_store = sc._jsc.sc().statusStore()
    return result, sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def make_poll_readings(minute, num_stations=100):
    return [
        make_reading(minute * num_stations + n, n, minute) for n in range(num_stations)
    ]


@pytest.fixture
def loaded(spark, warehouse):
    """Return a table with four appends on the same day, each containing one poll."""
    table = warehouse.table("raw.readings", by_day=True)
    for minute in range(4):
        table.append(
            with_day_date(
                stored(spark, "station_status", make_poll_readings(minute))
            ).coalesce(1)
        )
    return table


def test_high_water_mark_skips_earlier_loads_with_hint_and_tolerates_wrong_hint(
    spark, loaded
):
    actual = measure_rows_read(
        spark,
        "marking",
        lambda: get_high_water_mark(loaded, "extracted_at", to_unix_micros(3)),
    )
    assert actual == (to_unix_micros(3), 100)
    for wrong_hint in (-9000, 1, 4, 9000):
        assert get_high_water_mark(
            loaded, "extracted_at", to_unix_micros(wrong_hint)
        ) == to_unix_micros(3)


def test_lookup_of_new_keys_reads_no_stored_rows(spark, loaded):
    def find_existing_ids(*ids):
        batch_df = with_day_date(
            stored(
                spark,
                "station_status",
                [make_reading(reading_id, 1, 5) for reading_id in ids],
            )
        )
        return collect_sorted_rows(
            read_matching_rows(loaded, batch_df, ["day_date", "id"]), "id"
        )

    assert measure_rows_read(
        spark, "searching", lambda: find_existing_ids(400, 401)
    ) == ([], 0)
    assert find_existing_ids(None, 7, 7, 399, 400) == [(7,), (399,)]
    assert find_existing_ids(None) == find_existing_ids() == []
