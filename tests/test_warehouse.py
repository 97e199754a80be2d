"""Tests for table commits, upserts and schema drift, including interrupted writes."""

import re
import shutil
import threading
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokeline.functions.calendar import with_day_date
from spokeline.functions.geometry import POINT_TYPE, SHAPE_TYPE
from spokeline.functions.wkb import decode_wkb
from spokeline.operators.incremental import (
    SchemaDriftError,
    get_high_water_mark,
    filter_newer_than,
    upsert,
)
from spokeline.runtime import run_concurrently, use_job_settings, create_small_df
from spokeline.sources.export import export_layer
from spokeline.sources.warehouse import ConcurrentWriteError, DuplicateKeyError, Table
from tests.support import (
    Stopped,
    at,
    get_query_plan,
    make_rectangle,
    collect_sorted_rows,
    stopping_at,
    stored,
)

KEY = ["day_date", "extracted_at"]
MONDAY = date(2026, 10, 26)
TUESDAY = date(2026, 10, 27)


def make_daily_df(spark, values_by_minute):
    rows = [(at(minute), value) for minute, value in values_by_minute.items()]
    return with_day_date(
        create_small_df(spark, rows, "extracted_at timestamp, v string")
    )


def concat_table_values(table):
    return "".join(
        value or "-"
        for _, value in collect_sorted_rows(table.read(), "extracted_at", "v")
    )


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("layer.model", by_day=True)
    upsert(table, make_daily_df(spark, {0: "a", 5: "b", 1500: "c"}), KEY)
    return table


def test_read_fails_for_missing_table_but_not_empty_table(spark, warehouse):
    table = warehouse.table("layer.model", by_day=True)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_daily_df(spark, {}))
    assert table.read().dtypes == make_daily_df(spark, {}).dtypes
    assert get_high_water_mark(table, "extracted_at") is None


def test_readers_keep_their_snapshot_after_replace(spark, table):
    snapshot_df = table.read()
    table.replace(make_daily_df(spark, {7: "z"}))
    assert (snapshot_df.count(), concat_table_values(table)) == (3, "z")


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, table):
    monday_folders = table.folders([MONDAY])
    tuesday_folders = table.folders([TUESDAY])
    upsert(table, make_daily_df(spark, {5: None, 1490: "d"}), KEY)
    assert concat_table_values(table) == "a-dc"
    assert set(tuesday_folders) <= set(table.folders())
    assert [path.removeprefix("file:") for path in table.superseded()] == monday_folders
    assert Path(monday_folders[0]).exists()


def test_upsert_is_atomic_and_idempotent(spark, warehouse, table):
    batch_df = make_daily_df(spark, {5: "x", 3000: "y"})
    with pytest.raises(Stopped), stopping_at(warehouse, "layer.model"):
        upsert(table, batch_df, KEY)
    assert concat_table_values(table) == "abc"
    for _ in range(2):
        upsert(table, batch_df, KEY)
        assert concat_table_values(table) == "axcy"


def test_verified_upsert_rejects_duplicate_keys(spark, table):
    batch_df = make_daily_df(spark, {9: "x"})
    with pytest.raises(DuplicateKeyError, match="extracted_at"):
        upsert(table, batch_df.union(batch_df), KEY, verify=True)
    assert concat_table_values(table) == "abc"


def test_schema_drift_raises_with_column_names_or_syncs_without_backfill(spark, table):
    renamed_df = make_daily_df(spark, {9: "x"}).withColumnRenamed("v", "w")
    with pytest.raises(SchemaDriftError) as exc_info:
        upsert(table, renamed_df, KEY)
    assert (
        exc_info.value.added,
        exc_info.value.removed,
        concat_table_values(table),
    ) == (["w"], ["v"], "abc")

    upsert(table, renamed_df, KEY, on_drift="sync")
    assert (table.read().columns, table.superseded()) == (renamed_df.columns, [])
    upsert(table, make_daily_df(spark, {10: "y"}), KEY, on_drift="sync")
    assert concat_table_values(table) == "---y-"


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    copied_table = Table(
        spark, shutil.copytree(table.path, tmp_path / "copy"), by_day=True
    )
    assert concat_table_values(copied_table) == "abc"
    assert all(
        folder.startswith(copied_table.path) for folder in copied_table.folders()
    )


def test_compaction_merges_folders_and_preserves_rows(spark, table):
    upsert(table, make_daily_df(spark, {9: "x"}), KEY)
    table.compact()
    assert (concat_table_values(table), len(table.folders())) == ("abxc", 2)


def test_compaction_is_atomic_and_rewrites_only_fragmented_partitions(
    spark, warehouse, table
):
    table.append(make_daily_df(spark, {9: "x"}))
    tuesday_folders = table.folders([TUESDAY])
    with pytest.raises(Stopped), stopping_at(warehouse, "layer.model"):
        table.compact()
    assert concat_table_values(table) == "abxc"
    table.compact()
    compacted_folders = table.folders()
    table.compact()
    assert (table.folders(), table.folders([TUESDAY])) == (
        compacted_folders,
        tuesday_folders,
    )

    warehouse.table("layer.model").discard_own_superseded()
    assert len(table.superseded()) == 3
    table.discard_own_superseded()
    assert (
        concat_table_values(table),
        len(list(Path(table.path).rglob("*.parquet"))),
    ) == ("abxc", 2)


def test_compaction_is_not_committed_if_rows_are_lost(spark, table, monkeypatch):
    table.append(make_daily_df(spark, {9: "x"}))
    original_write = Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda self, df, **kwargs: original_write(self, df.limit(1), **kwargs),
    )
    with pytest.raises(OSError, match="changed their rows"):
        table.compact()
    assert concat_table_values(table) == "abxc"


def test_upsert_rewrites_only_matching_batch_within_partition(spark, table):
    initial_folders = table.folders()
    upsert(table, make_daily_df(spark, {9: "x"}), KEY)
    upsert(table, make_daily_df(spark, {9: "y"}), KEY)
    assert concat_table_values(table) == "abyc" and set(initial_folders) <= set(
        table.folders()
    )


def test_concurrent_write_conflict_fails_the_later_commit(
    spark, warehouse, table, monkeypatch
):
    original_write = Table.write

    def write_with_concurrent_append(*args):
        monkeypatch.undo()
        warehouse.table("layer.model").append(make_daily_df(spark, {7: "r"}))
        return original_write(*args)

    monkeypatch.setattr(Table, "write", write_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(make_daily_df(spark, {8: "s"}))
    assert concat_table_values(table) == "abrc"
    table.append(make_daily_df(spark, {8: "s"}))
    assert concat_table_values(table) == "abrsc"


def test_job_settings_persist_until_last_concurrent_job_exits(spark):
    session = spark.newSession()
    config_key = "spark.sql.parquet.outputTimestampType"
    session.conf.unset(config_key)
    first_entered, both_entered, first_exited = (threading.Event() for _ in range(3))

    def run_first_job():
        with use_job_settings(session):
            first_entered.set()
            both_entered.wait(30)
        first_exited.set()

    def run_second_job():
        first_entered.wait(30)
        with use_job_settings(session):
            both_entered.set()
            first_exited.wait(30)
            return session.conf.get(config_key)

    assert (
        run_concurrently(session, [run_first_job, run_second_job])[1]
        == "TIMESTAMP_MICROS"
    )
    assert session.conf.get(config_key, None) is None


def test_export_overwrites_previous_export_with_plain_parquet(spark, tmp_path):
    shapes = [
        [
            [make_rectangle(0, 0, 4, 4), make_rectangle(1, 1, 2, 2)],
            [make_rectangle(5, 5, 6, 6)],
        ],
        [],
        None,
    ]
    features_df = create_small_df(
        spark, enumerate(shapes), f"id int, geometry {SHAPE_TYPE}"
    ).coalesce(1)
    export_layer(features_df.union(features_df), str(tmp_path / "layer"), 2154)
    export_layer(features_df, str(tmp_path / "layer"), 2154)
    exported = pq.read_table(tmp_path / "layer").sort_by("id").to_pydict()
    assert [data and decode_wkb(data)[1] for data in exported["geometry"]] == shapes
    assert exported["srid"] == [2154] * 3


def test_export_does_not_overwrite_unrelated_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        export_layer(
            create_small_df(spark, [], f"geometry {POINT_TYPE}"), str(tmp_path), 4326
        )


def test_high_water_mark_filter_is_pushed_down(table):
    newer_df = filter_newer_than(
        table.read(), "extracted_at", get_high_water_mark(table, "extracted_at")
    )
    assert re.search(
        r"PartitionFilters: .*day_date#\d+ >= 2026-10-27", get_query_plan(newer_df)
    )
    assert "GreaterThan(extracted_at" in get_query_plan(newer_df)


def test_read_since_scans_only_newer_folders(spark, warehouse):
    table = warehouse.table("raw.numbers")
    table.append(spark.range(0, 5, numPartitions=1))
    first_version = table.version()
    table.append(spark.range(5, 8, numPartitions=1))

    def read_ids_since(version):
        return sorted(row.id for row in table.read_since(version).collect())

    assert (
        read_ids_since(first_version) == [5, 6, 7]
        and len(table.read_since(first_version).inputFiles()) == 1
    )
    assert read_ids_since(table.version()) == [] and read_ids_since(-1) == list(
        range(8)
    )
    table.compact()
    assert read_ids_since(first_version) == list(range(8))
