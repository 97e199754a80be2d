"""Tests for parsing and loading the feeds. All documents, including corrupt ones, are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException

from spokeline.models import history
from spokeline.plans import ingestion
from spokeline.runtime import materialize
from spokeline.sources import feeds
from spokeline.sources.feeds import INFORMATION, STATUS
from tests.support import (
    at,
    make_response_body,
    make_polls,
    make_reading,
    collect_sorted_rows,
    make_status_record,
    stopping_at,
    stored,
    version,
)

VALIDITY_COLUMNS = (
    "station_id",
    "valid_from",
    "valid_to",
    "current_validity",
    "last_extracted_at",
)


def test_valid_document_requires_strict_json_with_timestamp_and_station_list(spark):
    valid_payload = make_response_body({"station_id": 1})
    invalid_payloads = [
        None,
        "",
        "<html>busy</html>",
        valid_payload[:-1],
        valid_payload + " and more",
        valid_payload + valid_payload,
        valid_payload + ',"x":1',
        valid_payload + ',"whole":true}',
        valid_payload + "]",
        f"{valid_payload},{valid_payload}",
        f"[{valid_payload}]",
        valid_payload.replace('"', "'"),
        json.dumps({"data": {"stations": []}}),
        json.dumps({"lastUpdatedOther": "17", "data": {"stations": []}}),
        json.dumps({"lastUpdatedOther": 1.5, "data": {"stations": []}}),
        json.dumps({"lastupdatedother": 17, "data": {"stations": []}}),
        json.dumps({"lastUpdatedOther": 17, "data": {"stations": {"station_id": 1}}}),
        json.dumps({"lastUpdatedOther": 17, "data": None}),
    ]
    documents_df = make_polls(
        spark,
        *[
            (0, payload)
            for payload in [
                *invalid_payloads,
                f" {valid_payload}\n",
                make_response_body(),
            ]
        ],
    )
    entries_df = feeds.parse_entries(documents_df, INFORMATION)
    assert collect_sorted_rows(
        feeds.get_rejected_entries(entries_df, INFORMATION),
        "doc_id",
        "record_index",
        "content",
    ) == [(doc_id, -1, payload) for doc_id, payload in enumerate(invalid_payloads)]
    assert collect_sorted_rows(
        feeds.valid_records(entries_df), "station_id", "rental_methods"
    ) == [(1, [])]


def test_invalid_records_report_first_rejection_reason_without_blocking_valid_ones(
    spark,
):
    types_field = "num_bikes_available_types"
    records = [
        make_status_record(
            "-7", **{types_field: [{"ebike": 2}, {"cargo": "?"}, {"mechanical": 5}]}
        ),
        make_status_record(2**63, last_reported=None),
        make_status_record(1.0),
        make_status_record(
            3, last_reported=None, **{types_field: [{"mechanical": 1}, {"ebike": None}]}
        ),
        make_status_record(4, last_reported=None),
    ]
    documents_df = make_polls(spark, (0, make_response_body(*records)))
    entries_df = feeds.parse_entries(documents_df, STATUS)
    valid_rows = collect_sorted_rows(
        feeds.valid_records(entries_df),
        "station_id",
        "mechanical_available",
        "ebikes_available",
    )
    assert valid_rows == [(-7, 5, 2)]
    rejected_rows = collect_sorted_rows(
        feeds.get_rejected_entries(entries_df, STATUS),
        "record_index",
        "station_id",
        "reason",
        "content",
    )
    assert [row[:3] for row in rejected_rows] == [
        (1, None, "bad_station_id"),
        (2, None, "bad_station_id"),
        (3, 3, "missing_bike_type"),
        (4, 4, "missing_last_reported"),
    ]
    assert [json.loads(row[3]) for row in rejected_rows] == records[1:]
    with pytest.raises(PySparkException, match="bad_station_id in document 0"):
        feeds.parse_records(documents_df, STATUS, strict=True).collect()


def test_parsing_preserves_string_values(spark):
    names = ['a "b" \\ c', "Cœur 🚲", "é", " ", ""]
    payload = make_response_body(
        *[{"station_id": i, "name": name} for i, name in enumerate(names)]
    )
    records_df = feeds.parse_records(make_polls(spark, (0, payload)), INFORMATION)
    assert collect_sorted_rows(records_df, "station_id", "name") == list(
        enumerate(names)
    )


def test_profile_fields_distinguishes_json_types_and_counts_empty_records(spark):
    values = [None, True, 1, 1e300, "1", [], {"deep": 1}]
    documents_df = make_polls(
        spark, (0, make_response_body({}, *[{"a": value} for value in values]))
    )
    profile_rows = collect_sorted_rows(
        feeds.profile_fields(documents_df, STATUS), "json_type", "record_share"
    )
    expected_shares = dict.fromkeys(
        ("null", "boolean", "string", "array", "object"), 1 / 8
    )
    assert dict(profile_rows) == expected_shares | {"number": 2 / 8}


def test_read_responses_derives_doc_id_from_file_name(spark, tmp_path):
    responses_dir = tmp_path / "saved responses"
    responses_dir.mkdir()
    for doc_id in (10, 9):
        (responses_dir / f"{doc_id}.json").write_text(
            make_response_body({"station_id": -doc_id}).replace(",", ",\n")
        )
    (responses_dir / f"11_{int(at(5).timestamp()) * 10**6}.json").touch()
    documents_df = feeds.read_responses(spark, str(responses_dir))
    records_df = feeds.parse_records(documents_df, INFORMATION)
    assert collect_sorted_rows(records_df, "doc_id", "station_id") == [
        (9, -9),
        (10, -10),
    ]
    assert collect_sorted_rows(
        documents_df.filter("doc_id = 11"), "extracted_at", "payload"
    ) == [(at(5), "")]
    (responses_dir / "latest.json").write_text(make_response_body())
    with pytest.raises(PySparkException, match="latest.json is not named"):
        feeds.read_responses(spark, str(responses_dir))


def test_new_scd_version_is_created_only_when_tracked_columns_change(spark):
    snapshots = [
        {"capacity": 20},
        {"capacity": 20, "rental_methods": ["KEY"]},
        {"capacity": 20, "name": "None"},
        {"capacity": 20, "name": None},
    ]
    documents = [
        (60 * n, make_response_body({"station_id": 1, **snapshot}))
        for n, snapshot in enumerate(snapshots)
    ]
    versions_df = history.backfill_history(
        feeds.parse_records(make_polls(spark, *documents[::-1]), INFORMATION)
    )
    assert collect_sorted_rows(
        versions_df, *VALIDITY_COLUMNS, "polls", "rental_methods"
    ) == [
        (1, at(0), at(120), False, at(60), 2, []),
        (1, at(120), at(180), False, at(120), 1, []),
        (1, at(180), None, True, at(180), 1, []),
    ]


def test_batched_scd_load_matches_row_by_row_reference(spark, warehouse):
    rng = random.Random(13)
    null_fields = dict.fromkeys(("name", "lon", "lat"))
    history_rows = [
        version(1, 1, **null_fields, last_extracted_at=at(90)),
        version(2, 2, end=-500, **null_fields),
        version(9, 9, **null_fields),
    ]
    records = [
        (minute, station_id, rng.choice([20, 20, 20, 25, None]))
        for minute in range(0, 600, 30)
        for station_id in (1, 2, 3)
        if rng.random() < 0.8
    ]
    table = warehouse.table(ingestion.HISTORY_TABLE)
    table.replace(stored(spark, "stations_scd", history_rows))
    documents_df = make_polls(
        spark,
        *[
            (m, make_response_body({"station_id": s, "capacity": c}))
            for m, s, c in records
        ],
    )
    for cutoff_minute in (200, 600):
        ingestion.load_information(
            documents_df.filter(documents_df.extracted_at < at(cutoff_minute)),
            warehouse,
        )

    for minute, station_id, capacity in records:
        station_versions = [
            row for row in history_rows if row["station_id"] == station_id
        ]
        current_version = next(
            (row for row in station_versions if row["current_validity"]), {}
        )
        if any(at(minute) <= row["last_extracted_at"] for row in station_versions):
            continue
        if current_version and current_version["capacity"] == capacity:
            current_version["last_extracted_at"] = at(minute)
        else:
            current_version.update(valid_to=at(minute), current_validity=False)
            history_rows.append(version(None, station_id, minute, capacity=capacity))
    columns = (*VALIDITY_COLUMNS, "capacity")
    assert collect_sorted_rows(table.read(), *columns) == collect_sorted_rows(
        stored(spark, "stations_scd", history_rows), *columns
    )
    ids = [row[-1] for row in collect_sorted_rows(table.read(), "valid_from", "id")]
    assert ids == sorted(set(ids))


def test_feed_failure_is_isolated_and_rerun_completes_the_load(
    spark, warehouse, tmp_path
):
    stored(spark, "stations_scd", [version(1, 1)]).write.parquet(
        f"{tmp_path}/stations_scd.parquet"
    )
    stored(spark, "station_status", [make_reading(40, 1, -5)]).write.parquet(
        f"{tmp_path}/station_status.parquet"
    )
    ingestion.start_from_stored(
        warehouse, str(tmp_path), ingestion.HISTORY_TABLE, ingestion.READINGS_TABLE
    )
    information_df = make_polls(spark, (0, make_response_body({"station_id": 2})))
    status_df = make_polls(
        spark,
        (0, make_response_body(make_status_record(2), make_status_record("02"), {})),
        (0, None),
    )
    status_df = status_df.union(status_df)

    with pytest.raises(ExceptionGroup), stopping_at(warehouse, ingestion.HISTORY_TABLE):
        ingestion.run_ingestion_cycle(information_df, status_df, warehouse)
    readings_table = warehouse.table(ingestion.READINGS_TABLE)
    history_table = warehouse.table(ingestion.HISTORY_TABLE)
    assert (readings_table.read().count(), history_table.read().count()) == (3, 1)

    # Replay only one status document. The other must still be counted in its poll's audit row.
    audit_df = ingestion.run_ingestion_cycle(
        information_df, status_df.filter("doc_id = 0"), warehouse
    )
    assert collect_sorted_rows(audit_df) == [
        ("information", at(0), 1, 0, 0, 1, 0, 1),
        ("status", at(0), 2, 2, 1, 2, 1, 1),
    ]
    assert collect_sorted_rows(readings_table.read(), "id", "record_index") == [
        (40, None),
        (41, 0),
        (42, 1),
    ]
    assert history_table.read().count() == 2
    assert ingestion.get_quarantine_table(warehouse, STATUS).read().count() == 2


def test_new_station_info_overrides_stored_and_late_documents_update_their_poll(
    spark, warehouse
):
    versions = [
        version(1, 1, name=None),
        version(2, 1, capacity=99, current_validity=False),
        version(3, 2, metres=100),
    ]
    history_df = stored(spark, "stations_scd", versions)
    unchanged_record = {
        key: versions[0][key] for key in ("station_id", "capacity", "lon", "lat")
    }
    information_df = make_polls(spark, (3, make_response_body(unchanged_record)))
    status_df = make_polls(
        spark,
        (0, make_response_body(make_status_record(1))),
        (5, make_response_body(make_status_record(1))),
        (5, make_response_body(make_status_record(2))),
    )
    ingestion.run_feeds_to_fact(
        information_df, status_df.filter("doc_id < 2"), history_df, warehouse
    )
    fact_df = ingestion.run_feeds_to_fact(
        information_df, status_df.filter("doc_id = 2"), history_df, warehouse
    )
    columns = ("station_id", "extracted_at", "capacity", "neighbor_station_count_500m")
    assert collect_sorted_rows(fact_df, *columns) == [
        (1, at(0), 99, 0),
        (1, at(5), 20, 1),
        (2, at(5), 20, 1),
    ]


def test_raw_readings_are_copied_from_source_and_compacted_across_loads(
    spark, warehouse, tmp_path, monkeypatch
):
    def append_to_source(row):
        row_df = stored(spark, "station_status", [row])
        row_df.write.parquet(f"{tmp_path}/station_status.parquet", mode="append")

    append_to_source(make_reading(40, 1, -3000))
    ingestion.start_from_stored(warehouse, str(tmp_path), ingestion.READINGS_TABLE)
    append_to_source(make_reading(41, 1, -2000))
    table = warehouse.table(ingestion.READINGS_TABLE)
    initial_folders = table.folders()

    monkeypatch.setattr(ingestion, "LOADS_PER_COMPACTION", 3)
    documents_df = make_polls(
        spark, *[(5 * n, make_response_body(make_status_record(1))) for n in range(6)]
    )
    records_df = materialize(feeds.parse_records(documents_df, STATUS))
    for doc_id in range(6):
        ingestion.append_readings(
            records_df.filter(records_df.doc_id == doc_id), warehouse
        )
        assert len(table.folders([at(0).date()])) < 3
    assert collect_sorted_rows(table.read(), "id", "doc_id") == [
        (40, None),
        *[(41 + n, n) for n in range(6)],
    ]
    assert table.folders([date(2026, 10, 24)]) == initial_folders


def test_incremental_load_does_not_rewrite_closed_scd_versions(spark, warehouse):
    table = warehouse.table(ingestion.HISTORY_TABLE)
    documents_df = make_polls(
        spark,
        *[
            (5 * n, make_response_body({"station_id": 1, "capacity": n}))
            for n in range(3)
        ],
    )
    ingestion.load_information(documents_df.filter("doc_id < 2"), warehouse)
    closed_folders = table.folders(label="closed")
    ingestion.load_information(documents_df, warehouse)
    assert set(closed_folders) < set(table.folders(label="closed"))
    assert collect_sorted_rows(
        table.scan(closed_folders, table.schema()), "capacity"
    ) == [(0,)]
    assert collect_sorted_rows(
        table.scan(table.folders(label="current"), table.schema()), "capacity"
    ) == [(2,)]
    assert collect_sorted_rows(table.read(), "id", "doc_id") == [(1, 0), (2, 1), (3, 2)]
