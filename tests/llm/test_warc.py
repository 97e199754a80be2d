"""Tests for WARC reading and writing. All pages and archives, even corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from spokeline.llm import queries
from spokeline.llm.archive import archive_pages, read_archived_pages
from spokeline.llm.warc_format import read_records, serialize_record
from spokeline.llm.warc_source import WarcReader, read_warc, write_warc
from spokeline.runtime import create_small_df
from tests.llm.support import (
    get_test_data_dir,
    sort_rows,
    run_reference_sql,
    to_sorted_tuples,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows

PAGES_SCHEMA = queries.SCHEMAS["pages"]
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"


def make_raw_warc_record(record_type, block, *headers):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"CONTENT-LENGTH: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


@pytest.fixture
def foreign():
    """Return records in the style of a third-party crawler, one with a chunked, gzipped body."""
    compressed = gzip.compress(b"<p>hello</p>")
    chunked_body = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    not_found_response = (
        b"HTTP/1.0 404 No\nContent-Type: text/plain\n\nWARC/1.0\r\n\r\n"
    )
    return [
        make_raw_warc_record(
            "warcinfo", b"software: none", "X-Note: one", "\ttwo", "X-Note: three"
        ),
        make_raw_warc_record(
            "response",
            http_headers + chunked_body,
            HTTP_CONTENT_TYPE_HEADER,
            "WARC-Target-URI: http://a.example/",
        ),
        make_raw_warc_record(
            "response",
            not_found_response,
            HTTP_CONTENT_TYPE_HEADER,
            "WARC-Target-URI: http://b.example/x",
        ),
        make_raw_warc_record("metadata", b""),
    ]


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, any_size, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    huge = "WARC/1.1\r\n\r\n" * 200_000
    rows = [
        *[(n, f"http://a.example/{n}", large) for n in (*range(20, 60), 60, 60)],
        *[
            (1, "http://a.example/é", small),
            (2, None, small),
            (3, "", None),
            (4, "u", ""),
        ],
        *[(5, "http://b.example/\r\nWARC-Type: revisit", huge), (None, "u", large)],
    ]
    archive_pages(
        with_colliding_columns(create_small_df(spark, rows, PAGES_SCHEMA)).repartition(
            3
        ),
        str(tmp_path),
    )

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = page_id in (None, *range(20, 60))
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        type_and_reference = ("revisit", 60) if is_revisit else ("response", None)
        stored_html = None if is_revisit else html or ""
        return (
            *metadata,
            *type_and_reference,
            url and url.replace("\r\n", "%0D%0A"),
            stored_html,
        )

    actual = read_archived_pages(spark, str(tmp_path)).toArrow()
    assert to_sorted_tuples(actual, *actual.column_names) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    records = read_warc(spark, str(tmp_path), payloads=False).collect()
    original_ids = {r.record_id for r in records if r.headers.get("page-id") == "60"}
    assert {r.refers_to for r in records} - {None} == original_ids
    assert {r.payload for r in records} == {None}
    for file in tmp_path.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_empty_input_writes_empty_archive_directory(spark, tmp_path):
    archive_pages(create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


@pytest.mark.parametrize("packing", ["plain", "by_record", "whole"])
def test_reads_third_party_archives_with_and_without_payloads(foreign, packing):
    data = b"".join(map(gzip.compress, foreign) if packing == "by_record" else foreign)
    data = gzip.compress(data) if packing == "whole" else data
    assert [
        (r.http[0], r.payload()) for r in read_records(io.BytesIO(data), len(data))
    ] == [
        (None, b"software: none"),
        (200, b"<p>hello</p>"),
        (404, b"WARC/1.0\r\n\r\n"),
        (None, b""),
    ]
    notes = [r.fields.get("x-note") for r in read_records(io.BytesIO(data), len(data))]
    assert notes == ["one two, three", None, None, None]


def test_predicate_pushdown_matches_spark_filtering(spark, foreign, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(foreign))
    unfiltered_df = read_warc(spark, str(tmp_path))
    in_memory_df = spark.createDataFrame(unfiltered_df.toArrow())
    for predicate in (
        "record_type = 'response' AND http_status >= 400",
        "NOT startswith(target_uri, 'http://a') AND content_length > 0",
        "target_uri IS NULL AND record_type NOT IN ('metadata', 'request')",
        "NOT http_content_type <=> 'text/plain' AND contains(target_uri, 'example')",
        "record_type IN ('warcinfo', NULL) AND length(payload) > 3",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), predicate)
        assert (
            collect_sorted_rows(pushdown_df)
            == collect_sorted_rows(in_memory_df.filter(predicate))
            != []
        )
        assert "PushedFilters: []" not in get_query_plan(
            pushdown_df
        ) and "PushedFilters" in get_query_plan(pushdown_df)
    assert (
        unfiltered_df.filter("http_status = 200").count(),
        unfiltered_df.count(),
    ) == (1, 4)


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    random_payload = random.Random(1).randbytes(50_000).hex().encode()
    corrupt_record = bytearray(
        serialize_record([("WARC-Type", "resource")], random_payload, 6)
    )
    corrupt_record[10_000:] = b"\xff" * (len(corrupt_record) - 10_000)
    valid_record = serialize_record([("WARC-Type", "conversion")], b"text", 6)
    (tmp_path / "mixed.warc.gz").write_bytes(
        valid_record + corrupt_record + valid_record
    )
    filtered_df = read_warc(spark, str(tmp_path), F.col("record_type") == "conversion")
    assert collect_sorted_rows(filtered_df, "payload") == [(b"text",)] * 2
    with pytest.raises(PythonException, match="mixed.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "whole", [serialize_record([], b"a" * 99, 1), make_raw_warc_record("x", b"a" * 99)]
)
def test_truncated_archive_raises_even_when_payloads_are_skipped(whole):
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(whole[:-9]), len(whole) - 9))


def test_files_roll_over_and_are_packed_into_balanced_partitions(spark, tmp_path):
    records_df = spark.range(100, numPartitions=1).select(
        F.sha2(F.hex("id"), 512).alias("payload")
    )
    write_warc(
        records_df.withColumn("record_type", F.lit("resource")),
        str(tmp_path),
        file_bytes=900,
    )
    (tmp_path / "unfinished.warc.gz.open").write_bytes(b"left by a task that was lost")
    reader = WarcReader({"path": str(tmp_path), "partitionBytes": "5000"}, None)
    partition_sizes = [
        sum(size for _, size in partition.value) for partition in reader.partitions()
    ]
    assert (
        len(partition_sizes) > 2 and max(partition_sizes) - min(partition_sizes) < 1100
    )
    assert read_warc(spark, str(tmp_path)).select("payload").distinct().count() == 100


def test_query_matches_reference_sql(spark):
    assert_same_rows(
        queries.archived_pages(spark, get_test_data_dir()).toArrow(),
        run_reference_sql("archived_pages"),
    )
