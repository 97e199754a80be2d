"""Tests for reading files by byte range. All files, including corrupt ones, are synthetic."""

import csv
import io
import random
import sqlite3
import struct
from contextlib import closing

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokeline.sources import assets
from spokeline.sources.csv_files import decode_csv_ranges
from spokeline.sources.decoded import DECODE_ERRORS
from spokeline.sources.files import list_files
from spokeline.sources.geopackage_source import LayerRangeReader
from spokeline.sources.sqlite_file import ALL_ROWS, SqliteFile
from tests.brute_force import metres
from tests.support import make_rectangle, collect_sorted_rows
from tests.test_assets import TRIANGLE, make_geopackage


def build_houses_geopackage(grid_size, layer="parcels", origin=(0, 0), usage=None):
    """Build an R-tree-indexed GeoPackage with a square grid of houses, 10 m wide and 100 m apart."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(make_geopackage({}, layer=layer))
        connection.execute(f"ALTER TABLE {layer} ADD bdtopo_bat_l_usage_1 TEXT")
        connection.execute(
            f"CREATE VIRTUAL TABLE rtree_{layer}_outline USING rtree(id, a, b, c, d)"
        )
        for fid in range(grid_size * grid_size):
            x, y = origin[0] + 100 * (fid % grid_size), origin[1] + 100 * (
                fid // grid_size
            )
            coords = [
                value
                for vertex in make_rectangle(x, y, x + 10, y + 10)
                for value in vertex
            ]
            geometry_blob = struct.pack(
                "<2sBBiBIII10d", b"GP", 0, 1, 2154, 1, 3, 1, 5, *coords
            )
            connection.execute(
                f"INSERT INTO {layer} VALUES (?, ?, ?, ?)",
                (fid, geometry_blob, fid % 9, usage),
            )
            rtree_entry = fid, x, x + 10, y, y + 10
            connection.execute(
                f"INSERT INTO rtree_{layer}_outline VALUES (?, ?, ?, ?, ?)", rtree_entry
            )
        connection.commit()
        return connection.serialize()


class RangeOnlyFile:
    """In-memory stand-in for an object store file, with no local path and only range reads."""

    def __init__(self, content):
        self._content, self.fetched = content, 0

    def size(self):
        return len(self._content)

    def read_at(self, length, offset):
        self.fetched += length
        return self._content[offset : offset + length]


@pytest.mark.parametrize(
    ("page", "encoding"), [(512, "UTF-8"), (4096, "UTF-16le"), (65536, "UTF-8")]
)
def test_page_reader_matches_sqlite_rows(page, encoding):
    rng = random.Random(page)
    values = [None, 0, 1, -129, 2**23, -(2**47), 2**63 - 1, 0.5, "é🚲", "", b""]
    ids = [*range(3000), -(2**63), -7, 2**56, 2**63 - 1]
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            f"PRAGMA page_size = {page}; PRAGMA encoding = '{encoding}';"
        )
        connection.execute("CREATE TABLE things (a, b)")
        for rowid in rng.sample(ids, len(ids)):
            blob = rng.randbytes(rng.randrange(3 * page if rowid % 20 == 0 else 40))
            connection.execute(
                "INSERT INTO things (rowid, a, b) VALUES (?, ?, ?)",
                (rowid, rng.choice(values), blob),
            )
        connection.execute("DELETE FROM things WHERE rowid % 11 = 3")
        connection.commit()
        expected = [
            (rowid, list(fields))
            for rowid, *fields in connection.execute("SELECT rowid, * FROM things")
        ]
        reader = SqliteFile(pa.BufferReader(connection.serialize()))
    id_ranges = reader.id_ranges("things", 100)
    assert [
        row for id_range in id_ranges for row in reader.rows("things", *id_range)
    ] == expected
    assert len(id_ranges) > 5 and list(reader.rows("THINGS", *ALL_ROWS)) == expected
    assert (
        list(reader.rows_at("things", [rowid for rowid, _ in expected[::97]]))
        == expected[::97]
    )


def test_bbox_filter_reads_small_fraction_of_remote_file():
    remote_file = RangeOnlyFile(build_houses_geopackage(300))
    reader = LayerRangeReader(remote_file, None, {"2154": [1010, 2000, 1200, 2110]})
    row_indexes = [
        row["row_index"]
        for split in reader.parts(100)
        for row in reader.features(split)
    ]
    assert sorted(row_indexes) == [300 * y + x for y in (20, 21) for x in (10, 11, 12)]
    assert remote_file.fetched < 0.15 * remote_file.size()


@pytest.mark.parametrize("kept", [0, 10, 100, 5000, 50_000])
def test_truncated_file_raises_decode_error(kept):
    with pytest.raises(DECODE_ERRORS):
        LayerRangeReader(RangeOnlyFile(build_houses_geopackage(30)[:kept]), None, {})


def test_layer_is_partitioned_with_or_without_bbox_or_spatial_index(spark, tmp_path):
    x, y = (round(value) for value in metres(*TRIANGLE[0]))
    (tmp_path / "a town.gpkg").write_bytes(build_houses_geopackage(60, origin=(x, y)))
    distant_ring = [(lon + 1, lat) for lon, lat in TRIANGLE]
    (tmp_path / "plain.gpkg").write_bytes(
        make_geopackage({-1: (8, TRIANGLE), -2: (7, distant_ring)}, 4326)
    )
    paths_df = list_files(spark, tmp_path.as_uri())
    for bbox, expected_ids in (
        (None, range(-2, 3600)),
        ((x, y, x + 9000, y + 2950), range(-1, 1800)),
    ):
        features_df = assets.read_large_layers(
            paths_df, "parcels", {"floors": "int"}, 2154, 200, bbox
        )
        rows = collect_sorted_rows(features_df, "fid", "floors", F.spark_partition_id())
        assert [row[:2] for row in rows] == [(fid, fid % 9) for fid in expected_ids]
        assert len({row[2] for row in rows}) > 8


def generate_notes_csv(seed, line_end):
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator="\r\n")
    writer.writerow(["N", "a\nnote"])
    for row_number in range(400):
        tokens = rng.choices(
            ['"', ",", "\n", "\r\n", "é🚲", "\ufeff", "1,x"], k=rng.choice([0, 3, 90])
        )
        writer.writerow([rng.choice([row_number, "\ufeff", '"']), "".join(tokens)])
        buffer.write(line_end * rng.choice([0, 0, 2]))
    return buffer.getvalue()


def generate_csv_with_stray_quotes(seed):
    """Generate CSV records that mix unquoted fields containing quotes with similar quoted fields."""
    rng = random.Random(seed)
    fields = [
        'a 5" nail',
        'b""',
        'c"""',
        '"x\ny"',
        '",\n"',
        '""',
        '"\n""\n"',
        "d",
        '"' * 100,
    ]
    return "".join(",".join(rng.choices(fields, k=2)) + "\n" for _ in range(600))


@pytest.mark.parametrize("range_bytes", [37, 4000])
def test_csv_with_quoted_line_breaks_is_splittable(spark, tmp_path, range_bytes):
    csv_texts = {
        "plain.csv": generate_notes_csv(1, "\n").rstrip(),
        "marked.csv": "\ufeff" + "\n" * 90 + generate_notes_csv(2, "\r"),
        "stray.csv": generate_notes_csv(3, "\n")
        + '7,a 5" nail\n8,"x\ny"\n'
        + generate_csv_with_stray_quotes(3),
    }
    for name, text in csv_texts.items():
        (tmp_path / name).write_bytes(text.encode())
    decoded_df = decode_csv_ranges(list_files(spark, str(tmp_path)), range_bytes)
    rows = decoded_df.withColumn("task", F.spark_partition_id()).collect()
    for name, text in csv_texts.items():
        file_rows = [row for row in rows if row.file_path.endswith(name)]
        (header_row,) = (row for row in file_rows if row.row_index is None)
        _, *records = filter(
            None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        )
        expected = dict(
            enumerate({"n": n or None, "a\nnote": note or None} for n, note in records)
        )
        assert header_row.error is None and len(file_rows) == len(expected) + 1
        assert {
            row.row_index: row.attributes for row in file_rows if row is not header_row
        } == expected
        assert len({row.task for row in file_rows}) > 3


def test_range_reads_match_whole_file_reads(spark, tmp_path):
    file_contents = {
        "fine.csv": generate_notes_csv(4, "\n").encode(),
        "open.csv": b"a\n" + b"1\n" * 6000 + b'"never closed',
        "blank.csv": b"\n\n",
        "town.gpkg": build_houses_geopackage(5),
        "cut.gpkg": build_houses_geopackage(5)[:9000],
        "garbled.gpkg": make_geopackage({1: (3, TRIANGLE), 2: (3, b"GP\x00\x01")}),
    }
    for name, content in {**file_contents, "empty.csv": b"", "empty.gpkg": b""}.items():
        (tmp_path / name).write_bytes(content)

    def decode_and_collect(files_df):
        decoded_df = assets.decode_files(files_df)
        return collect_sorted_rows(
            decoded_df.withColumns(
                {"file_path": assets.table_name(), "error": F.isnull("error")}
            )
        )

    range_read_rows = decode_and_collect(list_files(spark, str(tmp_path)))
    unreadable_names = ["blank", "cut", "empty", "empty", "garbled", "open"]
    assert [
        row[0] for row in range_read_rows if row[0] in unreadable_names or not row[2]
    ] == unreadable_names
    whole_file_rows = decode_and_collect(assets.read_drop_folder(spark, str(tmp_path)))
    assert [row for row in range_read_rows if row[0] != "empty"] == whole_file_rows
