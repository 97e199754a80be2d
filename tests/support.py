"""Helpers for building small inputs and comparing results."""

import json
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import cache
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.queries.specification import build_specification_sql
from spokeline.runtime import create_small_df
from spokeline.sources.stored import POLLS_SCHEMA, SCHEMAS
from spokeline.sources.warehouse import Table

MONDAY = datetime(2026, 10, 26, tzinfo=UTC)


def at(minutes):
    """Return the timestamp `minutes` after `MONDAY` (midnight UTC, 01:00 in Paris)."""
    return None if minutes is None else MONDAY + timedelta(minutes=minutes)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(v is not None, _to_sort_key(v)) for v in row])


def _to_sort_key(value):
    return repr(value) if isinstance(value, (list, dict)) else value


def stored(spark, name, rows):
    """Create a DataFrame with the named table's schema from dicts. Omitted columns are null."""
    column_names = StructType.fromDDL(SCHEMAS[name]).names
    return create_small_df(
        spark, [tuple(map(row.get, column_names)) for row in rows], SCHEMAS[name]
    )


def write_data_folder(data_dir, **tables):
    """Write each table to Parquet from dict rows, as in `stored`. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = tables.get(name, [])
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_rows_in_file_order(table, *columns):
    """Return a table's rows in the order they appear in its Parquet files."""
    files = [
        file
        for directory in table.folders()
        for file in sorted(Path(directory).glob("*.parquet"))
    ]
    arrow_table = pa.concat_tables(
        pq.ParquetFile(file).read(list(columns)) for file in files
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def make_ring(*vertices):
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


def make_rectangle(west, south, east, north):
    return make_ring((west, south), (east, south), (east, north), (west, north))


def position_north(metres):
    """Return coordinates roughly `metres` north of a fixed reference point in the region."""
    return {"lon": 2.35, "lat": 48.85 + metres / 111_200}


def version(id, station_id, start=-1000, end=None, metres=0, **columns):
    """Build a station SCD Type 2 row, valid from minute `start` to minute `end`."""
    return {
        "id": id,
        "station_id": station_id,
        "name": f"station {station_id}",
        "capacity": 20,
        **position_north(metres),
        "hash_diff": "",
        "valid_from": at(start),
        "valid_to": at(end),
        "current_validity": end is None,
        **dict.fromkeys(
            ("last_updated_at", "extracted_at", "last_extracted_at"), at(start)
        ),
        **columns,
    }


def make_reading(id, station_id, minute, bikes=5, **columns):
    """Build a status row for an open station with 20 docks."""
    docks = None if bikes is None else 20 - bikes
    return {
        "id": id,
        "station_id": station_id,
        **dict.fromkeys(
            ("num_bikes_available", "numbikesavailable", "mechanical_available"), bikes
        ),
        "ebikes_available": 0,
        **dict.fromkeys(("num_docks_available", "numdocksavailable"), docks),
        **dict.fromkeys(("is_installed", "is_renting", "is_returning"), 1),
        **dict.fromkeys(
            ("last_reported_at", "last_updated_at", "extracted_at"), at(minute)
        ),
        **columns,
    }


def make_response_body(*records):
    """Build a valid JSON response body containing the given station records."""
    return json.dumps({"lastUpdatedOther": 1793000000, "data": {"stations": records}})


def make_status_record(station_id, **fields):
    bike_types = [{"mechanical": 3}, {"ebike": 1}]
    counts = {"num_bikes_available": 4, "num_bikes_available_types": bike_types}
    return {"station_id": station_id, **counts, "last_reported": 1793000000, **fields}


def make_polls(spark, *responses):
    """Create a DataFrame of raw polls from (minute, body) pairs, with IDs starting at 0."""
    return create_small_df(
        spark, [(i, at(m), body) for i, (m, body) in enumerate(responses)], POLLS_SCHEMA
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(warehouse, name, after=False):
    """Raise `Stopped` just before the named table is published, or just after if `after` is set."""
    original_publish = Table.publish

    def publish_or_raise(table, *args):
        is_target = table.path == warehouse.path(name)
        if after or not is_target:
            original_publish(table, *args)
        if is_target:
            raise Stopped(f"Stopped at {name}")

    with patch.object(Table, "publish", publish_or_raise):
        yield


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@cache
def database(data_dir):
    """Return an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@cache
def specified(data_dir, name):
    """Run the reference SQL for a query or shared step in DuckDB and return an Arrow table."""
    return database(data_dir).sql(build_specification_sql(name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that two Arrow tables have the same rows, ignoring order and float rounding."""
    actual = actual.select(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.type == expected_col.type, name
            mismatch_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            ), name


def _sort_table(table):
    exact_keys = [
        f'"{f.name}"' for f in table.schema if not pa.types.is_floating(f.type)
    ]
    rounded_keys = [
        f'round("{f.name}", 5)' for f in table.schema if pa.types.is_floating(f.type)
    ]
    with duckdb.connect() as connection:
        connection.register("unordered", table)
        ordered = connection.sql(
            f"FROM unordered ORDER BY {', '.join(exact_keys + rounded_keys)}"
        )
        return ordered.to_arrow_table()
