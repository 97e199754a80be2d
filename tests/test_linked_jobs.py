"""Tests that compare chained jobs against the reference SQL for their individual steps."""

import sqlite3
from contextlib import closing
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from tests.brute_force import to_degrees
from tests.support import assert_same_rows, database, specified
from tests.test_unspecified_queries import (
    decode_gpkg_polygons,
    parametrize_query,
    select,
)


def query_step_results(data_dir, sql, *step_names):
    """Run SQL against the stored tables and the reference results of the named steps."""
    with database(data_dir).cursor() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in step_names:
            connection.register(name, specified(data_dir, name))
        return connection.sql(sql).to_arrow_table()


@parametrize_query("compact_raw_status")
def test_compaction_preserves_rows_and_writes_one_file_per_day(result, data_dir):
    daily_stats_sql = """
        SELECT (extracted_at AT TIME ZONE 'Europe/Paris')::DATE AS day_date,
            count(*) AS status_rows,
            count(DISTINCT station_id) AS stations, count(DISTINCT extracted_at) AS polls,
            min(id) AS min_id, max(id) AS max_id, sum(num_bikes_available)::BIGINT AS bikes_sum,
            sum(num_docks_available)::BIGINT AS docks_sum, 1::BIGINT AS files_after
        FROM station_status GROUP BY ALL"""
    assert_same_rows(result, query_step_results(data_dir, daily_stats_sql))
    assert sum(result["files_before"].to_pylist()) > len(result)


def read_districts(data_dir):
    """Yield (name, department, rings in degrees) for each district, skipping unreadable files."""
    for path, file_bytes in select(
        data_dir, "FROM asset_files WHERE file_path LIKE '%.gpkg'"
    ):
        with closing(sqlite3.connect(":memory:")) as connection:
            try:
                connection.deserialize(file_bytes)
                metadata_sql = (
                    "SELECT table_name, column_name, srs_id FROM gpkg_geometry_columns"
                )
                layer, geometry_column, srid = connection.execute(
                    metadata_sql
                ).fetchone()
                if not path.lower().endswith("/quartiers.gpkg"):
                    continue
                rows = connection.execute(
                    f'SELECT nom, numdep, "{geometry_column}" FROM "{layer}"'
                ).fetchall()
            except sqlite3.DatabaseError:
                continue
        for name, department, blob in rows:
            polygons = decode_gpkg_polygons(blob) if blob else []
            rings = [np.array(ring).T for polygon in polygons for ring in polygon]
            yield name, department, [
                to_degrees(*ring) if srid == 2154 else ring for ring in rings
            ]


def contains_point(rings, lon, lat):
    crossings = 0
    for x, y in rings:
        for i in np.flatnonzero((y[:-1] > lat) != (y[1:] > lat)):
            crossings += lon < x[i] + (lat - y[i]) / (y[i + 1] - y[i]) * (
                x[i + 1] - x[i]
            )
    return crossings % 2
