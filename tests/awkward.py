"""Build a test copy of the stored tables with synthetic skew and corrupt values.

The copy respects the table constraints: keys stay unique and non-null columns stay non-null.
"""

from tests.support import database

_HOT_STATION_SQL = "(SELECT mode(station_id) FROM station_status)"
_MEDIAN_COORDINATE_SQL = "(SELECT median({0}) FROM stations_scd)"


def _inject_nulls_sql(key, *columns):
    return ", ".join(
        f"if(hash({key}, '{c}') % 23 = 0, NULL, {c}) AS {c}" for c in columns
    )


def _skewed_positions_sql(key):
    """Return SQL that moves a third of the rows to one point and corrupts a few other positions."""
    return f"""
        CASE WHEN hash({key}) % 3 = 0 THEN {_MEDIAN_COORDINATE_SQL.format("lon")}
             WHEN hash({key}) % 47 = 1 THEN 'NaN' WHEN hash({key}) % 47 = 2 THEN NULL
             ELSE lon END AS lon,
        CASE WHEN hash({key}) % 3 = 0 THEN {_MEDIAN_COORDINATE_SQL.format("lat")}
             WHEN hash({key}) % 47 = 4 THEN 'Infinity' WHEN hash({key}) % 47 = 5 THEN -90
             WHEN hash({key}) % 47 = 7 THEN lat - hash({key}, 1) % 900 / 100 ELSE lat END AS lat"""


def _duplicate_document_sql(table):
    return (
        f"FROM {table} UNION ALL SELECT d.* FROM (FROM {table} LIMIT 1) d, range(150)"
    )


_COUNTER_COLUMNS = (
    "num_bikes_available",
    "ebikes_available",
    "num_docks_available",
    "is_renting",
)
_WHOLE_REGION = "[[[(2, 48), (2.28, 48), (2.28, 49), (2, 49), (2, 48)]]]"

_TABLE_QUERIES = {
    "information_polls": _duplicate_document_sql("information_polls"),
    "status_polls": _duplicate_document_sql("status_polls"),
    "stations_scd": f"""
        SELECT * REPLACE (id * 2 AS id, {_skewed_positions_sql("station_id")},
                          {_inject_nulls_sql("id", "name", "capacity", "rental_methods")})
        FROM stations_scd
        UNION ALL
        SELECT * REPLACE (
            id * 2 + 1 AS id, {_HOT_STATION_SQL} AS station_id, false AS current_validity,
            last_extracted_at - to_minutes((hash(id) % 2000)::INT) AS valid_from,
            if(hash(id) % 20 = 0, NULL,
               last_extracted_at - to_minutes((hash(id) % 2000)::INT - (hash(id, 1) % 90)::INT))
                AS valid_to)
        FROM stations_scd""",
    "station_status": f"""
        WITH recent AS (
            FROM station_status
            QUALIFY extracted_at > max(extracted_at) OVER () - INTERVAL 36 HOUR
        )
        SELECT * REPLACE ({_inject_nulls_sql("id", *_COUNTER_COLUMNS, "station_code")},
                          if(hash(id) % 501 = 0, 2147483647, mechanical_available)
                              AS mechanical_available)
        FROM recent
        UNION ALL
        SELECT r.* REPLACE (-1 - n AS id, (n % 30)::INT AS num_bikes_available)
        FROM (FROM recent ORDER BY id LIMIT 1) r, range(20000) copies(n)""",
    "communes": f"""
        SELECT * REPLACE ({_inject_nulls_sql("insee", "nomcom", "numdep", "st_areasha")},
                          CASE row_number() OVER (ORDER BY insee) WHEN 3 THEN [] WHEN 5 THEN NULL
                               WHEN 9 THEN {_WHOLE_REGION} ELSE geometry END AS geometry)
        FROM communes""",
    "commune_population": """
        FROM commune_population UNION ALL FROM (FROM commune_population LIMIT 4)
        UNION ALL SELECT NULL, 12, NULL""",
    "population_points": f"""
        SELECT * REPLACE ({_skewed_positions_sql("point_id")},
                          population * if(hash(point_id) % 97 = 0, -1, 1.1::DOUBLE) AS population)
        FROM population_points""",
    "buildings": """
        FROM buildings UNION ALL
        SELECT b.* REPLACE (-1 - n AS building_id)
        FROM (FROM buildings WHERE len(geometry) > 0 LIMIT 1) b, range(600) copies(n)""",
    "grid_cells": """
        FROM grid_cells
        WHERE geometry[1][1][1].y > (SELECT median(geometry[1][1][1].y) FROM grid_cells)""",
    "asset_files": "FROM asset_files UNION ALL VALUES ('x/Pop_Survey.csv', '\\xFF'::BLOB)",
    "refresh_runs": "FROM refresh_runs",
}


def write_edge_case_copy(source_dir, target_dir):
    """Write an edge-case copy of each table in `source_dir` to `target_dir`, with rows shuffled."""
    for name, query in _TABLE_QUERIES.items():
        shuffled_query = f"FROM ({query}) AS t ORDER BY hash(t)"
        database(str(source_dir)).sql(
            f"COPY ({shuffled_query}) TO '{target_dir}/{name}.parquet'"
        )
