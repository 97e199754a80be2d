"""Schemas and readers for the stored input tables."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.geometry import SHAPE_TYPE
from spokeline.runtime import SPLIT_BYTES, clone_session

POLLS_SCHEMA = "doc_id long, extracted_at timestamp, payload string"

SCHEMAS = {
    "information_polls": POLLS_SCHEMA,
    "status_polls": POLLS_SCHEMA,
    "stations_scd": """
        id long, station_id long, station_code string, name string, capacity int,
        lon double, lat double, rental_methods array<string>, station_opening_hours string,
        hash_diff string, valid_from timestamp, valid_to timestamp, current_validity boolean,
        last_updated_at timestamp, extracted_at timestamp, last_extracted_at timestamp""",
    "station_status": """
        id long, station_id long, station_code string,
        num_bikes_available int, numbikesavailable int,
        mechanical_available int, ebikes_available int,
        num_docks_available int, numdocksavailable int,
        is_installed int, is_renting int, is_returning int, rental_methods array<string>,
        last_reported_at timestamp, last_updated_at timestamp, extracted_at timestamp""",
    "communes": f"""
        insee long, objectid long, nomcom string, numdep int, fusioinsee string,
        st_areasha double, st_lengths double, geometry {SHAPE_TYPE}""",
    "commune_population": f"nomcom string, population_total double, geometry {SHAPE_TYPE}",
    "population_points": "point_id long, lat double, lon double, population double",
    "buildings": f"building_id long, numdep int, bdtopo_bat_l_usage_1 string, geometry {SHAPE_TYPE}",
    "grid_cells": f"id long, geometry {SHAPE_TYPE}",
    "asset_files": "file_path string, file_bytes binary",
    "refresh_runs": "run_id long, run_at timestamp, run_type string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_in_splits(
    spark: SparkSession, data_dir: str, name: str, max_rows: int
) -> DataFrame:
    """Read a stored table in splits of at most about `max_rows` rows, or one row group if larger.

    Spark splits files by byte size, which is a poor proxy for the row count after decompression.
    """
    files = spark.read.format("binaryFile").load(table_path(data_dir, name))
    total_bytes = files.agg(F.sum("length")).first()[0] or 1
    split_bytes = max(
        total_bytes * max_rows // max(read_table(spark, data_dir, name).count(), 1), 1
    )
    return read_table(
        clone_session(spark, {SPLIT_BYTES: str(split_bytes)}), data_dir, name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several stored tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream a table's new rows from the Parquet files that arrive in `landing_dir/name`."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{landing_dir}/{name}")


@dataclass(frozen=True)
class Sources:
    """The five source tables used by the marts and the data quality checks."""

    station_status: DataFrame
    stations_scd: DataFrame
    communes: DataFrame
    commune_population: DataFrame
    population_points: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read all five source tables from `data_dir`."""
        return cls(
            *read_tables(spark, data_dir, *[field.name for field in fields(cls)])
        )
