"""Staging models that conform source columns, types and coordinate systems for downstream use."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import point
from spokeline.functions.projection import (
    WGS84_SRID,
    reproject,
    with_projected_coordinates,
)
from spokeline.models import SNAPSHOT_KEY, VERSION_KEY
from spokeline.operators.lots import keep_latest_rows
from spokeline.operators.sequences import latest_per_key

STATUS_COLUMNS = (
    "id",
    "station_id",
    "station_code",
    "num_bikes_available",
    "mechanical_available",
    "ebikes_available",
    "num_docks_available",
    "is_installed",
    "is_renting",
    "is_returning",
    "rental_methods",
    "last_reported_at",
    "last_updated_at",
    "extracted_at",
)


def station_versions(history: DataFrame) -> DataFrame:
    """Return all station versions with a point `geometry` in degrees."""
    return history.drop("hash_diff").withColumn("geometry", point("lon", "lat"))


def current_stations(history: DataFrame) -> DataFrame:
    """Return the station versions flagged as current, without the `valid_to` column."""
    return station_versions(history).filter("current_validity").drop("valid_to")


def deduplicate_versions(history: DataFrame) -> DataFrame:
    """Deduplicate versions by station and `valid_from`, keeping the highest `id`."""
    return latest_per_key(history, VERSION_KEY, ["id"])


def stage_status(status: DataFrame) -> DataFrame:
    """Select the status columns, dropping the feed's two duplicate counter columns."""
    return status.select(*STATUS_COLUMNS)


def select_keyed_readings(status: DataFrame, *columns: str) -> DataFrame:
    """Select the snapshot key, the `id` used to order corrections, and `columns`."""
    return status.select(*dict.fromkeys([*SNAPSHOT_KEY, "id", *columns]))


def deduplicate_snapshots(status: DataFrame, *columns: str) -> DataFrame:
    """Return the snapshot key and `columns` of the latest reading per station and poll.

    A reading loaded later is treated as a correction.
    """
    readings = select_keyed_readings(status, *columns)
    return latest_per_key(readings, SNAPSHOT_KEY, ["id"]).select(
        *SNAPSHOT_KEY, *columns
    )


def latest_readings(readings: pa.Table) -> pa.Table:
    """Deduplicate an Arrow table of `select_keyed_readings` rows by snapshot key within a task."""
    return keep_latest_rows(readings, SNAPSHOT_KEY, "id")


def stage_communes(communes: DataFrame, srid: int = WGS84_SRID) -> DataFrame:
    """Select commune codes, names and boundaries, reprojected from `srid` to WGS 84."""
    return communes.select(
        F.col("insee").cast("long"),
        F.col("nomcom").cast("string"),
        F.col("numdep").cast("int"),
        reproject("geometry", srid, WGS84_SRID).alias("geometry"),
    )


def stage_commune_population(population: DataFrame) -> DataFrame:
    """Select each commune's name, reported population and geometry."""
    return population.select(
        "nomcom", F.col("population_total").alias("population"), "geometry"
    )


def stage_population_points(points: DataFrame) -> DataFrame:
    """Project population points to metres for use in distance joins."""
    return with_projected_coordinates(points).select("point_id", "population", "x", "y")
