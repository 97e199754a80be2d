"""Staging, intermediate and mart models, each built as a full refresh from the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.models import (
    SNAPSHOT_KEY,
    VERSION_KEY,
    geography,
    readings,
    staging,
)
from spokeline.sources.stored import Sources, read_table, read_tables
from spokeline.sources.warehouse import Warehouse


def _stage_geography(sources: Sources) -> tuple[DataFrame, DataFrame]:
    declared_population = staging.stage_commune_population(sources.commune_population)
    return staging.stage_communes(sources.communes), declared_population


def current_station_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current station to the communes that contain it and their declared population."""
    sources = Sources.read(spark, data_dir)
    current_stations = staging.current_stations(sources.stations_scd)
    return geography.current_geography(current_stations, *_stage_geography(sources))


def historical_station_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station version to the communes that contain it and their declared population."""
    sources = Sources.read(spark, data_dir)
    return geography.historical_geography(
        sources.stations_scd, *_stage_geography(sources)
    )


def status_with_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its station's capacity as of the time of the reading."""
    status, history = read_tables(spark, data_dir, "station_status", "stations_scd")
    return readings.status_with_capacity(status, history)
