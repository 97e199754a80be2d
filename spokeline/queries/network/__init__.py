"""Queries on station network topology and population coverage."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.analyses import coverage, network
from spokeline.models import staging
from spokeline.models.grid import cell_centroids
from spokeline.sources.stored import read_table, read_tables


def _read_current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.current_stations(read_table(spark, data_dir, "stations_scd"))


def _read_population_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_population_points(
        read_table(spark, data_dir, "population_points")
    )


def network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count additions, relocations, renames and capacity changes per day, with running totals."""
    return network.daily_changes(read_table(spark, data_dir, "stations_scd"))


def station_walk_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph linking stations within walking distance."""
    return network.find_walkable_components(_read_current_stations(spark, data_dir))


def hops_to_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the walking hops from each station to a well-stocked one in the latest poll."""
    status = read_table(spark, data_dir, "station_status")
    return network.compute_hops_to_stock(
        status, _read_current_stations(spark, data_dir)
    )


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short transfers from well-stocked to critically low stations in the latest poll."""
    status = read_table(spark, data_dir, "station_status")
    return network.build_rebalancing_plan(
        status, _read_current_stations(spark, data_dir)
    )


def undersupplied_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 current stations with the highest nearby population per dock."""
    return coverage.rank_stations_by_population_per_dock(
        _read_current_stations(spark, data_dir),
        _read_population_points(spark, data_dir),
    )


def buildings_near_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings within walking distance of at least one current station."""
    buildings = read_table(spark, data_dir, "buildings")
    return coverage.filter_buildings_near_stations(
        buildings, _read_current_stations(spark, data_dir)
    )


def commune_population_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each commune's declared population with the population points inside it."""
    table_names = ("communes", "commune_population", "population_points")
    communes, declared_population, points = read_tables(spark, data_dir, *table_names)
    declared_population = staging.stage_commune_population(declared_population)
    return coverage.reconcile_commune_population(communes, declared_population, points)


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's population in walking range and distance to the nearest station."""
    points, communes = read_tables(spark, data_dir, "population_points", "communes")
    return coverage.commune_coverage(
        points, _read_current_stations(spark, data_dir), communes
    )


def residents_without_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hour, residents near a station with no reliable bike supply in walking range."""
    status = read_table(spark, data_dir, "station_status")
    return coverage.hourly_unserved_population(
        status,
        _read_current_stations(spark, data_dir),
        _read_population_points(spark, data_dir),
    )


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 10 grid cells where new stations would cover the most unserved residents."""
    cells = cell_centroids(read_table(spark, data_dir, "grid_cells"))
    return coverage.select_new_station_sites(
        cells,
        _read_population_points(spark, data_dir),
        _read_current_stations(spark, data_dir),
    )
