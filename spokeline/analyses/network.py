"""Network-level analyses: growth, connectivity and stock rebalancing.

Stations with identical coordinates are merged into a single site before pairing.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.calendar import local_date
from spokeline.functions.indicators import can_rent, is_critical
from spokeline.functions.numbers import count_or_zero, integer_divide
from spokeline.functions.projection import with_projected_coordinates
from spokeline.models import AMPLE_BIKES, BIKES, WALK_RADIUS
from spokeline.models.history import differs_from_previous, with_previous_version
from spokeline.models.staging import deduplicate_snapshots
from spokeline.operators.graph import connected_components
from spokeline.operators.joins import filter_latest_extraction, lookup_join, union_all
from spokeline.operators.ordering import with_group_sums, with_running_totals
from spokeline.operators.proximity import (
    POSITION_COLUMNS,
    distinct_positions,
    filter_with_position,
    radius_join,
)
from spokeline.runtime import HOT_KEY_ROWS, limit, materialize

_ITERATIONS_PER_CHECKPOINT = 16
_DISTANCE_BAND = 100.0


def daily_changes(history: DataFrame) -> DataFrame:
    """Count stations added, moved, renamed and resized per day, with running network totals."""
    capacity_delta = count_or_zero("capacity") - count_or_zero("previous.capacity")
    daily_counts = (
        with_previous_version(history)
        .groupBy(local_date("valid_from").alias("day_date"))
        .agg(
            F.count_if(F.isnull("previous")).alias("additions"),
            F.count_if(differs_from_previous("lat", "lon")).alias("relocations"),
            F.count_if(differs_from_previous("name")).alias("renames"),
            F.count_if(differs_from_previous("capacity")).alias("capacity_changes"),
            F.sum(capacity_delta).alias("dock_change"),
        )
    )
    running_total_cols = {"stations_total": "additions", "docks_total": "dock_change"}
    return with_running_totals(daily_counts, ["day_date"], running_total_cols)


def find_walkable_components(current_stations: DataFrame) -> DataFrame:
    """Assign each current station to its connected component in the walking-distance graph."""
    stations = with_projected_coordinates(current_stations).select(
        "station_id", "capacity", *POSITION_COLUMNS
    )
    sites = (
        filter_with_position(stations)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("station_id").alias("site"), F.count("*").alias("stations"))
    )
    other_sites = sites.withColumnRenamed("site", "other_site")
    pairs = radius_join(sites.drop("stations"), other_sites, WALK_RADIUS)
    components = connected_components(
        pairs.filter("site < other_site").select("site", "other_site")
    )
    site_components = (
        pairs.groupBy("site", *POSITION_COLUMNS)
        .agg((F.sum("stations") - 1).alias("neighbors"))
        .join(components.withColumnRenamed("node", "site"), "site", "left")
    )
    station_components = materialize(
        lookup_join(stations, materialize(site_components), POSITION_COLUMNS).select(
            "station_id",
            F.coalesce("component", "site", "station_id").alias("component_id"),
            count_or_zero("capacity").alias("capacity"),
            count_or_zero("neighbors").alias("neighbor_count"),
        )
    )
    component_sizes = station_components.groupBy("component_id").agg(
        F.count("*").alias("component_stations"),
        F.sum("capacity").alias("component_capacity"),
    )
    return lookup_join(station_components, component_sizes, ["component_id"]).select(
        "station_id", *component_sizes.columns, "neighbor_count"
    )


def _get_latest_stock_levels(
    status: DataFrame, current_stations: DataFrame
) -> DataFrame:
    """Return stock levels from the latest poll for current stations that have coordinates."""
    latest_snapshots = deduplicate_snapshots(
        filter_latest_extraction(status, "extracted_at"), BIKES, "is_renting"
    )
    projected = with_projected_coordinates(
        current_stations.filter(F.isnotnull("lon") & F.isnotnull("lat"))
    )
    stations = projected.select("station_id", "capacity", *POSITION_COLUMNS)
    return materialize(latest_snapshots.join(stations, "station_id"))


def compute_hops_to_stock(
    status: DataFrame, current_stations: DataFrame, min_bikes: int = AMPLE_BIKES
) -> DataFrame:
    """Count walking hops from each station to one with at least `min_bikes` for rent.

    Runs a multi-source breadth-first search on the latest poll, over edges that are computed once.
    The graph is undirected, so a neighbor of the frontier is unvisited unless it is in the current
    or previous frontier.
    """
    stations = _get_latest_stock_levels(status, current_stations)
    source_col = "supply_station_id"
    sites = distinct_positions(stations)
    edges = materialize(radius_join(sites, sites, WALK_RADIUS).drop("distance_m"))
    supply_stations = stations.filter(can_rent(min_bikes))
    frontier = supply_stations.groupBy(*POSITION_COLUMNS).agg(
        F.min("station_id").alias(source_col)
    )
    recent_frontiers, visited = [], []
    for hops in count(1):
        candidates = lookup_join(edges, frontier, POSITION_COLUMNS, how="inner").select(
            F.col("other_x").alias("x"), F.col("other_y").alias("y"), source_col
        )
        visited_markers = [
            df.withColumn(source_col, F.lit(None)) for df in recent_frontiers
        ]
        grouped = union_all([candidates, *visited_markers]).groupBy(*POSITION_COLUMNS)
        is_unvisited = F.count(source_col) == F.count("*")
        frontier = materialize(
            grouped.agg(
                F.when(is_unvisited, F.min(source_col)).alias(source_col)
            ).dropna()
        )
        recent_frontiers = [*recent_frontiers[-1:], frontier]
        visited.append(frontier.withColumn("hops", F.lit(hops)))
        if frontier.isEmpty():
            break
        if len(visited) == _ITERATIONS_PER_CHECKPOINT:
            visited = [materialize(union_all(visited).repartition(*POSITION_COLUMNS))]
    return lookup_join(stations, union_all(visited), POSITION_COLUMNS).select(
        "station_id",
        BIKES,
        F.when(can_rent(min_bikes), 0).otherwise(F.col("hops")).alias("hops"),
        F.when(can_rent(min_bikes), F.col("station_id"))
        .otherwise(F.col(source_col))
        .alias(source_col),
    )


def build_rebalancing_plan(status: DataFrame, current_stations: DataFrame) -> DataFrame:
    """Plan transfers from stations over half full to critically low ones within walking distance.

    The result includes every such pair. Allocation repeats until, for each pair, the donor has no
    surplus left or the receiver is half full. Pairs are prioritized by distance in 100 m bands,
    nearest first, with ties broken by hash.
    """
    stations = _get_latest_stock_levels(status, current_stations).filter(
        (F.col("capacity") > 0) & (F.col(BIKES) >= 0)
    )
    surplus = F.col(BIKES) - integer_divide(F.col("capacity"), 2)
    donors = stations.filter(surplus > 0).select(
        F.col("station_id").alias("from_station_id"),
        surplus.alias("spare"),
        *POSITION_COLUMNS
    )
    receivers = stations.filter(is_critical(BIKES)).select(
        F.col("station_id").alias("to_station_id"),
        (-surplus).alias("need"),
        *POSITION_COLUMNS
    )
    pairs = radius_join(donors, receivers, WALK_RADIUS).select(
        "from_station_id",
        "to_station_id",
        "distance_m",
        "spare",
        "need",
        F.lit(0).alias("moved"),
    )
    is_pending = (F.col("spare") > 0) & (F.col("need") > 0)
    completed = []
    # Ordering by exact distance would make clustered receivers all contend for the same donor,
    # costing one iteration per donor.
    tiebreaker = F.xxhash64("from_station_id", "to_station_id")
    order_by = [F.floor(F.col("distance_m") / _DISTANCE_BAND), tiebreaker]
    is_skewed = _has_skewed_station(stations, pairs)
    while True:
        pairs = materialize(_allocate_transfers(pairs, order_by, is_skewed))
        completed.append(pairs.filter(~is_pending))
        pairs = pairs.filter(is_pending)
        if pairs.isEmpty():
            break
    bikes_moved = F.col("moved").cast("int").alias("bikes_moved")
    return union_all(completed).select(
        "from_station_id", "to_station_id", bikes_moved, "distance_m"
    )


def _has_skewed_station(stations: DataFrame, pairs: DataFrame) -> bool:
    """Return whether any station appears in more pairs than the hot-key threshold."""
    threshold = limit(pairs.sparkSession, HOT_KEY_ROWS)
    endpoints = pairs.select(
        F.explode(F.array("from_station_id", "to_station_id")).alias("station_id")
    )
    hot_keys = (
        endpoints.groupBy("station_id").count().filter(F.col("count") > threshold)
    )
    return stations.count() > threshold and not hot_keys.isEmpty()


def _allocate_transfers(
    pairs: DataFrame, order_by: list[Column], is_skewed: bool
) -> DataFrame:
    """Run one allocation round: receivers request bikes, donors grant them, both in sort order."""

    def allocate(budget_col: str, request_col: str) -> Column:
        return F.greatest(
            F.least(F.col(budget_col) - F.col("before"), request_col), F.lit(0)
        )

    def remaining(budget_col: str) -> Column:
        return F.greatest(F.col(budget_col) - F.col("total"), F.lit(0))

    supply_sums = with_group_sums(
        pairs, "to_station_id", order_by, "spare", split=is_skewed
    )
    requests = supply_sums.withColumn("asked", allocate("need", "spare"))
    request_sums = with_group_sums(
        requests, "from_station_id", order_by, "asked", split=is_skewed
    )
    transfers = request_sums.withColumns(
        {"given": allocate("spare", "asked"), "spare": remaining("spare")}
    )
    transfer_sums = with_group_sums(
        transfers, "to_station_id", order_by, "given", split=is_skewed
    )
    total_moved = F.col("moved") + F.col("given")
    return transfer_sums.withColumns(
        {"need": remaining("need"), "moved": total_moved}
    ).select(*pairs.columns)
