"""Population coverage of the station network. All inputs except `status` come from staging."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokeline.functions.calendar import HOUR, elapsed_micros, floor_time, add_micros
from spokeline.functions.geometry import squared_length
from spokeline.functions.indicators import can_rent, population_per_dock
from spokeline.functions.numbers import count_or_zero, safe_divide, stable_sum
from spokeline.functions.projection import (
    has_valid_coordinates,
    with_projected_coordinates,
)
from spokeline.models import BIKES, WALK_RADIUS
from spokeline.models.geography import (
    LON_LAT,
    area_code,
    aggregate_population_by_position,
    with_commune,
    with_nearby_population,
)
from spokeline.models.hourly import hour_slot
from spokeline.models.staging import deduplicate_snapshots
from spokeline.operators.containment import point_in_polygon_join
from spokeline.operators.joins import attach_metrics, lookup_join
from spokeline.operators.nearest import nearest_distances
from spokeline.operators.proximity import (
    DENSE_CELL_RADII,
    POSITION_COLUMNS,
    distinct_positions,
    radius_join,
    filter_shapes_near,
)
from spokeline.runtime import materialize, create_small_df

_HOURS_PER_MASK = 64


def _distinct_station_positions(current_stations: DataFrame) -> DataFrame:
    return distinct_positions(with_projected_coordinates(current_stations))


def rank_stations_by_population_per_dock(
    current_stations: DataFrame, points: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` stations by population within walking distance per dock, ranked from 1."""
    pressure_col = "local_population_per_bike"
    stations = with_nearby_population(
        current_stations.filter(F.col("capacity") > 0), points
    ).select(
        "station_id",
        F.col("name").alias("station_name"),
        "capacity",
        "population_500m",
        population_per_dock("population_500m").alias(pressure_col),
    )
    top_stations = (
        stations.dropna(subset=pressure_col)
        .orderBy(F.desc(pressure_col), "station_id")
        .limit(top_n)
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct((-F.col(pressure_col)).alias("order"), "*"))
    )
    ranked = top_stations.agg(sorted_rows.alias("podium")).select(
        F.posexplode("podium")
    )
    return ranked.select((F.col("pos") + 1).alias("pressure_rank"), "col.*").drop(
        "order"
    )


def filter_buildings_near_stations(
    buildings: DataFrame, current_stations: DataFrame
) -> DataFrame:
    """Return buildings at least partly within walking distance of a station, without geometry."""
    return filter_shapes_near(
        buildings, _distinct_station_positions(current_stations), WALK_RADIUS
    )


def reconcile_commune_population(
    communes: DataFrame, declared_population: DataFrame, points: DataFrame
) -> DataFrame:
    """Compare each commune's declared population with the total of the lon/lat `points` in it."""
    matched_points = point_in_polygon_join(
        points, communes.select("insee", "geometry"), LON_LAT, "insee", "inner"
    )
    point_totals = matched_points.groupBy("insee").agg(
        F.count("*").alias("point_count"),
        stable_sum("population").alias("point_population"),
    )
    declared_by_commune = declared_population.groupBy("nomcom").agg(
        F.count("*").alias("declared_rows"),
        F.max("population").alias("declared_population"),
    )
    joined = attach_metrics(communes, point_totals, ["insee"]).join(
        declared_by_commune, "nomcom", "left"
    )
    return joined.select(
        "insee",
        "nomcom",
        "point_count",
        "point_population",
        count_or_zero("declared_rows").alias("declared_rows"),
        "declared_population",
        safe_divide("point_population", "declared_population").alias(
            "population_ratio"
        ),
    )


def commune_coverage(
    points: DataFrame, current_stations: DataFrame, communes: DataFrame
) -> DataFrame:
    """Compute population coverage and nearest-station distance per commune from lon/lat `points`."""
    populated_points = points.filter(
        has_valid_coordinates() & (F.col("population") > 0)
    )
    projected_points = with_projected_coordinates(
        populated_points.select(*LON_LAT, "population")
    )
    distances = nearest_distances(
        projected_points, with_projected_coordinates(current_stations), 2 * WALK_RADIUS
    )
    distance = F.col("distance_m")
    population = F.col("population")
    covered_population = stable_sum(
        F.when(distance <= WALK_RADIUS, population).otherwise(0.0)
    )
    return (
        lookup_join(
            with_commune(projected_points, communes),
            materialize(distances),
            POSITION_COLUMNS,
            how="inner",
        )
        .groupBy(area_code("commune_code").alias("commune_code"))
        .agg(
            stable_sum(population).alias("population"),
            covered_population.alias("covered_population"),
            (covered_population / stable_sum(population)).alias("covered_share"),
            (F.sum(distance * population) / stable_sum(population)).alias(
                "mean_distance_m"
            ),
            F.max(distance).alias("max_distance_m"),
        )
    )


def hourly_unserved_population(
    status: DataFrame, current_stations: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute the hourly population that lives near a station but has no stocked station nearby.

    A station is stocked in an hour if it is valid and can rent in at least half of its snapshots.
    To avoid a spatial join per hour, each station's stocked hours are encoded as a bitmask. Each
    population point takes the bitwise OR of the nearby masks, and population is summed per distinct
    mask before the bits are expanded back into hours.
    """
    stations = with_projected_coordinates(current_stations).select(
        "station_id", "current_validity", *POSITION_COLUMNS
    )
    is_stocked = F.col("current_validity") & F.col("mostly_rentable")
    station_hours = materialize(
        deduplicate_snapshots(status, BIKES, "is_renting")
        .groupBy("station_id", hour_slot())
        .agg((2 * F.count_if(can_rent()) >= F.count("*")).alias("mostly_rentable"))
        .join(stations, "station_id", "left")
        .select("hour_slot", *POSITION_COLUMNS, is_stocked.alias("is_stocked"))
    )
    block_start = floor_time("hour_slot", _HOURS_PER_MASK * HOUR)
    bit_index = (elapsed_micros(block_start, "hour_slot") / HOUR).cast("int")
    hour_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    stocked_hours = station_hours.filter("is_stocked").select(
        *POSITION_COLUMNS, F.unix_micros(block_start), hour_bit
    )
    # Give every station a mask in every time block, so nearby points also appear in every block.
    all_blocks = F.lit(
        station_hours.agg(F.collect_set(F.unix_micros(block_start))).first()[0]
    ).cast("array<long>")
    masks = (
        stations.select(
            *POSITION_COLUMNS,
            F.explode(all_blocks).alias("block"),
            F.lit(0).alias("bit")
        )
        .union(stocked_hours)
        .groupBy(*POSITION_COLUMNS, F.timestamp_micros("block").alias("block"))
        .agg(F.bit_or("bit").alias("mask"))
    )
    unserved_population = F.when(
        F.getbit("mask", "bit") == 0, F.col("population")
    ).otherwise(0.0)
    hourly_population = (
        radius_join(aggregate_population_by_position(points), masks, WALK_RADIUS)
        .groupBy(*POSITION_COLUMNS, "population", "block")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("block", "mask")
        .agg(stable_sum("population").alias("population"))
        .withColumn("bit", F.explode(F.lit(list(range(_HOURS_PER_MASK)))))
        .groupBy(add_micros("block", F.col("bit") * HOUR).alias("hour_slot"))
        .agg(
            stable_sum("population").alias("covered_population"),
            stable_sum(unserved_population).alias("population_without_bikes"),
        )
    )
    stocked_counts = station_hours.groupBy("hour_slot").agg(
        F.count_if("is_stocked").alias("stocked_stations")
    )
    return attach_metrics(stocked_counts, hourly_population, ["hour_slot"])


def _is_within_radius(centre: Row, radius: float) -> Column:
    return (
        squared_length(F.col("x") - centre["x"], F.col("y") - centre["y"]) <= radius**2
    )


def select_new_station_sites(
    cells: DataFrame,
    points: DataFrame,
    current_stations: DataFrame,
    num_sites: int = 10,
) -> DataFrame:
    """Greedily select the grid cells that cover the most unserved population.

    All cells are scored once up front. Selecting a cell only affects scores within twice the
    walking radius, so only those are recomputed.
    """

    def score_cells(candidates: DataFrame, demand_points: DataFrame) -> DataFrame:
        pairs = radius_join(
            candidates, demand_points, WALK_RADIUS, cell_radii=DENSE_CELL_RADII
        )
        agg_exprs = stable_sum("population").alias("gain"), F.sum("points").alias(
            "points"
        )
        return pairs.groupBy("id", *POSITION_COLUMNS).agg(*agg_exprs)

    populated_points = aggregate_population_by_position(
        points.filter(F.col("population") > 0)
    )
    unserved = materialize(
        radius_join(
            populated_points,
            _distinct_station_positions(current_stations),
            WALK_RADIUS,
            "anti",
        )
    )
    base_scores = materialize(score_cells(cells, unserved))
    updated_scores = base_scores.limit(0)
    selected = []
    while len(selected) < num_sites:
        if selected:
            unserved = unserved.filter(~_is_within_radius(selected[-1], WALK_RADIUS))
            is_affected = _is_within_radius(selected[-1], 2 * WALK_RADIUS + 1)
            nearby_unserved = unserved.filter(
                _is_within_radius(selected[-1], 3 * WALK_RADIUS + 2)
            )
            rescored = score_cells(cells.filter(is_affected), nearby_unserved)
            base_scores = base_scores.filter(~is_affected)
            updated_scores = materialize(
                updated_scores.filter(~is_affected).union(rescored)
            )
        best_cell = (
            base_scores.union(updated_scores).orderBy(F.desc("gain"), "id").first()
        )
        if best_cell is None:
            break
        selected.append(best_cell)
    return create_small_df(
        cells.sparkSession,
        [
            (rank, cell["id"], cell["gain"], cell["points"])
            for rank, cell in enumerate(selected, 1)
        ],
        "pick_order int, cell_id long, gained_population double, gained_points long",
    )
