"""Distance joins on planar `x` and `y`, implemented as equi-joins on the cells of a square grid.

Each left row is assigned to one cell. Each right row is replicated to every cell within range, so
each pair is produced exactly once. Joins are always sort-merge, never broadcast, because the
planner's size estimates ignore the replication. Rows at the same position are aggregated before the
join wherever the result allows it.

A cell's cost is its left rows times its right rows, a skew that adaptive query execution cannot
detect from byte sizes. Rows are therefore counted per cell first, and skewed cells are salted to
spread them over several tasks.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName
from spokeline.functions.calendar import floor_time
from spokeline.functions.geometry import (
    Box,
    bounds,
    squared_length,
    vertices,
    is_within_distance,
)
from spokeline.operators.joins import join_slots, aggregate_by_slot
from spokeline.operators.tile_sums import SAMPLED_VERTICES, over_points, over_shapes
from spokeline.runtime import (
    HOT_KEY_ROWS,
    limit,
    materialize,
    get_parallelism,
    repartition_across_cores,
)

POSITION_COLUMNS = ("x", "y")

# Cell widths in radii. Narrow cells mean fewer candidates to test, wide cells fewer replicas to
# shuffle: use DENSE when a row has hundreds of matches and SPARSE when it has a handful.
DENSE_CELL_RADII = 1
SPARSE_CELL_RADII = 3

# Testing this many pairs costs about as much as shuffling one row.
_PAIRS_PER_ROW = 16

# Sums are computed in tiles this many radii wide, where most pairs are too far apart to be tested.
_TILE_RADII = 8
_TILE_PAIRS_PER_ROW = 1024


class Spans(NamedTuple):
    """Shuffle settings for a time series: time bucket `length` in microseconds and total `rows`."""

    length: int
    rows: int


def filter_with_position(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null position."""
    return df.filter(F.col("x").isNotNull())


def distinct_positions(df: DataFrame) -> DataFrame:
    """Return the distinct non-null positions."""
    return filter_with_position(df).select(*POSITION_COLUMNS).distinct()


def grid_cell_key(
    x: Column,
    y: Column,
    width: Column | float,
    height: Column | float,
    *layer: ColumnOrName,
) -> Column:
    """Return the key of the cell containing a point. Each value of `layer` has a separate grid."""
    return F.xxhash64(F.floor(x / width), F.floor(y / height), *layer)


def explode_to_cells(
    df: DataFrame,
    box: Box,
    width: Column | float,
    height: Column | float,
    *layer: ColumnOrName,
) -> DataFrame:
    """Replicate each row to every cell that its box intersects, with the cell key in `_reached`."""
    x_indices = F.sequence(F.floor(box.xmin / width), F.floor(box.xmax / width))
    y_indices = F.sequence(F.floor(box.ymin / height), F.floor(box.ymax / height))
    exploded_df = df.withColumn("_column", F.explode(x_indices)).withColumn(
        "_row", F.explode(y_indices)
    )
    return exploded_df.select(
        *df.columns, F.xxhash64("_column", "_row", *layer).alias("_reached")
    )


def cell_join(
    left: DataFrame, right: DataFrame, condition: Column, how: str = "inner"
) -> DataFrame:
    """Sort-merge join where the left `_cell` equals the right `_reached` and `condition` holds."""
    join_condition = (F.col("_cell") == F.col("_reached")) & condition
    return left.join(right.hint("merge"), join_condition, how).drop("_reached")


def _join_keys(same: str | None) -> tuple[list[str], list[str]]:
    return (
        (["_cell", same], ["_reached", f"other_{same}"])
        if same
        else (["_cell"], ["_reached"])
    )


def _find_skewed_cells(
    left: DataFrame,
    right: DataFrame,
    how: str,
    same: str | None,
    pairs_per_row: int = _PAIRS_PER_ROW,
) -> DataFrame | None:
    """Compute the number of salt buckets for the left and right side of each skewed cell.

    The right side is only split for inner joins, where a left row may match in several buckets.
    """
    max_rows = limit(left.sparkSession, HOT_KEY_ROWS)
    left_keys, right_keys = _join_keys(same)
    keys_df = left.select(*left_keys, F.lit(True).alias("_is_row"))
    keys_df = keys_df.union(right.select(*right_keys, F.lit(False)))
    left_count = F.count_if("_is_row")
    right_count = F.count_if(~F.col("_is_row"))
    right_buckets = (
        F.greatest(F.ceil(right_count / max_rows), F.lit(1))
        if how == "inner"
        else F.lit(1)
    )
    cost = left_count * F.greatest(
        right_count / right_buckets / pairs_per_row, F.lit(1)
    )
    left_buckets = F.greatest(F.least(F.ceil(cost / max_rows), left_count), F.lit(1))
    bucket_counts = {"_row_part": left_buckets, "_copy_part": right_buckets}
    cells = keys_df.groupBy(*left_keys).agg(
        *[count.alias(name) for name, count in bucket_counts.items()]
    )
    skewed_cells = cells.filter(F.greatest(*bucket_counts) > 1)
    return aggregate_by_slot(
        skewed_cells, ["_cell"], *[F.max(name).alias(name) for name in bucket_counts]
    )


def _salted_cell_join(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    how: str,
    skewed_cells: DataFrame | None,
    salt: Column,
    same: str | None = None,
) -> DataFrame:
    """Run `cell_join` within each value of `same`, splitting `skewed_cells` by `salt`."""
    return cell_join(
        *_salt_join_keys(left, right, skewed_cells, salt, same), condition, how
    )


def _cell_join_by_span(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    how: str,
    skewed_cells: DataFrame | None,
    time_column: str,
    spans: Spans,
) -> DataFrame:
    """Like `_salted_cell_join` on equal `time_column`, but partitioned by cell and time bucket."""
    spark = left.sparkSession
    num_partitions = max(
        get_parallelism(spark), math.ceil(spans.rows / limit(spark, HOT_KEY_ROWS))
    )
    left, right = _salt_join_keys(
        left, right, skewed_cells, F.struct(*POSITION_COLUMNS), None
    )
    left_hash, right_hash = (
        F.hash(cell, floor_time(time, spans.length))
        for cell, time in _join_keys(time_column)
    )
    # After a plain `repartition`, Spark would shuffle again on the full set of join keys.
    sides = left.repartitionById(num_partitions, left_hash), right.repartitionById(
        num_partitions, right_hash
    )
    return cell_join(
        *sides,
        (F.col(time_column) == F.col(f"other_{time_column}"))
        & (left_hash == right_hash)
        & condition,
        how,
    )


def _salt_join_keys(
    left: DataFrame,
    right: DataFrame,
    skewed_cells: DataFrame | None,
    salt: Column,
    same: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Rehash the cell keys of both sides to include `same` and, for `skewed_cells`, a salt bucket."""

    def salt_side(
        df: DataFrame,
        keys: list[str],
        salt_value: Column,
        split_column: str,
        replica_column: str,
    ) -> DataFrame:
        if skewed_cells is None:
            return df.withColumn(keys[0], F.xxhash64(*keys))
        bucketed_df = join_slots(df, skewed_cells, keys[:1]).fillna(
            1, [split_column, replica_column]
        )
        bucketed_df = bucketed_df.select(
            *df.columns,
            F.pmod(salt_value, F.col(split_column)).alias(split_column),
            F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)).alias(
                replica_column
            ),
        )
        salted_df = bucketed_df.withColumn(
            keys[0], F.xxhash64(*keys, "_row_part", "_copy_part")
        )
        return repartition_across_cores(salted_df.select(*df.columns), keys[0])

    left_keys, right_keys = _join_keys(same)
    left = salt_side(
        left,
        left_keys,
        F.xxhash64(salt, F.spark_partition_id()),
        "_row_part",
        "_copy_part",
    )
    right = salt_side(
        right, right_keys, F.spark_partition_id(), "_copy_part", "_row_part"
    )
    return left, right


def _squared_distance() -> Column:
    return squared_length(F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y"))


def _with_cell_key(df: DataFrame, cell_size: float) -> DataFrame:
    return filter_with_position(df).withColumn(
        "_cell", grid_cell_key(F.col("x"), F.col("y"), cell_size, cell_size)
    )


def _join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    how: str,
    same: str | None,
    at_most: tuple[DataFrame, DataFrame] | None,
    cell_radii: int = SPARSE_CELL_RADII,
    inclusive: bool = True,
    spans: Spans | None = None,
) -> DataFrame:
    """Run the radius join on the rows with a non-null position."""
    cell_size = radius * cell_radii
    extra_keys = [same] if same else []

    def prepare_sides(
        left_df: DataFrame, right_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        replicated_df = explode_to_cells(
            filter_with_position(right_df),
            Box.at(*POSITION_COLUMNS).grown(radius),
            cell_size,
            cell_size,
        )
        renames = {name: f"other_{name}" for name in (*POSITION_COLUMNS, *extra_keys)}
        return _with_cell_key(left_df, cell_size), replicated_df.withColumnsRenamed(
            renames
        )

    condition = (operator.le if inclusive else operator.lt)(
        _squared_distance(), radius**2
    )
    if same:
        # The cell key already includes this column, so this only guards against hash collisions.
        # A range predicate stays out of the join keys, and one 64-bit key sorts much faster than two.
        condition &= F.col(same).between(F.col(f"other_{same}"), F.col(f"other_{same}"))
    skewed_cells = _find_skewed_cells(
        *prepare_sides(*(at_most or (left, right))), how, None if at_most else same
    )
    if spans is not None:
        return _cell_join_by_span(
            *prepare_sides(left, right), condition, how, skewed_cells, same, spans
        )
    return _salted_cell_join(
        *prepare_sides(left, right),
        condition,
        how,
        skewed_cells,
        F.struct(*POSITION_COLUMNS),
        same,
    )


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    how: str = "inner",
    *,
    inclusive: bool = True,
    same: str | None = None,
    spans: Spans | None = None,
    at_most: tuple[DataFrame, DataFrame] | None = None,
    cell_radii: int = SPARSE_CELL_RADII,
) -> DataFrame:
    """Join `left` to the `right` rows within `radius` that also match on column `same`, if given.

    Inner and left joins add the right side's columns, its position as `other_x` and `other_y`, and
    `distance_m`. Semi and anti joins only filter. A null position never matches.

    `at_most` avoids counting two large inputs for skew detection. For each side, it holds all the
    positions that side can have within one value of `same`.

    If `same` is a timestamp, `spans` partitions a cell's rows by time bucket instead of by exact
    timestamp. The result is the same, but rows that arrive clustered by position stay adjacent in
    the shuffle, where their repeated values compress well.
    """
    pairs = _join_within_radius(
        left, right, radius, how, same, at_most, cell_radii, inclusive, spans
    )
    pairs = pairs.drop("_cell")
    if not how.endswith(("semi", "anti")):
        pairs = pairs.withColumn("distance_m", F.sqrt(_squared_distance()))
    if how.endswith(("inner", "semi")):
        return pairs
    return pairs.unionByName(left.filter(F.isnull("x")), allowMissingColumns=True)


def shape_radius_join(
    centres: DataFrame,
    shapes: DataFrame,
    radius: float,
    cell_radii: int = SPARSE_CELL_RADII,
) -> DataFrame:
    """Join distinct `centres` to the shapes whose `geometry` has a point at most `radius` away.

    Each pair is returned once, without the geometry. Cheap prefilters decide nearly all pairs:
    accept if a sampled vertex is in range, reject if the bounding box is out of range. Only the few
    remaining pairs need the exact edge-by-edge test.
    """
    cell_size = radius * cell_radii
    centre_cells = _with_cell_key(centres, cell_size)
    shape_cells = _explode_shapes_to_cells(shapes, radius, cell_size)
    skewed_cells = _find_skewed_cells(centre_cells, shape_cells, "inner", None)
    is_definite_match, is_candidate = _proximity_prefilters(radius)
    candidates = _salted_cell_join(
        centre_cells,
        shape_cells,
        is_candidate,
        "inner",
        skewed_cells,
        F.struct(*POSITION_COLUMNS),
    )
    output_columns = [
        name for name in (*centres.columns, *shapes.columns) if name != "geometry"
    ]
    prefiltered = candidates.select(
        *output_columns, F.when(~is_definite_match, F.col("geometry")).alias("_doubt")
    )
    is_match = F.isnull("_doubt") | is_within_distance(
        F.col("x"), F.col("y"), "_doubt", radius
    )
    # As a filter, the exact test would be pushed into the join and disable its whole-stage codegen.
    return prefiltered.select(
        *output_columns, F.explode(F.when(is_match, F.lit([True])))
    ).select(*output_columns)


def radius_sums(
    centres: DataFrame, points: DataFrame, radius: float, *, inclusive: bool = True
) -> DataFrame:
    """Sum each non-position column of the `points` within `radius` of each distinct centre.

    Uses the same pairs as `radius_join` without materializing them as rows, which pays off when a
    centre has hundreds of matches. Sums are doubles, and 0 for a centre with no matches.
    """
    tile_size = radius * _TILE_RADII
    value_columns = points.drop(*POSITION_COLUMNS).columns
    point_cells = explode_to_cells(
        filter_with_position(points),
        Box.at(*POSITION_COLUMNS).grown(radius),
        tile_size,
        tile_size,
    )
    point_cells = point_cells.withColumnsRenamed(
        {axis: f"other_{axis}" for axis in POSITION_COLUMNS}
    )
    return _tile_sums(
        centres,
        point_cells,
        tile_size,
        value_columns,
        partial(over_points, value_columns, radius, inclusive),
    )


def shape_radius_sums(
    centres: DataFrame, shapes: DataFrame, radius: float
) -> DataFrame:
    """Like `radius_sums`, but sum over the pairs of `shape_radius_join`."""
    tile_size = radius * _TILE_RADII
    value_columns = shapes.drop("geometry").columns
    shape_cells = _explode_shapes_to_cells(shapes, radius, tile_size)
    return _tile_sums(
        centres,
        shape_cells,
        tile_size,
        value_columns,
        partial(over_shapes, value_columns, radius),
    )


def _tile_sums(
    centres: DataFrame,
    replicated_df: DataFrame,
    tile_size: float,
    value_columns: Sequence[str],
    sum_func: Callable,
) -> DataFrame:
    centre_cells = _with_cell_key(centres.select(*POSITION_COLUMNS), tile_size)
    skewed_cells = _find_skewed_cells(
        centre_cells, replicated_df, "inner", None, _TILE_PAIRS_PER_ROW
    )
    centre_cells, replicated_df = _salt_join_keys(
        centre_cells, replicated_df, skewed_cells, F.struct(*POSITION_COLUMNS), None
    )
    tiles = centre_cells.groupBy("_cell").cogroup(replicated_df.groupBy("_reached"))
    schema = ", ".join(
        f"`{name}` double" for name in (*POSITION_COLUMNS, *value_columns)
    )
    partial_sums = tiles.applyInArrow(lambda left, right: sum_func(left, right), schema)
    return partial_sums.groupBy(*POSITION_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in value_columns]
    )


def filter_shapes_near(
    shapes: DataFrame, centres: DataFrame, radius: float
) -> DataFrame:
    """Return the distinct `shapes` within `radius` of any centre, without their `geometry`.

    In each cell within range of a shape, the semi join stops at the first matching centre.
    """
    cell_size = radius * SPARSE_CELL_RADII
    shape_cells = _explode_shapes_to_cells(shapes, radius, cell_size).withColumnRenamed(
        "_reached", "_cell"
    )
    centre_cells = _with_cell_key(
        centres.select(*POSITION_COLUMNS), cell_size
    ).withColumnRenamed("_cell", "_reached")
    is_definite_match, is_candidate = _proximity_prefilters(radius)
    condition = is_candidate & (
        is_definite_match
        | is_within_distance(F.col("x"), F.col("y"), "geometry", radius)
    )
    skewed_cells = _find_skewed_cells(shape_cells, centre_cells, "semi", None)
    matched_shapes = _salted_cell_join(
        shape_cells,
        centre_cells,
        condition,
        "semi",
        skewed_cells,
        F.struct("_x0", "_y0"),
    )
    return matched_shapes.select(*shapes.drop("geometry").columns).distinct()


def _explode_shapes_to_cells(
    shapes: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    return explode_to_cells(
        _summarise_shapes(shapes, radius),
        Box.stored("_").grown(radius),
        cell_size,
        cell_size,
    )


def _proximity_prefilters(radius: float) -> tuple[Column, Column]:
    """Return predicates for a centre being definitely, and possibly, near a summarised shape."""
    x, y = map(F.col, POSITION_COLUMNS)
    first_dist_sq, *other_dists_sq = (
        squared_length(x - F.col(f"_x{i}"), y - F.col(f"_y{i}"))
        for i in range(SAMPLED_VERTICES)
    )
    is_definite_match = reduce(
        operator.or_,
        [dist_sq <= radius**2 for dist_sq in (first_dist_sq, *other_dists_sq)],
    )
    is_box_in_range = Box.stored("_").squared_gap(Box.at(x, y)) <= radius**2
    return is_definite_match, (first_dist_sq <= F.col("_squared_reach")) & (
        (first_dist_sq <= radius**2) | is_box_in_range
    )


def _summarise_shapes(shapes: DataFrame, radius: float) -> DataFrame:
    """Add the bounding box, sampled vertices and a squared distance cutoff from the first vertex."""
    shape_vertices = vertices("geometry")
    box = bounds("geometry")
    sampled_vertices = {
        f"_{axis}{i}": shape_vertices[
            F.floor((F.size(shape_vertices) - 1) * (i / SAMPLED_VERTICES))
        ][axis]
        for i in range(SAMPLED_VERTICES)
        for axis in POSITION_COLUMNS
    }
    summary_columns = {
        **box.columns("_"),
        **sampled_vertices,
        "_squared_reach": F.pow(
            F.hypot(box.xmax - box.xmin, box.ymax - box.ymin) + radius, 2
        ),
    }
    return materialize(
        shapes.filter(F.size("geometry") > 0).withColumns(summary_columns)
    )
