"""Exact nearest-neighbour distances from points to sites, with no maximum search radius."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.geometry import Box, squared_length
from spokeline.operators.proximity import (
    POSITION_COLUMNS,
    distinct_positions,
    radius_join,
)
from spokeline.runtime import materialize

_FAN_OUT = 8


def nearest_distances(
    points: DataFrame, sites: DataFrame, initial_radius: float
) -> DataFrame:
    """Return `distance_m` to the nearest site per distinct point position; null without sites.

    A radius join resolves the points that have a site within `initial_radius`. A larger radius
    would pair a remote point with a whole city, so the rest search a grid pyramid instead.
    """
    sites = materialize(distinct_positions(sites))
    pairs = radius_join(
        distinct_positions(points), sites, initial_radius, "left", cell_radii=1
    )
    distances = materialize(
        pairs.groupBy(*POSITION_COLUMNS).agg(F.min("distance_m").alias("distance_m"))
    )
    unmatched = distances.filter(F.col("distance_m").isNull()).select(*POSITION_COLUMNS)
    if unmatched.isEmpty() or sites.isEmpty():
        return distances
    return distances.dropna().unionByName(
        _search_pyramid(unmatched, sites, initial_radius)
    )


def _bounding_box_columns(prefix: str) -> list[Column]:
    box = Box(F.min("x"), F.min("y"), F.max("x"), F.max("y"))
    return [bound.alias(name) for name, bound in box.columns(prefix).items()]


def _search_pyramid(points: DataFrame, sites: DataFrame, cell_size: float) -> DataFrame:
    """Find nearest sites by branch and bound, from the coarsest blocks down to individual sites.

    Points are grouped into patches `cell_size` wide. At each level, a patch prunes the blocks whose
    minimum distance exceeds its best upper bound on the distance to a site.
    """
    xmin, ymin, xmax, ymax = sites.agg(*_bounding_box_columns("_")).first()
    top_level = math.ceil(
        math.log(max(xmax - xmin, ymax - ymin, cell_size) / cell_size, _FAN_OUT)
    )

    def block_key(level: Column | int) -> Column:
        width = F.pow(F.lit(float(_FAN_OUT)), level) * cell_size
        column = F.floor((F.col("x") - xmin) / width)
        row = F.floor((F.col("y") - ymin) / width)
        return F.xxhash64(column, row)

    level = F.col("_level")
    pyramid = materialize(
        sites.withColumn("_level", F.explode(F.lit(list(range(top_level + 1)))))
        .groupBy(
            "_level",
            block_key(level + 1).alias("_block"),
            block_key(level).alias("_child"),
        )
        .agg(*_bounding_box_columns("_block_"), F.min_by("y", "x").alias("_western_y"))
    )
    patch_box = Box.stored("_patch_")
    block_box = Box.stored("_block_")
    upper_bound = squared_length(
        F.greatest(patch_box.xmax - block_box.xmin, block_box.xmin - patch_box.xmin),
        F.greatest(
            patch_box.ymax - F.col("_western_y"), F.col("_western_y") - patch_box.ymin
        ),
    )
    best_upper_bound = F.min(upper_bound).over(Window.partitionBy("_patch"))

    # A top-level block is as wide as the extent of all sites, so at most four are collected.
    roots = pyramid.filter(level == top_level).agg(F.collect_set("_child")).first()[0]
    points = points.withColumn("_patch", block_key(0))
    patches = points.groupBy("_patch").agg(*_bounding_box_columns("_patch_"))
    frontier = patches.withColumn("_block", F.explode(F.lit(roots)))
    for child_level in reversed(range(top_level)):
        frontier = (
            frontier.join(pyramid.filter(level == child_level), "_block")
            .withColumn("_reach", best_upper_bound)
            .filter(patch_box.squared_gap(block_box) <= F.col("_reach"))
            .select(*patches.columns, F.col("_child").alias("_block"))
        )

    leaves = sites.select(
        block_key(0).alias("_block"), F.col("x").alias("_x"), F.col("y").alias("_y")
    )
    candidates = frontier.select("_patch", "_block").join(leaves, "_block")
    distance = F.sqrt(
        F.min(squared_length(F.col("x") - F.col("_x"), F.col("y") - F.col("_y")))
    )
    return (
        points.join(candidates, "_patch")
        .groupBy(*POSITION_COLUMNS)
        .agg(distance.alias("distance_m"))
    )
