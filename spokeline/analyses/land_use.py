"""Built-up area per commune, broken down by building usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import area
from spokeline.functions.labels import parse_labels
from spokeline.functions.numbers import safe_divide, stable_sum
from spokeline.models.buildings import MAIN_USAGES, USAGE_TEXT_COLUMN, usage_columns
from spokeline.models.geography import communes_in_metres
from spokeline.operators.joins import attach_metrics
from spokeline.operators.overlay import intersection_areas
from spokeline.runtime import materialize

# Smaller overlaps are slivers from separately digitized polygons, not buildings spanning a border.
MIN_OVERLAP_M2 = 1.0


def built_area_by_commune(communes: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute building count, built area (total and by usage) and built ratio per commune.

    A building counts in every commune it overlaps by at least `MIN_OVERLAP_M2` and contributes only
    the overlapping area. That area is attributed in full to each of the building's usages. The
    ratio is null for a commune with no geometry.
    """
    projected_communes = materialize(
        communes_in_metres(communes.select("insee", "geometry"))
    )
    overlaps = intersection_areas(buildings, "building_id", projected_communes, "insee")
    overlaps = overlaps.withColumnRenamed("shared_area", "area_m2").filter(
        F.col("area_m2") >= MIN_OVERLAP_M2
    )
    labels = buildings.select(
        "building_id", parse_labels(USAGE_TEXT_COLUMN).alias("labels")
    )
    usage_areas = overlaps.join(labels, "building_id").select(
        "insee", F.col("area_m2").alias("built_area_m2"), *usage_columns(MAIN_USAGES)
    )
    sum_exprs = [stable_sum(name).alias(name) for name in usage_areas.columns[1:]]
    totals = usage_areas.groupBy("insee").agg(
        F.count("*").alias("building_count"), *sum_exprs
    )
    commune_areas = attach_metrics(
        projected_communes.select("insee", area("geometry").alias("land_m2")),
        totals,
        ["insee"],
    )
    return commune_areas.withColumn(
        "built_ratio", safe_divide("built_area_m2", "land_m2")
    ).drop("land_m2")
