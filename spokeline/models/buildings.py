"""Building footprint metrics and usage features."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.geometry import area, centroid, rings
from spokeline.functions.labels import UNKNOWN_LABEL, parse_labels, multi_hot_weight
from spokeline.operators.joins import union_all
from spokeline.runtime import repartition_across_cores

# The footprint layer of the national building register, and its usage column.
BUILDING_LAYER = "batiment_groupe_compile"
USAGE_TEXT_COLUMN = "bdtopo_bat_l_usage_1"

# Maps column suffixes to the usage labels of the national building register.
# Annexes and unknown usages say little about a district, so they are excluded from totals.
MAIN_USAGES = {
    "residentiel": "Résidentiel",
    "commercial": "Commercial et services",
    "industriel": "Industriel",
    "sportif": "Sportif",
    "religieux": "Religieux",
    "indifferencie": "Indifférencié",
    "agricole": "Agricole",
}
STANDARD_USAGES = {**MAIN_USAGES, "annexe": "Annexe", "unknown": UNKNOWN_LABEL}


def union_building_layers(*layers: DataFrame) -> DataFrame:
    """Union the usage and footprint columns of several departments' layers, keeping duplicates."""
    return union_all(layer.select(USAGE_TEXT_COLUMN, "geometry") for layer in layers)


def with_usage(buildings: DataFrame) -> DataFrame:
    """Add each building's `area_m2` and its distinct `labels`."""
    return buildings.withColumns(
        {"area_m2": area("geometry"), "labels": parse_labels(USAGE_TEXT_COLUMN)}
    )


def usage_columns(usages: Mapping[str, str]) -> list[Column]:
    """Return one `usage_` column per usage. A building's full area counts towards each of its labels."""
    return [
        multi_hot_weight("labels", label, "area_m2").alias(f"usage_{suffix}")
        for suffix, label in usages.items()
    ]


def footprint_metrics(buildings: DataFrame) -> DataFrame:
    """Compute the area, centroid, polygon count and hole count of each footprint."""
    polygon_count = F.coalesce(F.array_size("geometry"), F.lit(0))
    ring_count = F.coalesce(F.array_size(rings("geometry")), F.lit(0))
    with_centroids = repartition_across_cores(buildings, "building_id").withColumn(
        "centre", centroid("geometry")
    )
    return with_centroids.select(
        "building_id",
        "numdep",
        area("geometry").alias("area_m2"),
        F.col("centre.x").alias("centroid_x"),
        F.col("centre.y").alias("centroid_y"),
        polygon_count.alias("polygon_count"),
        (ring_count - polygon_count).alias("hole_count"),
    )


def usage_vocabulary(buildings: DataFrame) -> DataFrame:
    """Aggregate building counts and total area per usage label."""
    exploded = with_usage(buildings).withColumn("label", F.explode_outer("labels"))
    return exploded.groupBy("label").agg(
        F.count("*").alias("building_count"),
        F.sum("area_m2").alias("area_m2"),
        F.count_if(F.size("labels") == 1).alias("sole_use_count"),
    )


def encode_usages(buildings: DataFrame) -> DataFrame:
    """Encode area per usage as one column per standard label, plus a sorted map of all labels.

    Labels are free text, so a column for each would let the data widen the schema without bound.
    """
    entries = F.transform(
        F.sort_array("labels"), lambda label: F.struct(label, "area_m2")
    )
    return with_usage(buildings).select(
        "building_id",
        "area_m2",
        *usage_columns(STANDARD_USAGES),
        F.map_from_entries(entries).alias("area_by_label"),
    )
