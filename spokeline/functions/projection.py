"""Conversion between longitude and latitude (EPSG:4326) and Lambert-93 metres (EPSG:2154).

Implements the Lambert conformal conic projection as Spark expressions, using the formulas in
Snyder, "Map Projections: A Working Manual" (1987).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, to_column
from spokeline.functions.geometry import map_vertices, vertex

WGS84_SRID = 4326
LAMBERT93_SRID = 2154

# Lambert-93: GRS80 ellipsoid, standard parallels 44° and 49°, central meridian 3° east.
ECCENTRICITY = 0.0818191910428158
CONE_CONSTANT = 0.7256077650532670
CONE_RADIUS = 11754255.426096
CENTRAL_MERIDIAN = 3.0
POLE_X = 700000.0
POLE_Y = 12655612.049876

_E2 = ECCENTRICITY**2
_LATITUDE_SERIES = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def has_valid_coordinates(
    lon: ColumnOrName = "lon", lat: ColumnOrName = "lat"
) -> Column:
    """Check that both coordinates are finite and the latitude is strictly between -90 and 90."""
    return (F.abs(lon) < float("inf")) & (F.abs(lat) < 90)


def to_metres(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project longitude and latitude to Lambert-93 easting and northing."""
    e_sin_lat = F.sin(F.radians(lat)) * ECCENTRICITY
    ellipsoid_factor = F.pow((1 + e_sin_lat) / (1 - e_sin_lat), ECCENTRICITY / 2)
    radius = (
        F.pow(F.tan(F.radians(45 - lat / 2)) * ellipsoid_factor, CONE_CONSTANT)
        * CONE_RADIUS
    )
    angle = F.radians(lon - CENTRAL_MERIDIAN) * CONE_CONSTANT
    return POLE_X + radius * F.sin(angle), POLE_Y - radius * F.cos(angle)


def to_degrees(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert Lambert-93 easting and northing to longitude and latitude."""
    dx, dy = x - POLE_X, POLE_Y - y
    conformal_lat = F.pi() / 2 - 2 * F.atan(
        F.pow(F.hypot(dx, dy) / CONE_RADIUS, 1 / CONE_CONSTANT)
    )
    latitude = conformal_lat
    for order, coefficient in enumerate(_LATITUDE_SERIES, start=1):
        latitude = latitude + F.sin(conformal_lat * (2 * order)) * coefficient
    return F.degrees(F.atan2(dx, dy) / CONE_CONSTANT) + CENTRAL_MERIDIAN, F.degrees(
        latitude
    )


def reproject(shape: ColumnOrName, source_srid: int, target_srid: int) -> Column:
    """Reproject every vertex of a shape between WGS84 and Lambert-93."""
    if not {source_srid, target_srid} <= {WGS84_SRID, LAMBERT93_SRID}:
        raise ValueError(f"cannot convert EPSG:{source_srid} to EPSG:{target_srid}")
    if source_srid == target_srid:
        return to_column(shape)
    convert = to_metres if target_srid == LAMBERT93_SRID else to_degrees
    return map_vertices(shape, lambda x, y: vertex(*convert(x, y)))


def with_projected_coordinates(df: DataFrame) -> DataFrame:
    """Add `x` and `y` projected from `lon` and `lat`; both are null for invalid coordinates."""
    x, y = to_metres(F.col("lon"), F.col("lat"))
    return df.withColumns(
        {
            "x": F.when(has_valid_coordinates(), x),
            "y": F.when(has_valid_coordinates(), y),
        }
    )


def bbox_to_degrees(spark: SparkSession, bbox: Sequence[float]) -> list[float]:
    """Return the smallest WGS84 box enclosing a Lambert-93 box, both as `xmin, ymin, xmax, ymax`."""
    west, south, east, north = map(float, bbox)
    # Parallels project to arcs around the pole, so an edge's latitude peaks closest to the pole.
    eastings = (west, min(max(POLE_X, west), east), east)
    boundary_points = [
        to_degrees(F.lit(x), F.lit(y)) for x in eastings for y in (south, north)
    ]
    bounds = [
        func(*coords)
        for func in (F.least, F.greatest)
        for coords in zip(*boundary_points)
    ]
    return spark.range(1).select(F.array(*bounds).alias("box")).first()[0]
