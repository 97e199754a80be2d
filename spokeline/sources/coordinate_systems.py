"""PROJJSON definitions of WGS 84 and Lambert-93, using EPSG registry names, codes and values."""

from spokeline.functions.projection import WGS84_SRID, LAMBERT93_SRID


def _build_epsg_entry(name: str, code: int, **properties: object) -> dict:
    return {"name": name, **properties, "id": {"authority": "EPSG", "code": code}}


def _build_coordinate_system(
    subtype: str, unit: str, *axes: tuple[str, str, str]
) -> dict:
    fields = ("name", "abbreviation", "direction")
    return {
        "subtype": subtype,
        "axis": [dict(zip(fields, axis), unit=unit) for axis in axes],
    }


def _build_geographic_crs(
    name: str,
    code: int,
    datum_name: str,
    ellipsoid_name: str,
    inverse_flattening: float,
) -> dict:
    ellipsoid = {
        "name": ellipsoid_name,
        "semi_major_axis": 6378137,
        "inverse_flattening": inverse_flattening,
    }
    axes = ("Geodetic latitude", "Lat", "north"), ("Geodetic longitude", "Lon", "east")
    return _build_epsg_entry(
        name,
        code,
        type="GeographicCRS",
        datum={
            "type": "GeodeticReferenceFrame",
            "name": datum_name,
            "ellipsoid": ellipsoid,
        },
        coordinate_system=_build_coordinate_system("ellipsoidal", "degree", *axes),
    )


_LAMBERT_93 = {
    "name": "Lambert-93",
    "method": _build_epsg_entry("Lambert Conic Conformal (2SP)", 9802),
    "parameters": [
        _build_epsg_entry("Latitude of false origin", 8821, value=46.5, unit="degree"),
        _build_epsg_entry("Longitude of false origin", 8822, value=3, unit="degree"),
        _build_epsg_entry(
            "Latitude of 1st standard parallel", 8823, value=49, unit="degree"
        ),
        _build_epsg_entry(
            "Latitude of 2nd standard parallel", 8824, value=44, unit="degree"
        ),
        _build_epsg_entry("Easting at false origin", 8826, value=700000, unit="metre"),
        _build_epsg_entry(
            "Northing at false origin", 8827, value=6600000, unit="metre"
        ),
    ],
}

PROJJSON = {
    WGS84_SRID: _build_geographic_crs(
        "WGS 84", WGS84_SRID, "World Geodetic System 1984", "WGS 84", 298.257223563
    ),
    LAMBERT93_SRID: _build_epsg_entry(
        "RGF93 v1 / Lambert-93",
        LAMBERT93_SRID,
        type="ProjectedCRS",
        base_crs=_build_geographic_crs(
            "RGF93 v1",
            4171,
            "Reseau Geodesique Francais 1993 v1",
            "GRS 1980",
            298.257222101,
        ),
        conversion=_LAMBERT_93,
        coordinate_system=_build_coordinate_system(
            "Cartesian", "metre", ("Easting", "X", "east"), ("Northing", "Y", "north")
        ),
    ),
}
