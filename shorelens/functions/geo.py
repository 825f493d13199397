"""Geospatial functions based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The base-32 alphabet of Spark's `conv`, and the corresponding geohash alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"

_DECIMAL_PATTERN = r" *+-?\d++(?:\.\d++)? *+"


def parse_position(latitude: str, longitude: str) -> Column:
    """Parse plain decimals in [-90, 90] and [-180, 180] into `struct<lat, lon>`, or null. Ignores outer spaces."""
    is_well_formed = rf"{latitude} RLIKE r'^{_DECIMAL_PATTERN}\z' AND {longitude} RLIKE r'^{_DECIMAL_PATTERN}\z'"
    return _position(is_well_formed, latitude, longitude)


def parse_geo_point(text: str) -> Column:
    """Parse a `latitude,longitude` string into `struct<lat, lon>`, or null if invalid; see `parse_position`."""
    is_well_formed = rf"{text} RLIKE r'^{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\z'"
    return _position(
        is_well_formed,
        f"substring_index({text}, ',', 1)",
        f"substring_index({text}, ',', -1)",
    )


def format_geo_point(latitude: str, longitude: str) -> Column:
    """Format a `latitude,longitude` string, keeping both parts verbatim."""
    return F.expr(f"concat({latitude}, ',', {longitude})")


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    haversine = (
        f"pow(sin(radians(({other_lat}) - ({lat})) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians(({other_lon}) - ({lon})) / 2), 2)"
    )
    return F.expr(
        f"{2 * EARTH_RADIUS_KM}D * atan2(sqrt({haversine}), sqrt(greatest(1 - ({haversine}), 0)))"
    )


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Return Earth-centred `x`, `y` and `z` columns in km, which are continuous across the poles and antimeridian."""
    return {
        "x": F.expr(f"{EARTH_RADIUS_KM}D * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{EARTH_RADIUS_KM}D * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_KM}D * sin(radians({lat}))"),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def geohash(lat: str, lon: str, length: int) -> Column:
    """Encode a position as a geohash of 1 to 12 characters. Boundary points belong to the cell to the north or east."""
    if not 1 <= length <= 12:
        raise ValueError(f"A geohash has 1 to 12 characters, not {length}")

    def spread_bits(degrees: str, extent: int, n_bits: int) -> str:
        cell_index = f"least(floor({degrees} / {extent / 2**n_bits}D) + {2 ** (n_bits - 1)}, {2**n_bits - 1})"
        # Parsing binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
        return f"CAST(conv(bin({cell_index}), 4, 10) AS bigint)"

    lon_bits = spread_bits(lon, 360, (5 * length + 1) // 2)
    lat_bits = spread_bits(lat, 180, 5 * length // 2)
    morton_code = (
        f"{lon_bits} + 2 * {lat_bits}" if length % 2 else f"2 * {lon_bits} + {lat_bits}"
    )
    return F.expr(
        f"translate(lpad(conv({morton_code}, 10, 32), {length}, '0'), '{_BASE32_DIGITS}', '{_GEOHASH_DIGITS}')"
    )


def _position(is_well_formed: str, latitude: str, longitude: str) -> Column:
    lat = f"try_cast({latitude} AS double)"
    lon = f"try_cast({longitude} AS double)"
    is_valid = f"{is_well_formed} AND abs({lat}) <= 90 AND abs({lon}) <= 180"
    return F.expr(
        f"CASE WHEN {is_valid} THEN named_struct('lat', {lat}, 'lon', {lon}) END"
    )
