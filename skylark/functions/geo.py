"""Geographic columns: checked points, great-circle distance and geohash cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylark.functions.core import bind

EARTH_RADIUS_KM = 6371.0088

# Standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# The same, ordered by the three bits that a character takes from one axis, then by the two from the other.
_BY_AXES = "".join(
    GEOHASH_ALPHABET[(high & 4) << 2 | (high & 2) << 1 | high & 1 | (low & 2) << 2 | (low & 1) << 1]
    for high in range(8) for low in range(4)
)

_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_location(location: Column) -> Column:
    """'lat,lon' to struct<lat:double,lon:double>; null when unreadable or out of range."""
    fields = F.when(F.size(F.split(location, ",", -1)) == 2, F.split(location, ",", -1))
    trimmed = F.transform(fields, lambda f: F.regexp_replace(f, "^ +| +$", ""))
    return bind(trimmed, _point_from_fields)


def _point_from_fields(parts: Column) -> Column:
    lat_s, lon_s = F.get(parts, 0), F.get(parts, 1)
    lat, lon = lat_s.try_cast("double"), lon_s.try_cast("double")
    ok = (
        parts.isNotNull()
        & lat_s.rlike(_NUMBER)
        & lon_s.rlike(_NUMBER)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
    return F.when(ok, F.struct(lat.alias("lat"), lon.alias("lon")))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0088 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _part(value: Column, bound: float, bits: int) -> Column:
    """Which of 2**bits equal parts of [-bound, bound) holds the value, counted from 0; values beyond go to the outer ones.

    Parts begin at exact doubles, so a sum that was rounded up into the next part is told by comparing.
    """
    size = 2 * bound / 2**bits
    within = F.greatest(F.lit(-bound), F.least(F.lit(bound), value))
    part = F.floor((within + bound) / size)
    part = F.when(within < part * size - bound, part - 1).otherwise(part)
    return F.least(part, F.lit(2**bits - 1).cast("long"))


def geohash(lat: Column, lon: Column, precision: int = 2) -> Column:
    """Base-32 geohash of a point: the bits of its longitude and latitude in turn, longitude first."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    lon_bits, lat_bits = (5 * precision + 1) // 2, 5 * precision // 2
    axes = (_part(lon, 180.0, lon_bits), lon_bits), (_part(lat, 90.0, lat_bits), lat_bits)
    chars = []
    for k in range(precision):
        (three, left), (two, other) = axes if k % 2 == 0 else axes[::-1]
        high = F.shiftright(three, left - (5 * k + 6) // 2).bitwiseAND(F.lit(7))
        low = F.shiftright(two, other - (5 * k + 5) // 2).bitwiseAND(F.lit(3))
        chars.append(F.substring(F.lit(_BY_AXES), (high * 4 + low + 1).cast("int"), 1))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat(*chars))
