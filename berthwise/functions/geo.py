"""Positions on the globe, taken as a sphere; distances are in nautical miles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_NM = 3440.065


def on_globe(latitude: Column, longitude: Column) -> Column:
    """True for coordinates that exist."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_nm(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The shortest way over the sphere between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_NM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def space_point(latitude: Column, longitude: Column) -> dict[str, Column]:
    """``x``, ``y`` and ``z`` in nautical miles from the globe's centre: near each other wherever positions are, at
    the poles and the 180th meridian too."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {
        "x": EARTH_RADIUS_NM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_NM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_NM * F.sin(lat),
    }
