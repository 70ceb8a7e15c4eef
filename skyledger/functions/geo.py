"""Geometry on a spherical Earth. A point is a struct with ``lat`` and ``lon`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance in km, which is accurate even for points metres apart."""
    lat_term = F.sin(F.radians(b["lat"] - a["lat"]) / 2) ** 2
    lon_term = F.sin(F.radians(b["lon"] - a["lon"]) / 2) ** 2
    haversine = (
        lat_term + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def bearing_degrees(a: Column, b: Column) -> Column:
    """Return the initial great-circle bearing from ``a`` to ``b``, in the range [0, 360)."""
    lat_a = F.radians(a["lat"])
    lat_b = F.radians(b["lat"])
    delta_lon = F.radians(b["lon"] - a["lon"])
    north = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(delta_lon)
    return F.pmod(
        F.degrees(F.atan2(F.sin(delta_lon) * F.cos(lat_b), north)), F.lit(360)
    )


def cartesian_km(point: Column) -> tuple[Column, Column, Column]:
    """Return Earth-centred coordinates, which are continuous at the poles and the antimeridian."""
    lat = F.radians(point["lat"])
    lon = F.radians(point["lon"])
    return (
        EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        EARTH_RADIUS_KM * F.sin(lat),
    )
