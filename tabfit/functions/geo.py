"""Geometry on the sphere for catalogue places: validity, haversine distance, unit vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres (IUGG value) used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def valid_place(lat: str = "reclat", lon: str = "reclong") -> Column:
    """Latitude in [-90, 90], longitude in [-180, 180], neither null nor NaN, and not (0, 0)."""
    la, lo = F.col(lat), F.col(lon)
    ok = la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
    ok = ok & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    return F.coalesce(ok & ~((la == 0) & (lo == 0)), F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: str = "reclat", lon: str = "reclong") -> list[Column]:
    """(cos lat cos lon, cos lat sin lon, sin lat) as three columns x, y, z."""
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [
        (F.cos(la) * F.cos(lo)).alias("x"),
        (F.cos(la) * F.sin(lo)).alias("y"),
        F.sin(la).alias("z"),
    ]


def chord_for_arc_km(arc_km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance between points ``arc_km`` apart on the sphere."""
    return 2 * radius * math.sin(arc_km / (2 * radius))
