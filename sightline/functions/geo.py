"""Point validity, grid cells and distances on coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def valid_point(lat: Column | str = "decimalLatitude", lon: Column | str = "decimalLongitude") -> Column:
    """Both coordinates present, not NaN and inside [-90, 90] x [-180, 180]."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.coalesce(
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0),
        F.lit(False),
    )


def has_coordinates(lat: Column | str = "decimalLatitude", lon: Column | str = "decimalLongitude") -> Column:
    """Both coordinates present and not NaN (no range check)."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.coalesce(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))


def not_nan(c: Column | str) -> Column:
    """The value, with NaN turned into null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def grid_cell(c: Column | str, size: float = 0.01) -> Column:
    """Integer index of the grid cell of width ``size`` degrees holding the coordinate."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(size)).cast("bigint")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
