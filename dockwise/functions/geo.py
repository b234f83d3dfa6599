"""Great-circle distance and a spatial cell key for proximity joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG).
EARTH_RADIUS_M = 6371008.8


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on a sphere of radius 6,371,008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_cube_cells(lat: Column, lon: Column, radius_m: float) -> list[Column]:
    """Integer cell coordinates of a point's position on the sphere.

    Points are mapped to 3-D coordinates on the sphere; a chord is never longer
    than its arc, so two points within ``radius_m`` along the surface fall in
    the same or adjacent cubes of side ``radius_m``. Pole- and antimeridian-safe.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    r = EARTH_RADIUS_M
    x = F.lit(r) * F.cos(phi) * F.cos(lam)
    y = F.lit(r) * F.cos(phi) * F.sin(lam)
    z = F.lit(r) * F.sin(phi)
    side = float(radius_m) if radius_m > 0 else 1.0
    return [F.floor(v / F.lit(side)).cast("long") for v in (x, y, z)]


def neighbour_offsets() -> list[tuple[int, int, int]]:
    """The 27 cube offsets (including the cube itself)."""
    return [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
