"""Great-circle distances as JVM column expressions.

Two conventions are in use and must not be merged:

* metres on a sphere of radius 6,378,168 m (haversine form of the
  great-circle distance), compared with a strict ``<`` bound;
* kilometres by the spherical law of cosines with radius 6,371 km, compared
  with an inclusive ``<=`` bound.

Both return NULL when any coordinate is NULL; clamping never turns a NULL
into a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius for distances in metres.
EARTH_RADIUS_M = 6378168.0
# Sphere radius for the law-of-cosines distance in kilometres.
EARTH_RADIUS_KM = 6371.0


def _clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi] while keeping NULL as NULL (``least`` would not)."""
    return F.when(c > hi, F.lit(hi)).when(c < lo, F.lit(lo)).otherwise(c)


def great_circle_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                   radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(_clamp(a, 0.0, 1.0)))


def law_of_cosines_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                      radius: float = EARTH_RADIUS_KM) -> Column:
    """Distance in km by the spherical law of cosines, argument clamped."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    c = (F.cos(p1) * F.cos(p2) * F.cos(F.radians(lng2) - F.radians(lng1))
         + F.sin(p1) * F.sin(p2))
    return F.lit(radius) * F.acos(_clamp(c, -1.0, 1.0))


def unit_vector(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    p, l = F.radians(lat), F.radians(lng)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
