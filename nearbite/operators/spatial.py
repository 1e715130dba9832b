"""Radius joins: every (point, place) pair within a distance.

A plain distance predicate plans as a nested-loop join over all pairs.  Here
both sides are mapped to cubes of a 3-D grid laid over the sphere: a point's
unit vector times the sphere radius, divided by the cube side, floored.  The
cube side is at least the search radius, and a chord is never longer than its
arc, so two points within the radius always lie in the same or in adjacent
cubes.  The places are copied into the 27 cubes around their own, the sides
are equi-joined on the cube, and the exact distance filter runs on the
candidates.  Poles and the date line need no special case.

The equi-join is an ordinary shuffle join; adaptive execution broadcasts the
place side when it proves small at run time and splits hot cubes (dense
apartment blocks) when the point side is skewed.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import (EARTH_RADIUS_KM, EARTH_RADIUS_M, great_circle_m,
                             law_of_cosines_km, unit_vector)

# Widen the cube a little beyond the radius so rounding in the exact
# distance can never put a qualifying pair outside the candidate cubes.
_CUBE_SLACK = 1.0 + 1e-6

_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))


def _cube(df: DataFrame, sphere_radius: float, side: float) -> DataFrame:
    x, y, z = unit_vector(F.col("lat"), F.col("lng"))
    scale = sphere_radius / side
    return (df.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
              .withColumn("cx", F.floor(x * scale))
              .withColumn("cy", F.floor(y * scale))
              .withColumn("cz", F.floor(z * scale)))


def candidate_pairs(points: DataFrame, places: DataFrame, point_key: str,
                    place_key: str, sphere_radius: float,
                    radius: float) -> DataFrame:
    """Pairs in the same or adjacent cubes, with both positions.

    ``points`` and ``places`` need ``lat`` and ``lng`` columns; rows with a
    NULL coordinate take part in no pair.  Output columns: ``point_key``,
    ``place_key``, ``lat``, ``lng``, ``place_lat``, ``place_lng``.
    """
    side = radius * _CUBE_SLACK
    left = _cube(points.select(point_key, "lat", "lng"), sphere_radius, side)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                                 F.lit(dz).alias("dz"))
                        for dx, dy, dz in _NEIGHBOURS])
    right = (_cube(places.select(place_key, "lat", "lng"), sphere_radius, side)
             .select(place_key, F.col("lat").alias("place_lat"),
                     F.col("lng").alias("place_lng"), "cx", "cy", "cz",
                     F.explode(offsets).alias("o"))
             .select(place_key, "place_lat", "place_lng",
                     (F.col("cx") + F.col("o.dx")).alias("cx"),
                     (F.col("cy") + F.col("o.dy")).alias("cy"),
                     (F.col("cz") + F.col("o.dz")).alias("cz")))
    return (left.join(right, ["cx", "cy", "cz"])
                .select(point_key, place_key, "lat", "lng", "place_lat",
                        "place_lng"))


def within_metres(points: DataFrame, places: DataFrame, point_key: str,
                  place_key: str, radius_m: float = 3000.0,
                  distance_col: str = "distance_m") -> DataFrame:
    """Pairs strictly closer than ``radius_m`` by great-circle metres."""
    pairs = candidate_pairs(points, places, point_key, place_key,
                            EARTH_RADIUS_M, radius_m)
    dist = great_circle_m(F.col("lat"), F.col("lng"), F.col("place_lat"),
                          F.col("place_lng"))
    return (pairs.select(point_key, place_key, dist.alias(distance_col))
                 .where(F.col(distance_col) < radius_m))


def within_km(points: DataFrame, places: DataFrame, point_key: str,
              place_key: str, radius_km: float = 3.0,
              distance_col: str = "distance_km") -> DataFrame:
    """Pairs at most ``radius_km`` apart by the spherical law of cosines."""
    pairs = candidate_pairs(points, places, point_key, place_key,
                            EARTH_RADIUS_KM, radius_km)
    dist = law_of_cosines_km(F.col("lat"), F.col("lng"), F.col("place_lat"),
                             F.col("place_lng"))
    return (pairs.select(point_key, place_key, dist.alias(distance_col))
                 .where(F.col(distance_col) <= radius_km))
