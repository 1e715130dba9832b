"""The grid radius join returns exactly the pairs a full distance scan returns."""

from __future__ import annotations

import numpy as np
import pytest

from nearbite.operators.spatial import within_km, within_metres

# Clusters around ordinary places, a pole, both sides of the date line and the
# (0, 0) placeholder.
CENTRES = [(37.56, 126.98), (89.995, 10.0), (-89.99, -120.0), (0.0, 179.999),
           (0.0, -179.999), (0.0, 0.0), (60.0, 30.0)]


def _points(rng, n, prefix):
    rows = []
    for i in range(n):
        lat0, lng0 = CENTRES[i % len(CENTRES)]
        lat = float(np.clip(lat0 + rng.normal(0, 0.02), -90, 90))
        lng = float(((lng0 + rng.normal(0, 0.03)) + 180) % 360 - 180)
        rows.append((prefix + i, lat, lng))
    rows.append((prefix + n, None, None))
    rows.append((prefix + n + 1, rows[0][1], rows[0][2]))
    return rows


def _haversine_m(a, b, r=6378168.0):
    p1, p2 = np.radians(a[0]), np.radians(b[0])
    dl = np.radians(b[1]) - np.radians(a[1])
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * r * np.arcsin(np.sqrt(min(1.0, h)))


def _cosines_km(a, b, r=6371.0):
    p1, p2 = np.radians(a[0]), np.radians(b[0])
    c = (np.cos(p1) * np.cos(p2) * np.cos(np.radians(b[1]) - np.radians(a[1]))
         + np.sin(p1) * np.sin(p2))
    return r * np.arccos(np.clip(c, -1, 1))


@pytest.fixture(scope="module")
def sides(spark):
    rng = np.random.default_rng(7)
    users = _points(rng, 300, 1000)
    places = _points(rng, 120, 5000)
    u = spark.createDataFrame(users, "user_id long, lat double, lng double")
    p = spark.createDataFrame(places, "restaurant_id long, lat double, lng double")
    return users, places, u, p


def _brute(users, places, dist, keep):
    out = set()
    for uid, ulat, ulng in users:
        for pid, plat, plng in places:
            if None in (ulat, ulng, plat, plng):
                continue
            if keep(dist((ulat, ulng), (plat, plng))):
                out.add((uid, pid))
    return out


@pytest.mark.parametrize("radius", [3000.0, 1500.0, 8000.0])
def test_metres_grid_equals_scan(sides, radius):
    users, places, u, p = sides
    got = {(r.user_id, r.restaurant_id)
           for r in within_metres(u, p, "user_id", "restaurant_id", radius).collect()}
    want = _brute(users, places, _haversine_m, lambda d: d < radius)
    assert want, "the fixture should produce pairs"
    assert got == want


def test_km_grid_equals_scan(sides):
    users, places, u, p = sides
    got = {(r.user_id, r.restaurant_id)
           for r in within_km(u, p, "user_id", "restaurant_id", 3.0).collect()}
    want = _brute(users, places, _cosines_km, lambda d: d <= 3.0)
    assert got == want


def test_identical_points_have_zero_distance(spark):
    u = spark.createDataFrame([(1, 10.0, 20.0)], "user_id long, lat double, lng double")
    p = spark.createDataFrame([(2, 10.0, 20.0)], "restaurant_id long, lat double, lng double")
    [m] = within_metres(u, p, "user_id", "restaurant_id").collect()
    [k] = within_km(u, p, "user_id", "restaurant_id").collect()
    assert m.distance_m == 0.0
    assert k.distance_km == pytest.approx(0.0, abs=1e-4)
