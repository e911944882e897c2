import math
import random

import numpy as np
from pyspark.sql import functions as F

from roamlake.operators.spatial import TownIndex, box_matches, fill_positions, pairs_within_radius

TOWNS = [("A", 0.0, 0.0, "Australia/Perth"), ("B", 0.0, 0.008, "Australia/Perth"), ("C", 1.0, 1.0, None)]


def _cities(spark, towns=TOWNS):
    return spark.createDataFrame(towns, "city string, latitude double, longitude double, timezone string")


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    x = min(x, 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def test_nearest_and_box_cases(spark):
    ev = spark.createDataFrame(
        [(1, 0.0, 0.001), (2, 0.0, 0.004), (3, 0.01, 0.0), (4, 0.9, 0.9), (5, None, None), (6, float("nan"), 1.0)],
        "event_id long, latitude double, longitude double",
    )
    near = {r["event_id"]: r["city"] for r in TownIndex(_cities(spark)).nearest(ev).collect()}
    assert near == {1: "A", 2: "A", 3: "A", 4: "C", 5: None, 6: None}
    box = {}
    for r in box_matches(ev, _cities(spark)).collect():
        box.setdefault(r["event_id"], set()).add(r["city"])
    assert box == {1: {"A", "B"}, 2: {"A", "B"}, 3: {None}, 4: {None}, 5: {None}, 6: {None}}


def test_nearest_equals_brute_force(spark):
    rnd = random.Random(7)
    towns = [(f"T{i:03d}", rnd.uniform(-44, -10), rnd.uniform(113, 154), None) for i in range(60)]
    towns.append(("T-dup-a", -30.0, 140.0, None))
    towns.append(("T-dup-b", -30.0, 140.0, None))  # same centre: the lower name must win
    pts = [(i, rnd.uniform(-60, 10), rnd.uniform(100, 170)) for i in range(400)]
    pts += [(1000, -30.0, 140.0), (1001, 89.9, 0.0), (1002, -89.9, 179.99), (1003, 0.0, -179.99), (1004, 0.0, 0.0)]
    ev = spark.createDataFrame(pts, "event_id long, latitude double, longitude double")
    got = {r["event_id"]: (r["city"], r["distance_km"]) for r in TownIndex(_cities(spark, towns)).nearest(ev).collect()}
    for i, la, lo in pts:
        best = min((_hav(la, lo, t[1], t[2]), t[0]) for t in towns)
        assert got[i][0] == best[1]
        assert abs(got[i][1] - best[0]) < 1e-6


def test_many_towns_equal_brute_force_in_both_joins(spark):
    draw = np.random.default_rng(3)
    lat, lon = draw.uniform(-44, -10, 5000), draw.uniform(113, 154, 5000)
    towns = [(f"T{i:04d}", float(a), float(b), None) for i, (a, b) in enumerate(zip(lat, lon, strict=True))]
    # Most points share one cell; some lie far out, beyond a pole or the date line.
    points = [(i, -33.0 + i / 1e5, 151.0) for i in range(300)]
    points += [(1000 + i, float(a), float(b)) for i, (a, b) in enumerate(draw.uniform((-90, -180), (90, 180), (300, 2)))]
    points += [(2000, 95.0, 10.0), (2001, -30.0, 190.0), (2002, 90.0, 0.0), (2003, None, None), (2004, None, 1.0)]
    events = spark.createDataFrame(points, "event_id long, latitude double, longitude double")
    want = {}
    for i, a, b in points:
        if a is not None and b is not None:
            p, q = np.radians(a), np.radians(lat)
            x = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(np.radians(lon - b) / 2) ** 2
            want[i] = towns[int(np.argmin(x))][0]
    for limit in (10**9, 0):
        found = TownIndex(_cities(spark, towns), max_broadcast=limit).nearest(events).collect()
        assert len(found) == len(points)
        assert {r["event_id"]: r["city"] for r in found if r["city"]} == want


def test_no_towns(spark):
    events = spark.createDataFrame([(1, 0.0, 0.0)], "event_id long, latitude double, longitude double")
    assert TownIndex(_cities(spark, [])).nearest(events).collect() == [(1, 0.0, 0.0, None, None, None)]


def test_pairs_within_radius_equals_brute_force(spark):
    rnd = random.Random(11)
    pts = []
    for i in range(300):
        base = rnd.choice([(-33.0, 151.0), (89.995, 0.0), (0.0, 179.9995), (-89.999, 45.0)])
        pts.append((i, base[0] + rnd.uniform(-0.01, 0.01), ((base[1] + rnd.uniform(-0.01, 0.01) + 180) % 360) - 180))
    pts.append((500, -33.0, 151.0))
    pts.append((501, -33.0, 151.0))  # identical points are at distance 0
    pos = spark.createDataFrame(pts, "user_id long, latitude double, longitude double")
    got = {(r[0], r[1]) for r in pairs_within_radius(pos, 1.0).collect()}
    want = {
        (a[0], b[0])
        for a in pts
        for b in pts
        if a[0] < b[0] and _hav(a[1], a[2], b[1], b[2]) <= 1.0
    }
    assert got == want
    assert (500, 501) in got
    probe = spark.createDataFrame([(k,) for k in (0, 5, 7, 500, 501)], "user_id long")
    probed = {(r[0], r[1]) for r in pairs_within_radius(pos, 1.0, probe=probe).collect()}
    assert probed == {p for p in want if p[0] in (0, 5, 7, 500, 501) or p[1] in (0, 5, 7, 500, 501)}
    crowded = [(r[0], r[1]) for r in pairs_within_radius(pos, 1.0, bucket_points=7).collect()]
    assert len(crowded) == len(want) and set(crowded) == want
    grouped = pos.withColumn("club", F.explode(F.array(F.col("user_id") % 3, F.col("user_id") % 5 + 10, F.lit(None))))
    shared = [(r[0], r[1]) for r in pairs_within_radius(grouped, 1.0, group="club", bucket_points=7).collect()]
    expected = {(a, b) for a, b in want if a % 3 == b % 3 or a % 5 == b % 5}
    assert len(shared) == len(expected) and set(shared) == expected


def test_fill_positions_cases(spark):
    rows = [
        (1, 10, "2024-01-01 00:00:00", None, None),
        (2, 10, "2024-01-02 00:00:00", 1.0, 2.0),
        (3, 10, "2024-01-03 00:00:00", None, None),
        (4, 10, "2024-01-03 00:00:00", 3.0, 4.0),
        (5, 10, "2024-01-04 00:00:00", float("nan"), 5.0),
        (6, 20, "2024-01-01 00:00:00", None, None),
    ]
    ev = spark.createDataFrame(rows, "event_id long, user_id long, t string, latitude double, longitude double").select(
        "event_id", "user_id", F.col("t").cast("timestamp_ntz").alias("time_utc"), "latitude", "longitude"
    )
    for block_rows in (1, 2, 10**9):
        got = {r["event_id"]: (r["latitude"], r["longitude"], r["filled"]) for r in fill_positions(ev, block_rows).collect()}
        assert got == {
            1: (1.0, 2.0, True),
            2: (1.0, 2.0, False),
            3: (1.0, 2.0, True),
            4: (3.0, 4.0, False),
            5: (3.0, 4.0, True),
            6: (None, None, False),
        }
