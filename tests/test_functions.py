import datetime as dt

import pytest
from pyspark.sql import functions as F

from roamlake.functions import haversine_km, local_time


@pytest.mark.parametrize(
    "p1,p2,km",
    [
        ((0.0, 0.0), (0.0, 0.0), 0.0),
        ((0.0, 0.0), (1.0, 0.0), 111.194927),
        ((0.0, 0.0), (0.0, 180.0), 20015.086796),
        ((0.0, 179.999), (0.0, -179.999), 0.222390),
        ((-33.8688, 151.2093), (-37.8136, 144.9631), 713.427481),
    ],
)
def test_haversine_known_distances(spark, p1, p2, km):
    df = spark.createDataFrame([(*p1, *p2)], "a double, b double, c double, d double")
    got = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert got == pytest.approx(km, abs=1e-6)


def test_haversine_null_and_symmetry(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 0.0), (10.0, 20.0, -5.0, 100.0)], "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert rows[0]["x"] is None
    assert rows[1]["x"] == pytest.approx(rows[1]["y"], rel=1e-12)


def test_local_time_follows_daylight_saving(spark):
    cases = [
        ("2024-01-15 00:00:00", "Australia/Sydney", dt.datetime(2024, 1, 15, 11, 0)),
        ("2024-07-15 00:00:00", "Australia/Sydney", dt.datetime(2024, 7, 15, 10, 0)),
        ("2024-01-15 00:00:00", "Australia/Adelaide", dt.datetime(2024, 1, 15, 10, 30)),
        ("2024-04-06 15:30:00", "Australia/Sydney", dt.datetime(2024, 4, 7, 2, 30)),
        ("2024-04-06 16:30:00", "Australia/Sydney", dt.datetime(2024, 4, 7, 2, 30)),
        ("2024-01-15 00:00:00", None, None),
    ]
    df = spark.createDataFrame([(t, z) for t, z, _ in cases], "t string, z string").select(
        F.col("t").cast("timestamp_ntz").alias("t"), "z"
    )
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = [r[0] for r in df.select(local_time("t", "z")).collect()]
        assert got == [c[2] for c in cases]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
