import datetime as dt

import pytest
from pyspark.sql import functions as F

from roamlake.operators import trajectory
from roamlake.plans import jobs, marts
from tests.conftest import data_dir

# Five users' tracks (town, time); user 5 has two events at one instant.
TRACKS = {
    1: [("A", "2024-01-01"), ("A", "2024-01-20"), ("B", "2024-02-01"), ("B", "2024-02-10"), ("C", "2024-03-05"), ("A", "2024-03-10")],
    2: [("A", "2024-01-01"), ("A", "2024-01-28")],
    3: [("A", "2024-01-01"), ("B", "2024-01-27 23:59:59")],
    4: [("A", "2024-01-01"), ("B", "2024-06-01")],
    5: [("B", "2024-01-01"), ("A", "2024-01-01")],
}


def _track(spark):
    rows, eid = [], 0
    for u, evs in TRACKS.items():
        for city, t in evs:
            eid += 1
            rows.append((u, eid, t if " " in t else t + " 00:00:00", city))
    df = spark.createDataFrame(rows, "user_id long, event_id long, t string, city string")
    return df.select(
        "user_id", "event_id", F.col("t").cast("timestamp_ntz").alias("time_utc"), "city",
        F.lit("Australia/Perth").alias("timezone"), F.lit(None).cast("string").alias("city_timezone"),
    )


@pytest.mark.parametrize("block_rows", [1, 2, 3, 10**9])
def test_stays_and_profile(spark, block_rows):
    trk = _track(spark)
    stays = trajectory.city_stays(trk, block_rows)
    days = {}
    for r in stays.orderBy("user_id", "stay_no").collect():
        days.setdefault(r["user_id"], []).append((r["city"], round(r["days"], 6)))
    assert days[1] == [("A", 31.0), ("B", 33.0), ("C", 5.0), ("A", 0.0)]
    assert days[2] == [("A", 27.0)]
    assert days[3] == [("A", round(27 - 1 / 86400, 6)), ("B", 0.0)]
    assert days[4] == [("A", 152.0), ("B", 0.0)]
    assert days[5] == [("B", 0.0), ("A", 0.0)]
    prof = {r["user_id"]: r for r in marts.user_profile_from_track(trk, block_rows=block_rows).collect()}
    assert {u: prof[u]["home_city"] for u in prof} == {1: "B", 2: "A", 3: None, 4: "A", 5: None}
    assert {u: prof[u]["act_city"] for u in prof} == {1: "A", 2: "A", 3: "B", 4: "B", 5: "A"}
    assert prof[1]["travel_array"] == ["A", "B", "C"]
    assert prof[5]["travel_array"] == ["B", "A"]
    assert prof[2]["local_time"] == dt.datetime(2024, 1, 28, 8, 0)
    closed = {r["user_id"]: r["home_city"] for r in marts.user_profile_from_track(trk, include_open_stay=False).collect()}
    assert closed == {1: "B", 2: None, 3: None, 4: "A", 5: None}


def test_blocked_runs_equal_single_block_on_real_data(spark):
    trk = trajectory.track(jobs.events_of(spark, data_dir("sf0.001")), jobs.towns_of(spark, data_dir("sf0.001")))
    a = trajectory.track_runs(trk, block_rows=5).select("event_id", "prev_city", "prev_time_utc", "stay_no")
    b = trajectory.track_runs(trk, block_rows=10**9).select("event_id", "prev_city", "prev_time_utc", "stay_no")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_blocks_stay_near_their_size_with_bursts_and_far_off_dates(spark):
    from roamlake.operators.sequence import with_blocks

    rows = spark.range(5000).selectExpr(
        "1L as user_id", "id as event_id",
        "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, cast(id * 2 as int)) as time_utc",
    ).union(spark.sql("select 1L, -1L, timestamp_ntz'1970-01-02 00:00:00'"))
    sizes = [r["count"] for r in with_blocks(rows, "user_id", "time_utc", 500).groupBy("_blk").count().collect()]
    assert sum(sizes) == 5001 and max(sizes) <= 600


@pytest.mark.parametrize("block_rows", [1, 2, 10**9])
def test_repeated_rows_of_an_event_count_once(spark, block_rows):
    trk = _track(spark)
    once, thrice = (trajectory.city_stays(t, block_rows) for t in (trk, trk.unionByName(trk).unionByName(trk)))
    assert sorted(thrice.collect()) == sorted(once.collect())
