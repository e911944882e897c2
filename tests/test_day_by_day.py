"""Reports on change and presence, on lakes of a few events whose results are worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roamlake.operators import social, trajectory
from roamlake.operators.changes import table_changes
from roamlake.plans import jobs
from roamlake.schemas import CITY_CHANGE_SCHEMA, CITY_SCHEMA, CLIENT_SCHEMA, DELTA_SCHEMA, EVENT_SCHEMA
from roamlake.sources.merge import merge_into_current
from tests.conftest import data_dir

# Ash, Birch and Cedar lie at latitudes 0, 10 and 20; Cedar has no zone.
TOWNS = [
    dict(city_id=1, city="Ash", latitude=0.0, longitude=0.0, timezone="Australia/Sydney"),
    dict(city_id=2, city="Birch", latitude=10.0, longitude=0.0, timezone="Australia/Adelaide"),
    dict(city_id=3, city="Cedar", latitude=20.0, longitude=0.0),
]


def _event(event_id, user_id, at, latitude=None, **more):
    at = dt.datetime.fromisoformat(at)
    own = dict(event_id=event_id, user_id=user_id, event_type="message", time_utc=at, ingested_at=at, latitude=latitude)
    return own | dict(longitude=None if latitude is None else 0.0) | more


def _lake(spark, **tables):
    folder = tempfile.mkdtemp(prefix="run-")
    schemas = {"geo_events": EVENT_SCHEMA, "geo_cities": CITY_SCHEMA, "event_delta": DELTA_SCHEMA, "city_changes": CITY_CHANGE_SCHEMA,
               "event_clients": CLIENT_SCHEMA}
    for name, rows in ({"geo_cities": TOWNS} | tables).items():
        values = [tuple(row.get(f.name) for f in schemas[name].fields) for row in rows]
        spark.createDataFrame(values, schemas[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_home_moves(spark):
    lake = _lake(spark, geo_events=[
        # Long enough in Ash by 15 February only because the next event is in Birch.
        _event(1, 1, "2024-01-01", 0.0), _event(2, 1, "2024-02-15", 10.0),
        # 27 days in Birch to the instant, on the first day of a month: home from that month on.
        _event(3, 1, "2024-02-16", 20.0), _event(4, 1, "2024-03-05", 10.0), _event(5, 1, "2024-04-01", 10.0),
        # Another long stay in the same town is no move, nor is a trip.
        _event(6, 1, "2024-04-02", 0.0), _event(7, 1, "2024-04-03", 10.0), _event(8, 1, "2024-06-30", 10.0),
        # One microsecond short of 27 days.
        _event(9, 2, "2024-01-01", 0.0), _event(10, 2, "2024-01-27 23:59:59.999999", 0.0),
        _event(11, 3, "2024-01-01"),
    ])
    assert _rows(jobs.home_moves(spark, lake)) == [
        (1, dt.date(2024, 2, 1), None, "Ash"), (1, dt.date(2024, 4, 1), "Ash", "Birch"),
    ]


def test_last_home_move_is_the_home_town(spark):
    trk = jobs._track(spark, data_dir("sf0.001"))
    moves = trajectory.home_moves(trk, block_rows=50)
    assert _rows(moves) == _rows(trajectory.home_moves(trk))
    last = moves.groupBy("user_id").agg(F.max_by("home_city", "month").alias("home_city"))
    homes = trajectory.home_city(trajectory.city_stays(trk)).filter("home_city IS NOT NULL").select("user_id", "home_city")
    assert _rows(last) == _rows(homes)


def test_town_dwell_by_hour(spark):
    lake = _lake(spark, geo_events=[
        # From 01:30 to 03:10 in a night in which Sydney's clocks show 02:00 to 03:00 twice.
        _event(1, 1, "2024-04-06 14:30:00", 0.0), _event(2, 1, "2024-04-06 17:10:00", 0.0),
        # Three days in Birch from 10:30 to 10:30, with one unlocated event at 12:45.
        _event(3, 2, "2024-01-10", 10.0), _event(4, 2, "2024-01-11 02:15:00"), _event(5, 2, "2024-01-13", 10.0),
        # Later than the last stay: the user is not present any more.
        _event(6, 2, "2024-01-13 05:00:00"),
        # Cedar has no zone.
        _event(7, 3, "2024-01-10", 20.0),
    ])
    days = {("Birch", hour): (1, 3, 3) for hour in range(24)} | {("Birch", 10): (1, 4, 2), ("Birch", 12): (1, 3, 2)}
    night = {("Ash", 1): (1, 1, 0), ("Ash", 2): (1, 1, 1), ("Ash", 3): (1, 1, 0)}
    found = {(r.city, r.local_hour): (r.users, r.user_hours, r.quiet_hours) for r in jobs.town_dwell_by_hour(spark, lake).collect()}
    assert found == days | night


def test_an_event_elsewhere_in_the_same_hour_is_not_quiet(spark):
    lake = _lake(spark, geo_events=[
        _event(1, 1, "2024-01-10 00:05:00", 0.0), _event(2, 1, "2024-01-10 01:10:00", 10.0), _event(3, 1, "2024-01-10 01:50:00", 0.0),
    ])
    found = {(r.city, r.local_hour): (r.users, r.user_hours, r.quiet_hours) for r in jobs.town_dwell_by_hour(spark, lake).collect()}
    # Ash is at 11:05 to 12:10 and again at 12:50, one hour for both stays; Birch at 11:40 to 12:20.
    assert found == {("Ash", 11): (1, 1, 0), ("Ash", 12): (1, 1, 0), ("Birch", 11): (1, 1, 0), ("Birch", 12): (1, 1, 0)}


def test_table_changes_match_null_keys_and_values(spark):
    schema = "k string, a array<string>, v double, at int"
    before = spark.createDataFrame([(None, ["x", "y"], None, 1), ("b", None, 1.0, 1), ("c", [], 1.0, 1), ("d", None, None, 1)], schema)
    after = spark.createDataFrame([(None, ["y", "x"], None, 2), ("b", None, 1.0, 2), ("c", None, 1.0, 2), ("e", None, None, 2)], schema)
    assert _rows(table_changes(before, after, ["k"], ignored=("at",))) == [(4, 4, 1, 1, 2, 1)]
    assert _rows(table_changes(before.limit(0), after.limit(0), ["k"])) == [(0, 0, 0, 0, 0, 0)]


def test_first_messages(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (4, 5)], "user_left long, user_right long")
    rows = [(2, 1, "message", "2024-01-02"), (1, 2, "message", "2024-01-03"), (1, 3, "reaction", "2024-01-01"), (4, None, "message", "2024-01-01")]
    events = spark.createDataFrame(rows, "user_id long, recipient_id long, event_type string, t string")
    found = social.first_messages(pairs, events.withColumn("time_utc", F.col("t").cast("timestamp_ntz")))
    assert _rows(found) == [(1, 2, dt.datetime(2024, 1, 2)), (1, 3, None), (4, 5, None)]


def test_town_change_impact(spark):
    change = dict(changed_at=dt.datetime(2024, 3, 1), op="upsert", change_id=1)
    events = [_event(1, 1, "2024-01-01", 0.0), _event(2, 1, "2024-01-02", 8.5), _event(3, 2, "2024-01-02", 21.0), _event(4, 2, "2024-01-03")]
    renamed = TOWNS[2] | change | dict(city="Cedar Hill")
    new = dict(city_id=9, city="Dale", latitude=8.0, longitude=0.0) | change | dict(change_id=2)
    zone_only = TOWNS[0] | change | dict(change_id=3, timezone="UTC")
    lake = _lake(spark, geo_events=events, city_changes=[renamed, new, zone_only])
    assert _rows(jobs.town_change_impact(spark, lake)) == [(2, 9, "Birch", "Dale", 1, 1), (3, 3, "Cedar", "Cedar Hill", 1, 1)]
    unchanged = _lake(spark, geo_events=events, city_changes=[])
    assert _rows(jobs.town_change_impact(spark, unchanged)) == []


@pytest.mark.parametrize("block_rows", [1, 40])
def test_towns_so_far_of_busy_users(spark, block_rows):
    trk = jobs._track(spark, data_dir("sf0.001"))
    assert _rows(trajectory.cities_so_far(trk, block_rows)) == _rows(trajectory.cities_so_far(trk))


def test_implausible_moves(spark):
    lake = _lake(spark, geo_events=[
        # Ten degrees of latitude are about 1,112 km: too far for an hour, not for two.
        _event(1, 1, "2024-01-01 00:00", 0.0), _event(2, 1, "2024-01-01 01:00", 10.0), _event(3, 1, "2024-01-01 03:00", 20.0),
        # Two towns at one instant, then the same town again.
        _event(4, 1, "2024-01-01 03:00", 10.0), _event(5, 1, "2024-01-01 03:00", 9.0),
        _event(6, 2, "2024-01-01 00:00", 0.0), _event(7, 2, "2024-01-01 00:30"),
    ])
    found = _rows(jobs.implausible_moves(spark, lake))
    assert [(*row[:4], round(row[4]), row[5]) for row in found] == [
        (2, 1, "Ash", "Birch", 1112, 1.0), (4, 1, "Cedar", "Birch", 1112, 0.0),
    ]


def test_moves_of_busy_users_cross_time_blocks(spark):
    trk = jobs._track(spark, data_dir("sf0.001"))
    whole = trajectory.implausible_moves(trk)
    assert _rows(trajectory.implausible_moves(trk, block_rows=20)) == _rows(whole) != []


def test_registration_cohort_retention(spark):
    lake = _lake(spark, geo_events=[
        # Placed by the last position before the registration, in Birch; back after a year.
        _event(1, 1, "2023-12-31", 0.0), _event(2, 1, "2024-01-01", 10.0),
        _event(3, 1, "2024-01-31", registration_id=1), _event(4, 1, "2024-02-01", 0.0, registration_id=2),
        _event(5, 1, "2025-01-01"),
        # Placed by a later position in the same town; never seen again after February.
        _event(6, 2, "2024-01-05", registration_id=3), _event(7, 2, "2024-02-05", 10.0), _event(8, 2, "2024-02-06"),
        # Without any position, and without a registration.
        _event(9, 3, "2024-01-05", registration_id=4), _event(10, 4, "2024-01-05", 10.0),
    ])
    january = dt.date(2024, 1, 1)
    assert _rows(jobs.registration_cohort_retention(spark, lake)) == [
        (january, "Birch", 0, 2, 2, 1.0), (january, "Birch", 1, 2, 2, 1.0), (january, "Birch", 12, 2, 1, 0.5),
        (january, None, 0, 1, 1, 1.0),
    ]


def test_client_defect_report(spark):
    day = dt.datetime(2024, 1, 1)
    lake = _lake(spark, geo_events=[
        # Landed twice: the first landing counts, when its clock was ahead.
        _event(1, 1, "2024-01-02", 0.0, ingested_at=day), _event(1, 1, "2024-01-02", 0.0, ingested_at=dt.datetime(2024, 1, 3)),
        _event(2, 1, "2024-01-01", 10.0, longitude=None), _event(3, 1, "2024-01-01", float("nan"), timezone="UTC"),
        _event(4, 2, "2024-01-01", 0.0, timezone="UTC"), _event(5, 2, "2024-01-01", 91.0, timezone="UTC"), _event(6, 2, "2024-01-01"),
    ], event_clients=[
        dict(event_id=1, device_id=1, platform="ios", app_version="1.0"), dict(event_id=2, device_id=1, platform="ios", app_version="1.0"),
        dict(event_id=3, device_id=2, platform="ios", app_version="1.0"), dict(event_id=4, device_id=3, platform="ios"),
        dict(event_id=99, device_id=4, platform="web", app_version="1.0"),
    ])
    assert _rows(jobs.client_defect_report(spark, lake)) == [
        ("ios", "1.0", 3, 2, 1, 1, 3), ("ios", None, 1, 1, 0, 0, 1), (None, None, 2, 0, 0, 0, 1),
    ]


def test_channel_town_affinity(spark):
    joined = dict(event_type="subscription", subscription_id=1)
    lake = _lake(spark, geo_events=[
        _event(1, 1, "2024-01-01", 0.0), _event(2, 2, "2024-01-01", 0.0), _event(3, 3, "2024-01-01", 10.0), _event(4, 4, "2024-01-01", 10.0),
        _event(5, 1, "2024-01-02", channel_id=7, **joined), _event(6, 1, "2024-01-03", channel_id=7, **joined),
        _event(7, 5, "2024-01-02", channel_id=7, **joined), _event(8, 5, "2024-01-02", channel_id=8, **joined),
        _event(9, 2, "2024-01-02", channel_id=9, **joined), _event(10, 3, "2024-01-02", channel_id=9, **joined),
    ])
    assert _rows(jobs.channel_town_affinity(spark, lake)) == [
        (7, "Ash", 1, 1.0, 0.5, 2.0), (9, "Ash", 1, 0.5, 0.5, 1.0), (9, "Birch", 1, 0.5, 0.5, 1.0),
    ]


def test_town_message_flows(spark):
    lake = _lake(spark, geo_events=[
        _event(1, 1, "2024-01-01 00:00", 0.0, recipient_id=2), _event(2, 2, "2024-01-01 01:00", 0.005),
        # At one instant the recipient's own event counts, whatever its id, and of two the larger one.
        _event(3, 1, "2024-01-01 01:00", 0.0, recipient_id=2), _event(4, 2, "2024-01-01 02:00", 0.0), _event(6, 2, "2024-01-01 02:00", 10.0),
        _event(5, 1, "2024-01-01 02:00", 0.0, recipient_id=2),
        # To oneself, to nobody, and from nowhere.
        _event(7, 1, "2024-01-02", 0.0, recipient_id=1), _event(8, 1, "2024-01-02", 0.0), _event(9, 1, "2024-01-02", recipient_id=2),
    ])
    assert _rows(jobs.town_message_flows(spark, lake)) == [
        ("Ash", "Ash", 1, 1, 1), ("Ash", "Birch", 1, 1, 0), ("Ash", None, 1, 1, 0),
    ]


def test_friend_suggestion_list(spark):
    joined = dict(event_type="subscription", subscription_id=1)
    members = [_event(100 * c + u, u, "2024-01-01", channel_id=c, **joined) for c, u in [(7, u) for u in range(1, 14)] + [(8, 1), (8, 13)]]
    # All 13 are close together; 1 and 12 know the same person, who has no events.
    places = [_event(u, u, "2024-01-02", u / 10_000, recipient_id=99 if u in (1, 12) else None) for u in range(1, 14)]
    lake = _lake(spark, geo_events=members + places)
    for _ in range(2):
        found = [row[:5] for row in _rows(jobs.friend_suggestion_list(spark, lake).filter("user_id = 1").orderBy("rank"))]
        assert sorted(found, key=lambda row: row[1]) == [
            (1, 1, 12, 1, 1), (1, 2, 13, 0, 2), *[(1, rank, rank - 1, 0, 1) for rank in range(3, 11)],
        ]


def test_events_that_a_landing_does_not_name_are_not_shuffled(spark, tmp_path):
    # Event 1 is changed, 2 deleted, 3 left alone and 4 new.
    def feed(rows, op=None):
        columns = [F.col(f.name) if f.name in ("event_id", "user_id") else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in EVENT_SCHEMA.fields if f.name != "ingested_at"]
        df = spark.createDataFrame(rows, "event_id long, user_id long, day int, op string")
        return df.select(*columns, F.make_timestamp_ntz(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("ingested_at"), "op")

    feed([(1, 10, 1, None), (2, 10, 1, None), (3, 10, 1, None)]).drop("op").write.parquet(str(tmp_path / "current"))
    current = spark.read.parquet(str(tmp_path / "current"))
    delta = feed([(1, 11, 2, "upsert"), (2, 10, 2, "delete"), (4, 12, 2, "upsert")])
    for max_ids in (2, 3):
        merged = merge_into_current(current, delta, max_ids)
        assert sorted((r["event_id"], r["user_id"]) for r in merged.collect()) == [(1, 11), (3, 10), (4, 12)]
    kept = merged._jdf.queryExecution().optimizedPlan().toString()
    assert kept.index("LeftAnti") < kept.index("Window")
