"""Jobs on a lake of a few events, whose results are worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest

from roamlake.operators.spatial import TownIndex
from roamlake.plans import jobs
from roamlake.schemas import DELTA_SCHEMA, EVENT_SCHEMA

# (user, day, latitude): towns Ash, Birch and Cedar lie at latitudes 0, 10 and 20.
VISITS = [
    (1, "2024-01-01", 0.0), (1, "2024-02-15", 10.0), (1, "2024-02-20", 10.0),  # home Ash, now in Birch
    (2, "2024-01-01", 10.0), (2, "2024-03-01", 10.0),  # at home in Birch
    (3, "2024-01-01", 20.0), (3, "2024-01-05", 0.0),  # no home yet, now in Ash
    (4, "2024-01-01", None),  # never located
]


@pytest.fixture(scope="module")
def lake(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = []
    for i, (user, day, latitude) in enumerate(VISITS, 1):
        at = dt.datetime.fromisoformat(day)
        own = dict(event_id=i, user_id=user, event_type="message", time_utc=at, ingested_at=at, latitude=latitude,
                   longitude=None if latitude is None else 0.0)
        rows.append(tuple(own.get(f.name) for f in EVENT_SCHEMA.fields))
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(os.path.join(folder, "geo_events.parquet"))
    towns = [("Ash", 0.0, 0.0, "UTC"), ("Birch", 10.0, 0.0, "Australia/Perth"), ("Cedar", 20.0, 0.0, "UTC")]
    schema = "city string, latitude double, longitude double, timezone string"
    spark.createDataFrame(towns, schema).write.parquet(os.path.join(folder, "geo_cities.parquet"))
    return folder


def test_travellers_away_from_home(spark, lake):
    rows = [tuple(r) for r in jobs.travellers_away_from_home(spark, lake).collect()]
    assert rows == [(1, "Ash", "Birch", dt.datetime(2024, 2, 15), dt.datetime(2024, 2, 20, 8))]


def test_city_resident_counts(spark, lake):
    rows = {tuple(r) for r in jobs.city_resident_counts(spark, lake).collect()}
    assert rows == {("Ash", 1, 1, 1), ("Birch", 1, 2, 0)}


def test_surrogate_keys_are_unique_and_cover_every_row(spark, lake):
    keys = [r["row_key"] for r in jobs.event_surrogate_key(spark, lake).collect()]
    assert len(keys) == len(set(keys)) == len(VISITS)


def test_profile_refresh_looks_up_towns_of_changed_events_only(spark, lake, monkeypatch):
    landed = dt.datetime(2024, 4, 1)
    changes = [(3, 1, None, "delete"), (5, 2, 20.0, "upsert"), (6, 3, None, "delete"), (7, 3, None, "delete")]
    rows = []
    for event, user, latitude, op in changes:
        own = dict(event_id=event, user_id=user, event_type="message", time_utc=dt.datetime(2024, 3, 1), ingested_at=landed,
                   latitude=latitude, longitude=None if latitude is None else 0.0, op=op)
        rows.append(tuple(own.get(f.name) for f in DELTA_SCHEMA.fields))
    spark.createDataFrame(rows, DELTA_SCHEMA).write.parquet(os.path.join(lake, "event_delta.parquet"))
    looked_up, nearest = [], TownIndex.nearest

    def counted(self, df, *args, **kwargs):
        looked_up.append(df.count())
        return nearest(self, df, *args, **kwargs)

    monkeypatch.setattr(TownIndex, "nearest", counted)
    expected = [
        (1, "Birch", "Ash", 2, ["Ash", "Birch"], dt.datetime(2024, 2, 15, 8)),
        (2, "Cedar", "Birch", 2, ["Birch", "Cedar"], dt.datetime(2024, 3, 1)),
    ]
    assert sorted(tuple(r) for r in jobs.user_profile_incremental(spark, lake).collect()) == expected
    # The seven located events of the history, then the one that the landing moved.
    assert looked_up == [7, 1]
    # The profile is published now, and the same landing changes nothing more.
    assert sorted(tuple(r) for r in jobs.user_profile_incremental(spark, lake).collect()) == expected
