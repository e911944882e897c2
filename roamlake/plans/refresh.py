"""The daily refresh of the three marts, the next day's whole run, and the incremental profile refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.operators import trajectory, zones
from roamlake.operators.changes import table_changes
from roamlake.operators.sequence import broadcast_if_few
from roamlake.operators.spatial import TownIndex
from roamlake.plans import marts
from roamlake.schemas import EVENT_COLUMNS
from roamlake.session import cut_lineage
from roamlake.sources.dedup import latest_per_event
from roamlake.sources.merge import MAX_BROADCAST_IDS, merge_city_changes, merge_event_delta, merge_into_current
from roamlake.sources.sinks import new_version, publish
from roamlake.sources.tables import read_cities, read_city_changes, read_delta, read_events, table_path

# Where each mart lives under the lake root.
MART_PATHS = {
    "user_profile": "processed/user_profile",
    "zone_events": "processed/zone",
    "friend_recommendation": "analysis/friend_recommendation",
}


# What identifies a row of each mart.
MART_KEYS = {
    "user_profile": ["user_id"],
    "zone_events": ["month", "week", "zone_id"],
    "friend_recommendation": ["user_left", "user_right"],
}


def rebuild_marts(events: DataFrame, cities: DataFrame, out_root: str, processed_at=None) -> dict[str, str]:
    """Build and publish the three marts of deduplicated events; return the folder of each.

    The events with their nearest towns are written once to the shared
    checkpoint folder and read back by all three marts, which cuts the
    lineage (a lost executor recomputes from that table, not from the raw
    feed).  Each mart is published as a new version only after it is fully
    written; the recommendation mart goes last, after the other two succeeded.
    A rerun publishes new versions, so nothing is appended and a stopped run
    leaves the previous marts current.
    """
    towns = TownIndex(cities)
    return publish_marts(cut_lineage(in_towns(events, towns), "events"), towns, out_root, processed_at)


def in_towns(events: DataFrame, towns: TownIndex) -> DataFrame:
    """Events with what the marts need of their nearest town: its name and time zone."""
    return towns.nearest(events).drop("distance_km")


def publish_marts(events: DataFrame, towns: TownIndex, out_root: str, processed_at=None) -> dict[str, str]:
    """Build and publish the three marts of a written table of events in their towns."""
    run = new_version()
    built = [
        ("user_profile", lambda: marts.user_profile_from_track(trajectory.track_of_zoned(events))),
        ("zone_events", lambda: zones.zone_table(zones.weekly_counts(events, zone="city"))),
        ("friend_recommendation", lambda: marts.friend_recommendation(
            events.select(*EVENT_COLUMNS), towns, processed_at=processed_at)),
    ]
    return {name: publish(build(), f"{out_root.rstrip('/')}/{MART_PATHS[name]}", version=run) for name, build in built}


def refresh_marts(
    spark: SparkSession,
    lake_dir: str,
    out_root: str,
    processed_at=None,
) -> DataFrame:
    """Rebuild and publish the three marts of a lake; return (mart, row_count)."""
    cities = read_cities(spark, table_path(lake_dir, "geo_cities"))
    events = latest_per_event(read_events(spark, table_path(lake_dir, "geo_events")))
    made = rebuild_marts(events, cities, out_root, processed_at)
    counts = [(name, spark.read.parquet(path).count()) for name, path in made.items()]
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def refresh_next_day(spark: SparkSession, lake_dir: str, store: str, out_root: str, processed_at=None) -> DataFrame:
    """Apply a day's landing of events and town changes, rebuild the three marts, and report per
    mart how many rows it had and has, and how many were added, removed, changed or not.

    The merged events, with their towns, and the merged towns are published under ``store`` as
    ``events_merged`` and ``cities_merged``, and the marts are built from these tables.  The landing
    is merged into the events that the marts before it were built from, so the feed is shuffled once.  The marts of the lake before
    the landing are published first, so the versions compared are both whole.  Applying the same
    landing again gives the same marts.
    """
    raw = read_events(spark, table_path(lake_dir, "geo_events"))
    cities = read_cities(spark, table_path(lake_dir, "geo_cities"))
    towns = TownIndex(cities)
    current = cut_lineage(in_towns(latest_per_event(raw), towns), "events")
    before = publish_marts(current, towns, out_root, processed_at)

    delta = read_delta(spark, table_path(lake_dir, "event_delta"))
    changes = read_city_changes(spark, table_path(lake_dir, "city_changes"))
    towns = TownIndex(spark.read.parquet(publish(merge_city_changes(cities, changes), f"{store}/cities_merged")))
    merged = in_towns(merge_into_current(current, delta), towns)
    events = spark.read.parquet(publish(merged, f"{store}/events_merged"))
    after = publish_marts(events, towns, out_root, processed_at)

    reports = [
        table_changes(
            spark.read.parquet(before[name]), spark.read.parquet(after[name]), keys, ignored=("processed_dttm",)
        ).select(F.lit(name).alias("mart"), "*")
        for name, keys in MART_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def refresh_profile(
    before: DataFrame, raw: DataFrame, delta: DataFrame, towns: TownIndex, track: DataFrame | None = None
) -> DataFrame:
    """The profile over the merged events, rebuilding only affected users.

    Affected are the users of the delta's rows and those of earlier deliveries of
    its events; all others keep their rows from ``before``.  Only events that the
    delta names are merged.  The other events of affected users are taken from
    ``track``, the written track of ``raw``, if the caller has it, else from the
    feed; then all deliveries of an event before the delta must name one user.
    Users whose located events were all deleted drop out.
    """
    ids = broadcast_if_few(delta.select("event_id").distinct(), MAX_BROADCAST_IDS)
    named = cut_lineage(raw.join(ids, "event_id", "left_semi"), "named")
    users = cut_lineage(delta.select("user_id").unionByName(named.select("user_id")).distinct(), "users")
    users = broadcast_if_few(users, MAX_BROADCAST_IDS)

    others = (raw if track is None else track).join(users, "user_id", "left_semi").join(ids, "event_id", "left_anti")
    if track is None:
        others = trajectory.track(latest_per_event(others), towns)
    merged = trajectory.track(merge_event_delta(named, delta), towns)
    theirs = cut_lineage(others.unionByName(merged), "track")
    kept = before.join(users, "user_id", "left_anti")
    return kept.unionByName(marts.user_profile_from_track(theirs))
