"""The three daily marts as DataFrame builders.

Each builder takes deduplicated events and the town index and returns the mart;
publishing it is the caller's choice.  What several branches of a mart read is
written once to the shared folder while the mart is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km
from roamlake.functions.timefn import local_time, processing_stamp
from roamlake.operators import social, trajectory, zones
from roamlake.operators.sequence import DEFAULT_BLOCK_ROWS
from roamlake.operators.spatial import TownIndex, pairs_within_radius
from roamlake.session import cut_lineage

# Friend recommendations join users whose last positions are this close (km, inclusive).
FRIEND_RADIUS_KM = 1.0
# Suggestions that the app shows to a user.
SUGGESTIONS = 10


def user_profile_from_track(
    trk: DataFrame,
    min_days: int = trajectory.HOME_MIN_DAYS,
    include_open_stay: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Profile columns from a track (see :func:`user_profile`)."""
    stays = trajectory.city_stays(trk, block_rows, with_zone=True)
    p = trajectory.whereabouts(stays, min_days, include_open_stay)
    return p.select(
        "user_id",
        "act_city",
        "home_city",
        "travel_count",
        "travel_array",
        local_time("act_time_utc", "act_timezone").alias("local_time"),
    )


def user_profile(
    events: DataFrame,
    towns: TownIndex,
    min_days: int = trajectory.HOME_MIN_DAYS,
    include_open_stay: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """One row per user with a track: act_city (town of the latest track event),
    home_city (latest stay of at least ``min_days``), travel_count,
    travel_array (towns in first-visit order) and local_time (wall clock of
    the latest track event in its zone, else its town's zone)."""
    trk = cut_lineage(trajectory.track(events, towns), "track")
    return user_profile_from_track(trk, min_days, include_open_stay, block_rows)


def zoned_events(events: DataFrame, towns: TownIndex) -> DataFrame:
    """Events with ``zone_id``: the nearest town of located events, else NULL."""
    cols = ["event_id", "user_id", "event_type", "time_utc", "latitude", "longitude",
            "reaction_id", "subscription_id", "registration_id"]
    z = towns.nearest(events.select(*cols))
    return z.withColumnRenamed("city", "zone_id").drop("distance_km", "city_timezone")


def zone_events(events: DataFrame, towns: TownIndex, calendar: str = "date") -> DataFrame:
    """Per (month, week, zone): counts of events, messages, reactions,
    subscriptions, registrations and distinct users, with the month's sums."""
    return zones.zone_table(zones.weekly_counts(zoned_events(events, towns), calendar))


def position_zones(positions: DataFrame, towns: TownIndex) -> DataFrame:
    """Last positions with their nearest town and zone (event's, else town's)."""
    z = towns.nearest(positions)
    return z.withColumn("timezone", F.coalesce("timezone", "city_timezone")).drop("city_timezone")


def recommendation_candidates(
    events: DataFrame,
    radius_km: float = FRIEND_RADIUS_KM,
    min_events: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """(pairs, last positions): pairs within the radius that share a channel and
    never exchanged a message.

    Users meet only where they are members of the same channel and close to each
    other, so neither a large channel nor a crowded place makes all its pairs.
    ``events`` feed three branches and should be a written table.
    """
    pos = cut_lineage(social.last_position(events), "positions")
    members = social.channel_members(events, min_events).select("channel_id", "user_id")
    placed = cut_lineage(members.join(pos.select("user_id", "latitude", "longitude"), "user_id"), "members")
    near = pairs_within_radius(placed, radius_km, group="channel_id").select("user_left", "user_right")
    return social.exclude_contacts(near, social.contact_edges(events)), pos


def friend_recommendation(
    events: DataFrame,
    towns: TownIndex,
    radius_km: float = FRIEND_RADIUS_KM,
    min_events: int = 1,
    processed_at=None,
) -> DataFrame:
    """Pairs user_left < user_right sharing a channel, never in contact, whose
    last positions are at most ``radius_km`` apart; with each user's zone and
    time at that position, the left user's local time and one processing time."""
    cand, pos = recommendation_candidates(events, radius_km, min_events)
    pz = position_zones(pos, towns).select("user_id", "timezone", "time_utc")
    left = pz.select(
        F.col("user_id").alias("user_left"),
        F.col("timezone").alias("left_timezone"),
        F.col("time_utc").alias("left_time_utc"),
    )
    right = pz.select(
        F.col("user_id").alias("user_right"),
        F.col("timezone").alias("right_timezone"),
        F.col("time_utc").alias("right_time_utc"),
    )
    out = cand.join(left, "user_left").join(right, "user_right")
    return out.select(
        "user_left",
        "user_right",
        "left_timezone",
        "right_timezone",
        "left_time_utc",
        "right_time_utc",
        local_time("left_time_utc", "left_timezone").alias("local_time"),
        processing_stamp(processed_at).alias("processed_dttm"),
    )


def friend_suggestions(events: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """Each user's ``k`` best recommendations: by common contacts, common channels, then distance.

    ``events`` feed several branches and should be a written table.
    """
    found, pos = recommendation_candidates(events)
    pairs = cut_lineage(found, "pairs")
    edges = social.contact_edges(events)
    ends = F.array(F.struct(F.col("user_left").alias("user_id"), F.col("user_right").alias("linked")),
                   F.struct(F.col("user_right").alias("user_id"), F.col("user_left").alias("linked")))
    contacts = cut_lineage(edges.select(F.inline(ends)), "contacts")
    channels = social.channel_members(events).select("user_id", F.col("channel_id").alias("linked"))
    ranked = social.count_shared(pairs, contacts, "shared_contacts")
    ranked = social.count_shared(ranked, cut_lineage(channels, "channels"), "shared_channels")
    for side in ("left", "right"):
        place = F.struct("latitude", "longitude").alias(side)
        ranked = ranked.join(pos.select(F.col("user_id").alias(f"user_{side}"), place), f"user_{side}")
    apart = haversine_km("left.latitude", "left.longitude", "right.latitude", "right.longitude")
    both_ways = F.inline(F.transform(ends, lambda e: F.struct(e["user_id"].alias("user_id"), e["linked"].alias("suggested_id"))))
    facts = ["shared_contacts", "shared_channels", "distance_km"]
    ranked = ranked.withColumn("distance_km", apart).select(both_ways, *facts)
    best = Window.partitionBy("user_id").orderBy(
        F.desc("shared_contacts"), F.desc("shared_channels"), "distance_km", "suggested_id"
    )
    ranked = ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "suggested_id", *facts)


__all__ = [
    "user_profile",
    "user_profile_from_track",
    "zone_events",
    "zoned_events",
    "friend_recommendation",
    "friend_suggestions",
    "recommendation_candidates",
    "position_zones",
]
