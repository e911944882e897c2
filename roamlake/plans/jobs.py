"""Jobs over a lake folder: each takes (spark, lake_dir) and returns a DataFrame.

``lake_dir`` holds the raw tables as ``geo_events.parquet``,
``event_delta.parquet``, ``event_clients.parquet``, ``geo_cities.parquet`` and
``city_changes.parquet``.
Every job reads whole tables; filters and column choices reach the Parquet
scan through Catalyst.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km, is_located
from roamlake.functions.keys import surrogate_key
from roamlake.functions.timefn import local_time
from roamlake.operators import presence, quality, retention, social, trajectory, zones
from roamlake.operators.spatial import (
    TownIndex,
    box_matches,
    fill_positions,
    overlapping_boxes,
    pairs_within_radius,
    reassigned,
)
from roamlake.plans import marts
from roamlake.session import cut_lineage, shared_dir
from roamlake.sources import merge
from roamlake.sources.dedup import earliest_per_event, latest_per_event
from roamlake.sources.ingest import land_raw_events
from roamlake.sources.sinks import current_version, publish, read_published
from roamlake.sources.tables import (
    read_cities,
    read_city_changes,
    read_clients,
    read_delta,
    read_events,
    table_path,
)


def events_of(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The event feed, one row per event_id (a row of its latest landing)."""
    return latest_per_event(read_events(spark, table_path(lake_dir, "geo_events")))


def cities_of(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_cities(spark, table_path(lake_dir, "geo_cities"))


def towns_of(spark: SparkSession, lake_dir: str) -> TownIndex:
    return TownIndex(cities_of(spark, lake_dir))


def store_of(spark: SparkSession, lake_dir: str) -> str:
    """Where jobs publish what they make of a lake: a folder of its own under the shared one."""
    return f"{shared_dir(spark)}/store/{zlib.crc32(lake_dir.encode()):08x}"


def _published(df: DataFrame, lake_dir: str, table: str) -> DataFrame:
    """Publish ``df`` as the current version of a stored table and return what was written."""
    path = f"{store_of(df.sparkSession, lake_dir)}/{table}"
    publish(df, path)
    return read_published(df.sparkSession, path)


def _social_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What the social graph needs of the events, written once: several branches read it."""
    cols = ["event_id", "user_id", "event_type", "time_utc", "latitude", "longitude", "timezone", "recipient_id", "channel_id"]
    return cut_lineage(events_of(spark, lake_dir).select(*cols), "events")


# ---------------------------------------------------------------- spatial


def event_city_assignment(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every event with its nearest town and the distance; NULL when unlocated."""
    ev = events_of(spark, lake_dir).select("event_id", "user_id", "time_utc", "latitude", "longitude")
    out = towns_of(spark, lake_dir).nearest(ev)
    return out.select("event_id", "user_id", "time_utc", "city", "distance_km")


def city_box_matches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each event with every town whose 0.01-degree box holds it, or one NULL row."""
    ev = events_of(spark, lake_dir).select("event_id", "latitude", "longitude")
    m = box_matches(ev, cities_of(spark, lake_dir))
    return m.select(
        "event_id",
        "city",
        haversine_km("latitude", "longitude", "city_latitude", "city_longitude").alias("distance_km"),
    )


def box_match_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Located events by the number of town boxes holding them."""
    ev = events_of(spark, lake_dir).filter(is_located()).select("event_id", "latitude", "longitude")
    m = box_matches(ev, cities_of(spark, lake_dir))
    per = m.groupBy("event_id").agg(F.count("city").cast("int").alias("boxes"))
    return per.groupBy("boxes").agg(F.count("*").alias("events"))


def event_location_fill(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Positions of unlocated events filled from the same user's located events."""
    ev = events_of(spark, lake_dir).select("event_id", "user_id", "time_utc", "latitude", "longitude")
    f = fill_positions(cut_lineage(ev, "events"))
    return f.select("event_id", "user_id", "latitude", "longitude", "filled")


def event_local_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each event's wall-clock time in its own zone."""
    ev = events_of(spark, lake_dir)
    return ev.select("event_id", "time_utc", "timezone", local_time("time_utc", "timezone").alias("local_time"))


def overlapping_city_boxes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs of towns whose 0.01-degree boxes overlap (centres < 0.02 degree apart)."""
    return overlapping_boxes(cities_of(spark, lake_dir), deg=0.02)


def town_change_impact(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Located events and users that the pending town changes move to another or a renamed town."""
    cities = cities_of(spark, lake_dir)
    changed = merge.merge_city_changes(cities, read_city_changes(spark, table_path(lake_dir, "city_changes")))
    ev = events_of(spark, lake_dir).select("event_id", "user_id", "latitude", "longitude")
    moved = reassigned(ev, cities, cut_lineage(changed, "cities"))
    return moved.groupBy("old_city_id", "new_city_id", "old_city", "new_city").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
    )


def event_surrogate_key(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every raw row with a unique 64-bit row key."""
    raw = read_events(spark, table_path(lake_dir, "geo_events"))
    return raw.select(surrogate_key().alias("row_key"), "event_id", "ingested_at")


# ---------------------------------------------------------------- marts


def user_profile_mart(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per user: current and home town, travel and local time; published."""
    profile = marts.user_profile(events_of(spark, lake_dir), towns_of(spark, lake_dir))
    return _published(profile, lake_dir, "user_profile")


def zone_events_mart(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Event counts per month, week and town; published."""
    return _published(marts.zone_events(events_of(spark, lake_dir), towns_of(spark, lake_dir)), lake_dir, "zone")


def friend_recommendation_mart(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs of users to introduce to each other; published."""
    pairs = marts.friend_recommendation(_social_events(spark, lake_dir), towns_of(spark, lake_dir))
    return _published(pairs, lake_dir, "friend_recommendation")


# ---------------------------------------------------------------- tracks and stays


def _track(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The track, written once to the shared folder: every report reads it several times."""
    return cut_lineage(trajectory.track(events_of(spark, lake_dir), towns_of(spark, lake_dir)), "track")


def _stays(spark: SparkSession, lake_dir: str) -> DataFrame:
    return trajectory.city_stays(_track(spark, lake_dir))


def user_city_moves(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every change of town along a user's track, with the gap since the previous event."""
    return trajectory.city_moves(_track(spark, lake_dir))


def city_stays(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Runs of continuous presence in one town."""
    return _stays(spark, lake_dir).drop("length_us")


def implausible_moves(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Town changes too fast to be real travel: wrong or spoofed positions."""
    return trajectory.implausible_moves(_track(spark, lake_dir))


def home_city(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each user's home town: latest stay of at least 27 days, open stay included."""
    return trajectory.home_city(_stays(spark, lake_dir))


def home_moves(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each user's home town as of the month ends at which it changed: relocation, not travel."""
    return trajectory.home_moves(_track(spark, lake_dir))


def town_dwell_by_hour(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users present and quiet per town and local hour, to time offers for people in town."""
    cities = cities_of(spark, lake_dir)
    events = events_of(spark, lake_dir).select("event_id", "user_id", "time_utc", "latitude", "longitude", "timezone")
    events = cut_lineage(TownIndex(cities).nearest(events), "events")
    stays = cut_lineage(trajectory.city_stays(trajectory.track_of_zoned(events)), "stays")
    return presence.dwell_by_hour(events, stays, cities)


def travel_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct towns per user in first-visit order."""
    return trajectory.travel_summary(_track(spark, lake_dir))


def cities_so_far(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The growing set of towns visited at each track event."""
    return trajectory.cities_so_far(_track(spark, lake_dir))


def travel_frequency(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Moves, span and moves per 30 days per user."""
    return trajectory.travel_frequency(_stays(spark, lake_dir))


def popular_destinations(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """Top towns by arrivals (stays after a user's first)."""
    arr = _stays(spark, lake_dir).filter(F.col("stay_no") > 1)
    g = arr.groupBy("city").agg(F.count("*").alias("arrivals"), F.count_distinct("user_id").alias("travellers"))
    return zones.top_k(g, "arrivals", k).select("rank", "city", "arrivals", "travellers")


def city_travel_flows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Origin-destination matrix of moves between towns."""
    return trajectory.travel_flows(_stays(spark, lake_dir))


def _profile(spark: SparkSession, lake_dir: str, **kw) -> DataFrame:
    return marts.user_profile(events_of(spark, lake_dir), towns_of(spark, lake_dir), **kw)


def city_resident_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per town: residents (home), present (current town) and residents away."""
    p = _profile(spark, lake_dir).select("user_id", "act_city", "home_city")
    homes = p.filter(F.col("home_city").isNotNull()).groupBy(F.col("home_city").alias("city")).agg(
        F.count("*").alias("residents"),
        F.count_if(F.col("act_city") != F.col("home_city")).alias("away"),
    )
    here = p.groupBy(F.col("act_city").alias("city")).agg(F.count("*").alias("present"))
    j = homes.join(here, "city", "full")
    return j.select(
        "city",
        F.coalesce("residents", F.lit(0)).alias("residents"),
        F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce("away", F.lit(0)).alias("away"),
    )


def stay_length_quantiles_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per town: stays, approximate median and 90th percentile of stay length in days."""
    s = _stays(spark, lake_dir)
    q = F.percentile_approx("days", [0.5, 0.9], 10_000)
    g = s.groupBy("city").agg(F.count("*").alias("stays"), q.alias("_q"))
    return g.select("city", "stays", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"))


def travellers_away_from_home(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users whose current town differs from their home town."""
    p = trajectory.whereabouts(trajectory.city_stays(_track(spark, lake_dir), with_zone=True))
    return p.filter(F.col("home_city") != F.col("act_city")).select(
        "user_id", "home_city", "act_city", F.col("act_since").alias("away_since"),
        local_time("act_time_utc", "act_timezone").alias("local_time"),
    )


def user_profile_as_of(spark: SparkSession, lake_dir: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """The user profile as the lake held it at ``as_of`` (UTC); one snapshot is kept per moment."""
    at = F.lit(as_of).cast("timestamp_ntz")
    raw = read_events(spark, table_path(lake_dir, "geo_events"))
    ev = latest_per_event(raw.filter((F.col("time_utc") < at) & (F.col("ingested_at") <= at)))
    p = marts.user_profile(ev, towns_of(spark, lake_dir))
    snapshot = as_of.replace(":", "").replace(" ", "T")
    return _published(p.select(at.alias("as_of"), *p.columns), lake_dir, f"user_profile_snapshots/as_of={snapshot}")


def user_profile_closed_stays(spark: SparkSession, lake_dir: str) -> DataFrame:
    """User profile where only completed stays can make a home town."""
    return _profile(spark, lake_dir, include_open_stay=False)


def user_profile_box_match(spark: SparkSession, lake_dir: str) -> DataFrame:
    """User profile with towns assigned only inside the 0.01-degree town boxes."""
    ev = events_of(spark, lake_dir).filter(is_located()).select(
        "user_id", "event_id", "time_utc", "latitude", "longitude", "timezone"
    )
    m = box_matches(ev, cities_of(spark, lake_dir)).filter(F.col("city").isNotNull())
    best = F.min(
        F.struct(
            haversine_km("latitude", "longitude", "city_latitude", "city_longitude").alias("d"),
            F.col("city").alias("city"),
            F.col("city_timezone").alias("city_timezone"),
        )
    )
    trk = m.groupBy("user_id", "event_id", "time_utc", "timezone").agg(best.alias("_b")).select(
        "user_id", "event_id", "time_utc", "timezone", "_b.city", "_b.city_timezone"
    )
    return marts.user_profile_from_track(trk)


# ---------------------------------------------------------------- zones


def _zone_base(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.zoned_events(events_of(spark, lake_dir), towns_of(spark, lake_dir))


def zone_events_week_numbers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Zone mart keyed by month number and ISO week number, years merged."""
    return zones.zone_table(zones.weekly_counts(_zone_base(spark, lake_dir), calendar="number"))


def _filled_zones(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Events with positions filled as of time, then their nearest town as ``zone_id``."""
    cols = ["event_id", "user_id", "event_type", "time_utc", "latitude", "longitude",
            "reaction_id", "subscription_id", "registration_id"]
    ev = fill_positions(cut_lineage(events_of(spark, lake_dir).select(*cols), "events"))
    z = towns_of(spark, lake_dir).nearest(ev)
    return z.withColumnRenamed("city", "zone_id").drop("distance_km", "city_timezone")


def zone_events_filled(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Zone mart where unlocated events borrow the user's as-of position."""
    return zones.zone_table(zones.weekly_counts(_filled_zones(spark, lake_dir)))


def zone_events_box_fanout(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Zone counts over the box join: once per town box holding the event."""
    cols = ["event_id", "user_id", "event_type", "time_utc", "latitude", "longitude",
            "reaction_id", "subscription_id", "registration_id"]
    m = box_matches(events_of(spark, lake_dir).select(*cols), cities_of(spark, lake_dir))
    return zones.zone_table(zones.weekly_counts(m.withColumnRenamed("city", "zone_id")))


def zone_running_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Running weekly totals per zone, never reset."""
    w = zones.weekly_counts(_zone_base(spark, lake_dir))
    r = zones.with_running_totals(w)
    return r.select(
        "month", "week", "zone_id", "week_message", "week_reaction", "week_subscription", "week_user",
        "cum_message", "cum_reaction", "cum_subscription", "cum_user",
    )


def zone_monthly_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per month and zone: counts by type and distinct active users over the month."""
    z = _zone_base(spark, lake_dir)
    g = z.groupBy(zones.month_start("time_utc").alias("month"), "zone_id").agg(*zones.count_columns())
    return g.select(
        "month",
        "zone_id",
        F.col("week_event").alias("events"),
        F.col("week_message").alias("messages"),
        F.col("week_reaction").alias("reactions"),
        F.col("week_subscription").alias("subscriptions"),
        F.col("week_user").alias("registrations"),
        F.col("week_active_user").alias("active_users"),
    )


def busiest_zones(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """Top towns by messages + reactions + subscriptions, positions filled as of time."""
    z = _filled_zones(spark, lake_dir).filter(F.col("zone_id").isNotNull())
    is_msg = F.col("event_type") == "message"
    counted = is_msg | F.col("reaction_id").isNotNull() | F.col("subscription_id").isNotNull()
    g = z.groupBy(F.col("zone_id").alias("city")).agg(
        F.count_if(is_msg).alias("messages"),
        F.count("reaction_id").alias("reactions"),
        F.count("subscription_id").alias("subscriptions"),
        F.count_distinct(F.when(counted, F.col("user_id"))).alias("users"),
    )
    g = g.withColumn("activity", F.col("messages") + F.col("reactions") + F.col("subscriptions"))
    return zones.top_k(g, "activity", k).select(
        "rank", "city", "activity", "messages", "reactions", "subscriptions", "users"
    )


def registration_hotspots(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """Top towns by registrations, placed by the user's as-of position."""
    z = _filled_zones(spark, lake_dir).filter(F.col("zone_id").isNotNull() & F.col("registration_id").isNotNull())
    g = z.groupBy(F.col("zone_id").alias("city")).agg(
        F.count("*").alias("registrations"), F.count_distinct("user_id").alias("users")
    )
    return zones.top_k(g, "registrations", k).select("rank", "city", "registrations", "users")


def monthly_registrations_by_city(spark: SparkSession, lake_dir: str) -> DataFrame:
    """New users per town and month, placed by the user's as-of position."""
    z = _filled_zones(spark, lake_dir).filter(F.col("registration_id").isNotNull())
    return z.groupBy(zones.month_start("time_utc").alias("month"), F.col("zone_id").alias("city")).agg(
        F.count("*").alias("registrations"), F.count_distinct("user_id").alias("users")
    )


def registration_cohort_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Share of new users still active in each later month, per month and town of registration."""
    cols = ["event_id", "user_id", "time_utc", "latitude", "longitude", "registration_id"]
    ev = cut_lineage(events_of(spark, lake_dir).select(*cols), "events")
    registered = retention.registrations(ev, towns_of(spark, lake_dir))
    return retention.cohort_retention(registered, retention.active_months(ev))


def zone_local_hour_activity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Located events and users per town and local hour of day."""
    trk = _track(spark, lake_dir)
    tz = F.coalesce("timezone", "city_timezone")
    t = trk.filter(tz.isNotNull()).select(
        "city", "user_id", F.hour(local_time("time_utc", tz)).alias("local_hour")
    )
    return t.groupBy("city", "local_hour").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
    )


def zone_active_users_approx(spark: SparkSession, lake_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (month, week, zone) from HLL sketches.

    The sketches keep exact hashes while a group is small, so small counts are
    exact; large ones carry about 0.8% standard error at ``lg_k=14``.  The
    sketches are mergeable, so coarser rollups can union them.
    """
    z = _zone_base(spark, lake_dir)
    month, week = zones.calendar_keys("time_utc")
    g = z.select(month, week, "zone_id", "user_id").groupBy("month", "week", "zone_id").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("_sketch")
    )
    return g.select(
        "month", "week", "zone_id",
        F.hll_sketch_estimate("_sketch").cast("double").alias("active_users_approx"),
    )


def city_activity_share(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each town's share of the month's located messages, reactions and subscriptions."""
    trk_types = ("message", "reaction", "subscription")
    ev = events_of(spark, lake_dir).filter(is_located() & F.col("event_type").isin(*trk_types))
    z = towns_of(spark, lake_dir).nearest(ev.select("event_id", "time_utc", "latitude", "longitude"))
    g = z.groupBy(zones.month_start("time_utc").alias("month"), "city").agg(F.count("*").alias("events"))
    w = F.sum("events").over(Window.partitionBy("month"))
    return g.withColumn("share", F.col("events") / w)


# ---------------------------------------------------------------- social graph


def channel_members(spark: SparkSession, lake_dir: str, min_events: int = 1) -> DataFrame:
    """(channel, user) memberships from subscription events."""
    return social.channel_members(events_of(spark, lake_dir), min_events)


def channel_member_pairs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All unordered pairs of users sharing a channel, with the shared channel count."""
    return social.member_pairs(cut_lineage(social.channel_members(events_of(spark, lake_dir)), "members"))


def contact_edges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Undirected contact graph with message counts per direction."""
    return social.contact_edges(events_of(spark, lake_dir))


def uncontacted_member_pairs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs sharing a channel that never exchanged a message."""
    ev = events_of(spark, lake_dir)
    pairs = social.member_pairs(cut_lineage(social.channel_members(ev), "members"), contacts=social.contact_edges(ev))
    return pairs.filter(~F.col("contacted")).drop("contacted")


def last_position(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each user's latest located message with its town and zone."""
    pos = social.last_position(events_of(spark, lake_dir))
    z = marts.position_zones(pos, towns_of(spark, lake_dir))
    return z.select("user_id", "event_id", "time_utc", "latitude", "longitude", "city", "timezone")


def nearby_user_pairs(spark: SparkSession, lake_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Pairs of users whose last positions are at most ``radius_km`` apart."""
    return pairs_within_radius(cut_lineage(social.last_position(events_of(spark, lake_dir)), "positions"), radius_km)


def friend_recommendation_two_subscriptions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Friend recommendations where membership needs two distinct subscription events."""
    return marts.friend_recommendation(_social_events(spark, lake_dir), towns_of(spark, lake_dir), min_events=2)


def recommendations_per_user(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Recommendations received per user and the towns of the recommended people."""
    ev = _social_events(spark, lake_dir)
    cand, pos = marts.recommendation_candidates(ev)
    pz = towns_of(spark, lake_dir).nearest(pos.select("user_id", "latitude", "longitude"))
    town = pz.select("user_id", "city")
    both = cand.select(F.col("user_left").alias("user_id"), F.col("user_right").alias("other")).unionByName(
        cand.select(F.col("user_right").alias("user_id"), F.col("user_left").alias("other"))
    )
    j = both.join(town.withColumnRenamed("user_id", "other"), "other", "left")
    return j.groupBy("user_id").agg(F.count("*").alias("recommendations"), F.count_distinct("city").alias("towns"))


def channel_geo_reach(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per channel: members, located members, their towns and the top town."""
    ev = events_of(spark, lake_dir)
    mem = social.channel_members(ev).select("channel_id", "user_id")
    pos = towns_of(spark, lake_dir).nearest(social.last_position(ev).select("user_id", "latitude", "longitude"))
    m = mem.join(pos.select("user_id", "city"), "user_id", "left")
    per_town = m.filter(F.col("city").isNotNull()).groupBy("channel_id", "city").agg(F.count("*").alias("n"))
    # Top town: most located members, ties to the lower name.
    top = per_town.groupBy("channel_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("city").alias("city"))).alias("_t"),
        F.count("*").alias("towns"),
    ).select("channel_id", "towns", F.col("_t.city").alias("top_city"))
    counts = m.groupBy("channel_id").agg(
        F.count("*").alias("members"), F.count("city").alias("located_members")
    )
    out = counts.join(top, "channel_id", "left")
    return out.select(
        "channel_id", "members", "located_members",
        F.coalesce("towns", F.lit(0)).alias("towns"), "top_city",
    )


def channel_town_affinity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per channel and town, the channel's share of members there against the town's share of users."""
    ev = events_of(spark, lake_dir)
    placed = towns_of(spark, lake_dir).nearest(social.last_position(ev)).select("user_id", "city")
    return social.town_affinity(social.channel_members(ev), cut_lineage(placed, "positions"))


def town_message_flows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """From which town to which town people write, and how often to somebody within 1 km."""
    cols = ["event_id", "user_id", "event_type", "time_utc", "latitude", "longitude", "recipient_id"]
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ev = towns_of(spark, lake_dir).nearest(events_of(spark, lake_dir).select(*cols).filter(on_earth))
    return social.message_flows(cut_lineage(ev.select(*cols, "city"), "events"))


def friend_suggestion_list(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each user's ten best friend suggestions, for the app; published, replacing the last list."""
    return _published(marts.friend_suggestions(_social_events(spark, lake_dir)), lake_dir, "friend_suggestions")


def recommendation_outcomes(spark: SparkSession, lake_dir: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """For every pair recommended at ``as_of`` (UTC), whether and when the two first messaged.

    The pairs come from what had happened and landed by then, the messages from the whole feed.
    """
    cols = ["event_id", "user_id", "event_type", "time_utc", "latitude", "longitude", "timezone", "recipient_id", "channel_id"]
    at = F.lit(as_of).cast("timestamp_ntz")
    known = _raw(spark, lake_dir).filter((F.col("time_utc") < at) & (F.col("ingested_at") <= at))
    pairs, _ = marts.recommendation_candidates(cut_lineage(latest_per_event(known).select(*cols), "events"))
    return social.first_messages(pairs, events_of(spark, lake_dir)).select(
        "user_left", "user_right",
        F.when(F.col("first_message_at").isNull(), "none").when(F.col("first_message_at") < at, "already")
        .otherwise("later").alias("outcome"),
        "first_message_at",
    )


def recommendation_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs surviving each recommendation rule in turn."""
    ev = _social_events(spark, lake_dir)
    recommended, pos = marts.recommendation_candidates(ev)
    placed = pos.select("user_id", F.lit(True).alias("located"))
    members = social.channel_members(ev).select("channel_id", "user_id").join(placed, "user_id", "left")
    pairs = social.member_pairs(cut_lineage(members, "members"), contacts=social.contact_edges(ev), both="located")
    # The pairs are built once; each carries what the rules ask, and one aggregate counts them.
    fresh = ~F.col("contacted")
    steps = {"shared_channel": F.lit(True), "never_contacted": fresh, "both_located": fresh & F.col("located")}
    counts = pairs.agg(*[F.count_if(passed).alias(stage) for stage, passed in steps.items()])
    counts = counts.crossJoin(recommended.agg(F.count("*").alias("within_radius")))
    rows = [
        F.struct(F.lit(i).alias("step"), F.lit(stage).alias("stage"), F.col(stage).alias("pairs"))
        for i, stage in enumerate(counts.columns, 1)
    ]
    return counts.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- data quality


def _raw(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_events(spark, table_path(lake_dir, "geo_events"))


def event_quality_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows per landing date and defect; published next to the raw layer's tables."""
    return _published(quality.event_quality_report(_raw(spark, lake_dir)), lake_dir, "raw/events_quality")


def client_defect_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Defects of the feed per client platform and app version, to trace them to a release."""
    clients = read_clients(spark, table_path(lake_dir, "event_clients"))
    return quality.client_defects(earliest_per_event(_raw(spark, lake_dir)), clients)


def late_arrival_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How late events land after they happen."""
    return quality.late_arrival_report(earliest_per_event(_raw(spark, lake_dir)))


def duplicate_event_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Events delivered more than once."""
    return quality.duplicate_event_report(_raw(spark, lake_dir))


def city_table_validation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Problems of the town dimension."""
    return quality.city_table_validation(cities_of(spark, lake_dir))


def unknown_recipient_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Messages addressed to users who never act in the feed."""
    ev = events_of(spark, lake_dir)
    actors = _raw(spark, lake_dir).select(F.col("user_id").alias("recipient_id")).distinct()
    msg = ev.filter((F.col("event_type") == "message") & F.col("recipient_id").isNotNull())
    unk = msg.join(actors, "recipient_id", "left_anti")
    return unk.groupBy("recipient_id").agg(
        F.count("*").alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.min("time_utc").alias("first_at"),
    )


# ---------------------------------------------------------------- merges and landing


def _delta(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_delta(spark, table_path(lake_dir, "event_delta"))


def event_delta_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Events after applying the next day's landing of upserts and deletes; published."""
    return _published(merge.merge_event_delta(_raw(spark, lake_dir), _delta(spark, lake_dir)), lake_dir, "events_merged")


def event_delta_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Outcome counts of applying the delta."""
    raw, delta = _raw(spark, lake_dir), _delta(spark, lake_dir)
    return merge.delta_audit(latest_per_event(raw), merge.merge_event_delta(raw, delta), delta)


def city_change_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The town dimension after its change feed; published."""
    changes = read_city_changes(spark, table_path(lake_dir, "city_changes"))
    return _published(merge.merge_city_changes(cities_of(spark, lake_dir), changes), lake_dir, "cities_merged")


def raw_event_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Land deduplicated, valid events by date and the others, with a reason, in quarantine."""
    raw_layer = f"{store_of(spark, lake_dir)}/raw"
    land_raw_events(_raw(spark, lake_dir), raw_layer)
    return read_published(spark, f"{raw_layer}/events")


def user_profile_incremental(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The published user profile after the delta, recomputing only users the delta touches.

    A lake without a published profile gets one first, and the track made for it serves the refresh too.
    """
    from roamlake.plans.refresh import refresh_profile

    raw, delta = _raw(spark, lake_dir), _delta(spark, lake_dir)
    towns = towns_of(spark, lake_dir)
    profile = f"{store_of(spark, lake_dir)}/user_profile"
    track = None
    if current_version(spark, profile) is None:
        track = cut_lineage(trajectory.track(latest_per_event(raw), towns), "track")
        publish(marts.user_profile_from_track(track), profile)
    return _published(refresh_profile(read_published(spark, profile), raw, delta, towns, track), lake_dir, "user_profile")


def daily_mart_refresh(spark: SparkSession, lake_dir: str, out_root: str | None = None, processed_at=None) -> DataFrame:
    """Rebuild and publish the three marts; (mart, row_count) per mart.

    Marts go under ``out_root``, by default the ``marts`` folder of the
    session's shared checkpoint folder.
    """
    from roamlake.plans.refresh import refresh_marts

    out_root = out_root or f"{shared_dir(spark)}/marts"
    return refresh_marts(spark, lake_dir, out_root, processed_at)


def next_day_refresh(spark: SparkSession, lake_dir: str, out_root: str | None = None, processed_at=None) -> DataFrame:
    """The next day's run: merge the landing and the town changes, rebuild the marts, report what changed."""
    from roamlake.plans.refresh import refresh_next_day

    out_root = out_root or f"{shared_dir(spark)}/marts"
    return refresh_next_day(spark, lake_dir, store_of(spark, lake_dir), out_root, processed_at)
