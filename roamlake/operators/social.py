"""The social graph: channel membership, contacts, last positions and pairs.

Pair generation inside a channel is quadratic in its size, and a few channels
hold users everywhere.  All users are split into blocks by a hash of their id,
and every pair of blocks (i <= j) meets in a task of its own, in all channels at
once.  Members travel there in lists, block by block.  Pairs are made, merged
and compared with the contacts where their blocks meet, so no pair is ever
shuffled or written on the way, and no task has more than a set number of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km, is_located
from roamlake.functions.keys import canonical_pair
from roamlake.operators.sequence import DEFAULT_BLOCK_ROWS, carry_forward

# Members that meet in one task, if all were of one channel; its pairs are about the square.
BUCKET_MEMBERS = 1_000

_PLACE = "struct<latitude:double,longitude:double,city:string>"


def channel_members(events: DataFrame, min_events: int = 1) -> DataFrame:
    """(channel_id, user_id, subscriptions, first_at, last_at) with at least
    ``min_events`` distinct subscription events."""
    subs = events.filter((F.col("event_type") == "subscription") & F.col("channel_id").isNotNull())
    g = subs.groupBy("channel_id", "user_id").agg(
        F.count_distinct("event_id").alias("subscriptions"),
        F.min("time_utc").alias("first_at"),
        F.max("time_utc").alias("last_at"),
    )
    return g.filter(F.col("subscriptions") >= min_events)


def member_pairs(
    members: DataFrame, bucket_members: int = BUCKET_MEMBERS, contacts: DataFrame | None = None, both: str | None = None
) -> DataFrame:
    """Unordered pairs sharing at least one channel, with ``shared_channels``.

    With ``contacts`` (user_left < user_right), ``contacted`` tells whether the pair is among
    them.  ``both`` names a boolean column of ``members``, one value for each user; pairs have
    it true where it is true for the two users.
    """
    met = _meetings(members, bucket_members, contacts, both)
    facts = [F.count("channel_id").alias("shared_channels")]
    facts += [F.bool_or(F.col("channel_id").isNull()).alias("contacted")] if contacts is not None else []
    facts += [F.coalesce(F.bool_or(F.col(f"left.{both}") & F.col(f"right.{both}")), F.lit(False)).alias(both)] if both else []
    pairs = met.groupBy("meeting", F.col("left.user_id").alias("a"), F.col("right.user_id").alias("b")).agg(*facts)
    lo, hi = canonical_pair("a", "b")
    return pairs.filter("shared_channels > 0").select(lo.alias("user_left"), hi.alias("user_right"), *pairs.columns[3:])


def channel_meetings(members: DataFrame, bucket_members: int = BUCKET_MEMBERS) -> DataFrame:
    """Unordered pairs of members of one channel, for each channel: channel_id, user_left, user_right."""
    lo, hi = canonical_pair("left.user_id", "right.user_id")
    return _meetings(members, bucket_members).select("channel_id", lo.alias("user_left"), hi.alias("user_right"))


def _meetings(members: DataFrame, bucket_members: int, contacts: DataFrame | None = None, carried: str | None = None) -> DataFrame:
    """Pairs of members for each channel they share: meeting, channel_id, left, right; contacts
    come as further pairs without a channel.

    ``meeting`` numbers the pair of blocks; all rows of a pair of users have the
    same one, with the same user as ``left``, and each meeting is one task.
    ``members`` are read several times and should be a written table.
    """
    known = members.filter(F.col("channel_id").isNotNull() & F.col("user_id").isNotNull())
    sizes = known.groupBy("channel_id").agg(F.count("*").cast("double").alias("n"))
    possible = sizes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0.0
    blocks = max(1, math.ceil(math.sqrt(possible) / bucket_members))

    def block(user: str) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(blocks)).cast("int")

    def meeting(i: Column, j: Column) -> Column:
        return (F.floor(j * (j + 1) / 2) + i).cast("int").alias("meeting")

    user = F.struct("user_id", *([carried] if carried else []))
    lists = known.groupBy("channel_id", block("user_id").alias("i")).agg(F.collect_list(user).alias("lefts"))
    others = lists.withColumnsRenamed({"i": "j", "lefts": "rights"})
    i, j = F.col("i"), F.col("j")
    within = (i == j).alias("within")
    rows = lists.join(others, "channel_id").filter(i <= j).select(meeting(i, j), within, "channel_id", "lefts", "rights")
    if contacts is not None:
        one, two = (
            F.struct(F.col(side).alias("user_id"), *([F.lit(None).cast("boolean").alias(carried)] if carried else []))
            for side in ("user_left", "user_right")
        )
        ordered = contacts.withColumns({"i": block("user_left"), "j": block("user_right")})
        rows = rows.unionByName(ordered.select(
            meeting(F.least(i, j), F.greatest(i, j)), within, F.lit(None).cast(known.schema["channel_id"].dataType).alias("channel_id"),
            F.array(F.when(i <= j, one).otherwise(two)).alias("lefts"),
            F.array(F.when(i <= j, two).otherwise(one)).alias("rights"),
        ))
    dealt = rows.repartitionById(blocks * (blocks + 1) // 2, F.col("meeting"))
    pairs = dealt.select("meeting", "within", "channel_id", F.explode("lefts").alias("left"), "rights").select(
        "meeting", "within", "channel_id", "left", F.explode("rights").alias("right")
    )
    # Inside one block both orders meet: keep the smaller id on the left there.
    a, b = F.col("left.user_id"), F.col("right.user_id")
    return pairs.filter((a < b) | (~F.col("within") & (a != b))).drop("within")


def contact_edges(events: DataFrame) -> DataFrame:
    """Unordered pairs with a message either way, with counts per direction.

    Messages to oneself are ignored; NULL recipients are dropped.
    """
    msg = events.filter(
        (F.col("event_type") == "message")
        & F.col("recipient_id").isNotNull()
        & (F.col("user_id") != F.col("recipient_id"))
    )
    lo, hi = canonical_pair("user_id", "recipient_id")
    fwd = F.col("user_id") < F.col("recipient_id")
    return msg.select(lo.alias("user_left"), hi.alias("user_right"), fwd.alias("_fwd")).groupBy(
        "user_left", "user_right"
    ).agg(F.count_if("_fwd").alias("left_to_right"), F.count_if(~F.col("_fwd")).alias("right_to_left"))


def first_messages(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """``pairs`` (user_left < user_right) with ``first_message_at``, the time of the earliest
    message between the two in either direction; NULL if there is none."""
    msg = events.filter((F.col("event_type") == "message") & F.col("recipient_id").isNotNull())
    lo, hi = canonical_pair("user_id", "recipient_id")
    both = ["user_left", "user_right"]
    # Most messages are between other users and go before the grouping.
    met = msg.select(lo.alias("user_left"), hi.alias("user_right"), "time_utc").join(pairs.select(*both), both, "left_semi")
    return pairs.join(met.groupBy(*both).agg(F.min("time_utc").alias("first_message_at")), both, "left")


def last_position(events: DataFrame) -> DataFrame:
    """Per user, the latest located message by (time_utc, event_id):
    event_id, time_utc, latitude, longitude, timezone."""
    msg = events.filter((F.col("event_type") == "message") & is_located("latitude", "longitude"))
    last = F.max_by(
        F.struct("event_id", "time_utc", "latitude", "longitude", "timezone"),
        F.struct("time_utc", "event_id"),
    )
    return msg.groupBy("user_id").agg(last.alias("_p")).select(
        "user_id", "_p.event_id", "_p.time_utc", "_p.latitude", "_p.longitude", "_p.timezone"
    )


def pairs_sharing_channel(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (user_left, user_right) of ``pairs`` that share a channel.

    Joins the left user's channels, then keeps rows whose (channel, right user)
    is a membership: no per-channel pair enumeration is needed.
    """
    m = members.select("channel_id", "user_id").distinct()
    ml = m.withColumnRenamed("user_id", "user_left")
    mr = m.withColumnRenamed("user_id", "user_right")
    hit = pairs.join(ml, "user_left").join(mr, ["channel_id", "user_right"], "left_semi")
    return hit.select("user_left", "user_right").distinct()


def count_shared(pairs: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``pairs`` (user_left, user_right) with column ``name``: how many things both are linked to.

    ``links`` holds distinct (user_id, linked) rows.  Of each pair only the links
    of the user who has fewer are listed and looked up among the other's, so a
    user linked to nearly everything costs little.  Both tables are read several
    times and should be written.
    """
    degrees = links.groupBy("user_id").agg(F.count("*").alias("n"))
    sized = pairs.select("user_left", "user_right")
    for side in ("left", "right"):
        sized = sized.join(degrees.withColumnsRenamed({"user_id": f"user_{side}", "n": f"n_{side}"}), f"user_{side}")
    left_first = F.col("n_left") <= F.col("n_right")
    listed = sized.select(
        "user_left", "user_right",
        F.when(left_first, F.col("user_left")).otherwise(F.col("user_right")).alias("user_id"),
        F.when(left_first, F.col("user_right")).otherwise(F.col("user_left")).alias("other"),
    ).join(links, "user_id")
    both = listed.join(links.withColumnRenamed("user_id", "other"), ["other", "linked"], "left_semi")
    counts = both.groupBy("user_left", "user_right").agg(F.count("*").alias(name))
    return pairs.join(counts, ["user_left", "user_right"], "left").withColumn(name, F.coalesce(name, F.lit(0)))


def town_affinity(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Per channel and town: located members, their share of the channel, the town's share of
    all located users, and the first share over the second.

    ``placed`` (user_id, city) is read twice and should be a written table.  The
    sums run over one row per town, or per channel and town.
    """
    everywhere = placed.groupBy("city").agg(F.count("*").alias("_users"))
    towns = everywhere.select("city", (F.col("_users") / F.sum("_users").over(Window.partitionBy())).alias("town_share"))
    per_town = members.join(placed, "user_id").groupBy("channel_id", "city").agg(F.count("*").alias("members"))
    share = F.col("members") / F.sum("members").over(Window.partitionBy("channel_id"))
    out = per_town.withColumn("channel_share", share).join(towns, "city")
    return out.select(
        "channel_id", "city", "members", "channel_share", "town_share",
        (F.col("channel_share") / F.col("town_share")).alias("affinity"),
    )


def message_flows(events: DataFrame, radius_km: float = 1.0, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Messages between towns, by where sender and recipient were at that moment.

    ``events`` hold one row per event with a position and its town ``city``.  The
    recipient was where their own latest event up to the message's instant says.
    To find it, each message is filed under its recipient, behind the recipient's
    own events of that instant, and takes the last position before it.
    """
    place = F.struct("latitude", "longitude", "city")
    own = events.select(
        F.col("user_id").alias("whose"), "time_utc", F.struct(F.lit(False).alias("message"), "event_id").alias("turn"),
        place.alias("place"), F.lit(None).cast("long").alias("sender"), F.lit(None).cast(_PLACE).alias("sent_from"),
    )
    sent = (F.col("event_type") == "message") & (F.col("recipient_id") != F.col("user_id"))
    messages = events.filter(sent).select(
        F.col("recipient_id").alias("whose"), "time_utc", F.struct(F.lit(True).alias("message"), "event_id").alias("turn"),
        F.lit(None).cast(_PLACE).alias("place"), F.col("user_id").alias("sender"), place.alias("sent_from"),
    )
    filed = carry_forward(own.unionByName(messages), "place", "whose", "time_utc", "turn", block_rows)
    here, there = "sent_from", "place_before"
    apart = haversine_km(f"{here}.latitude", f"{here}.longitude", f"{there}.latitude", f"{there}.longitude")
    return filed.filter("turn.message").groupBy(
        F.col(f"{here}.city").alias("from_city"), F.col(f"{there}.city").alias("to_city")
    ).agg(
        F.count("*").alias("messages"),
        F.count_distinct("sender").alias("senders"),
        F.count_if(apart <= radius_km).alias("nearby_messages"),
    )


def exclude_contacts(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs with no message between the two users in either direction."""
    return pairs.join(edges.select("user_left", "user_right"), ["user_left", "user_right"], "left_anti")
