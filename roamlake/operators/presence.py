"""Presence in towns by local hour of day, from stays and not from single hours.

A stay of months covers thousands of hours, but each hour of day equally often, give or take
one.  So only the first and last hours of a stay, which another stay of the user may share, are
listed one by one; the hours between them are counted by arithmetic.  Local hours are numbered
from 1970 on.  Where a town's clock changes, a stay is cut into spans of one offset from UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.timefn import MICROS_PER_DAY, MICROS_PER_HOUR, local_time
from roamlake.operators.sequence import carry_forward, epoch_micros

# Hours at each end of a span that are listed: clocks go back by at most two hours.
EDGE_HOURS = 2
# Clocks change on full quarters of an hour, and offsets are multiples of a quarter.
MICROS_PER_QUARTER = MICROS_PER_HOUR // 4


def _moment(micros: Column) -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(micros / 1_000_000).cast("decimal(18,6)")
    )


def _offset(micros: Column, zone: str = "timezone") -> Column:
    """Microseconds by which a zone's clock is ahead of UTC at a moment."""
    return epoch_micros(local_time(_moment(micros), zone)) - micros


def local_hour_no(ts: str, zone: str) -> Column:
    """The number of the local hour that a UTC time falls in."""
    return F.floor(epoch_micros(local_time(ts, zone)) / MICROS_PER_HOUR)


def town_clocks(cities: DataFrame, first: int, last: int) -> DataFrame:
    """(city, timezone, clock) for towns with a zone; of a repeated name, the lowest city_id decides.

    ``clock`` lists the zone's spans of one offset between two moments, all in microseconds.
    Days on which the offset changes are found first, and only they are searched by the quarter.
    """
    one = cities.groupBy("city").agg(F.min_by("timezone", "city_id").alias("timezone")).filter("timezone IS NOT NULL")
    begin, end = first // MICROS_PER_DAY * MICROS_PER_DAY, (last // MICROS_PER_DAY + 1) * MICROS_PER_DAY
    day, at = F.col("day"), F.col("at")
    days = one.select("timezone").distinct().select("timezone", F.explode(F.sequence(F.lit(begin), F.lit(end), F.lit(MICROS_PER_DAY))).alias("day"))
    changed = days.filter(_offset(day) != _offset(day + MICROS_PER_DAY))
    quarters = changed.select("timezone", F.explode(F.sequence(day + MICROS_PER_QUARTER, day + MICROS_PER_DAY, F.lit(MICROS_PER_QUARTER))).alias("at"))
    changes = quarters.filter(_offset(at) != _offset(at - MICROS_PER_QUARTER)).union(days.filter(day == begin))
    starts = changes.groupBy("timezone").agg(
        F.array_sort(F.collect_list(F.struct(at.alias("since"), _offset(at).alias("offset")))).alias("starts")
    )
    until = F.coalesce(F.try_element_at("starts", F.col("i") + 2)["since"], F.lit(end + MICROS_PER_DAY))
    spans = starts.select("timezone", F.posexplode("starts").alias("i", "s"), "starts").groupBy("timezone").agg(
        F.collect_list(F.struct("s.since", until.alias("until"), "s.offset")).alias("clock")
    )
    return one.join(spans, "timezone").select("city", "timezone", "clock")


def _hours_between(start: Column, end: Column, hour: Column) -> Column:
    """How many numbers from ``start`` to ``end`` belong to an hour of day."""
    return F.floor((end - hour) / 24) - F.floor((start - 1 - hour) / 24)


def dwell_by_hour(events: DataFrame, stays: DataFrame, cities: DataFrame) -> DataFrame:
    """Per town and local hour of day: users present, their user-hours, and the quiet ones,
    in which the user sends no event of any kind.

    ``events`` are all events of the users with the nearest town ``city`` of located ones, and
    should be a written table; ``stays`` are :func:`roamlake.operators.trajectory.city_stays` of
    them.  A user-hour is a local date and hour with any moment of presence, both ends of a stay
    included; an hour that a clock repeats is one.  Towns without a zone are left out.
    """
    span = stays.agg(F.min(epoch_micros("arrived_at")), F.max(epoch_micros("ended_at"))).first()
    clocks = town_clocks(cities, span[0] or 0, span[1] or 0)
    arrived, ended = epoch_micros("arrived_at"), epoch_micros("ended_at")
    spans = stays.join(clocks, "city").select(
        "user_id", "city", "clock", arrived.alias("a"), ended.alias("e"),
        F.explode(F.filter("clock", lambda c: (c["since"] <= ended) & (c["until"] > arrived))).alias("c"),
    ).select(
        "user_id", "city", "clock",
        F.floor((F.greatest("a", "c.since") + F.col("c.offset")) / MICROS_PER_HOUR).alias("first"),
        F.floor((F.least(F.col("e"), F.col("c.until") - 1) + F.col("c.offset")) / MICROS_PER_HOUR).alias("last"),
    )
    first, last, hour = F.col("first"), F.col("last"), F.col("hour")

    inner = spans.filter(last - first >= 2 * EDGE_HOURS).select(
        "user_id", "city", (first + EDGE_HOURS).alias("first"), (last - EDGE_HOURS).alias("last"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("local_hour"),
    ).select("user_id", "city", "local_hour", _hours_between(first, last, F.col("local_hour")).alias("hours")).filter("hours > 0")

    head = F.sequence(first, F.least(first + EDGE_HOURS - 1, last))
    tail = F.sequence(F.greatest(last - EDGE_HOURS + 1, first), last)
    edges = spans.select("user_id", "city", "clock", F.explode(F.array_union(head, tail)).alias("hour"))
    edges = edges.groupBy("user_id", "city", "hour").agg(F.first("clock").alias("clock"))
    single = edges.select("user_id", "city", F.pmod(hour, F.lit(24)).cast("int").alias("local_hour"), F.lit(1).alias("hours"))

    present = inner.unionByName(single).groupBy("user_id", "city", "local_hour").agg(F.sum("hours").alias("hours"))
    present = present.groupBy("city", "local_hour").agg(F.count("*").alias("users"), F.sum("hours").alias("user_hours"))
    busy = _active_hours(events, edges, clocks).groupBy("city", F.pmod(hour, F.lit(24)).cast("int").alias("local_hour")).agg(
        F.count("*").alias("active")
    )
    quiet = F.col("user_hours") - F.coalesce("active", F.lit(0))
    return present.join(busy, ["city", "local_hour"], "left").select(
        "city", "local_hour", "users", "user_hours", quiet.alias("quiet_hours")
    )


def _active_hours(events: DataFrame, edges: DataFrame, clocks: DataFrame) -> DataFrame:
    """Distinct (user_id, city, hour) of user-hours with an event of the user.

    An event inside a stay is active in that stay's town.  At the edges of a stay an event of the
    same hour may lie elsewhere, so these hours are looked up among the quarters with events.
    """
    here = F.when(F.col("city").isNotNull(), F.struct("city", "time_utc"))
    rows = events.select("user_id", "event_id", "time_utc", here.alias("town"))
    placed = carry_forward(rows, "town").filter(F.col("time_utc") <= F.col("town_last.time_utc"))
    zones = clocks.select("city", "timezone")
    inside = placed.select("user_id", "time_utc", F.col("town_before.city").alias("city")).join(zones, "city").select(
        "user_id", "city", local_hour_no("time_utc", "timezone").alias("hour")
    )
    quarters = events.select("user_id", F.floor(epoch_micros("time_utc") / MICROS_PER_QUARTER).alias("quarter")).distinct()
    starts = F.transform("clock", lambda c: F.struct(
        (F.col("hour") * MICROS_PER_HOUR - c["offset"]).alias("at"), c["since"].alias("since"), c["until"].alias("until")
    ))
    at_edges = (
        edges.select("user_id", "city", "hour", F.inline(starts))
        .select("user_id", "city", "hour", "since", "until", F.explode(F.sequence(F.col("at"), F.col("at") + 3 * MICROS_PER_QUARTER, F.lit(MICROS_PER_QUARTER))).alias("at"))
        .filter((F.col("at") >= F.col("since")) & (F.col("at") < F.col("until")))
        .select("user_id", "city", "hour", F.floor(F.col("at") / MICROS_PER_QUARTER).alias("quarter"))
        .join(quarters, ["user_id", "quarter"], "left_semi")
    )
    return inside.unionByName(at_edges.drop("quarter")).distinct()
