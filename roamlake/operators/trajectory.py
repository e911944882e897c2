"""Users' tracks through towns: moves, stays, home town and travel.

A track is a user's located events, each in its nearest town, ordered by
(time_utc, event_id).  A stay is a maximal run of consecutive track events in
one town; it lasts from its first event to the next stay's first event
(silence counts as presence), and the final, open stay to its own last event.
All ordered work goes through :mod:`roamlake.operators.sequence`, so a user
with a huge number of events is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km, is_located
from roamlake.functions.timefn import MICROS_PER_DAY, MICROS_PER_HOUR, days_between, micros_between, month_start
from roamlake.operators.sequence import (
    DEFAULT_BLOCK_ROWS,
    MAX_BROADCAST_KEYS,
    broadcast_if_few,
    busy_keys,
    runs,
    with_previous,
)
from roamlake.operators.spatial import TownIndex

# A stay of at least this many days makes a home town (inclusive).
HOME_MIN_DAYS = 27
# Faster than an airliner: no real travel between towns.
MAX_TRAVEL_KMH = 1000.0

_POSITION_COLUMNS = ("user_id", "event_id", "time_utc", "latitude", "longitude", "timezone")


def track(events: DataFrame, cities: DataFrame | TownIndex) -> DataFrame:
    """Located events with their nearest town.

    Columns: user_id, event_id, time_utc, latitude, longitude, timezone, city,
    city_timezone.
    """
    index = cities if isinstance(cities, TownIndex) else TownIndex(cities)
    located = events.filter(is_located("latitude", "longitude")).select(*_POSITION_COLUMNS)
    return index.nearest(located).drop("distance_km")


def track_of_zoned(events: DataFrame) -> DataFrame:
    """The track of events that have their nearest town already."""
    return events.filter(is_located("latitude", "longitude")).select(*_POSITION_COLUMNS, "city", "city_timezone")


def track_runs(trk: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Track rows with ``prev_city``, ``prev_time_utc``, ``run_start`` and ``stay_no``."""
    out = runs(trk, "user_id", "time_utc", "event_id", "city", block_rows)
    return out.withColumnRenamed("run_no", "stay_no")


def city_moves(trk: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Track events whose town differs from the user's preceding track event."""
    r = track_runs(trk, block_rows)
    return r.filter(F.col("prev_city").isNotNull() & F.col("run_start")).select(
        "user_id",
        "event_id",
        "time_utc",
        "prev_city",
        "city",
        days_between("prev_time_utc", "time_utc").alias("gap_days"),
    ).withColumnRenamed("prev_city", "previous_city")


def implausible_moves(trk: DataFrame, max_speed: float = MAX_TRAVEL_KMH, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Moves between towns faster than ``max_speed`` km/h: event_id, user_id, from_city,
    to_city, distance_km between the two events' own positions, and hours between them.

    Two places at one instant are a move of endless speed, unless they coincide.
    """
    moves = with_previous(trk, ["city", "latitude", "longitude", "time_utc"], block_rows=block_rows)
    return moves.filter(F.col("previous.city") != F.col("city")).select(
        "event_id",
        "user_id",
        F.col("previous.city").alias("from_city"),
        F.col("city").alias("to_city"),
        haversine_km("previous.latitude", "previous.longitude", "latitude", "longitude").alias("distance_km"),
        (micros_between("previous.time_utc", "time_utc") / F.lit(float(MICROS_PER_HOUR))).alias("hours"),
    ).filter(F.col("distance_km") > F.lit(max_speed) * F.col("hours"))


def city_stays(trk: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, with_zone: bool = False) -> DataFrame:
    """One row per stay: user_id, stay_no, city, arrived_at, ended_at, days,
    is_open, events, and ``length_us`` (exact length in microseconds); with
    ``with_zone`` also ``last_zone``, the time zone of the stay's last event.

    The first event of a stay also counts towards the stay before it, as that
    one's end, so one aggregation finds both ends of every stay.  Repeated rows
    of an event count once.
    """
    r = track_runs(trk, block_rows)
    zone = F.coalesce("timezone", "city_timezone") if with_zone else F.lit(None).cast("string")
    own = F.struct(
        "stay_no", "city", F.lit(True).alias("own"), (~F.col("repeated")).alias("counts"), F.col("time_utc").alias("at"),
        F.lit(None).cast("timestamp_ntz").alias("next_arrival"), "event_id", zone.alias("zone"),
    )
    before = F.struct(
        (F.col("stay_no") - 1).alias("stay_no"), F.col("prev_city").alias("city"), F.lit(False).alias("own"),
        F.lit(False).alias("counts"),
        F.lit(None).cast("timestamp_ntz").alias("at"), F.col("time_utc").alias("next_arrival"),
        F.lit(None).cast("long").alias("event_id"), F.lit(None).cast("string").alias("zone"),
    )
    marks = F.when(F.col("run_start") & (F.col("stay_no") > 1), F.array(own, before)).otherwise(F.array(own))
    last_zone = F.max_by("zone", F.when(F.col("own"), F.struct("at", "event_id"))).alias("last_zone")
    s = r.select("user_id", F.inline(marks)).groupBy("user_id", "stay_no", "city").agg(
        F.min("at").alias("arrived_at"),
        F.max("at").alias("last_at"),
        F.max("next_arrival").alias("next_arrival"),
        F.count_if("counts").alias("events"),
        *([last_zone] if with_zone else []),
    )
    s = s.withColumns(
        {
            "is_open": F.col("next_arrival").isNull(),
            "ended_at": F.coalesce("next_arrival", "last_at"),
        }
    )
    s = s.withColumn("length_us", micros_between("arrived_at", "ended_at"))
    return s.select(
        "user_id",
        "stay_no",
        "city",
        "arrived_at",
        "ended_at",
        (F.col("length_us") / F.lit(float(MICROS_PER_DAY))).alias("days"),
        "is_open",
        "events",
        "length_us",
        *(["last_zone"] if with_zone else []),
    )


def _makes_home(min_days: int, include_open_stay: bool) -> Column:
    ok = F.col("length_us") >= F.lit(min_days * MICROS_PER_DAY)
    return ok if include_open_stay else ok & ~F.col("is_open")


def home_city(
    stays: DataFrame, min_days: int = HOME_MIN_DAYS, include_open_stay: bool = True
) -> DataFrame:
    """Per user with a stay: town, arrival and length of the latest stay lasting
    at least ``min_days`` (exact microseconds, inclusive), else NULLs.

    With ``include_open_stay=False`` only stays followed by another stay count.
    """
    best = F.max_by(
        F.struct(
            F.col("city").alias("home_city"),
            F.col("arrived_at").alias("home_since"),
            F.col("days").alias("home_days"),
        ),
        F.when(_makes_home(min_days, include_open_stay), F.col("stay_no")),
    )
    return stays.groupBy("user_id").agg(best.alias("_h")).select(
        "user_id", "_h.home_city", "_h.home_since", "_h.home_days"
    )


def home_moves(trk: DataFrame, min_days: int = HOME_MIN_DAYS, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per user and month at whose end another town is home than at the end before:
    user_id, month, previous_home (NULL for a first home) and home_city.

    The home at a month's end is that of :func:`home_city` over the track so far.
    A stay makes a home from the first moment known to lie ``min_days`` after its
    arrival: one of its own events, or the arrival in the next town.  For month
    ends it is enough to know the last such moment of each month, so events are
    first gathered by stay and month, and a user has few rows from there on.
    """
    r = track_runs(trk, block_rows)
    own = F.struct("stay_no", "city")
    left = F.struct((F.col("stay_no") - 1).alias("stay_no"), F.col("prev_city").alias("city"))
    known = F.when(F.col("run_start") & (F.col("stay_no") > 1), F.array(own, left)).otherwise(F.array(own))
    monthly = r.select("user_id", "time_utc", month_start("time_utc").alias("month"), F.inline(known)).groupBy(
        "user_id", "stay_no", "city", "month"
    ).agg(F.min("time_utc").alias("first_at"), F.max("time_utc").alias("last_at"))
    stays = monthly.groupBy("user_id", "stay_no", "city").agg(
        F.min("first_at").alias("arrived_at"), F.collect_list(F.struct("month", "last_at")).alias("months")
    )
    long_enough = F.filter(
        "months", lambda m: micros_between(F.col("arrived_at"), m["last_at"]) >= F.lit(min_days * MICROS_PER_DAY)
    )
    homes = stays.select("user_id", "stay_no", "city", F.array_min(long_enough)["month"].alias("month"))
    at_ends = homes.filter(F.col("month").isNotNull()).groupBy("user_id", "month").agg(
        F.max_by("city", "stay_no").alias("home_city")
    )
    previous = F.lag("home_city").over(Window.partitionBy("user_id").orderBy("month"))
    return at_ends.withColumn("previous_home", previous).filter(
        ~F.col("previous_home").eqNullSafe(F.col("home_city"))
    ).select("user_id", "month", "previous_home", "home_city")


def whereabouts(
    stays: DataFrame, min_days: int = HOME_MIN_DAYS, include_open_stay: bool = True
) -> DataFrame:
    """Per user, all from one pass over the stays (with their zones): the current
    town ``act_city`` since ``act_since``, time and zone of the latest event there
    (``act_time_utc``, ``act_timezone``), ``home_city``, ``travel_count`` and
    ``travel_array``, the towns in first-visit order.

    Stays are first gathered by town, so a user's array never holds more than
    one entry for each town.
    """
    open_only = {"act_since": "arrived_at", "act_time_utc": "ended_at", "act_timezone": "last_zone"}
    per_town = stays.groupBy("user_id", "city").agg(
        F.min("stay_no").alias("first_stay"),
        F.max(F.when(_makes_home(min_days, include_open_stay), F.col("stay_no"))).alias("home_stay"),
        F.max("is_open").alias("here"),
        *[F.max(F.when(F.col("is_open"), F.col(c))).alias(name) for name, c in open_only.items()],
    )
    visits = F.array_sort(F.collect_list(F.struct("first_stay", "city")))
    return per_town.groupBy("user_id").agg(
        F.max(F.when(F.col("here"), F.col("city"))).alias("act_city"),
        *[F.max(name).alias(name) for name in open_only],
        F.max_by("city", "home_stay").alias("home_city"),
        F.count("*").alias("travel_count"),
        F.transform(visits, lambda v: v["city"]).alias("travel_array"),
    )


def first_visits(trk: DataFrame) -> DataFrame:
    """(user_id, city, first) where ``first`` is the (time_utc, event_id) of the
    user's first track event in the town.  At most one row per user and town."""
    return trk.groupBy("user_id", "city").agg(
        F.min(F.struct("time_utc", "event_id")).alias("first")
    )


def travel_summary(trk: DataFrame) -> DataFrame:
    """Per user: distinct towns in first-visit order and their number."""
    fv = first_visits(trk)
    arr = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("first").alias("k"), F.col("city").alias("c")))),
        lambda x: x["c"],
    )
    return fv.groupBy("user_id").agg(arr.alias("travel_array")).select(
        "user_id", F.size("travel_array").cast("long").alias("travel_count"), "travel_array"
    )


def cities_so_far(trk: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """At each track event, the user's towns visited up to and including it, by name.

    Each user's first visits (at most one per town) are attached to the user's
    events by an equi-join on user_id, then filtered by the event's position.
    Users with more than ``block_rows`` events have their few visits broadcast
    instead, so that their events stay spread over the tasks that read them.
    """
    fv = first_visits(trk).groupBy("user_id").agg(
        F.collect_list(F.struct(F.col("first").alias("k"), F.col("city").alias("c"))).alias("_fv")
    )
    events = trk.select("user_id", "event_id", "time_utc", "city")
    busy = busy_keys(trk, "user_id", block_rows)
    if busy is None:
        j = events.join(fv, "user_id")
    else:
        few = broadcast_if_few(busy, MAX_BROADCAST_KEYS)
        theirs = broadcast_if_few(fv.join(few, "user_id", "left_semi"), MAX_BROADCAST_KEYS)
        others = events.join(few, "user_id", "left_anti").join(fv, "user_id")
        j = events.join(theirs, "user_id").unionByName(others)
    me = F.struct(F.col("time_utc"), F.col("event_id"))
    cities = F.array_sort(F.transform(F.filter("_fv", lambda x: x["k"] <= me), lambda x: x["c"]))
    return j.select("user_id", "event_id", "city", cities.alias("cities"))


def travel_frequency(stays: DataFrame) -> DataFrame:
    """Per user: moves (stays - 1), track span in days, moves per 30 days, towns."""
    g = stays.groupBy("user_id").agg(
        F.count("*").alias("_stays"),
        F.min("arrived_at").alias("_t0"),
        F.max("ended_at").alias("_t1"),
        F.count_distinct("city").alias("towns"),
    )
    span = days_between("_t0", "_t1")
    moves = (F.col("_stays") - 1).cast("long")
    return g.select(
        "user_id",
        moves.alias("moves"),
        span.alias("span_days"),
        F.when(span > 0, moves * 30 / span).alias("moves_per_30_days"),
        F.col("towns").cast("long").alias("towns"),
    )


def travel_flows(stays: DataFrame) -> DataFrame:
    """Origin-destination counts of consecutive stays."""
    a = stays.select("user_id", "stay_no", F.col("city").alias("from_city"))
    b = stays.select("user_id", (F.col("stay_no") - 1).alias("stay_no"), F.col("city").alias("to_city"))
    m = a.join(b, ["user_id", "stay_no"])
    return m.groupBy("from_city", "to_city").agg(
        F.count("*").alias("moves"), F.count_distinct("user_id").alias("travellers")
    )
