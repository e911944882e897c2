"""How long new users stay: activity by month since registration.

A user's active months are kept as bits of a few integers, so that the feed is
reduced to about one small row per user before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import is_located
from roamlake.functions.timefn import month_start
from roamlake.operators.spatial import TownIndex, fill_positions

# Months whose bits share one integer.
MONTHS_PER_MASK = 60


def _month_number(at) -> Column:
    return F.year(at) * 12 + F.month(at) - 1


def registrations(events: DataFrame, towns: TownIndex, block_rows: int | None = None) -> DataFrame:
    """Each user's first registration: user_id, time_utc and ``city``, the town nearest to the
    user's position as of that event (see :func:`fill_positions`); NULL if there is none.

    ``events`` should be a written table with one row per event.
    """
    registered = F.col("registration_id").isNotNull()
    # Other events without a position change nobody's position.
    placed = fill_positions(events.filter(registered | is_located()), block_rows).filter(registered)
    first = F.min(F.struct("time_utc", "event_id", "latitude", "longitude")).alias("first")
    users = placed.groupBy("user_id").agg(first).select("user_id", "first.time_utc", "first.latitude", "first.longitude")
    return towns.nearest(users).select("user_id", "time_utc", "city")


def active_months(events: DataFrame) -> DataFrame:
    """(user_id, span, months): bit i of ``months`` is set if the user has an event in month
    ``span * MONTHS_PER_MASK + i``, counted from the year 0."""
    month = _month_number("time_utc")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(month, F.lit(MONTHS_PER_MASK)))
    return events.groupBy("user_id", F.floor(month / MONTHS_PER_MASK).alias("span")).agg(F.bit_or(bit).alias("months"))


def cohort_retention(registered: DataFrame, months: DataFrame) -> DataFrame:
    """Users still active by months since registration, per month and town of registration.

    Takes the results of :func:`registrations` and :func:`active_months`.  Months
    before the registration are left out; a missing town is a group of its own.
    """
    bits = F.filter(
        F.sequence(F.lit(0), F.lit(MONTHS_PER_MASK - 1)), lambda i: F.getbit("months", i) == 1
    )
    cohort = [month_start("time_utc").alias("cohort_month"), "city"]
    since = F.col("span") * MONTHS_PER_MASK + F.col("bit") - _month_number("time_utc")
    active = (
        registered.join(months, "user_id")
        .select("time_utc", "city", "span", F.explode(bits).alias("bit"))
        .select(*cohort, since.cast("int").alias("months_since"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "city", "months_since").agg(F.count("*").alias("active_users"))
    )
    # Everybody is active in the month of registration.
    everybody = F.max(F.when(F.col("months_since") == 0, F.col("active_users")))
    active = active.withColumn("cohort_users", everybody.over(Window.partitionBy("cohort_month", "city")))
    return active.select(
        "cohort_month", "city", "months_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )
