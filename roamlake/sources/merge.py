"""Applying change landings: event upserts and deletes, and the town change feed.

Both merges keep, per key, the latest change; they are idempotent because
applying the same changes again selects the same latest rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.schemas import CITY_COLUMNS, EVENT_COLUMNS

# Largest number of changed events whose ids are broadcast.
MAX_BROADCAST_IDS = 5_000_000


def merge_event_delta(events: DataFrame, delta: DataFrame) -> DataFrame:
    """Events after applying ``delta``: per event_id the row of the latest
    ingested_at over both tables; a delete there removes the event (a delete
    wins a tie with an upsert).  ``events`` rows count as upserts."""
    base = events.select(*EVENT_COLUMNS, F.lit("upsert").alias("op"))
    both = base.unionByName(delta.select(*EVENT_COLUMNS, "op"))
    w = Window.partitionBy("event_id").orderBy(
        F.col("ingested_at").desc(), (F.col("op") == "delete").desc()
    )
    top = both.withColumn("_k", F.row_number().over(w)).filter("_k = 1")
    return top.filter(F.col("op") != "delete").select(*EVENT_COLUMNS)


def merge_into_current(current: DataFrame, delta: DataFrame, max_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """As :func:`merge_event_delta`, for a written table with one row per event_id.

    Only the rows that the delta names are merged; all others stay where they are,
    without a shuffle.  A delta of more than ``max_ids`` events is merged with the whole table.
    """
    ids = delta.select("event_id").distinct()
    if ids.limit(max_ids + 1).count() > max_ids:
        return merge_event_delta(current, delta)
    named = merge_event_delta(current.join(F.broadcast(ids), "event_id", "left_semi"), delta)
    return current.join(F.broadcast(ids), "event_id", "left_anti").select(*EVENT_COLUMNS).unionByName(named)


def same_row(cols: list[str], a: str = "a", b: str = "b") -> Column:
    """All ``cols`` equal between aliases ``a`` and ``b``, NULL equal to NULL.

    Spark's equality treats NaN as equal to NaN.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def delta_audit(before: DataFrame, after: DataFrame, delta: DataFrame) -> DataFrame:
    """Outcome counts for the delta's event ids: inserted, updated, unchanged,
    deleted or delete_missing."""
    ids = delta.select("event_id").distinct()
    cols = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")]
    b = before.join(ids, "event_id", "left_semi").withColumn("_in", F.lit(True)).alias("b")
    a = after.join(ids, "event_id", "left_semi").withColumn("_in", F.lit(True)).alias("a")
    j = ids.alias("i").join(b, F.col("i.event_id") == F.col("b.event_id"), "left").join(
        a, F.col("i.event_id") == F.col("a.event_id"), "left"
    )
    pb, pa = F.col("b._in").isNotNull(), F.col("a._in").isNotNull()
    outcome = (
        F.when(~pb & pa, "inserted")
        .when(pb & pa & same_row(cols), "unchanged")
        .when(pb & pa, "updated")
        .when(pb & ~pa, "deleted")
        .otherwise("delete_missing")
    )
    return j.select(outcome.alias("outcome")).groupBy("outcome").agg(F.count("*").alias("events"))


def merge_city_changes(cities: DataFrame, changes: DataFrame) -> DataFrame:
    """Town dimension after applying the change feed in (changed_at, change_id) order."""
    w = Window.partitionBy("city_id").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    last = changes.withColumn("_k", F.row_number().over(w)).filter("_k = 1").drop("_k")
    keep = cities.join(last.select("city_id"), "city_id", "left_anti").select(*CITY_COLUMNS)
    upserts = last.filter(F.col("op") == "upsert").select(*CITY_COLUMNS)
    return keep.unionByName(upserts)
