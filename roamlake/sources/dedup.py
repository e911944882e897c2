"""Collapsing repeated deliveries of one event.

The feed lands some events more than once: exact copies, and re-sends that
differ only in ``ingested_at``.  Collapsing is a shuffle on ``event_id``; an
event id is never hot, so the shuffle is even whatever the user skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick_one(df: DataFrame, order) -> DataFrame:
    w = Window.partitionBy("event_id").orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def latest_per_event(df: DataFrame) -> DataFrame:
    """One row per ``event_id``: a row of its latest ``ingested_at``."""
    return _pick_one(df, [F.col("ingested_at").desc()])


def earliest_per_event(df: DataFrame) -> DataFrame:
    """One row per ``event_id``: a row of its earliest ``ingested_at`` (first landed)."""
    return _pick_one(df, [F.col("ingested_at").asc()])
