"""Landing the raw event feed in the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.operators.quality import validate_events
from roamlake.schemas import EVENT_COLUMNS
from roamlake.sources.dedup import latest_per_event
from roamlake.sources.sinks import publish


def prepare_raw_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): one row per event_id (its latest landing), validated.

    Good rows keep the thirteen columns and add ``event_date`` (date of
    time_utc); quarantined rows add ``reason``.
    """
    kept = latest_per_event(raw.select(*EVENT_COLUMNS))
    good, bad = validate_events(kept)
    return good.withColumn("event_date", F.to_date("time_utc")), bad


def land_raw_events(raw: DataFrame, raw_dir: str) -> tuple[str, str]:
    """Write good rows partitioned by ``event_date`` and the quarantine, as new versions."""
    good, bad = prepare_raw_events(raw)
    base = raw_dir.rstrip("/")
    return publish(good, f"{base}/events", partition_by=("event_date",)), publish(
        bad, f"{base}/events_quarantine"
    )
