"""Reading the lake's tables and landing or writing its outputs."""

from roamlake.sources.tables import (
    read_cities,
    read_city_changes,
    read_delta,
    read_events,
    table_path,
)
from roamlake.sources.dedup import earliest_per_event, latest_per_event

__all__ = [
    "read_cities",
    "read_city_changes",
    "read_delta",
    "read_events",
    "table_path",
    "earliest_per_event",
    "latest_per_event",
]
