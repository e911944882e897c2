"""Column expressions: distances, calendar buckets, local time and keys."""

from roamlake.functions.geo import EARTH_RADIUS_KM, haversine_km, is_located, within_box
from roamlake.functions.timefn import (
    days_between,
    local_time,
    micros_between,
    month_start,
    processing_stamp,
    week_start,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "haversine_km",
    "is_located",
    "within_box",
    "days_between",
    "local_time",
    "micros_between",
    "month_start",
    "processing_stamp",
    "week_start",
]
