"""Time expressions on ``timestamp_ntz`` values that hold UTC.

All of them give the same answer whatever the session time zone is.
"""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def days_between(start, end) -> Column:
    """Elapsed fractional days: microseconds divided by 86,400,000,000."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def local_time(ts, tz) -> Column:
    """Wall-clock time of the UTC instant ``ts`` in the IANA zone ``tz``.

    Daylight saving is applied; a NULL zone gives NULL.
    """
    tz = _col(tz)
    return F.when(tz.isNotNull(), F.convert_timezone(F.lit("UTC"), tz, _col(ts)))


def month_start(ts) -> Column:
    """First day of the month of the timestamp's date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts) -> Column:
    """Monday of the ISO week of the timestamp's date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def processing_stamp(at=None) -> Column:
    """One ``timestamp_ntz`` literal for a whole run; the current UTC time by default."""
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at)
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
