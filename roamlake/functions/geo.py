"""Great-circle distance and coordinate predicates as native Spark expressions.

Everything here stays inside whole-stage code generation: no Python runs per
row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by every distance in the lake.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_located(lat="latitude", lon="longitude") -> Column:
    """True when both coordinates are present and neither is NaN."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km.

    a = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2), d = 2R·atan2(√a, √(1−a)).
    Rounding can push ``a`` just above 1 for antipodal points; it is taken as 1.
    ``least`` is not used for that, because it skips NULLs.  NULL input gives
    NULL.
    """
    a = haversine_term(lat1, lon1, lat2, lon2)
    return arc_km(F.when(a > 1, F.lit(1.0)).otherwise(a))


def haversine_term(lat1, lon1, lat2, lon2) -> Column:
    """The term ``a`` of :func:`haversine_km`, before it is held to 1."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    return F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)


def arc_km(a) -> Column:
    """The distance in km that belongs to a haversine term of at most 1."""
    a = _col(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def within_box(lat1, lon1, lat2, lon2, deg: float = 0.01) -> Column:
    """Both coordinate differences strictly below ``deg`` degrees."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    return (F.abs(lat1 - lat2) < F.lit(deg)) & (F.abs(lon1 - lon2) < F.lit(deg))
