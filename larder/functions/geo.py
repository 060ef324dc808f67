"""Great-circle distance and unit conversion as native Spark expressions.

Distance is the haversine formula on a sphere. All inputs are degrees. A NULL point or
coordinate gives NULL: the ``asin`` argument is clamped to 1 against rounding drift,
but only after the NULL test, because ``least`` skips NULLs and would otherwise turn a
missing point into half the globe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), the sphere all distances are measured on.
EARTH_RADIUS_M = 6_371_008.8
# Metres per mile as the reports divide by; deliberately the whole number, not 1609.344.
METERS_PER_MILE = 1609


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Metres between two points given as latitude/longitude columns in degrees."""
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.when(h.isNull(), F.lit(None).cast("double")).otherwise(
        F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    )


def point_distance_m(a, b, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Metres between two ``struct<lat, lon>`` point columns."""
    a, b = _col(a), _col(b)
    return haversine_m(a["lat"], a["lon"], b["lat"], b["lon"], radius_m)


def meters_to_miles(meters) -> Column:
    return _col(meters) / F.lit(METERS_PER_MILE)


def miles_2dp(meters) -> Column:
    """Miles rounded half up to two decimals."""
    return F.round(meters_to_miles(meters), 2)


def whole_miles(meters) -> Column:
    """Miles rounded half away from zero to an ``int``."""
    return F.round(meters_to_miles(meters), 0).cast("int")


def miles_to_radians(miles: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Central angle of an arc of ``miles`` (report miles) on the sphere."""
    return miles * METERS_PER_MILE / radius_m


def chord_for_miles(miles: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Straight-line (chord) length on the unit sphere for an arc of ``miles``."""
    angle = min(math.pi, miles_to_radians(miles, radius_m))
    return 2.0 * math.sin(angle / 2.0)


def unit_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude/longitude in degrees."""
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)
