"""Unit conversions and derived meteorological measures."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from anemolog.schema import COMPASS_8

# Miles per hour in one metre per second.
MPH_PER_MS = 2.23694


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mph(col: str | Column) -> Column:
    """Metres per second to miles per hour."""
    return _c(col) * F.lit(MPH_PER_MS)


def c_to_f(col: str | Column) -> Column:
    """Degrees Celsius to degrees Fahrenheit."""
    return _c(col) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def hpa(col: str | Column) -> Column:
    """Pascal to hectopascal."""
    return _c(col) / F.lit(100.0)


def dew_point_magnus(temp_c: str | Column, hum_rh: str | Column) -> Column:
    """Magnus dew point in °C; NULL when humidity is not positive."""
    t, rh = _c(temp_c), _c(hum_rh)
    g = F.lit(17.27) * t / (F.lit(237.7) + t) + F.ln(F.when(rh > 0, rh / F.lit(100.0)))
    return F.try_divide(F.lit(237.7) * g, F.lit(17.27) - g)


def dew_point_linear(temp_c: str | Column, hum_rh: str | Column) -> Column:
    """Rule-of-thumb dew point in °C: T - (100 - RH) / 5."""
    return _c(temp_c) - (F.lit(100.0) - _c(hum_rh)) / F.lit(5.0)


def compass_point(azimuth_deg: str | Column) -> Column:
    """Eight-point compass label of a direction; NULL for a NULL angle."""
    idx = F.floor(F.pmod(_c(azimuth_deg) + F.lit(22.5), F.lit(360.0)) / F.lit(45.0))
    labels = F.array(*[F.lit(x) for x in COMPASS_8])
    return F.when(_c(azimuth_deg).isNotNull(), F.get(labels, idx.cast("int")))


def flow_bearing(azimuth_deg: str | Column) -> Column:
    """Bearing the wind blows towards, in [0, 360)."""
    return F.pmod(_c(azimuth_deg) + F.lit(180.0), F.lit(360.0))


def flow_vector(azimuth_deg: str | Column) -> tuple[Column, Column]:
    """Unit vector (east, north) of where the wind blows to."""
    rad = F.radians(_c(azimuth_deg)) + F.lit(math.pi)
    return F.sin(rad), F.cos(rad)
