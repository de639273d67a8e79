"""Numeric column helpers: NaN handling, rounding, ratios and angles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN (a sensor dropout) becomes NULL so that every aggregate skips it.

    Spark orders NaN above every number, so ``NaN >= 5`` would be true;
    turning it into NULL on read keeps comparisons and averages honest.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def micros_of(ts: str | Column) -> Column:
    """Microseconds since the epoch of a wall-clock (NTZ) timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def rint_to(col: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, halves to even on the binary value.

    ``round`` in Spark rounds the decimal form half up; ``rint`` of the
    scaled binary value matches NumPy's behaviour.
    """
    scale = float(10 ** decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never a division error)."""
    return F.try_divide(num, den)


def circular_mean(deg: str | Column) -> Column:
    """Aggregate: mean direction in [0, 360) of angles in degrees.

    It is two mergeable averages (of sine and cosine), so Spark combines it
    map-side like any other aggregate. NULL angles are skipped; no angle
    gives NULL.
    """
    c = F.col(deg) if isinstance(deg, str) else deg
    rad = F.radians(c)
    ang = F.degrees(F.atan2(F.avg(F.sin(rad)), F.avg(F.cos(rad))))
    return F.when(F.count(c) > 0, F.pmod(ang, F.lit(360.0)))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x), as a column expression.

    Uses the complementary error function approximation of Abramowitz and
    Stegun (7.1.26), absolute error below 1.5e-7.
    """
    z = F.abs(x) / F.lit(math.sqrt(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * z)
    # Polynomial coefficients a1..a5 of formula 7.1.26.
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (
        F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    erfc_pos = poly * F.exp(-z * z)
    half_tail = F.lit(0.5) * erfc_pos
    return F.when(x >= 0, F.lit(1.0) - half_tail).otherwise(half_tail)


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``ts``, aligned to midnight.

    Pure arithmetic on the wall-clock value, so the result keeps the
    timestamp-without-zone type and no session time zone is involved.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * 1_000_000
    t = micros_of(c)
    return F.timestamp_add("MICROSECOND", F.floor(t / F.lit(width)) * F.lit(width) - t, c)


def bin_column(col: str | Column, edges: list[float], right: bool = True, include_lowest: bool = False) -> Column:
    """Index of the interval of ``edges`` holding each value; NULL outside every interval.

    Right-closed bins are (e_i, e_i+1] (the first also holds e_0 with
    ``include_lowest``); left-closed bins are [e_i, e_i+1) (the last also
    holds its top edge with ``include_lowest``). Written as explicit edge
    comparisons, which keeps boundary values where the definition puts them.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = None
    last = len(edges) - 2
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        if right:
            cond = ((c > lo) | (F.lit(include_lowest and i == 0) & (c == lo))) & (c <= hi)
        else:
            cond = (c >= lo) & ((c < hi) | (F.lit(include_lowest and i == last) & (c == hi)))
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out
