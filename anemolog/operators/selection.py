"""Selections and per-reading views of merged readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemolog.functions.numeric import micros_of, rint_to
from anemolog.functions.units import (
    c_to_f, compass_point, dew_point_linear, dew_point_magnus, flow_bearing, flow_vector, hpa, mph,
)
from anemolog.operators.merge import MERGED_READINGS_CTE, merged_cte
from anemolog.schema import MEASURES, PCA_BASE, PHYSICAL


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Both ends as dates; a start after the end is an error."""
    a, b = _as_date(start), _as_date(end)
    if a > b:
        raise ValueError(f"start {a} is after end {b}")
    return a, b


def scan_readings(readings: DataFrame, min_ts, max_ts) -> DataFrame:
    """Stored rows with ``min_ts <= ts <= max_ts`` and every measure but the error flag.

    On a table partitioned by ``date`` the same range is also stated on the
    partition column, so only the matching day folders are listed and read;
    the ``ts`` bounds reach the Parquet reader as pushed filters.
    """
    lo = F.lit(str(min_ts)).cast("timestamp_ntz")
    hi = F.lit(str(max_ts)).cast("timestamp_ntz")
    rows = readings
    if "date" in readings.columns:
        rows = rows.where(F.col("date").between(F.to_date(lo), F.to_date(hi)))
    rows = rows.where(F.col("ts").between(lo, hi))
    return rows.select("station_id", "seq", "ts", *PHYSICAL)


def filter_dates(merged: DataFrame, start, end) -> DataFrame:
    """Merged readings whose calendar date lies in [start, end]."""
    a, b = check_range(start, end)
    return merged.where(F.col("date").between(F.lit(a), F.lit(b)))


def filter_recent(merged: DataFrame, hours: int = 72) -> DataFrame:
    """Whole dates from the date of (latest ts - ``hours``) to the date of the latest ts, per station."""
    latest = merged.groupBy("station_id").agg(F.max("ts").alias("_latest"))
    bounds = latest.select(
        "station_id",
        F.to_date(F.col("_latest") - F.make_dt_interval(F.lit(0), F.lit(hours))).alias("_from"),
        F.to_date("_latest").alias("_to"),
    )
    return merged.join(bounds, "station_id").where(F.col("date").between(F.col("_from"), F.col("_to"))).drop(
        "_from", "_to"
    )


def error_rows(merged: DataFrame, nonzero: bool = False) -> DataFrame:
    """Readings the sensor flagged: error value above 0 (or any non-zero value)."""
    flagged = (F.col("error_value") != 0) if nonzero else (F.col("error_value") > 0)
    return merged.where(flagged).select("station_id", "ts", "seq", "error_value")


def complete_cases(merged: DataFrame, features=PCA_BASE) -> DataFrame:
    """Readings with every feature present."""
    return merged.dropna(subset=list(features)).select("station_id", "ts", "seq", *features)


def display_readings(merged: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Head/tail view: pressure, °F, humidity and 3D speed in mph, to two decimals.

    ``whole_seconds`` cuts times to the second, as the tail view shows them.
    """
    ts = F.timestamp_add("MICROSECOND", -F.pmod(micros_of("ts"), F.lit(1_000_000)), F.col("ts")) if whole_seconds else F.col("ts")
    return merged.select(
        "station_id", ts.alias("ts"),
        rint_to(F.col("press_pa"), 2).alias("press_pa"),
        rint_to(c_to_f("temp_c"), 2).alias("temp_f"),
        rint_to(F.col("hum_rh"), 2).alias("hum_rh"),
        rint_to(mph("speed_3d"), 2).alias("speed_3d_mph"),
    )


def scatter_points(merged: DataFrame, x: str = "temp_c", y: str = "speed_2d", colour: str = "hum_rh") -> DataFrame:
    """Any (x, y, colour) triple of measures, NULLs kept."""
    for name in (x, y, colour):
        if name not in MEASURES:
            raise ValueError(f"unknown measure {name}")
    return merged.select("station_id", "ts", F.col(x).alias("x"), F.col(y).alias("y"), F.col(colour).alias("colour"))


def derived_measures(merged: DataFrame) -> DataFrame:
    """Per-reading conversions and derived measures."""
    return merged.select(
        "station_id", "ts",
        mph("speed_2d").alias("speed_2d_mph"),
        mph("speed_3d").alias("speed_3d_mph"),
        c_to_f("temp_c").alias("temp_f"),
        hpa("press_pa").alias("press_hpa"),
        dew_point_magnus("temp_c", "hum_rh").alias("dew_magnus_c"),
        dew_point_linear("temp_c", "hum_rh").alias("dew_linear_c"),
        compass_point("azimuth_deg").alias("compass"),
        flow_bearing("azimuth_deg").alias("flow_bearing"),
        F.hour("ts").alias("hour"),
        F.dayofmonth("ts").alias("day_of_month"),
        (F.col("sonic_temp_c") - F.col("temp_c")).alias("sonic_delta"),
    )


def environment_series(indexed: DataFrame, every: int = 10, report: bool = False) -> DataFrame:
    """Thinned environmental series: temperatures and dew point in °F, humidity, pressure.

    ``report=True`` gives the printed report's variant instead: every
    reading, the rule-of-thumb dew point, and pressure in hPa.
    """
    if report:
        return indexed.select(
            "station_id", "idx", "ts", c_to_f("temp_c").alias("temp_f"),
            c_to_f(dew_point_linear("temp_c", "hum_rh")).alias("dew_point_f"), "hum_rh",
            hpa("press_pa").alias("press_hpa"),
        )
    return indexed.where(F.col("idx") % F.lit(every) == 0).select(
        "station_id", "idx", "ts",
        c_to_f("temp_c").alias("temp_f"),
        c_to_f("sonic_temp_c").alias("sonic_temp_f"),
        c_to_f(dew_point_magnus("temp_c", "hum_rh")).alias("dew_point_f"),
        "hum_rh", "press_pa",
    )


def wind_series(gusts_indexed: DataFrame, every: int = 10) -> DataFrame:
    """Thinned wind series in mph; ``gust_mph`` was computed on every reading first."""
    return gusts_indexed.where(F.col("idx") % F.lit(every) == 0).select(
        "station_id", "idx", "ts",
        mph("speed_2d").alias("speed_2d_mph"),
        mph("speed_3d").alias("speed_3d_mph"),
        mph("u").alias("u_mph"), mph("v").alias("v_mph"), mph("w").alias("w_mph"),
        "gust_mph",
    )


def wind_arrows(thinned: DataFrame) -> DataFrame:
    """Flow arrows: where the wind blows to, as bearing and unit vector."""
    dx, dy = flow_vector("azimuth_deg")
    return thinned.select(
        "station_id", "idx", "ts", mph("speed_2d").alias("speed_2d_mph"),
        flow_bearing("azimuth_deg").alias("flow_bearing"), dx.alias("dx"), dy.alias("dy"),
    )


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables.
_MEASURE_LIST = "u, v, w, speed_2d, speed_3d, azimuth_deg, elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c"

SCAN_READINGS_SQL = "WITH" + MERGED_READINGS_CTE + f"""
SELECT station_id, seq, ts, {_MEASURE_LIST} FROM src
WHERE ts BETWEEN TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2024-10-07 23:59:59.999999'"""

FILTER_DATES_SQL = "WITH" + MERGED_READINGS_CTE + f"""
SELECT station_id, ts, seq, {_MEASURE_LIST}, error_value FROM merged
WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-10-15'"""

FILTER_RECENT_SQL = "WITH" + MERGED_READINGS_CTE + f""",
latest AS (SELECT station_id, max(ts) AS l FROM merged GROUP BY station_id)
SELECT m.station_id, ts, seq, {_MEASURE_LIST}, error_value FROM merged m JOIN latest USING (station_id)
WHERE m.date BETWEEN CAST(l - INTERVAL 72 HOUR AS DATE) AND CAST(l AS DATE)"""

ERROR_ROWS_SQL = "WITH" + MERGED_READINGS_CTE + """
SELECT station_id, ts, seq, error_value FROM merged WHERE error_value > 0"""

COMPLETE_CASES_SQL = "WITH" + MERGED_READINGS_CTE + """
SELECT station_id, ts, seq, u, v, w, speed_2d, azimuth_deg, elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c
FROM merged
WHERE u IS NOT NULL AND v IS NOT NULL AND w IS NOT NULL AND speed_2d IS NOT NULL AND azimuth_deg IS NOT NULL
  AND elev_deg IS NOT NULL AND press_pa IS NOT NULL AND temp_c IS NOT NULL AND hum_rh IS NOT NULL
  AND sonic_temp_c IS NOT NULL"""

DISPLAY_READINGS_SQL = "WITH" + merged_cte(["press_pa", "temp_c", "hum_rh", "speed_3d"]) + """
SELECT station_id, ts, round_even(press_pa * 100, 0) / 100 AS press_pa,
  round_even((temp_c * 9.0 / 5.0 + 32.0) * 100, 0) / 100 AS temp_f,
  round_even(hum_rh * 100, 0) / 100 AS hum_rh,
  round_even(speed_3d * 2.23694 * 100, 0) / 100 AS speed_3d_mph
FROM merged"""

SCATTER_POINTS_SQL = "WITH" + merged_cte(["temp_c", "speed_2d", "hum_rh"]) + """
SELECT station_id, ts, temp_c AS x, speed_2d AS y, hum_rh AS colour FROM merged"""

_DEW_MAGNUS_SQL = """(237.7 * (17.27 * temp_c / (237.7 + temp_c) + ln(hum_rh / 100.0))
    / (17.27 - (17.27 * temp_c / (237.7 + temp_c) + ln(hum_rh / 100.0))))"""

DERIVED_MEASURES_SQL = "WITH" + MERGED_READINGS_CTE + f"""
SELECT station_id, ts, speed_2d * 2.23694 AS speed_2d_mph, speed_3d * 2.23694 AS speed_3d_mph,
  temp_c * 9.0 / 5.0 + 32.0 AS temp_f, press_pa / 100.0 AS press_hpa,
  CASE WHEN hum_rh > 0 THEN {_DEW_MAGNUS_SQL} END AS dew_magnus_c,
  temp_c - (100.0 - hum_rh) / 5.0 AS dew_linear_c,
  ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((((azimuth_deg + 22.5) % 360) + 360) % 360 / 45) AS INTEGER) + 1] AS compass,
  (((azimuth_deg + 180.0) % 360) + 360) % 360 AS flow_bearing,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day_of_month,
  sonic_temp_c - temp_c AS sonic_delta
FROM merged"""

_INDEXED_CTE = """,
indexed AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, seq) - 1 AS idx FROM merged)"""

ENVIRONMENT_SERIES_SQL = "WITH" + MERGED_READINGS_CTE + _INDEXED_CTE + f"""
SELECT station_id, idx, ts, temp_c * 9.0 / 5.0 + 32.0 AS temp_f, sonic_temp_c * 9.0 / 5.0 + 32.0 AS sonic_temp_f,
  CASE WHEN hum_rh > 0 THEN {_DEW_MAGNUS_SQL} * 9.0 / 5.0 + 32.0 END AS dew_point_f, hum_rh, press_pa
FROM indexed WHERE idx % 10 = 0"""

WIND_SERIES_SQL = "WITH" + MERGED_READINGS_CTE + _INDEXED_CTE + """,
gusts AS (
  SELECT *, max(speed_2d * 2.23694) OVER (PARTITION BY station_id ORDER BY epoch_us(ts)
    RANGE BETWEEN 179999999 PRECEDING AND CURRENT ROW) AS gust_mph
  FROM indexed
)
SELECT station_id, idx, ts, speed_2d * 2.23694 AS speed_2d_mph, speed_3d * 2.23694 AS speed_3d_mph,
  u * 2.23694 AS u_mph, v * 2.23694 AS v_mph, w * 2.23694 AS w_mph, gust_mph
FROM gusts WHERE idx % 10 = 0"""

WIND_ARROWS_SQL = "WITH" + MERGED_READINGS_CTE + _INDEXED_CTE + """,
sized AS (SELECT *, greatest(1, CAST(floor(count(*) OVER (PARTITION BY station_id) / 200) AS BIGINT)) AS stride FROM indexed)
SELECT station_id, idx, ts, speed_2d * 2.23694 AS speed_2d_mph,
  (((azimuth_deg + 180.0) % 360) + 360) % 360 AS flow_bearing,
  sin(radians(azimuth_deg) + pi()) AS dx, cos(radians(azimuth_deg) + pi()) AS dy
FROM sized WHERE idx % stride = 0"""
