"""Feed monitoring: freshness, stale-feed alerts, sampling rate and stalled files.

Batch forms take ``as_of`` (or a replay period) instead of reading the
clock, so a run is repeatable.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemolog.functions.numeric import micros_of
from anemolog.operators.merge import MERGED_READINGS_CTE

KEYS = ["station_id"]


def _ts(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def freshness(readings: DataFrame, stations: DataFrame, as_of, max_age_minutes: float = 30.0) -> DataFrame:
    """Latest reading at ``as_of`` and its age, for every active station; no data is stale."""
    at = _ts(as_of)
    latest = readings.where(F.col("ts") <= at).groupBy(*KEYS).agg(F.max("ts").alias("latest_ts"))
    age = F.timestamp_diff("MICROSECOND", F.col("latest_ts"), at) / F.lit(60_000_000.0)
    return stations.select(*KEYS).join(latest, KEYS, "left").select(
        *KEYS, "latest_ts", age.alias("age_minutes"), F.coalesce(age <= F.lit(max_age_minutes), F.lit(False)).alias("fresh")
    )


ALERT_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("check_time", T.TimestampNTZType()),
    T.StructField("latest_ts", T.TimestampNTZType()),
])


def _cooldown(checks: pd.DataFrame, cooldown_checks: int) -> pd.DataFrame:
    """Alerts of one station's checks in time order: stale, and no alert in the last cooldown."""
    checks = checks.sort_values("k")
    last = None
    keep = []
    for k, stale in zip(checks["k"].tolist(), checks["stale"].tolist()):
        if stale and (last is None or k - last >= cooldown_checks):
            keep.append(True)
            last = k
        else:
            keep.append(False)
    out = checks[keep]
    return out[["station_id", "check_time", "latest_ts"]]


def stale_alerts(readings: DataFrame, stations: DataFrame, start, end, every_seconds: int = 180,
                 max_age_seconds: int = 1800, cooldown_seconds: int = 900) -> DataFrame:
    """Replay the stale-feed monitor: checks every ``every_seconds`` from start to end inclusive.

    A check is stale when the station's latest reading at that time is
    missing or older than ``max_age_seconds``; it alerts unless an earlier
    alert was less than ``cooldown_seconds`` before. Readings are reduced to
    their latest time per check interval (a partial aggregate), the latest
    reading at each check is a running max over the check table, and only
    the cooldown, which depends on the previous alert, runs per station over
    its checks (their number is fixed by the period, not by the data).
    """
    t0 = dt.datetime.fromisoformat(str(start))
    t1 = dt.datetime.fromisoformat(str(end))
    n_checks = int((t1 - t0).total_seconds() // every_seconds) + 1
    step = every_seconds * 1_000_000
    start_col = _ts(t0)
    rel = micros_of("ts") - micros_of(start_col)
    # Check k covers readings with ts <= start + k * step.
    k_of = F.greatest(F.lit(0), F.ceil(rel / F.lit(step))).cast("long")
    per_check = readings.where(F.col("ts") <= _ts(t1)).groupBy(*KEYS, k_of.alias("k")).agg(F.max("ts").alias("_max"))
    grid = stations.select(*KEYS, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_checks - 1).cast("long"))).alias("k"))
    running = Window.partitionBy(*KEYS).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    check_time = F.timestamp_add("SECOND", F.col("k") * F.lit(every_seconds), start_col)
    checks = grid.join(per_check, [*KEYS, "k"], "left").withColumn("latest_ts", F.max("_max").over(running)).withColumn(
        "check_time", check_time
    )
    age = F.timestamp_diff("MICROSECOND", F.col("latest_ts"), F.col("check_time"))
    stale = F.col("latest_ts").isNull() | (age > F.lit(max_age_seconds * 1_000_000))
    flagged = checks.select(*KEYS, "k", "check_time", "latest_ts", stale.alias("stale"))
    cooldown_checks = -(-cooldown_seconds // every_seconds)
    return flagged.groupBy(*KEYS).applyInPandas(lambda pdf: _cooldown(pdf, cooldown_checks), ALERT_SCHEMA)


def sampling_rate(merged: DataFrame, stations: DataFrame, last_n: int = 10, high_below_s: float = 0.1) -> DataFrame:
    """High (32 Hz) or low (1 Hz) logging rate from each active station's last readings.

    ``row_number() <= last_n`` lets Spark keep the top rows of each task
    before the shuffle, so a busy station sends only ``last_n`` rows per task.
    """
    latest = merged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("ts").desc(), F.col("seq").desc()))
    ).where(F.col("_rn") <= last_n)
    spans = latest.groupBy(*KEYS).agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    interval = F.when(
        F.col("_n") >= 2, F.timestamp_diff("MICROSECOND", F.col("_lo"), F.col("_hi")) / F.lit(1e6) / (F.col("_n") - 1)
    ).otherwise(F.lit(1.0))
    return stations.select(*KEYS).join(spans, KEYS, "left").select(
        *KEYS, interval.alias("mean_interval_s"),
        F.when(interval < F.lit(high_below_s), F.lit("high")).otherwise(F.lit("low")).alias("rate"),
    )


def stalled_feeds(landed_files: DataFrame, stations: DataFrame, as_of, stall_seconds: float = 5.0) -> DataFrame:
    """Feeds whose newest landed file was last modified ``stall_seconds`` or more before ``as_of``."""
    at = _ts(as_of)
    newest = landed_files.where(F.col("modified_at") <= at).groupBy(*KEYS).agg(
        F.max("modified_at").alias("newest_modified_at")
    )
    age = F.timestamp_diff("MICROSECOND", F.col("newest_modified_at"), at) / F.lit(1e6)
    return stations.select(*KEYS).join(newest, KEYS, "left").select(
        *KEYS, "newest_modified_at", age.alias("age_seconds"),
        F.coalesce(age >= F.lit(stall_seconds), F.lit(True)).alias("stalled"),
    )


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables (with the jobs' default parameters).
FRESHNESS_SQL = """
WITH latest AS (SELECT station_id, max(ts) AS latest_ts FROM readings WHERE ts <= TIMESTAMP '2024-11-20 00:00:00' GROUP BY station_id)
SELECT s.station_id, l.latest_ts,
  (epoch_us(TIMESTAMP '2024-11-20 00:00:00') - epoch_us(l.latest_ts)) / 60e6 AS age_minutes,
  coalesce((epoch_us(TIMESTAMP '2024-11-20 00:00:00') - epoch_us(l.latest_ts)) / 60e6 <= 30, false) AS fresh
FROM stations s LEFT JOIN latest l USING (station_id) WHERE s.active"""

SAMPLING_RATE_SQL = "WITH" + MERGED_READINGS_CTE + """,
last10 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq DESC) AS rn FROM merged) WHERE rn <= 10),
spans AS (SELECT station_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM last10 GROUP BY station_id),
rates AS (
  SELECT s.station_id, CASE WHEN p.n >= 2 THEN (epoch_us(p.hi) - epoch_us(p.lo)) / 1e6 / (p.n - 1) ELSE 1.0 END AS mean_interval_s
  FROM stations s LEFT JOIN spans p USING (station_id) WHERE s.active
)
SELECT station_id, mean_interval_s, CASE WHEN mean_interval_s < 0.1 THEN 'high' ELSE 'low' END AS rate FROM rates"""

STALLED_FEEDS_SQL = """
WITH newest AS (
  SELECT station_id, max(modified_at) AS newest_modified_at FROM landed_files
  WHERE modified_at <= TIMESTAMP '2024-12-01 12:00:00' GROUP BY station_id
)
SELECT s.station_id, n.newest_modified_at,
  (epoch_us(TIMESTAMP '2024-12-01 12:00:00') - epoch_us(n.newest_modified_at)) / 1e6 AS age_seconds,
  coalesce((epoch_us(TIMESTAMP '2024-12-01 12:00:00') - epoch_us(n.newest_modified_at)) / 1e6 >= 5, true) AS stalled
FROM stations s LEFT JOIN newest n USING (station_id) WHERE s.active"""
