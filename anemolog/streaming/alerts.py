"""Live stale-feed monitor: per-station state with processing-time checks.

Readings stream in; each station keeps (latest reading time, last alert
time) as state. Every ``check_every_s`` the state times out and the check
runs against the station wall clock: a feed is stale when its latest
reading is older than ``max_age_s`` (or it has none), and a stale check
alerts unless the last alert was less than ``cooldown_s`` ago. Recovery
does not reset the cooldown. Stations that should report are given as a
stream of station ids (for example the registry, replayed), so a station
that never reports still alerts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

ALERT_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("check_time", T.TimestampNTZType()),
    T.StructField("latest_ts", T.TimestampNTZType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("latest_ts", T.TimestampNTZType()),
    T.StructField("last_alert", T.TimestampNTZType()),
])


def _wall_clock(zone: str) -> dt.datetime:
    from zoneinfo import ZoneInfo

    return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def _check(station: str, latest, last_alert, now: dt.datetime, max_age_s: float, cooldown_s: float):
    stale = latest is None or (now - latest).total_seconds() > max_age_s
    if stale and (last_alert is None or (now - last_alert).total_seconds() >= cooldown_s):
        return (station, now, latest), now
    return None, last_alert


def stale_monitor(readings: DataFrame, check_every_s: float = 180, max_age_s: float = 1800, cooldown_s: float = 900,
                  zone: str = "America/New_York") -> DataFrame:
    """Alerts of a streaming (station_id, ts) input; rows with NULL ts only register a station."""

    def step(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        station = key[0]
        latest, last_alert = state.get if state.exists else (None, None)
        latest = None if latest is None or pd.isna(latest) else pd.Timestamp(latest).to_pydatetime()
        last_alert = None if last_alert is None or pd.isna(last_alert) else pd.Timestamp(last_alert).to_pydatetime()
        out = []
        if state.hasTimedOut:
            alert, last_alert = _check(station, latest, last_alert, _wall_clock(zone), max_age_s, cooldown_s)
            if alert:
                out.append(alert)
        else:
            for frame in frames:
                seen = frame["ts"].dropna()
                if len(seen):
                    newest = pd.Timestamp(seen.max()).to_pydatetime()
                    latest = newest if latest is None else max(latest, newest)
        state.update((latest, last_alert))
        state.setTimeoutDuration(int(check_every_s * 1000))
        yield pd.DataFrame(out, columns=["station_id", "check_time", "latest_ts"])

    return readings.select("station_id", "ts").groupBy("station_id").applyInPandasWithState(
        step, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout)


def registry_heartbeat(stations: DataFrame, rate_rows_per_s: int = 1) -> DataFrame:
    """A stream naming every active station once per tick, so silent stations get state and checks."""
    spark = stations.sparkSession
    ids = [r[0] for r in stations.where(F.col("active")).select("station_id").collect()]
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rate_rows_per_s).load()
    names = F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast("array<string>")
    return ticks.select(F.explode(names).alias("station_id"), F.lit(None).cast("timestamp_ntz").alias("ts"))
