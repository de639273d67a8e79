"""Spells of sustained strong wind, for studying storms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemolog.functions.numeric import micros_of
from anemolog.operators.merge import merged_cte
from anemolog.operators.rolling import BUCKET_ROWS, full_frame, over_row_frames

KEYS = ("station_id",)


def strong_wind_episodes(indexed: DataFrame, speed: float = 10.0, n: int = 30, most_minutes: float = 30.0,
                         keys: Sequence[str] = KEYS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Unbroken series of readings whose ``n``-reading mean of 3D speed is at least ``speed``.

    A weaker reading, one without a mean and a silence of over ``most_minutes`` end an
    episode; midnight doesn't. Each has its first and last reading, their number, the largest
    mean and single speed, and the lowest pressure (0 is a sensor glitch).

    Readings are joined in two levels. Within a bucket of consecutive positions, those of an
    episode meet at its first reading. What a bucket continues from earlier ones has no first
    reading there, and takes the last one that any earlier bucket of the station began.
    """
    keys = list(keys)

    def columns(window):
        silence = micros_of("ts") - micros_of(F.lag("ts").over(window))
        return {
            "_mean": F.round(full_frame(F.col("speed_3d"), window, n, F.avg), 6),
            "_goes_on": (F.lag("_mean").over(window) >= speed) & (silence <= int(most_minutes * 60_000_000)),
        }

    strong = over_row_frames(indexed, columns, n, keys, bucket_rows).where(F.col("_mean") >= speed).withColumns({
        "_bucket": F.floor(F.col("idx") / F.lit(bucket_rows)),
        "_start": F.when(~F.coalesce("_goes_on", F.lit(False)), F.col("ts")),
    })
    so_far = Window.partitionBy(*keys, "_bucket").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    parts = strong.withColumn("_start", F.last("_start", ignorenulls=True).over(so_far)).groupBy(*keys, "_bucket", "_start").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_readings"), F.max("_mean").alias("max_sustained"),
        F.max("speed_3d").alias("max_speed"), F.min(F.when(F.col("press_pa") > 0, F.col("press_pa"))).alias("min_press_pa"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begun = parts.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_last")).select(
        *keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return parts.join(begun, [*keys, "_bucket"]).groupBy(*keys, F.coalesce("_start", "_carried").alias("start_ts")).agg(
        F.max("end_ts").alias("end_ts"), F.sum("n_readings").alias("n_readings"), F.max("max_sustained").alias("max_sustained"),
        F.max("max_speed").alias("max_speed"), F.min("min_press_pa").alias("min_press_pa"))


# Equivalent SQL over a view ``readings``, used by tests.
STRONG_WIND_EPISODES_SQL = "WITH" + merged_cte(["speed_3d", "press_pa"]) + """,
framed AS (
  SELECT station_id, ts, speed_3d, press_pa,
    CASE WHEN count(speed_3d) OVER f = 30 THEN round(avg(speed_3d) OVER f, 6) END AS mean
  FROM merged WINDOW f AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
marked AS (
  SELECT *, coalesce(lag(mean) OVER s >= 10 AND ts - lag(ts) OVER s <= INTERVAL 30 MINUTE, false) AS goes_on
  FROM framed WINDOW s AS (PARTITION BY station_id ORDER BY ts)
),
numbered AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY station_id ORDER BY ts) AS episode FROM marked WHERE mean >= 10
)
SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, max(mean) AS max_sustained,
  max(speed_3d) AS max_speed, min(press_pa) FILTER (press_pa > 0) AS min_press_pa
FROM numbered GROUP BY station_id, episode"""
