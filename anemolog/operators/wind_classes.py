"""How each station-day's readings spread over the named wind classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Name and lower limit (m/s, included) of each class, slowest first.
WIND_CLASSES = [("Below", float("-inf")), ("Very Light", 3.3), ("Light", 5.0), ("Moderate", 7.9), ("Strong", 10.0), ("Tropical Depression", 15.6)]

WIND_CLASS_DAYS_SQL = """
WITH s AS (
  SELECT station_id, ts, CASE WHEN isnan(speed_3d) THEN NULL ELSE speed_3d END AS speed, seq FROM readings),
m AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY seq, speed IS NULL, speed) = 1),
c(class_no, class_name, lo, hi) AS (VALUES (0, 'Below', -1e300, 3.3), (1, 'Very Light', 3.3, 5.0), (2, 'Light', 5.0, 7.9),
  (3, 'Moderate', 7.9, 10.0), (4, 'Strong', 10.0, 15.6), (5, 'Tropical Depression', 15.6, 1e300)),
d AS (SELECT station_id, CAST(ts AS DATE) AS date, speed FROM m WHERE speed IS NOT NULL)
SELECT station_id, date, class_no, class_name, count(*) FILTER (WHERE speed >= lo AND speed < hi) AS n,
       100.0 * count(*) FILTER (WHERE speed >= lo AND speed < hi) / count(*) AS pct
FROM d, c GROUP BY ALL"""


def wind_class_days(merged: DataFrame) -> DataFrame:
    """Readings per station-day and wind class, with their share of the day's readings; empty classes included.

    Null speeds are in no class, and a day without any speed has no rows.
    """
    speed = F.col("speed_3d")
    limits = [low for _, low in WIND_CLASSES[1:]]
    class_no = sum((F.when(speed >= low, 1).otherwise(0) for low in limits), F.lit(0))
    counts = merged.where(speed.isNotNull()).groupBy("station_id", "date").agg(
        F.count("*").alias("readings"), *[F.count_if(class_no == k).alias(f"n{k}") for k in range(len(WIND_CLASSES))])
    classes = F.array(*[F.struct(F.lit(k).alias("class_no"), F.lit(name).alias("class_name"), F.col(f"n{k}").alias("n"))
                        for k, (name, _) in enumerate(WIND_CLASSES)])
    return counts.select("station_id", "date", "readings", F.inline(classes)).select(
        "station_id", "date", "class_no", "class_name", "n", (100 * F.col("n") / F.col("readings")).alias("pct"))
