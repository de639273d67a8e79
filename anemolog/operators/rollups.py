"""Hourly rollups and daily summaries of merged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemolog.functions.numeric import circular_mean, floor_time
from anemolog.operators.merge import MERGED_READINGS_CTE

KEYS = ["station_id"]

# Measures rolled up per hour; azimuth also gets a circular mean.
ROLLUP_MEASURES = [
    "u", "v", "w", "speed_2d", "speed_3d", "elev_deg", "press_pa", "temp_c", "hum_rh", "sonic_temp_c", "azimuth_deg",
]


def hourly_aggregates(merged: DataFrame) -> DataFrame:
    """One wide row per station and hour that has readings."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for m in ROLLUP_MEASURES:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__mean"), F.min(m).alias(f"{m}__min"),
                 F.max(m).alias(f"{m}__max")]
    aggs.append(circular_mean("azimuth_deg").alias("_circ"))
    return merged.groupBy(*KEYS, floor_time("ts", 3600).alias("hour_start")).agg(*aggs)


def hourly_rollup(merged: DataFrame) -> DataFrame:
    """Hourly n, mean, min and max of each measure, with empty hours inside each day's span.

    Aggregation runs once on the readings; the hour grid (at most 24 rows
    per station-day) and the reshaping to one row per measure run on the
    small aggregated table.
    """
    hourly = hourly_aggregates(merged)
    spans = hourly.groupBy(*KEYS, F.to_date("hour_start").alias("_day")).agg(
        F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi")
    )
    grid = spans.select(*KEYS, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    full = grid.join(hourly, [*KEYS, "hour_start"], "left")
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(f"{m}__n"), F.lit(0)).cast("bigint").alias("n"),
                 F.col(f"{m}__mean").alias("mean"), F.col(f"{m}__min").alias("min"), F.col(f"{m}__max").alias("max"),
                 (F.col("_circ") if m == "azimuth_deg" else F.lit(None).cast("double")).alias("circ_mean"))
        for m in ROLLUP_MEASURES
    ])
    return full.select(*KEYS, "hour_start", F.explode(rows).alias("_r")).select(
        *KEYS, "hour_start", "_r.measure", "_r.n", "_r.mean", "_r.min", "_r.max", "_r.circ_mean"
    )


def daily_summary(merged: DataFrame) -> DataFrame:
    """One record per station-day: size, hours spanned and the first hour's statistics (NULL as 0.0)."""
    hourly = hourly_aggregates(merged)
    first = F.min(F.struct(
        F.col("hour_start"), F.col("temp_c__mean"), F.col("temp_c__min"), F.col("temp_c__max"),
        F.col("sonic_temp_c__mean"), F.col("speed_2d__mean"), F.col("speed_3d__mean"), F.col("hum_rh__mean"),
        F.col("press_pa__mean"),
    ))
    per_day = hourly.groupBy(*KEYS, F.to_date("hour_start").alias("date")).agg(
        F.sum("_rows").alias("total_records"), F.max("hour_start").alias("_last"), first.alias("_f")
    )
    zero = F.lit(0.0)
    return per_day.select(
        *KEYS, "date", F.col("total_records").cast("bigint").alias("total_records"),
        (F.timestamp_diff("HOUR", F.col("_f.hour_start"), F.col("_last")) + 1).cast("int").alias("hours_recorded"),
        F.col("_f.hour_start").alias("first_hour"), F.hour("_f.hour_start").alias("hour"),
        F.coalesce("_f.temp_c__mean", zero).alias("temp_mean"),
        F.coalesce("_f.temp_c__min", zero).alias("temp_min"),
        F.coalesce("_f.temp_c__max", zero).alias("temp_max"),
        F.coalesce("_f.sonic_temp_c__mean", zero).alias("sonic_mean"),
        F.coalesce("_f.speed_2d__mean", zero).alias("speed_2d_mean"),
        F.coalesce("_f.speed_3d__mean", zero).alias("speed_3d_mean"),
        F.coalesce("_f.hum_rh__mean", zero).alias("hum_mean"),
        F.coalesce("_f.press_pa__mean", zero).alias("press_mean"),
    )


def daily_summary_documents(summary: DataFrame) -> DataFrame:
    """Each station-day summary as the nested JSON record a chat answer is built from."""
    sample = F.struct(
        F.col("hour"), F.date_format("first_hour", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.struct(F.col("temp_mean").alias("mean"), F.col("temp_min").alias("min"), F.col("temp_max").alias("max")).alias(
            "temperature"),
        F.struct(F.col("sonic_mean").alias("mean")).alias("sonic_temperature"),
        F.struct(F.col("speed_2d_mean").alias("speed_2d_mean"), F.col("speed_3d_mean").alias("speed_3d_mean")).alias("wind"),
        F.struct(F.col("hum_mean").alias("mean")).alias("humidity"),
        F.struct(F.col("press_mean").alias("mean")).alias("pressure"),
    )
    columns = F.array(*[F.lit(m) for m in ROLLUP_MEASURES])
    return summary.select(*KEYS, "date", F.to_json(F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("total_records"), F.col("hours_recorded"),
        columns.alias("data_columns"), sample.alias("sample_hour"))).alias("summary"))


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables.
_CIRC_SQL = """CASE WHEN count(azimuth_deg) > 0 THEN
      (((degrees(atan2(avg(sin(radians(azimuth_deg))), avg(cos(radians(azimuth_deg))))) % 360) + 360) % 360) END"""

HOURLY_ROLLUP_SQL = "WITH" + MERGED_READINGS_CTE + """,
long AS (
  SELECT * FROM (SELECT station_id, date_trunc('hour', ts) AS hour_start, u, v, w, speed_2d, speed_3d, elev_deg,
    press_pa, temp_c, hum_rh, sonic_temp_c, azimuth_deg FROM merged) UNPIVOT INCLUDE NULLS (x FOR measure IN (u, v, w, speed_2d, speed_3d, elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c, azimuth_deg))
),
stats AS (SELECT station_id, hour_start, measure, count(x) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max FROM long GROUP BY 1, 2, 3),
circ AS (SELECT station_id, date_trunc('hour', ts) AS hour_start, """ + _CIRC_SQL + """ AS circ FROM merged GROUP BY 1, 2),
spans AS (SELECT station_id, CAST(hour_start AS DATE) AS d, min(hour_start) AS lo, max(hour_start) AS hi FROM stats GROUP BY 1, 2),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM spans),
measures AS (SELECT * FROM (VALUES ('u'), ('v'), ('w'), ('speed_2d'), ('speed_3d'), ('elev_deg'), ('press_pa'), ('temp_c'),
  ('hum_rh'), ('sonic_temp_c'), ('azimuth_deg')) m(measure))
SELECT g.station_id, g.hour_start, m.measure, coalesce(s.n, 0) AS n, s.mean, s.min, s.max,
  CASE WHEN m.measure = 'azimuth_deg' THEN c.circ END AS circ_mean
FROM grid g CROSS JOIN measures m
LEFT JOIN stats s ON s.station_id = g.station_id AND s.hour_start = g.hour_start AND s.measure = m.measure
LEFT JOIN circ c ON c.station_id = g.station_id AND c.hour_start = g.hour_start"""

DAILY_SUMMARY_SQL = "WITH" + MERGED_READINGS_CTE + """,
h AS (SELECT *, date_trunc('hour', ts) AS hour_start FROM merged),
days AS (SELECT station_id, date, count(*) AS total_records, min(hour_start) AS first_hour, max(hour_start) AS last_hour FROM h GROUP BY 1, 2),
first_stats AS (
  SELECT d.station_id, d.date, avg(temp_c) AS temp_mean, min(temp_c) AS temp_min, max(temp_c) AS temp_max,
    avg(sonic_temp_c) AS sonic_mean, avg(speed_2d) AS speed_2d_mean, avg(speed_3d) AS speed_3d_mean,
    avg(hum_rh) AS hum_mean, avg(press_pa) AS press_mean
  FROM days d JOIN h ON h.station_id = d.station_id AND h.hour_start = d.first_hour GROUP BY 1, 2
)
SELECT d.station_id, d.date, d.total_records,
  CAST(date_diff('hour', d.first_hour, d.last_hour) + 1 AS INTEGER) AS hours_recorded,
  d.first_hour, CAST(hour(d.first_hour) AS INTEGER) AS hour,
  coalesce(temp_mean, 0.0) AS temp_mean, coalesce(temp_min, 0.0) AS temp_min, coalesce(temp_max, 0.0) AS temp_max,
  coalesce(sonic_mean, 0.0) AS sonic_mean, coalesce(speed_2d_mean, 0.0) AS speed_2d_mean,
  coalesce(speed_3d_mean, 0.0) AS speed_3d_mean, coalesce(hum_mean, 0.0) AS hum_mean, coalesce(press_mean, 0.0) AS press_mean
FROM days d JOIN first_stats f USING (station_id, date)"""
