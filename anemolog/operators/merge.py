"""One row per station and timestamp: the merged readings table.

Loggers double-write rows, inserts are retried and days are reloaded, so
the stored table can hold several rows for one (station, ts). Analysis reads
the merged table: the row with the lowest ``seq`` of each pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemolog.functions.numeric import nan_to_null
from anemolog.schema import MEASURES

MERGED_COLUMNS = ["station_id", "seq", "ts", "date"] + MEASURES


def merge_readings(readings: DataFrame, keys: tuple[str, ...] = ("station_id",),
                   measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep the lowest-``seq`` row of each (keys, ts); NaN becomes NULL.

    Written as a grouped ``min`` of a struct led by ``seq`` over rows
    clustered by station and day.
    Rows sharing the lowest seq are copies of one line; when one copy lost
    a value to a dropout, the copy with most of ``measures`` is kept. Only those
    measures are read and returned.
    """
    payload = copy_order([nan_to_null(m).alias(m) for m in measures])
    # Shuffling on (keys, date) clusters every (keys, ts) group as well, and
    # is the layout the day-level numbering and rollups need next, so the
    # rows cross the network once. A station-day is bounded by the logging
    # rate, so no partition grows with the table.
    by_day = readings.withColumn("date", F.to_date("ts")).repartition(*keys, "date")
    merged = by_day.groupBy(*keys, "date", "ts").agg(F.min(payload).alias("_row"))
    return merged.select(
        *keys,
        F.col("_row.seq").alias("seq"),
        "ts",
        "date",
        *[F.col(f"_row.{m}").alias(m) for m in measures],
    )


def copy_order(values=None) -> F.Column:
    """Preference among rows of one (station, ts): lowest seq, then fewest missing values.

    ``values`` defaults to the measure columns as they are (NaN already NULL).
    """
    cols = values if values is not None else [F.col(m) for m in MEASURES]
    missing = sum((F.when(c.isNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return F.struct(F.col("seq"), missing.alias("_missing"), *cols)


def merged_cte(measures: Sequence[str] = MEASURES) -> str:
    """The merged readings in SQL, as a common table expression named ``merged`` over a view ``readings``.

    Used by tests to check the Spark jobs; ``measures`` are those that the job reads.
    """
    clean = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in measures)
    missing = " + ".join(f"({m} IS NULL)::INT" for m in measures)
    order = ", ".join(f"{m} NULLS FIRST" for m in measures)
    return f"""
src AS (SELECT station_id, seq, ts, {clean} FROM readings),
merged AS (
  SELECT station_id, seq, ts, CAST(ts AS DATE) AS date, {", ".join(measures)}
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY seq, {missing}, {order}) AS rn_ FROM src)
  WHERE rn_ = 1
)"""


MERGED_READINGS_CTE = merged_cte()

MERGE_READINGS_SQL = "WITH" + MERGED_READINGS_CTE + """
SELECT station_id, seq, ts, date, u, v, w, speed_2d, speed_3d, azimuth_deg,
  elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c, error_value
FROM merged"""
