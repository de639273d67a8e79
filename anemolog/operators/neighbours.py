"""Compare each station with its nearest neighbours, to find sensors that drift."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemolog.operators.merge import merged_cte

COMPARED_MEASURES = ["temp_c", "sonic_temp_c", "hum_rh"]


def nearest_stations(positions: DataFrame, count: int = 5, at_once: int = 64) -> DataFrame:
    """The ``count`` stations nearest to each one by great-circle distance, ties to the smaller id.

    ``positions`` has station_id, latitude and longitude, none of them null. Returns rows
    (station_id, neighbour_id). Every task gets all positions, some tens of bytes a station,
    and measures ``at_once`` of its stations against them at a time.
    """
    known = positions.select("station_id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    table = known.toPandas().sort_values("station_id", ignore_index=True)
    everyone = positions.sparkSession.sparkContext.broadcast((table["station_id"].to_numpy(object), table["lat"].to_numpy(float), table["lon"].to_numpy(float)))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lat, lon = everyone.value
        for frame in frames:
            for start in range(0, len(frame), at_once):
                part = frame.iloc[start:start + at_once]
                own_lat, own_lon = part["lat"].to_numpy()[:, None], part["lon"].to_numpy()[:, None]
                # Haversine of the angle between two stations, which grows with their distance.
                apart = np.sin((lat - own_lat) / 2) ** 2 + np.cos(lat) * np.cos(own_lat) * np.sin((lon - own_lon) / 2) ** 2
                apart[ids == part["station_id"].to_numpy(object)[:, None]] = np.inf
                near = np.argsort(apart, axis=1, kind="stable")[:, :min(count, len(ids) - 1)]
                yield pd.DataFrame({"station_id": np.repeat(part["station_id"].to_numpy(object), near.shape[1]), "neighbour_id": ids[near.ravel()]})

    return known.mapInPandas(search, "station_id string, neighbour_id string")


def neighbour_check(merged: DataFrame, stations: DataFrame, count: int = 5, measures: Sequence[str] = COMPARED_MEASURES) -> DataFrame:
    """How far each station's hourly means lie from the median of its neighbours' means, day by day.

    Only stations with readings and a position take part. An hour counts for a measure if the
    station and at least one neighbour measured it. Returns station_id, date, measure, n_hours,
    difference (mean of the hours) and max_difference (the largest absolute one).
    """
    hourly = merged.groupBy("station_id", F.date_trunc("HOUR", "ts").cast("timestamp_ntz").alias("hour")).agg(*[F.avg(m).alias(m) for m in measures])
    placed = stations.where("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)")
    placed = placed.join(merged.select("station_id").distinct(), "station_id", "left_semi")
    pairs = nearest_stations(placed, count)
    # Each hour goes to the stations that it is compared for and to its own station, so one shuffle brings them together.
    readers = pairs.select(F.col("neighbour_id").alias("station_id"), F.col("station_id").alias("reader"), F.lit(False).alias("own")).unionByName(
        placed.select("station_id", F.col("station_id").alias("reader"), F.lit(True).alias("own")))
    sides = hourly.join(readers, "station_id").groupBy("reader", "hour").agg(
        *[F.max(F.when(F.col("own"), F.col(m))).alias(f"own_{m}") for m in measures],
        *[F.median(F.when(~F.col("own"), F.col(m))).alias(f"near_{m}") for m in measures])
    gaps = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), (F.col(f"own_{m}") - F.col(f"near_{m}")).alias("gap")) for m in measures]))
    return sides.select(F.col("reader").alias("station_id"), F.to_date("hour").alias("date"), gaps.alias("_g")).where("_g.gap IS NOT NULL").groupBy(
        "station_id", "date", F.col("_g.measure").alias("measure")).agg(
        F.count(F.lit(1)).cast("int").alias("n_hours"), F.avg("_g.gap").alias("difference"), F.max(F.abs("_g.gap")).alias("max_difference"))


# Equivalent SQL over views named after the tables, used by tests.
NEIGHBOUR_CHECK_SQL = "WITH" + merged_cte(COMPARED_MEASURES) + """,
hourly AS (
  SELECT station_id, date_trunc('hour', ts) AS hour, avg(temp_c) AS temp_c, avg(sonic_temp_c) AS sonic_temp_c, avg(hum_rh) AS hum_rh
  FROM merged GROUP BY ALL),
placed AS (
  SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_id IN (SELECT station_id FROM merged)),
pairs AS (
  SELECT a.station_id, b.station_id AS neighbour_id FROM placed a JOIN placed b ON a.station_id <> b.station_id
  QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2, b.station_id) <= 5),
long AS (UNPIVOT hourly ON temp_c, sonic_temp_c, hum_rh INTO NAME measure VALUE mean),
near AS (
  SELECT p.station_id, hour, measure, median(mean) AS near FROM pairs p JOIN long l ON l.station_id = neighbour_id GROUP BY ALL)
SELECT station_id, CAST(hour AS DATE) AS date, measure, CAST(count(*) AS INT) AS n_hours, avg(mean - near) AS difference,
  max(abs(mean - near)) AS max_difference
FROM long JOIN near USING (station_id, hour, measure) GROUP BY ALL"""
