"""Wind roses, mean direction, direction surface and dominant direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemolog.functions.numeric import circular_mean, floor_time, micros_of
from anemolog.functions.units import compass_point, mph
from anemolog.operators.merge import MERGED_READINGS_CTE, merged_cte
from anemolog.schema import SECTORS_16

KEYS = ["station_id"]


def _labels(names):
    return F.array(*[F.lit(x) for x in names])


def wind_rose(merged: DataFrame, bands: int = 6, sectors: int = 16, min_rows: int = 10,
              centered: bool = False) -> DataFrame:
    """Dashboard rose: share of readings per sector and horizontal-speed band.

    Sector 0 is [0, 22.5] and sector k is (22.5k, 22.5(k+1)]; the bands split
    [0, M] (M the station's top speed in mph) into equal right-closed widths,
    the first including 0. The share is of readings that fall in a cell. All
    cells appear, empty ones with 0. Stations with fewer than ``min_rows``
    readings or M = 0 give no rows. ``centered=True`` centres each sector
    on its compass point instead ([348.75, 11.25) is N).
    """
    width = 360.0 / sectors
    speed = mph("speed_2d")
    az = F.col("azimuth_deg")
    top = merged.groupBy(*KEYS).agg(F.max(speed).alias("_M"), F.count(F.lit(1)).alias("_rows")).where(
        (F.col("_rows") >= min_rows) & (F.col("_M") > 0)
    )
    sector = (
        F.when((az >= 0) & (az <= width), F.lit(0))
        .when((az > width) & (az <= 360.0), F.ceil(az / F.lit(width)).cast("int") - 1)
    )
    if centered:
        sector = F.pmod(F.floor((F.pmod(az, F.lit(360.0)) + F.lit(width / 2)) / F.lit(width)), F.lit(sectors)).cast("int")
    def edge(j):
        return F.col("_M") * F.lit(float(j)) / F.lit(float(bands))

    band = sum((F.when(speed > edge(j), F.lit(1)).otherwise(F.lit(0)) for j in range(1, bands)), F.lit(0))
    band = F.when((speed >= 0) & (speed <= F.col("_M")), band)
    cells = merged.join(F.broadcast(top), KEYS).select(*KEYS, sector.alias("sector"), band.alias("band")).where(
        F.col("sector").isNotNull() & F.col("band").isNotNull()
    ).groupBy(*KEYS, "sector", "band").agg(F.count(F.lit(1)).alias("n"))
    grid = top.select(
        *KEYS, "_M", F.explode(F.sequence(F.lit(0), F.lit(sectors * bands - 1))).alias("_cell")
    ).select(*KEYS, "_M", (F.col("_cell") / bands).cast("int").alias("sector"), (F.col("_cell") % bands).cast("int").alias("band"))
    full = grid.join(cells, [*KEYS, "sector", "band"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy(*KEYS))
    return full.select(
        *KEYS, "sector", F.get(_labels(SECTORS_16), F.col("sector")).alias("sector_label"), "band",
        (F.col("_M") * F.col("band") / F.lit(float(bands))).alias("band_lo"),
        (F.col("_M") * (F.col("band") + 1) / F.lit(float(bands))).alias("band_hi"),
        "n", F.try_divide(F.lit(100.0) * F.col("n"), total).alias("pct"),
    )


def wind_rose_fixed(merged: DataFrame, band_mph: float = 5.0, bands: int = 13, wrap_north: bool = True) -> DataFrame:
    """Report rose: centred compass sectors x fixed bands of 3D speed in mph, with stacked bases.

    The last band is open-ended. Shares are of all readings with speed and
    direction. With ``wrap_north=False`` azimuths in (348.75, 360) fall in
    no sector, as in charts whose edges stop at 348.75.
    """
    speed = mph("speed_3d")
    a = F.pmod(F.col("azimuth_deg"), F.lit(360.0))
    sector = F.pmod(F.floor((a + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    if not wrap_north:
        sector = F.when(a < F.lit(348.75), sector).when(a == F.lit(348.75), F.lit(15))
    band = F.when(speed >= 0, F.least(F.floor(speed / F.lit(band_mph)), F.lit(bands - 1))).cast("int")
    counted = merged.where(F.col("speed_3d").isNotNull() & F.col("azimuth_deg").isNotNull())
    cells = counted.select(*KEYS, sector.alias("sector"), band.alias("band")).groupBy(*KEYS, "sector", "band").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counted.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_total"))
    grid = totals.select(*KEYS, "_total", F.explode(F.sequence(F.lit(0), F.lit(16 * bands - 1))).alias("_cell")).select(
        *KEYS, "_total", (F.col("_cell") / bands).cast("int").alias("sector"), (F.col("_cell") % bands).cast("int").alias("band")
    )
    full = grid.join(cells, [*KEYS, "sector", "band"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    full = full.withColumn("pct", F.lit(100.0) * F.col("n") / F.col("_total"))
    lower = Window.partitionBy(*KEYS, "sector").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    return full.select(
        *KEYS, "sector", F.get(_labels(SECTORS_16), F.col("sector")).alias("sector_label"), "band", "n", "pct",
        F.coalesce(F.sum("pct").over(lower), F.lit(0.0)).alias("base_pct"),
    )


def mean_direction(merged: DataFrame, minutes: int = 30) -> DataFrame:
    """Circular mean direction per bucket, with empty buckets inside each station's span."""
    per_bucket = merged.groupBy(*KEYS, floor_time("ts", minutes * 60).alias("bucket_start")).agg(
        F.count("azimuth_deg").alias("n"), circular_mean("azimuth_deg").alias("mean_dir")
    )
    spans = per_bucket.groupBy(*KEYS).agg(F.min("bucket_start").alias("_lo"), F.max("bucket_start").alias("_hi"))
    grid = spans.select(
        *KEYS, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {minutes} MINUTES"))).alias("bucket_start")
    )
    return grid.join(per_bucket, [*KEYS, "bucket_start"], "left").select(
        *KEYS, "bucket_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_dir"
    )


def direction_surface(spaced: DataFrame, step: int = 5, spread_deg: float = 15.0) -> DataFrame:
    """Speed spread over directions by a Gaussian of angular distance, for each chosen reading."""
    d = F.col("direction")
    diff = F.abs(d - F.col("azimuth_deg"))
    dist = F.least(diff, F.lit(360.0) - diff)
    value = mph("speed_3d") * F.exp(-(dist * dist) / F.lit(2.0 * spread_deg * spread_deg))
    return spaced.select(*KEYS, "i", "speed_3d", "azimuth_deg",
                         F.explode(F.sequence(F.lit(0), F.lit(360), F.lit(step))).alias("direction")).select(
        *KEYS, "i", F.col("direction").cast("int").alias("direction"), value.alias("value")
    )


def dominant_direction(merged: DataFrame, stations: DataFrame) -> DataFrame:
    """Most frequent compass point per active station; ties go to the one seen first.

    Counts and first sightings are partial aggregates per (station, point);
    the choice runs over at most eight rows per station.
    """
    points = merged.select(*KEYS, "ts", "seq", compass_point("azimuth_deg").alias("direction")).where(
        F.col("direction").isNotNull()
    )
    counts = points.groupBy(*KEYS, "direction").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("ts", "seq")).alias("_first")
    )
    best = counts.groupBy(*KEYS).agg(
        F.max(F.struct(F.col("n"), F.struct((-micros_of(F.col("_first.ts"))).alias("t"),
                                             (-F.col("_first.seq")).alias("s")).alias("_order"),
                       F.col("direction"))).alias("_best")
    ).select(*KEYS, F.col("_best.direction").alias("direction"), F.col("_best.n").alias("n"))
    return stations.select(*KEYS).join(best, KEYS, "left").select(
        *KEYS, F.coalesce("direction", F.lit("N/A")).alias("direction"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables.
_LABELS_16 = "['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW']"

WIND_ROSE_SQL = "WITH" + merged_cte(["speed_2d", "azimuth_deg"]) + """,
tops AS (SELECT station_id, max(speed_2d * 2.23694) AS m FROM merged GROUP BY station_id HAVING count(*) >= 10 AND max(speed_2d * 2.23694) > 0),
binned AS (
  SELECT x.station_id,
    CASE WHEN azimuth_deg >= 0 AND azimuth_deg <= 22.5 THEN 0
         WHEN azimuth_deg > 22.5 AND azimuth_deg <= 360 THEN CAST(ceil(azimuth_deg / 22.5) AS INTEGER) - 1 END AS sector,
    CASE WHEN s >= 0 AND s <= m THEN (CASE WHEN s > m * 1 / 6.0 THEN 1 ELSE 0 END) + (CASE WHEN s > m * 2 / 6.0 THEN 1 ELSE 0 END)
      + (CASE WHEN s > m * 3 / 6.0 THEN 1 ELSE 0 END) + (CASE WHEN s > m * 4 / 6.0 THEN 1 ELSE 0 END)
      + (CASE WHEN s > m * 5 / 6.0 THEN 1 ELSE 0 END) END AS band
  FROM (SELECT station_id, azimuth_deg, speed_2d * 2.23694 AS s FROM merged) x JOIN tops t USING (station_id)
),
cells AS (SELECT station_id, sector, band, count(*) AS n FROM binned WHERE sector IS NOT NULL AND band IS NOT NULL GROUP BY 1, 2, 3),
grid AS (SELECT station_id, m, CAST(c // 6 AS INTEGER) AS sector, CAST(c % 6 AS INTEGER) AS band FROM tops, range(0, 96) r(c)),
full_grid AS (SELECT g.*, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN cells c USING (station_id, sector, band))
SELECT station_id, sector, """ + _LABELS_16 + """[sector + 1] AS sector_label, band,
  m * band / 6.0 AS band_lo, m * (band + 1) / 6.0 AS band_hi, n,
  100.0 * n / sum(n) OVER (PARTITION BY station_id) AS pct
FROM full_grid"""

WIND_ROSE_FIXED_SQL = "WITH" + MERGED_READINGS_CTE + """,
counted AS (
  SELECT station_id, speed_3d * 2.23694 AS s, ((azimuth_deg % 360) + 360) % 360 AS a FROM merged
  WHERE speed_3d IS NOT NULL AND azimuth_deg IS NOT NULL
),
totals AS (SELECT station_id, count(*) AS total FROM counted GROUP BY station_id),
cells AS (
  SELECT station_id, CAST(floor((a + 11.25) / 22.5) AS INTEGER) % 16 AS sector,
    CASE WHEN s >= 0 THEN CAST(least(floor(s / 5.0), 12) AS INTEGER) END AS band, count(*) AS n
  FROM counted GROUP BY 1, 2, 3
),
grid AS (SELECT station_id, total, CAST(c // 13 AS INTEGER) AS sector, CAST(c % 13 AS INTEGER) AS band FROM totals, range(0, 208) r(c)),
full_grid AS (SELECT g.*, coalesce(c.n, 0) AS n, 100.0 * coalesce(c.n, 0) / g.total AS pct FROM grid g LEFT JOIN cells c USING (station_id, sector, band))
SELECT station_id, sector, """ + _LABELS_16 + """[sector + 1] AS sector_label, band, n, pct,
  coalesce(sum(pct) OVER (PARTITION BY station_id, sector ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base_pct
FROM full_grid"""

MEAN_DIRECTION_SQL = "WITH" + MERGED_READINGS_CTE + """,
b AS (
  SELECT station_id, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket_start, count(azimuth_deg) AS n,
    CASE WHEN count(azimuth_deg) > 0 THEN
      (((degrees(atan2(avg(sin(radians(azimuth_deg))), avg(cos(radians(azimuth_deg))))) % 360) + 360) % 360) END AS mean_dir
  FROM merged GROUP BY 1, 2
),
spans AS (SELECT station_id, min(bucket_start) AS lo, max(bucket_start) AS hi FROM b GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS bucket_start FROM spans)
SELECT g.station_id, g.bucket_start, coalesce(b.n, 0) AS n, b.mean_dir
FROM grid g LEFT JOIN b USING (station_id, bucket_start)"""

DIRECTION_SURFACE_SQL = "WITH" + MERGED_READINGS_CTE + """,
indexed AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, seq) - 1 AS idx FROM merged),
sizes AS (SELECT station_id, count(*) AS n FROM merged GROUP BY station_id),
targets AS (SELECT station_id, CAST(i AS INTEGER) AS i, CAST(round_even(i * (n - 1) / 99.0, 0) AS BIGINT) AS pos FROM sizes, range(0, 100) t(i)),
picked AS (SELECT t.station_id, t.i, x.speed_3d, x.azimuth_deg FROM targets t JOIN indexed x ON x.station_id = t.station_id AND x.idx = t.pos)
SELECT station_id, i, CAST(d AS INTEGER) AS direction,
  speed_3d * 2.23694 * exp(-(least(abs(d - azimuth_deg), 360 - abs(d - azimuth_deg)) ^ 2) / (2 * 15.0 * 15.0)) AS value
FROM picked, range(0, 361, 5) r(d)"""

DOMINANT_DIRECTION_SQL = "WITH" + MERGED_READINGS_CTE + """,
points AS (
  SELECT station_id, ts, seq,
    ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((((azimuth_deg + 22.5) % 360) + 360) % 360 / 45) AS INTEGER) + 1] AS direction
  FROM merged WHERE azimuth_deg IS NOT NULL
),
counts AS (SELECT station_id, direction, count(*) AS n, min(ts) AS first_ts, arg_min(seq, ts) AS first_seq FROM points GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, first_ts, first_seq) AS rn FROM counts)
SELECT s.station_id, coalesce(r.direction, 'N/A') AS direction, coalesce(r.n, 0) AS n
FROM stations s LEFT JOIN ranked r ON r.station_id = s.station_id AND r.rn = 1
WHERE s.active"""
