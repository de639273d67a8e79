"""Row positions, thinning and head/tail views of a station's time series.

A station's whole history never goes through one task. Positions are
built in two passes: rows are numbered within each (station, day), and a
running total of the per-day counts (a table of stations x days) shifts
them to station-wide positions. A station-day is bounded by the logging
rate (at most 2,764,800 rows at 32 Hz), whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemolog.functions.units import compass_point
from anemolog.operators.merge import MERGED_READINGS_CTE
from anemolog.schema import MEASURES

KEYS = ("station_id",)


def with_positions(df: DataFrame, keys: Sequence[str] = KEYS, order: Sequence[str] = ("ts", "seq"),
                   chunk: str = "date", out: str = "idx") -> DataFrame:
    """Add ``out``, the 0-based position of each row within ``keys``.

    ``chunk`` must not decrease along ``order`` (the calendar day of ``ts``
    for time order). Rows are numbered inside each (keys, chunk) and the
    chunk offsets come from a running sum over the small per-chunk counts.
    """
    keys = list(keys)
    local = df.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, chunk).orderBy(*order)) - 1
    )
    counts = df.groupBy(*keys, chunk).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [*keys, chunk])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_local", "_offset")
    )


def series_counts(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows per series key: a small table, one row per station."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def index_by_time(merged: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every merged reading with its 0-based position ``idx`` in time order."""
    return with_positions(merged, keys)


def every_nth(indexed: DataFrame, k: int = 10) -> DataFrame:
    """Rows 0, k, 2k, ... of each series (``indexed`` carries ``idx``)."""
    return indexed.where(F.col("idx") % F.lit(k) == 0)


def downsample_to(indexed: DataFrame, target: int = 200, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every ``max(1, n // target)``-th row, so between target and 2*target-1 rows remain."""
    stride = series_counts(indexed, keys).select(
        *keys, F.greatest(F.lit(1), F.floor(F.col("n") / F.lit(target))).alias("_stride")
    )
    return indexed.join(stride, list(keys)).where(F.col("idx") % F.col("_stride") == 0).drop("_stride")


def evenly_spaced(indexed: DataFrame, points: int = 100, keys: Sequence[str] = KEYS) -> DataFrame:
    """Exactly ``points`` rows per series at positions round(i (n - 1) / (points - 1)).

    Halves round to even; a short series repeats rows. The target positions
    form a small table (``points`` rows per station) joined on ``idx``.
    """
    targets = series_counts(indexed, keys).select(
        *keys, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"), "n"
    ).select(
        *keys, F.col("i").cast("int").alias("i"),
        F.rint(F.col("i") * (F.col("n") - 1) / F.lit(float(points - 1))).cast("bigint").alias("pos"),
    )
    return targets.join(indexed.withColumnRenamed("idx", "pos"), [*keys, "pos"])


def first_readings(readings: DataFrame, n: int = 5, descending: bool = False) -> DataFrame:
    """The first (or last) ``n`` stored rows of each station-day, with the day's row count.

    ``row_number() <= n`` lets Spark keep only the top rows of each day
    before the shuffle; the day counts are a separate partial aggregate.
    """
    day = F.to_date("ts")
    rows = readings.withColumn("date", day)
    order = [F.col("ts").desc(), F.col("seq").desc()] if descending else [F.col("ts"), F.col("seq")]
    top = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("station_id", "date").orderBy(*order))).where(
        F.col("_rn") <= n
    )
    counts = rows.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("day_rows"))
    out = top.join(counts, ["station_id", "date"])
    if descending:
        pos = F.least(F.lit(n).cast("bigint"), F.col("day_rows")) - F.col("_rn") + 1
    else:
        pos = F.col("_rn")
    return out.select(
        "station_id", "date", pos.cast("int").alias("pos"), "ts", "seq", *MEASURES, "day_rows"
    )


def last_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` stored rows of each station-day, oldest first."""
    return first_readings(readings, n, descending=True)


def current_conditions(merged: DataFrame) -> DataFrame:
    """Each station's latest merged reading, with its eight-point compass label.

    A grouped ``max`` of a struct led by (ts, seq): a partial aggregate, so
    even the busiest station reduces map-side to one row per task.
    """
    latest = merged.groupBy("station_id").agg(
        F.max(F.struct("ts", "seq", "temp_c", "press_pa", "hum_rh", "speed_3d", "azimuth_deg")).alias("_r")
    )
    return latest.select(
        "station_id",
        F.col("_r.ts").alias("ts"),
        F.col("_r.temp_c").alias("temp_c"),
        F.col("_r.press_pa").alias("press_pa"),
        F.col("_r.hum_rh").alias("hum_rh"),
        F.col("_r.speed_3d").alias("speed_3d"),
        compass_point(F.col("_r.azimuth_deg")).alias("compass"),
    )


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables.
_MEASURE_LIST = "u, v, w, speed_2d, speed_3d, azimuth_deg, elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c, error_value"
_INDEXED_CTE = """,
indexed AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, seq) - 1 AS idx FROM merged)"""

INDEX_BY_TIME_SQL = "WITH" + MERGED_READINGS_CTE + _INDEXED_CTE + """
SELECT station_id, ts, seq, idx FROM indexed"""

EVERY_NTH_SQL = "WITH" + MERGED_READINGS_CTE + _INDEXED_CTE + f"""
SELECT station_id, idx, ts, seq, {_MEASURE_LIST} FROM indexed WHERE idx % 10 = 0"""

EVENLY_SPACED_SQL = "WITH" + MERGED_READINGS_CTE + _INDEXED_CTE + """,
sizes AS (SELECT station_id, count(*) AS n FROM merged GROUP BY station_id),
targets AS (
  SELECT station_id, CAST(i AS INTEGER) AS i, CAST(round_even(i * (n - 1) / 99.0, 0) AS BIGINT) AS pos
  FROM sizes, range(0, 100) t(i)
)
SELECT t.station_id, t.i, t.pos, x.ts, x.seq, x.speed_3d, x.azimuth_deg
FROM targets t JOIN indexed x ON x.station_id = t.station_id AND x.idx = t.pos"""

_HEAD_TAIL_SQL = "WITH" + MERGED_READINGS_CTE + """,
ranked AS (
  SELECT *, CAST(ts AS DATE) AS date,
    row_number() OVER (PARTITION BY station_id, CAST(ts AS DATE) ORDER BY ts {order}, seq {order}) AS rn,
    count(*) OVER (PARTITION BY station_id, CAST(ts AS DATE)) AS day_rows
  FROM src
)
SELECT station_id, date, CAST({pos} AS INTEGER) AS pos, ts, seq, """ + _MEASURE_LIST + """, day_rows
FROM ranked WHERE rn <= 5"""

FIRST_READINGS_SQL = _HEAD_TAIL_SQL.format(order="ASC", pos="rn")
LAST_READINGS_SQL = _HEAD_TAIL_SQL.format(order="DESC", pos="least(5, day_rows) - rn + 1")

CURRENT_CONDITIONS_SQL = "WITH" + MERGED_READINGS_CTE + """,
latest AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq DESC) AS rn FROM merged)
SELECT station_id, ts, temp_c, press_pa, hum_rh, speed_3d,
  ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((((azimuth_deg + 22.5) % 360) + 360) % 360 / 45) AS INTEGER) + 1] AS compass
FROM latest WHERE rn = 1"""
