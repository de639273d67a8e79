"""Rolling indicators over a station's readings.

Row frames (the last n readings) run in buckets of consecutive positions.
Each bucket also receives a copy of the rows before it that its frames
reach (``n - 1`` for a frame of n), so every frame lies inside one bucket; windows run per (station, bucket) and the
copies are dropped. A busy station becomes many bounded tasks instead of
one task holding its whole history.

Time frames (the last d seconds) use blocks of width d: a frame spans the
current block up to the row and the tail of the previous block. Running
maxima from both ends of each block give every frame in linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from anemolog.functions.numeric import micros_of
from anemolog.functions.units import mph
from anemolog.operators.merge import MERGED_READINGS_CTE, merged_cte

KEYS = ("station_id",)

# Rows per bucket of a row-framed window: about a day at 8 Hz, a few tens of
# MiB per task.
BUCKET_ROWS = 1 << 20


def over_row_frames(indexed: DataFrame, columns: Callable[[WindowSpec], dict[str, Column]], reach: int,
                    keys: Sequence[str] = KEYS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add window columns whose frames reach at most ``reach`` rows back.

    ``indexed`` carries ``idx`` (0-based position per series). ``columns``
    receives the window ordered by ``idx`` within a bucket and returns the
    new columns; a dict is applied in order, so later entries may use
    earlier ones. The result equals the same windows over whole series.
    """
    if not 0 <= reach < bucket_rows:
        raise ValueError("reach must be below the bucket size")
    keys = list(keys)
    idx = F.col("idx")
    in_tail = (idx % F.lit(bucket_rows)) >= F.lit(bucket_rows - reach)
    shifts = F.when(F.lit(reach > 0) & in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = indexed.withColumn("_copy", F.explode(shifts)).withColumn(
        "_bucket", F.floor(idx / F.lit(bucket_rows)) + F.col("_copy")
    )
    window = Window.partitionBy(*keys, "_bucket").orderBy("idx")
    for name, expr in columns(window).items():
        spread = spread.withColumn(name, expr)
    return spread.where(F.col("_copy") == 0).drop("_copy", "_bucket")


def full_frame(value: Column, window: WindowSpec, n: int, agg: Callable[[Column], Column]) -> Column:
    """``agg`` over the last ``n`` rows, NULL unless all ``n`` values are present."""
    frame = window.rowsBetween(-(n - 1), 0)
    return F.when(F.count(value).over(frame) == n, agg(value).over(frame))


def sliding_mean(value: str, window: WindowSpec, n: int, out: str, keys: Sequence[str] = KEYS) -> dict[str, Column]:
    """Columns giving ``out``, the mean of the last ``n`` values (NULL unless all are present), for ``over_row_frames``.

    A frame is the end of one block of ``n`` rows and the beginning of the next. Running sums
    from both ends of each block give it at the same cost for any ``n``, and nothing
    outside the frame leaves a rounding error in it. Values are summed as differences from one
    of their own, so that the mean of equal values is exactly that value. Needs ``n`` rows of reach.
    """
    def name(part: str) -> str:
        return f"{out}__{part}"

    v = F.col(value)
    block = Window.partitionBy(*keys, "_bucket", name("block"))
    ahead = block.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    behind = block.orderBy(F.col("idx").desc()).rowsBetween(Window.unboundedPreceding, 0)
    here, before = F.col(name("here")), F.col(name("before"))
    in_block = F.col("idx") % F.lit(n) + 1
    difference = here["total"] + F.when(in_block == n, 0.0).otherwise(
        before["total"] + (n - in_block) * (before["first"] - here["first"]))
    present = here["n"] + F.when(in_block == n, 0).otherwise(before["n"])

    def run(side: WindowSpec, first: str) -> Column:
        return F.struct(F.col(first).alias("first"), F.sum(v - F.col(first)).over(side).alias("total"), F.count(v).over(side).alias("n"))

    return {
        name("block"): F.floor(F.col("idx") / F.lit(n)),
        name("first"): F.first(value).over(ahead),
        name("here"): run(ahead, name("first")),
        name("last"): F.first(value).over(behind),
        name("rest"): run(behind, name("last")),
        name("before"): F.lag(name("rest"), n - 1).over(window),
        out: F.when(present == n, here["first"] + difference / F.lit(float(n))),
    }


def rolling_max_by_time(df: DataFrame, value: str | Column, width_seconds: float, out: str,
                        keys: Sequence[str] = KEYS) -> DataFrame:
    """Max of ``value`` over rows of the same series with ts in (ts - width, ts].

    Timestamps must be unique per series (merged readings). One NULL-free
    value is enough; no value gives NULL. Linear in the rows, whatever the
    logging rate.
    """
    keys = list(keys)
    width = int(round(width_seconds * 1_000_000))
    val = F.col(value) if isinstance(value, str) else value
    t = micros_of("ts")
    blocks = df.withColumn("_t", t).withColumn("_v", val).withColumn("_blk", F.floor(F.col("_t") / F.lit(width)))
    asc = Window.partitionBy(*keys, "_blk").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys, "_blk").orderBy(F.col("_t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumn("_head", F.max("_v").over(asc)).withColumn("_tail", F.max("_v").over(desc))
    # Each row appears in its own block (kind 0, with the running max from
    # the block start) and in the next block (kind 1, keyed by ts + width,
    # carrying the max from the row to its block end).
    entries = F.array(
        F.struct(F.lit(0).alias("kind"), F.col("_blk").alias("blk"), F.col("_t").alias("key"),
                 F.col("_head").alias("head"), F.lit(None).cast("double").alias("tail")),
        F.struct(F.lit(1).alias("kind"), (F.col("_blk") + 1).alias("blk"), (F.col("_t") + F.lit(width)).alias("key"),
                 F.lit(None).cast("double").alias("head"), F.col("_tail").alias("tail")),
    )
    payload = [c for c in df.columns]
    exploded = blocks.select(*payload, F.explode(entries).alias("_e")).select(*payload, "_e.*")
    # Descending by key with own rows first on equal keys: the nearest
    # earlier entry of kind 1 is the first previous-block row inside the frame.
    carry = Window.partitionBy(*keys, "blk").orderBy(F.col("key").desc(), F.col("kind")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    joined = exploded.withColumn("_carry", F.last("tail", ignorenulls=True).over(carry))
    return joined.where(F.col("kind") == 0).withColumn(out, F.greatest("head", "_carry")).drop(
        "kind", "blk", "key", "head", "tail", "_carry"
    )


def rolling_gust(merged: DataFrame, seconds: float = 180.0, keys: Sequence[str] = KEYS) -> DataFrame:
    """Gust: max horizontal speed in mph over the trailing ``seconds`` at every reading."""
    return rolling_max_by_time(merged, mph("speed_2d"), seconds, "gust_mph", keys)


def gustiness(indexed: DataFrame, n: int = 10, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sample standard deviation of 3D speed over the last ``n`` readings."""
    return over_row_frames(
        indexed, lambda w: {"gustiness": full_frame(F.col("speed_3d"), w, n, F.stddev_samp)}, n - 1, keys
    )


def direction_variability(indexed: DataFrame, n: int = 10, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sample standard deviation of azimuth (as a plain number) over the last ``n`` readings."""
    return over_row_frames(
        indexed, lambda w: {"dir_std": full_frame(F.col("azimuth_deg"), w, n, F.stddev_samp)}, n - 1, keys
    )


def pressure_change(indexed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Pressure minus the previous reading's pressure."""
    return over_row_frames(
        indexed, lambda w: {"press_change": F.col("press_pa") - F.lag("press_pa", 1).over(w)}, 1, keys
    )


def _peak_table(df: DataFrame, value: str, out: str, keys: Sequence[str]) -> DataFrame:
    best = F.max(F.when(F.col(value).isNotNull(),
                        F.struct(F.col(value).alias("v"), (-micros_of("ts")).alias("neg_t"), F.col("ts").alias("t"))))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, F.col("_best.v").alias(out), F.col("_best.t").alias("at_ts")
    )


def sustained_wind(indexed: DataFrame, n: int = 30, keys: Sequence[str] = KEYS) -> DataFrame:
    """Strongest ``n``-reading mean of 3D speed per station, and when it first occurred."""
    framed = over_row_frames(indexed, lambda w: {"_sustained": full_frame(F.col("speed_3d"), w, n, F.avg)}, n - 1, keys)
    return _peak_table(framed, "_sustained", "max_sustained", keys)


def gust_factors(indexed: DataFrame, n: int = 600, keys: Sequence[str] = KEYS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every reading with its ``gust_factor``: 3D speed over its ``n``-reading mean."""
    def cols(w):
        return {**sliding_mean("speed_3d", w, n, "_mean", keys), "gust_factor": F.try_divide(F.col("speed_3d"), F.col("_mean"))}
    return over_row_frames(indexed, cols, n, keys, bucket_rows).select(*indexed.columns, "gust_factor")


def gust_factor(indexed: DataFrame, n: int = 600, keys: Sequence[str] = KEYS) -> DataFrame:
    """Largest ratio of 3D speed to its ``n``-reading mean per station."""
    return _peak_table(gust_factors(indexed, n, keys), "gust_factor", "max_gust_factor", keys)


def thermal_stability(indexed: DataFrame, n: int = 10, keys: Sequence[str] = KEYS) -> DataFrame:
    """Correlation of vertical wind with the ``n``-reading mean temperature change."""
    def cols(w):
        return {
            "_dt": F.col("temp_c") - F.lag("temp_c", 1).over(w),
            "_gradient": full_frame(F.col("_dt"), w, n, F.avg),
        }
    framed = over_row_frames(indexed, cols, n, keys)
    both = F.col("_gradient").isNotNull() & F.col("w").isNotNull()
    return framed.groupBy(*keys).agg(
        F.count_if(both).alias("n_pairs"),
        F.try_divide(F.regr_sxy("w", "_gradient"),
                     F.sqrt(F.regr_sxx("w", "_gradient") * F.regr_syy("w", "_gradient"))).alias("stability_corr"),
    )


def wind_shear(indexed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean wind shear per station: change of horizontal wind over elevation angle.

    Rows at elevation 0 have no finite shear; they are counted, not averaged.
    """
    def cols(w):
        du = F.col("u") - F.lag("u", 1).over(w)
        dv = F.col("v") - F.lag("v", 1).over(w)
        return {"_du": du, "_dv": dv}
    framed = over_row_frames(indexed, cols, 1, keys)
    shear = F.try_divide(F.sqrt(F.col("_du") * F.col("_du") + F.col("_dv") * F.col("_dv")), F.abs("elev_deg"))
    framed = framed.withColumn("_shear", shear)
    flat = F.col("_du").isNotNull() & F.col("_dv").isNotNull() & (F.col("elev_deg") == 0)
    return framed.groupBy(*keys).agg(
        F.avg("_shear").alias("mean_shear"),
        F.count("_shear").alias("defined_rows"),
        F.count_if(flat).alias("undefined_rows"),
    )


def lag_features(indexed: DataFrame, features: Sequence[str], steps: int = 10,
                 keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows with at least ``steps`` earlier readings: lags of every feature, oldest first.

    Element ``len(features) * t + f`` of ``lags`` is feature f of the reading
    ``steps - t`` rows back; ``target`` is the current 3D speed.
    """
    def cols(w):
        # One frame of the previous ``steps`` rows, oldest first, flattened
        # feature by feature: one window aggregate instead of one lag per value.
        previous = F.collect_list(F.struct(*[F.col(f).cast("double").alias(f) for f in features])).over(
            w.rowsBetween(-steps, -1))
        return {"lags": F.flatten(F.transform(previous, lambda r: F.array(*[r[f] for f in features])))}
    framed = over_row_frames(indexed, cols, steps, keys)
    return framed.where(F.col("idx") >= steps).select(*keys, "ts", "seq", "lags", F.col("speed_3d").alias("target"))


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables.
_W = "PARTITION BY station_id ORDER BY ts, seq"


def _frame(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


ROLLING_GUST_SQL = "WITH" + MERGED_READINGS_CTE + """
SELECT station_id, ts, seq, max(speed_2d * 2.23694) OVER (PARTITION BY station_id ORDER BY epoch_us(ts)
  RANGE BETWEEN 179999999 PRECEDING AND CURRENT ROW) AS gust_mph
FROM merged"""

GUSTINESS_SQL = "WITH" + merged_cte(["speed_3d"]) + f"""
SELECT station_id, ts, seq,
  CASE WHEN count(speed_3d) OVER {_frame(10)} = 10 THEN stddev_samp(speed_3d) OVER {_frame(10)} END AS gustiness
FROM merged"""

DIRECTION_VARIABILITY_SQL = "WITH" + MERGED_READINGS_CTE + f"""
SELECT station_id, ts, seq,
  CASE WHEN count(azimuth_deg) OVER {_frame(10)} = 10 THEN stddev_samp(azimuth_deg) OVER {_frame(10)} END AS dir_std
FROM merged"""

PRESSURE_CHANGE_SQL = "WITH" + MERGED_READINGS_CTE + f"""
SELECT station_id, ts, seq, press_pa - lag(press_pa) OVER ({_W}) AS press_change FROM merged"""

_PEAK_SQL = """,
framed AS ({inner}),
peaks AS (SELECT *, max(val) OVER (PARTITION BY station_id) AS top FROM framed)
SELECT station_id, max(val) AS {out}, min(ts) FILTER (WHERE val = top) AS at_ts FROM peaks GROUP BY station_id"""

SUSTAINED_WIND_SQL = "WITH" + MERGED_READINGS_CTE + _PEAK_SQL.format(
    inner=f"SELECT station_id, ts, CASE WHEN count(speed_3d) OVER {_frame(30)} = 30 "
          f"THEN avg(speed_3d) OVER {_frame(30)} END AS val FROM merged",
    out="max_sustained",
)

GUST_FACTOR_SQL = "WITH" + MERGED_READINGS_CTE + _PEAK_SQL.format(
    inner=f"SELECT station_id, ts, speed_3d / nullif(CASE WHEN count(speed_3d) OVER {_frame(600)} = 600 "
          f"THEN avg(speed_3d) OVER {_frame(600)} END, 0) AS val FROM merged",
    out="max_gust_factor",
)

THERMAL_STABILITY_SQL = "WITH" + merged_cte(["temp_c", "w"]) + f""",
d AS (SELECT station_id, ts, seq, w, temp_c - lag(temp_c) OVER ({_W}) AS dt FROM merged),
g AS (SELECT station_id, w, CASE WHEN count(dt) OVER {_frame(10)} = 10 THEN avg(dt) OVER {_frame(10)} END AS gradient FROM d)
SELECT station_id, count(*) FILTER (WHERE gradient IS NOT NULL AND w IS NOT NULL) AS n_pairs,
  regr_sxy(w, gradient) / nullif(sqrt(regr_sxx(w, gradient) * regr_syy(w, gradient)), 0) AS stability_corr
FROM g GROUP BY station_id"""

WIND_SHEAR_SQL = "WITH" + merged_cte(["u", "v", "elev_deg"]) + f""",
d AS (SELECT station_id, elev_deg, u - lag(u) OVER ({_W}) AS du, v - lag(v) OVER ({_W}) AS dv FROM merged),
s AS (SELECT *, sqrt(du * du + dv * dv) / nullif(abs(elev_deg), 0) AS shear FROM d)
SELECT station_id, avg(shear) AS mean_shear, count(shear) AS defined_rows,
  count(*) FILTER (WHERE du IS NOT NULL AND dv IS NOT NULL AND elev_deg = 0) AS undefined_rows
FROM s GROUP BY station_id"""

_LAG_FEATURES = ["u", "v", "w", "speed_2d", "azimuth_deg", "elev_deg", "press_pa", "temp_c", "hum_rh",
                 "sonic_temp_c", "CAST(hour(ts) AS DOUBLE)", "CAST(day(ts) AS DOUBLE)"]

LAG_FEATURES_SQL = "WITH" + MERGED_READINGS_CTE + """,
lagged AS (
  SELECT station_id, ts, seq, speed_3d AS target, row_number() OVER (""" + _W + """) - 1 AS idx,
    [""" + ", ".join(f"lag({f}, {10 - t}) OVER ({_W})" for t in range(10) for f in _LAG_FEATURES) + """] AS lags
  FROM merged
)
SELECT station_id, ts, seq, lags, target FROM lagged WHERE idx >= 10"""

DENSE_DAY_WINDOWS_SQL = "WITH" + merged_cte(["speed_2d", "speed_3d"]).replace("FROM readings", "FROM dense_readings") + f"""
SELECT station_id, ts, seq, max(speed_2d * 2.23694) OVER (PARTITION BY station_id ORDER BY epoch_us(ts)
    RANGE BETWEEN 179999999 PRECEDING AND CURRENT ROW) AS gust_mph,
  speed_3d / nullif(CASE WHEN count(speed_3d) OVER {_frame(600)} = 600 THEN avg(speed_3d) OVER {_frame(600)} END, 0) AS gust_factor
FROM merged"""
