"""What storms and turbulence do: measures around a storm, and the fluxes of fast sonic readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemolog.functions.numeric import floor_time
from anemolog.operators.merge import merged_cte
from anemolog.operators.selection import check_range

KEYS = ("station_id",)
STORM_MEASURES = ["u", "v", "w", "speed_2d", "speed_3d", "press_pa", "temp_c", "hum_rh", "sonic_temp_c"]
SONIC_MEASURES = ["u", "v", "w", "speed_2d", "sonic_temp_c"]
PHASES = ("before", "during", "after")
# Below this variance an hourly series counts as constant.
LEAST_VARIANCE = 1e-12


def storm_impact(merged: DataFrame, first_day, last_day, measures: Sequence[str] = STORM_MEASURES, keys: Sequence[str] = KEYS) -> DataFrame:
    """Compare each measure's hourly means before, during and after the days of a storm.

    Neighbouring readings are alike, so hours count as observations, not readings. ``t_value``
    is the change from before to during over its standard error (Welch); it is NULL where a phase
    has fewer than two hours or neither varies. A pressure of 0 is a glitch.
    """
    a, b = check_range(first_day, last_day)
    value = {m: F.when(F.col(m) > 0, F.col(m)) if m == "press_pa" else F.col(m) for m in measures}
    hours = merged.groupBy(*keys, "date", floor_time("ts", 3600).alias("hour")).agg(*[F.avg(v).alias(m) for m, v in value.items()])
    phase = F.when(F.col("date") < F.lit(a), "before").when(F.col("date") > F.lit(b), "after").otherwise("during")
    # The hours of all stations are few next to the readings, so unpivoting them is cheap.
    long = hours.withColumn("phase", phase).unpivot([*keys, "phase"], list(measures), "measure", "value")

    def of(name: str) -> Column:
        return F.when(F.col("phase") == name, F.col("value"))

    out = long.groupBy(*keys, "measure").agg(
        *[F.count(of(p)).alias(f"hours_{p}") for p in PHASES], *[F.avg(of(p)).alias(f"mean_{p}") for p in PHASES],
        *[F.var_samp(of(p)).alias(f"_s2_{p}") for p in PHASES[:2]])
    error = F.sqrt(F.col("_s2_during") / F.col("hours_during") + F.col("_s2_before") / F.col("hours_before"))
    known = (F.least("hours_during", "hours_before") >= 2) & (F.greatest("_s2_during", "_s2_before") >= LEAST_VARIANCE)
    return out.withColumn("change", F.col("mean_during") - F.col("mean_before")).withColumn(
        "t_value", F.when(known, F.try_divide("change", error))).drop("_s2_before", "_s2_during")


def turbulence_fluxes(merged: DataFrame, minutes: int = 30, keys: Sequence[str] = KEYS) -> DataFrame:
    """Turbulence of each ``minutes``-long bucket with at least two complete sonic readings.

    Turbulence intensity, kinetic energy (m2/s2), friction velocity (m/s) and heat flux (K m/s, positive
    when warm air rises) come from variances and covariances within the bucket, so each is one
    aggregate that Spark combines map-side.
    """
    rows = merged.dropna(subset=SONIC_MEASURES)
    stress = F.pow(F.covar_pop("u", "w"), 2) + F.pow(F.covar_pop("v", "w"), 2)
    return rows.groupBy(*keys, floor_time("ts", minutes * 60).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("speed_2d").alias("mean_speed"),
        F.try_divide(F.stddev_pop("speed_2d"), F.avg("speed_2d")).alias("intensity"),
        ((F.var_pop("u") + F.var_pop("v") + F.var_pop("w")) / 2).alias("tke"),
        F.pow(stress, 0.25).alias("friction_velocity"), F.covar_pop("w", "sonic_temp_c").alias("heat_flux")).where("n >= 2")


# Equivalent SQL over a view ``readings``, used by tests.
STORM_IMPACT_SQL = "WITH" + merged_cte(STORM_MEASURES) + """,
h AS (SELECT station_id, date, date_trunc('hour', ts) AS hour, """ + ", ".join(
    f"avg({m}) FILTER ({m} > 0) AS {m}" if m == "press_pa" else f"avg({m}) AS {m}" for m in STORM_MEASURES) + """
  FROM merged GROUP BY ALL),
l AS (SELECT * FROM h UNPIVOT INCLUDE NULLS (x FOR measure IN (""" + ", ".join(STORM_MEASURES) + """))),
p AS (SELECT *, CASE WHEN date < DATE '2024-10-08' THEN 0 WHEN date <= DATE '2024-10-10' THEN 1 ELSE 2 END AS phase FROM l),
a AS (SELECT station_id, measure, count(x) FILTER (phase = 0) AS hours_before, count(x) FILTER (phase = 1) AS hours_during,
    count(x) FILTER (phase = 2) AS hours_after, avg(x) FILTER (phase = 0) AS mean_before, avg(x) FILTER (phase = 1) AS mean_during,
    avg(x) FILTER (phase = 2) AS mean_after, var_samp(x) FILTER (phase = 0) AS s0, var_samp(x) FILTER (phase = 1) AS s1
  FROM p GROUP BY ALL)
SELECT * EXCLUDE (s0, s1), mean_during - mean_before AS change,
  CASE WHEN hours_before >= 2 AND hours_during >= 2 AND (s0 >= 1e-12 OR s1 >= 1e-12)
    THEN (mean_during - mean_before) / sqrt(s1 / hours_during + s0 / hours_before) END AS t_value
FROM a"""

TURBULENCE_FLUXES_SQL = "WITH" + merged_cte(SONIC_MEASURES) + """
SELECT station_id, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket_start, count(*) AS n, avg(speed_2d) AS mean_speed,
  stddev_pop(speed_2d) / nullif(avg(speed_2d), 0) AS intensity, (var_pop(u) + var_pop(v) + var_pop(w)) / 2 AS tke,
  sqrt(sqrt(covar_pop(u, w) ** 2 + covar_pop(v, w) ** 2)) AS friction_velocity, covar_pop(w, sonic_temp_c) AS heat_flux
FROM merged WHERE u IS NOT NULL AND v IS NOT NULL AND w IS NOT NULL AND speed_2d IS NOT NULL AND sonic_temp_c IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""
