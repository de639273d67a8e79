"""Feature tables, labels, splits, folds and weights.

Splits and folds are pseudo-random but reproducible: each row's rank comes
from a seeded hash of its key, so reruns and any partitioning give the same
assignment. Ranks are built with the two-level positions of
``with_positions`` (hash ranges as chunks), so no station goes through one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemolog.operators.merge import MERGED_READINGS_CTE, merged_cte
from anemolog.operators.ordering import series_counts, with_positions
from anemolog.schema import CLASSIFIER_FEATURES, PCA_BASE, PCA_FEATURES

KEYS = ["station_id"]
SEED = 42
# Hash ranges used as chunks when ranking rows by their hash.
HASH_CHUNK_BITS = 54


def with_calendar(df: DataFrame) -> DataFrame:
    """Add hour of day and day of month of ``ts`` as double features."""
    return df.withColumns({"hour": F.hour("ts").cast("double"), "day": F.dayofmonth("ts").cast("double")})


def pca_rows(merged: DataFrame) -> DataFrame:
    """Merged readings with every PCA base feature present, plus hour and day."""
    return with_calendar(merged.dropna(subset=PCA_BASE))


def classifier_rows(merged: DataFrame) -> DataFrame:
    """Merged readings with pressure, elevation, temperature and humidity present, plus day."""
    return with_calendar(merged.dropna(subset=["press_pa", "elev_deg", "temp_c", "hum_rh"]))


def high_wind_label(threshold: float | Column = 5.0) -> Column:
    """1.0 when 3D speed reaches the threshold, else 0.0 (also when it is missing)."""
    return F.when(F.col("speed_3d") >= F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def label_high_wind(merged: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Label per reading and the station's share of positive readings."""
    labelled = merged.select(*KEYS, "ts", high_wind_label(threshold).alias("label"))
    shares = labelled.groupBy(*KEYS).agg(F.avg("label").alias("positive_share"))
    return labelled.join(shares, KEYS)


def seeded_hash(seed: int = SEED) -> Column:
    """A 64-bit hash of the row key (station, ts) with a seed."""
    return F.xxhash64(F.lit(seed), *KEYS, "ts")


def hash_ranked(df: DataFrame, keys: Sequence[str] = KEYS, seed: int = SEED, out: str = "_rank") -> DataFrame:
    """0-based rank of each row within ``keys`` by a seeded hash (ts breaks ties)."""
    hashed = df.withColumn("_h", seeded_hash(seed)).withColumn(
        "_hc", F.shiftright(F.col("_h"), HASH_CHUNK_BITS)
    )
    return with_positions(hashed, keys, order=("_h", "ts"), chunk="_hc", out=out).drop("_h", "_hc")


def holdout_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Shuffled, unstratified split: exactly ceil(test_fraction * n) test rows per station."""
    ranked = hash_ranked(rows, KEYS, seed)
    sizes = series_counts(rows, KEYS).select(*KEYS, F.ceil(F.col("n") * F.lit(test_fraction)).alias("_n_test"))
    return ranked.join(sizes, KEYS).withColumn("is_test", F.col("_rank") < F.col("_n_test")).drop("_rank", "_n_test")


def chronological_split(indexed: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """The first floor(train_fraction * n) readings by time train, the rest test."""
    sizes = series_counts(indexed, KEYS).select(*KEYS, F.floor(F.col("n") * F.lit(train_fraction)).alias("_n_train"))
    return indexed.join(sizes, KEYS).withColumn("is_test", F.col("idx") >= F.col("_n_train")).drop("_n_train")


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = SEED, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fold 0..k-1 per row, dealt round-robin in hash order within each of ``keys`` and label."""
    ranked = hash_ranked(labelled, [*keys, "label"], seed)
    return ranked.withColumn("fold", (F.col("_rank") % F.lit(k)).cast("int")).drop("_rank")


def balanced_weights(train: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Weight n_train / (2 * n_class) per training row, from the rows given."""
    counts = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_pos"))
    n_class = F.when(F.col("label") == 1.0, F.col("_pos")).otherwise(F.col("_n") - F.col("_pos"))
    return train.join(counts, list(keys)).withColumn("weight", F.col("_n") / (F.lit(2.0) * n_class)).drop("_n", "_pos")


def moments(rows: DataFrame, features: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean and population standard deviation of each feature per key."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    return rows.groupBy(*keys).agg(*aggs)


def standardized(rows: DataFrame, stats: DataFrame, features: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """(x - mean) / population std per feature; 0 for a constant feature. ``stats`` is one row per key."""
    joined = rows.join(stats, list(keys))
    z = {f: F.coalesce(F.try_divide(F.col(f) - F.col(f"{f}__mean"), F.col(f"{f}__std")), F.lit(0.0))
         for f in features}
    return joined.withColumns(z).drop(*[c for c in stats.columns if c not in keys])


def standardize(merged: DataFrame) -> DataFrame:
    """Each complete reading's twelve PCA features, standardized per station, as an array."""
    rows = pca_rows(merged)
    z = standardized(rows, moments(rows, PCA_FEATURES), PCA_FEATURES)
    return z.select(*KEYS, "ts", F.array(*PCA_FEATURES).alias("z"))


CLASSIFIER_INPUT = CLASSIFIER_FEATURES


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables.
_MERGED = "WITH" + MERGED_READINGS_CTE

LABEL_HIGH_WIND_SQL = "WITH" + merged_cte(["speed_3d"]) + """,
l AS (SELECT station_id, ts, CASE WHEN speed_3d >= 5.0 THEN 1.0 ELSE 0.0 END AS label FROM merged)
SELECT station_id, ts, label, avg(label) OVER (PARTITION BY station_id) AS positive_share FROM l"""

CHRONOLOGICAL_SPLIT_SQL = _MERGED + """,
x AS (SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts, seq) - 1 AS idx,
  count(*) OVER (PARTITION BY station_id) AS n FROM merged)
SELECT station_id, ts, idx >= floor(0.8 * n) AS is_test FROM x"""

BALANCED_WEIGHTS_SQL = "WITH" + merged_cte(["speed_3d"]) + """,
x AS (SELECT station_id, ts, CASE WHEN speed_3d >= 5.0 THEN 1.0 ELSE 0.0 END AS label,
  row_number() OVER (PARTITION BY station_id ORDER BY ts, seq) - 1 AS idx, count(*) OVER (PARTITION BY station_id) AS n
  FROM merged),
t AS (SELECT * FROM x WHERE idx < floor(0.8 * n))
SELECT station_id, ts, label,
  count(*) OVER (PARTITION BY station_id) / (2.0 * count(*) OVER (PARTITION BY station_id, label)) AS weight FROM t"""

STANDARDIZE_SQL = _MERGED + """,
r AS (SELECT station_id, ts, u, v, w, speed_2d, azimuth_deg, elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c,
  CAST(hour(ts) AS DOUBLE) AS hour, CAST(day(ts) AS DOUBLE) AS day FROM merged
  WHERE u IS NOT NULL AND v IS NOT NULL AND w IS NOT NULL AND speed_2d IS NOT NULL AND azimuth_deg IS NOT NULL
    AND elev_deg IS NOT NULL AND press_pa IS NOT NULL AND temp_c IS NOT NULL AND hum_rh IS NOT NULL
    AND sonic_temp_c IS NOT NULL)
SELECT station_id, ts, [""" + ", ".join(
    f"coalesce(({f} - avg({f}) OVER s) / nullif(stddev_pop({f}) OVER s, 0), 0.0)" for f in PCA_FEATURES
) + """] AS z FROM r WINDOW s AS (PARTITION BY station_id)"""
