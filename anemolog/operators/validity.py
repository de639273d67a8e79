"""The declared range of each measure, and the readings that break it.

The rules are plain data, so a station network with other sensors passes its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.sources.tables import clean_measures


@dataclass(frozen=True)
class RangeRule:
    """A measure must lie between two limits, which are valid themselves; ``reason`` names the breach."""

    reason: str
    measure: str
    low: float
    high: float


# Ranges of the sensors' data dictionary; any error value but 0 flags the whole row.
RANGE_RULES = (
    RangeRule("azimuth", "azimuth_deg", 0.0, 360.0),
    RangeRule("elevation", "elev_deg", -60.0, 60.0),
    RangeRule("humidity", "hum_rh", 0.0, 100.0),
    RangeRule("error", "error_value", 0.0, 0.0),
)


def broken_rules(rules: Sequence[RangeRule] = RANGE_RULES) -> Column:
    """Reasons of all rules that a row breaks, in the order of the rules. Missing values (null or NaN) break none."""
    found = [F.when(~F.isnan(r.measure) & ~F.col(r.measure).between(r.low, r.high), F.lit(r.reason)) for r in rules]
    return F.array_compact(F.array(*found))


@contextmanager
def files_side_by_side(spark: SparkSession, most: int):
    """Let a task write to up to ``most`` partitions at once, so that it need not sort its rows; then restore the setting."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_checked(readings: DataFrame, path: str, rules: Sequence[RangeRule] = RANGE_RULES) -> tuple[DataFrame, DataFrame]:
    """Write every row of ``readings`` to one of two tables below ``path``; returns the valid and the invalid rows.

    Both are written in one pass over the readings. The invalid ones come with their ``reasons``.
    """
    checked = clean_measures(readings).withColumn("reasons", broken_rules(rules)).withColumn("valid", F.size("reasons") == 0)
    with files_side_by_side(readings.sparkSession, 2):
        checked.write.partitionBy("valid").parquet(path)
    back = readings.sparkSession.read.schema(checked.schema).parquet(path)
    return back.where("valid").select(*readings.columns), back.where("NOT valid").select(*readings.columns, "reasons")


# Equivalent SQL over a view ``readings``, used by tests.
INVALID_READINGS_SQL = """
WITH checked AS (
  SELECT station_id, source_file, seq, ts,
    if(isnan(azimuth_deg), NULL, azimuth_deg) AS azimuth_deg, if(isnan(elev_deg), NULL, elev_deg) AS elev_deg,
    if(isnan(hum_rh), NULL, hum_rh) AS hum_rh, if(isnan(error_value), NULL, error_value) AS error_value FROM readings),
r AS (
  SELECT *, list_filter([
    CASE WHEN azimuth_deg NOT BETWEEN 0 AND 360 THEN 'azimuth' END, CASE WHEN elev_deg NOT BETWEEN -60 AND 60 THEN 'elevation' END,
    CASE WHEN hum_rh NOT BETWEEN 0 AND 100 THEN 'humidity' END, CASE WHEN error_value <> 0 THEN 'error' END], lambda x: x IS NOT NULL) AS reasons
  FROM checked)
SELECT * FROM r WHERE len(reasons) > 0"""
