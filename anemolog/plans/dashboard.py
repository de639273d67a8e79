"""The whole dashboard of a date range, refreshed from one selection of readings.

The readings of the range are merged, numbered and written once. Every panel reads that
table and is written beside it, where a dashboard finds it under the panel's name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.operators import ordering, rolling, selection, wind
from anemolog.operators.merge import merge_readings
from anemolog.sources.store import scratch_path
from anemolog.sources.tables import load_readings

# Measures that any panel shows.
PANEL_MEASURES = ["u", "v", "w", "speed_2d", "speed_3d", "azimuth_deg", "press_pa", "temp_c", "hum_rh", "sonic_temp_c"]


def select_range(readings: DataFrame, start, end) -> DataFrame:
    """Merged readings of a range of days; rows outside it are not merged."""
    a, b = selection.check_range(start, end)
    in_range = readings.where((F.col("ts") >= F.lit(a).cast("timestamp_ntz")) & (F.col("ts") < F.date_add(F.lit(b), 1).cast("timestamp_ntz")))
    return merge_readings(in_range, measures=PANEL_MEASURES)


def panels(selected: DataFrame) -> dict[str, DataFrame]:
    """Every panel of the dashboard, each a table with rows for all stations."""
    return {
        "wind_rose": wind.wind_rose(selected),
        "environment_series": selection.environment_series(selected),
        "wind_series": selection.wind_series(rolling.rolling_gust(selected)),
        "mean_direction": wind.mean_direction(selected),
        "direction_surface": wind.direction_surface(ordering.evenly_spaced(selected)),
        "scatter_points": selection.scatter_points(selected),
    }


def write_panels(merged: DataFrame, path: str, panels_of: Callable[[DataFrame], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Write merged readings, numbered, and every panel made from them below ``path``; returns the panels, read from there."""
    spark = merged.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    selected = written(ordering.index_by_time(written(merged, "merged")), "selection")
    return {name: written(panel, name) for name, panel in panels_of(selected).items()}


def refresh(readings: DataFrame, path: str, start, end) -> dict[str, DataFrame]:
    """Write the selection and all panels of a range below ``path``; returns the panels, read from there."""
    return write_panels(select_range(readings, start, end), path, panels)


def dashboard_refresh(spark: SparkSession, tables_dir: str, start_date: str = "2024-10-01", end_date: str = "2024-10-15") -> DataFrame:
    """Refresh the dashboard of a date range; the number of rows that each panel has for each station."""
    done = refresh(load_readings(spark, tables_dir), scratch_path(spark, "dashboard"), start_date, end_date)
    counts = [panel.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows")).select("station_id", F.lit(name).alias("panel"), "rows")
              for name, panel in done.items()]
    return reduce(DataFrame.unionByName, counts)
