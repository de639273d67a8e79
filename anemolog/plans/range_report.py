"""The printed report of a range of days, straight from the daily files that the loggers landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.operators import ordering, selection, wind
from anemolog.operators.merge import merge_readings
from anemolog.plans.dashboard import PANEL_MEASURES, write_panels
from anemolog.sources import landed
from anemolog.sources.store import new_rows, scratch_path
from anemolog.sources.tables import load_table


def landed_range(landed_files: DataFrame, feed_lines: DataFrame, start, end) -> DataFrame:
    """Merged readings of the daily files of a range of days; lines of other files are not parsed."""
    a, b = selection.check_range(start, end)
    files = landed.daily_files(landed_files).where(F.col("file_date").between(F.lit(a), F.lit(b)))
    wanted = landed_files.join(files.select("file_id"), "file_id", "left_semi")
    return merge_readings(new_rows(wanted, feed_lines), measures=PANEL_MEASURES)


def sections(selected: DataFrame) -> dict[str, DataFrame]:
    """Every section of the report, each a table with rows for all stations."""
    return {
        "environment_series": selection.environment_series(selected, report=True),
        "wind_rose": wind.wind_rose_fixed(selected),
        "wind_arrows": selection.wind_arrows(ordering.downsample_to(selected, 200)),
        "direction_surface": wind.direction_surface(ordering.evenly_spaced(selected)),
    }


def range_report(spark: SparkSession, tables_dir: str, start_date: str = "2024-11-25", end_date: str = "2024-12-01") -> DataFrame:
    """Print the report of a range of days: one row (station_id, section, content) for each row of a section, as JSON."""
    readings = landed_range(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "feed_lines"), start_date, end_date)
    done = write_panels(readings, scratch_path(spark, "range-report"), sections)
    printed = [table.select("station_id", F.lit(name).alias("section"), F.to_json(F.struct(*[c for c in table.columns if c != "station_id"])).alias("content"))
               for name, table in done.items()]
    return reduce(DataFrame.unionByName, printed)
