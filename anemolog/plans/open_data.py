"""Release the readings as open data: valid rows in UTC, with positions and a data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.operators.merge import MERGED_READINGS_CTE, merge_readings
from anemolog.operators.validity import RANGE_RULES, broken_rules
from anemolog.schema import PHYSICAL
from anemolog.sources.store import scratch_path
from anemolog.sources.tables import load_readings, load_stations

LOCAL_ZONE = "America/New_York"

# Meaning and unit of every released column.
COLUMN_MEANINGS = {
    "station_id": ("Station key", None),
    "ts": ("Time of the reading by the station's clock", "local time"),
    "ts_utc": ("Time of the reading", "UTC"),
    "latitude": ("Latitude of the station", "degrees north"),
    "longitude": ("Longitude of the station", "degrees east"),
    "elevation_m": ("Height of the station above sea level", "m"),
    "u": ("Eastward wind", "m/s"),
    "v": ("Northward wind", "m/s"),
    "w": ("Upward wind", "m/s"),
    "speed_2d": ("Horizontal wind speed", "m/s"),
    "speed_3d": ("Total wind speed", "m/s"),
    "azimuth_deg": ("Direction the wind comes from, clockwise from north", "degrees"),
    "elev_deg": ("Elevation angle of the wind", "degrees"),
    "press_pa": ("Air pressure", "Pa"),
    "temp_c": ("Air temperature", "°C"),
    "hum_rh": ("Relative humidity", "%"),
    "sonic_temp_c": ("Sonic temperature", "°C"),
}


def release_rows(merged: DataFrame, stations: DataFrame) -> DataFrame:
    """Merged readings that break no range rule, with UTC time and position of their station.

    A station's clock follows its ``time_zone``; ``ET``, null and stations missing in the
    registry mean New York. In the hour that a clock change repeats or skips, the offset before
    the change holds.
    """
    zone = F.when(F.col("time_zone") == "ET", F.lit(LOCAL_ZONE)).otherwise(F.coalesce("time_zone", F.lit(LOCAL_ZONE)))
    placed = merged.where(F.size(broken_rules()) == 0).join(
        stations.select("station_id", "time_zone", "latitude", "longitude", "elevation_m"), "station_id", "left")
    return placed.withColumn("ts_utc", F.convert_timezone(zone, F.lit("UTC"), F.col("ts"))).select(*COLUMN_MEANINGS)


def data_dictionary(spark: SparkSession) -> DataFrame:
    """One row for each released column: meaning, unit, and the range that its values keep."""
    ranges = {rule.measure: (rule.low, rule.high) for rule in RANGE_RULES}
    rows = [(name, *text, *ranges.get(name, (None, None))) for name, text in COLUMN_MEANINGS.items()]
    return spark.createDataFrame(rows, "column string, meaning string, unit string, lowest double, highest double")


def write_release(rows: DataFrame, path: str) -> DataFrame:
    """Write the release below ``path`` and read it back.

    ``readings`` holds a folder for each station and UTC day, ``dictionary`` the description of the columns.
    """
    spark = rows.sparkSession
    foldered = rows.withColumns({"station": F.col("station_id"), "utc_day": F.to_date("ts_utc")})
    foldered.write.partitionBy("station", "utc_day").parquet(f"{path}/readings")
    data_dictionary(spark).coalesce(1).write.option("header", True).csv(f"{path}/dictionary")
    return spark.read.schema(foldered.schema).parquet(f"{path}/readings").select(*rows.columns)


def open_data_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release all valid readings of a folder of tables; the released rows."""
    rows = release_rows(merge_readings(load_readings(spark, tables_dir)), load_stations(spark, tables_dir, active_only=False))
    return write_release(rows, scratch_path(spark, "open-data"))


# Equivalent SQL over views named after the tables, used by tests. It holds for times outside clock changes.
OPEN_DATA_SQL = "WITH" + MERGED_READINGS_CTE + f"""
SELECT station_id, ts, timezone('UTC', timezone(if(coalesce(time_zone, 'ET') = 'ET', '{LOCAL_ZONE}', time_zone), ts)) AS ts_utc,
  latitude, longitude, elevation_m, {", ".join(PHYSICAL)}
FROM merged LEFT JOIN stations USING (station_id)
WHERE coalesce(azimuth_deg BETWEEN 0 AND 360, true) AND coalesce(elev_deg BETWEEN -60 AND 60, true)
  AND coalesce(hum_rh BETWEEN 0 AND 100, true) AND coalesce(error_value = 0, true)"""
