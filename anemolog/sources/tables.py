"""Read the station tables of a folder.

A folder holds one Parquet table per name (``readings.parquet``,
``stations.parquet`` and so on). Reads always go through Spark's Parquet
source, so column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.functions.numeric import nan_to_null
from anemolog.schema import MEASURES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a stream finds a table, be it a single file or a folder of files."""
    path = table_path(tables_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return (path, "*") if status.isDirectory() else (tables_dir, f"{name}.parquet")


def clean_measures(readings: DataFrame) -> DataFrame:
    """Turn NaN measures into NULL, leaving every other column as it is."""
    return readings.withColumns({m: nan_to_null(m) for m in MEASURES if m in readings.columns})


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings, every row (duplicates included), NaN read as NULL."""
    return clean_measures(load_table(spark, tables_dir, "readings"))


def load_stations(spark: SparkSession, tables_dir: str, active_only: bool = True) -> DataFrame:
    stations = load_table(spark, tables_dir, "stations")
    if active_only:
        stations = stations.where(F.col("active"))
    return stations


def union_readings(*frames: DataFrame) -> DataFrame:
    """UNION ALL of daily tables aligned by column name; columns a table lacks become NULL."""
    if not frames:
        raise ValueError("no tables to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
