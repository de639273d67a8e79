"""Keep half-hour wind and temperature rollups current as readings stream in.

Each micro-batch merges its readings into a deduplicated readings state
(lowest seq per station and ts, whatever the arrival order) and recomputes
the buckets of the days it touched. Late rows, even days late, update
their bucket; empty buckets are never written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.functions.numeric import circular_mean, floor_time, nan_to_null
from anemolog.operators.merge import MERGED_READINGS_CTE, copy_order
from anemolog.schema import MEASURES, READINGS_SCHEMA
from anemolog.streaming.upsert import overwrite_partitions, upsert

BUCKET_COLUMNS = ["station_id", "bucket_start", "n", "mean_dir", "mean_speed_3d", "max_speed_3d", "mean_temp_c"]
BUCKET_SCHEMA = ("station_id string, bucket_start timestamp_ntz, n bigint, mean_dir double, mean_speed_3d double, "
                 "max_speed_3d double, mean_temp_c double, date date")


def bucket_rows(merged: DataFrame, minutes: int = 30) -> DataFrame:
    """Buckets of merged readings: count, circular mean direction, speed and temperature."""
    return merged.groupBy("date", "station_id", floor_time("ts", minutes * 60).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n"), circular_mean("azimuth_deg").alias("mean_dir"),
        F.avg("speed_3d").alias("mean_speed_3d"), F.max("speed_3d").alias("max_speed_3d"),
        F.avg("temp_c").alias("mean_temp_c"),
    )


def _apply(batch: DataFrame, state_dir: str, staging: str, minutes: int) -> None:
    rows = batch.select("station_id", "ts", F.to_date("ts").alias("date"), "seq",
                        *[nan_to_null(m).alias(m) for m in MEASURES])
    content = upsert(rows, os.path.join(state_dir, "merged"), ["station_id", "ts"], copy_order(),
                     staging)
    overwrite_partitions(bucket_rows(content, minutes), os.path.join(state_dir, "buckets"))


def start_rollup_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                        file_glob: str = "*.parquet", minutes: int = 30, files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the stream over reading files in ``source_dir``; returns the streaming query."""
    reader = spark.readStream.schema(READINGS_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: _apply(df, state_dir, f"{checkpoint_dir}/staging/{epoch}", minutes)).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_buckets(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current bucket rows."""
    return spark.read.schema(BUCKET_SCHEMA).parquet(os.path.join(state_dir, "buckets")).select(*BUCKET_COLUMNS)


def rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's readings into fresh rollups and return the final buckets."""
    from anemolog.sources.store import scratch_path
    from anemolog.sources.tables import stream_source

    source, pattern = stream_source(spark, tables_dir, "readings")
    state = scratch_path(spark, "rollup-state")
    query = start_rollup_stream(spark, source, state, os.path.join(state, "_checkpoint"), pattern)
    query.awaitTermination()
    return read_buckets(spark, state)


# Equivalent SQL over views named after the tables: the final buckets the
# stream must reach, used by tests.
ROLLUP_STREAM_SQL = "WITH" + MERGED_READINGS_CTE + """
SELECT station_id, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket_start, count(*) AS n,
  CASE WHEN count(azimuth_deg) > 0 THEN
    (((degrees(atan2(avg(sin(radians(azimuth_deg))), avg(cos(radians(azimuth_deg))))) % 360) + 360) % 360) END AS mean_dir,
  avg(speed_3d) AS mean_speed_3d, max(speed_3d) AS max_speed_3d, avg(temp_c) AS mean_temp_c
FROM merged GROUP BY 1, 2"""
