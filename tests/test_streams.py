"""Streams reach the same final tables as their batch definitions, across restarts."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from anemolog.plans import jobs
from anemolog.sources.tables import load_table
from anemolog.streaming import rollups
from tests.compare import assert_same, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_stream_matches_sql(spark, sf001, odd_dir, folder):
    tables = odd_dir if folder == "odd" else sf001
    assert_same(jobs.rollup_stream(spark, tables), duckdb_frame(tables, rollups.ROLLUP_STREAM_SQL),
                ["station_id", "bucket_start"], rel=1e-9, abs_tol=1e-9)


def _split_by(df, column, out_dir, groups):
    """Write ``df`` as one Parquet folder per group of ``column`` values, returning the folders."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    chunks = [values[i::groups] for i in range(groups)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(out_dir, f"part{i}")
        df.where(F.col(column).isin(chunk)).write.parquet(path)
        paths.append(path)
    return paths


def test_rollup_stream_survives_restart_and_late_rows(spark, sf001, scratch):
    # Arrival order: readings grouped by load time, the latest loads first,
    # so late rows and lower-seq duplicates arrive after their neighbours.
    readings = load_table(spark, sf001, "readings").withColumn("_arrival", F.dayofmonth("loaded_at"))
    parts = _split_by(readings.drop("_arrival").withColumn("_arrival", F.dayofmonth("loaded_at")), "_arrival",
                      os.path.join(scratch, "src-staging"), 4)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    for round_parts in (parts[2:], parts[:2]):
        for p in round_parts:
            for name in os.listdir(p):
                if name.endswith(".parquet"):
                    os.link(os.path.join(p, name), os.path.join(src, f"{os.path.basename(p)}-{name}"))
        query = rollups.start_rollup_stream(spark, src, state, ckpt, files_per_trigger=1)
        query.awaitTermination()
    assert_same(rollups.read_buckets(spark, state), duckdb_frame(sf001, rollups.ROLLUP_STREAM_SQL),
                ["station_id", "bucket_start"], rel=1e-9, abs_tol=1e-9)
