"""Stored table: loads, deletes, exports and published results against equivalent SQL and invariants."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from anemolog.plans import jobs
from anemolog.sources import  store
from anemolog.sources.tables import load_table
from tests.compare import assert_same, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, sf001, odd_dir, folder):
    tables = odd_dir if folder == "odd" else sf001
    assert_same(jobs.ingest_daily_files(spark, tables), duckdb_frame(tables, store.INGEST_DAILY_FILES_SQL))


def test_delete_days_matches_sql(spark, sf001):
    assert_same(jobs.delete_days(spark, sf001), duckdb_frame(sf001, store.DELETE_DAYS_SQL))


def test_delete_rejects_reversed_range(spark, sf001):
    with pytest.raises(ValueError):
        jobs.delete_days(spark, sf001, "2024-10-07", "2024-10-01")


def test_export_round_trip(spark, sf001, scratch):
    readings = load_table(spark, sf001, "readings")
    path = store.export_csv(spark, readings, scratch, "2024-10-01", "2024-10-31", "stn_00_001")
    assert path.endswith("stn_00_001_2024_10_01_2024_10_27_weather_station_data.csv") or "stn_00_001_2024_10" in path
    with open(path.replace("file:", "")) as fh:
        text = fh.read().splitlines()
    assert text[0].startswith("tNow,u_m_s,")
    assert sum(1 for line in text if line.startswith("tNow")) == 1
    sql = store.EXPORT_CSV_SQL.replace("stn_roofmast_a", "stn_00_001")
    back = store.read_export(spark, path)
    assert_same(back, duckdb_frame(sf001, sql), rel=0, abs_tol=0)
    # Exported rows keep their (ts, seq) order.
    expected = duckdb_frame(sf001, sql.replace("FROM readings", "FROM readings") + " ORDER BY ts, seq")
    assert [r[0] for r in back.collect()] == list(expected["t_now"])


def test_export_job_matches_sql(spark, sf001):
    assert_same(jobs.export_csv(spark, sf001), duckdb_frame(sf001, store.EXPORT_CSV_SQL))


def _rows_in_folder(spark, table):
    """Rows that the files of a table hold, whatever its catalog entry says."""
    place = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    return spark.read.parquet(place).count()


def test_deleted_days_leave_storage(spark, sf001):
    table = jobs._scratch_table(spark, sf001)
    remaining = store.delete_days(spark, table, "2024-10-01", "2024-10-07").first()["remaining_rows"]
    assert _rows_in_folder(spark, table) == remaining == spark.table(table).count()


def test_a_day_whose_new_lines_all_fall_on_the_next_day_is_emptied(spark, sf001):
    readings = load_table(spark, sf001, "readings")
    day = readings.selectExpr("station_id", "CAST(ts AS DATE) AS day").groupBy("station_id", "day").count().orderBy("day", "station_id").first()
    table = jobs._scratch_table(spark, sf001)
    # A made-up file of that day with one good line, logged just after midnight.
    name = f"{day['day']:%Y_%m_%d}_weather_station_data.csv"
    files = load_table(spark, sf001, "landed_files").limit(1).selectExpr(
        "CAST(-1 AS BIGINT) AS file_id", f"'/landing/{day['station_id']}/{name}' AS path", f"'{day['station_id']}' AS station_id", "size_bytes", "modified_at")
    line = f"{day['day'] + timedelta(days=1)} 00:00:01,1,1,1,1,1,1,1,1,1,1,1,0"
    store.load_days(spark, table, files, spark.createDataFrame([(-1, 2, line)], "file_id bigint, line_no bigint, text string"))
    left = spark.table(table).where((F.col("station_id") == day["station_id"]) & (F.col("date") == F.lit(day["day"])))
    assert left.count() == 0
    assert _rows_in_folder(spark, table) == readings.count() - day["count"] + 1
