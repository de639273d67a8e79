"""Operator options and helpers on small rows built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from anemolog.functions.numeric import bin_column
from anemolog.functions.units import compass_point, dew_point_linear, dew_point_magnus
from anemolog.operators import coverage, rollups, selection, wind
from anemolog.sources.tables import union_readings


def test_bin_column_edges(spark):
    df = spark.createDataFrame([(0.0,), (22.5,), (22.75,), (360.0,), (-1.0,)], "a double")
    edges = [i * 22.5 for i in range(17)]
    right = [r[0] for r in df.select(bin_column("a", edges, right=True, include_lowest=True)).collect()]
    assert right == [0, 0, 1, 15, None]
    left = [r[0] for r in df.select(bin_column("a", edges, right=False)).collect()]
    assert left == [0, 1, 1, None, None]


def test_union_aligns_columns(spark):
    a = spark.createDataFrame([("s", 1.0)], "station_id string, u double")
    b = spark.createDataFrame([(2.0, "t")], "v double, station_id string")
    rows = {r["station_id"]: r for r in union_readings(a, b).collect()}
    assert rows["s"]["v"] is None and rows["t"]["u"] is None and rows["t"]["v"] == 2.0


def test_unit_edge_cases(spark):
    df = spark.createDataFrame([(20.0, 50.0), (20.0, 100.0), (20.0, 0.0)], "t double, rh double")
    out = df.select(dew_point_magnus("t", "rh").alias("m"), dew_point_linear("t", "rh").alias("l")).collect()
    assert out[0]["m"] == pytest.approx(9.2543, abs=1e-4) and out[1]["m"] == pytest.approx(20.0)
    assert out[2]["m"] is None and [r["l"] for r in out] == [10.0, 20.0, 0.0]
    pts = spark.createDataFrame([(0.0,), (22.4,), (22.5,), (337.5,), (360.0,)], "a double")
    assert [r[0] for r in pts.select(compass_point("a")).collect()] == ["N", "N", "NE", "N", "N"]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, seq long, azimuth_deg double, "
                                       "speed_2d double, speed_3d double").withColumn("date", F.to_date("ts"))


def test_centered_rose(spark):
    t = dt.datetime(2024, 1, 1)
    azs = [0.0, 11.0, 11.25, 350.0, 90.0, 180.0, 270.0, 45.0, 200.0, 300.0]
    df = _readings(spark, [("s", t + dt.timedelta(seconds=i), i, az, 5.0, 5.0) for i, az in enumerate(azs)])
    cells = {r["sector"]: 0 for r in wind.wind_rose(df, centered=True).collect()}
    counts = {}
    for r in wind.wind_rose(df, centered=True).collect():
        counts[r["sector"]] = counts.get(r["sector"], 0) + r["n"]
    assert counts[0] == 3 and counts[1] == 1 and len(cells) == 16


def test_missing_days_of_a_month(spark):
    rows = spark.createDataFrame([("s", "2024_10_03_weather_station_data.csv"), ("s", "2024_10_05_weather_station_data.csv")],
                                 "station_id string, source_file string")
    days = sorted(r["day"].day for r in coverage.missing_days(rows, month="2024-10").collect())
    assert len(days) == 29 and 3 not in days and 5 not in days


def test_tail_view_cuts_to_seconds(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 1, 31250)
    df = spark.createDataFrame([("s", t, 101325.0, 20.0, 50.0, 10.0)],
                               "station_id string, ts timestamp_ntz, press_pa double, temp_c double, hum_rh double, speed_3d double")
    row = selection.display_readings(df, whole_seconds=True).first()
    assert row["ts"] == dt.datetime(2024, 1, 1, 0, 0, 1) and row["temp_f"] == 68.0 and row["speed_3d_mph"] == 22.37


def test_daily_summary_document_parses(spark, sf001):
    from anemolog.plans import jobs

    docs = rollups.daily_summary_documents(rollups.daily_summary(jobs.merged(spark, sf001)))
    parsed = docs.select(F.from_json("summary", "total_records long, sample_hour struct<hour int>").alias("j")).collect()
    assert parsed and all(r["j"]["total_records"] > 0 for r in parsed)
