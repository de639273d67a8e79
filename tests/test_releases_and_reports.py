"""Neighbour checks, the open data release, stored components and the report of landed days."""

import datetime as dt
import json

import pytest

from anemolog.operators import neighbours, ordering, selection, wind
from anemolog.plans import jobs, open_data, range_report
from anemolog.sources import store
from anemolog.sources.tables import load_table


def test_stations_at_one_place_are_ranked_by_id(spark):
    rows = [("c", 10.0, 179.9), ("a", 10.0, -179.9), ("b", 10.0, -179.9), ("d", 10.0, 179.0), ("e", -80.0, 0.0)]
    pairs = neighbours.nearest_stations(spark.createDataFrame(rows, "station_id string, latitude double, longitude double"), 2, at_once=2).collect()
    near = {s: [p.neighbour_id for p in pairs if p.station_id == s] for s, *_ in rows}
    assert near["c"] == ["a", "b"] and near["a"] == ["b", "c"] and near["d"] == ["c", "a"]
    alone = spark.createDataFrame(rows[:1], "station_id string, latitude double, longitude double")
    assert neighbours.nearest_stations(alone).count() == 0 and neighbours.nearest_stations(alone.limit(0)).count() == 0


def test_clock_changes_keep_the_offset_before_them(spark):
    times = ["2024-03-10 01:59:00", "2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-11-03 02:00:00"]
    merged = spark.createDataFrame([("s", dt.datetime.fromisoformat(t)) for t in times], "station_id string, ts timestamp_ntz")
    merged = merged.selectExpr("*", *[f"CAST(1 AS double) AS {m}" for m in open_data.PHYSICAL], "CAST(NULL AS double) AS error_value")
    stations = spark.createDataFrame([], "station_id string, time_zone string, latitude double, longitude double, elevation_m double")
    utc = [str(r.ts_utc) for r in open_data.release_rows(merged, stations).orderBy("ts").collect()]
    assert utc == ["2024-03-10 06:59:00", "2024-03-10 07:30:00", "2024-11-03 05:30:00", "2024-11-03 07:00:00"]


def test_release_lies_in_folders_with_a_dictionary(spark, sf0001, scratch):
    rows = open_data.release_rows(jobs.merged(spark, sf0001), load_table(spark, sf0001, "stations"))
    back = open_data.write_release(rows, f"{scratch}/release")
    assert all("/station=" in path and "/utc_day=" in path for path in back.inputFiles())
    described = spark.read.option("header", True).csv(f"{scratch}/release/dictionary").collect()
    assert [r.column for r in described] == back.columns
    assert {r.column: r.highest for r in described}["hum_rh"] == "100.0"


def test_report_agrees_with_its_operators(spark, sf0001):
    days = ("2024-11-26", "2024-11-30")
    files, lines = load_table(spark, sf0001, "landed_files"), load_table(spark, sf0001, "feed_lines")
    loaded = store.new_rows(files, lines)
    names = [f"{day:%Y_%m_%d}_weather_station_data.csv" for day in (dt.date(2024, 11, 26) + dt.timedelta(k) for k in range(5))]
    selected = ordering.index_by_time(jobs.merging.merge_readings(loaded.where(loaded.source_file.isin(names))))
    printed = range_report.range_report(spark, sf0001, *days).collect()
    assert {r.section for r in printed} == {"environment_series", "wind_rose", "wind_arrows", "direction_surface"}
    expected = {"environment_series": selection.environment_series(selected, report=True), "wind_rose": wind.wind_rose_fixed(selected)}
    for section, table in expected.items():
        assert sum(r.section == section for r in printed) == table.count() > 0
    shares = [json.loads(r.content) for r in printed if r.section == "wind_rose"]
    assert all(set(s) <= set(expected["wind_rose"].columns) for s in shares)
