"""The live monitor alerts silent stations with a cooldown, on a short clock."""

import datetime as dt
import os
import time

from anemolog.streaming import alerts


def test_live_monitor_alerts_and_cools_down(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    now = alerts._wall_clock("UTC")
    # Made-up readings for the test: one fresh station, one long silent.
    rows = [("fresh", now), ("silent", now - dt.timedelta(hours=5))]
    spark.createDataFrame(rows, "station_id string, ts timestamp_ntz").write.parquet(os.path.join(src, "a"))
    stream = spark.readStream.schema("station_id string, ts timestamp_ntz").parquet(os.path.join(src, "a"))
    out = alerts.stale_monitor(stream, check_every_s=1, max_age_s=30, cooldown_s=4, zone="UTC")
    query = (out.writeStream.format("memory").queryName("live_alerts").outputMode("append")
             .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(processingTime="500 milliseconds").start())
    try:
        time.sleep(20)
    finally:
        query.stop()
    got = spark.sql("SELECT * FROM live_alerts").collect()
    silent = sorted(r["check_time"] for r in got if r["station_id"] == "silent")
    assert silent, "the silent station should alert"
    # An alert always means the latest reading was older than the age limit.
    assert all((r["check_time"] - r["latest_ts"]).total_seconds() > 30 for r in got)
    for station in {r["station_id"] for r in got}:
        times = sorted(r["check_time"] for r in got if r["station_id"] == station)
        assert all((b - a).total_seconds() >= 4 for a, b in zip(times, times[1:]))


def test_registry_heartbeat_names_active_stations(spark, scratch):
    stations = spark.createDataFrame([("a", True), ("b", False), ("c", True)], "station_id string, active boolean")
    beats = alerts.registry_heartbeat(stations, rate_rows_per_s=5)
    assert beats.isStreaming and beats.columns == ["station_id", "ts"]
    query = (beats.writeStream.format("memory").queryName("beats").option(
        "checkpointLocation", os.path.join(scratch, "ck-beats")).trigger(processingTime="500 milliseconds").start())
    try:
        time.sleep(8)
    finally:
        query.stop()
    names = {r["station_id"] for r in spark.sql("SELECT station_id FROM beats").collect()}
    assert names == {"a", "c"}
