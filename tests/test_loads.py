"""Loads, their audit, range rules and storm episodes against SQL and plain Python. Made-up rows are for the tests only."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from anemolog.operators import episodes, validity
from anemolog.operators.ordering import index_by_time
from anemolog.plans import jobs, range_report
from anemolog.schema import CSV_HEADER_LINE, READINGS_COLUMNS
from anemolog.sources import store
from anemolog.sources.tables import load_table
from tests.compare import assert_same, duckdb_frame

CASES = [
    ("load_audit", store.LOAD_AUDIT_SQL, ["file_id"]),
    ("nightly_load", store.NIGHTLY_LOAD_SQL, ["file_id"]),
    ("export_landed_days", store.EXPORT_LANDED_DAYS_SQL, ["station_id"]),
    ("invalid_readings", validity.INVALID_READINGS_SQL, None),
    ("strong_wind_episodes", episodes.STRONG_WIND_EPISODES_SQL, ["station_id", "start_ts"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, name, sql, key, folder):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), duckdb_frame(tables, sql), key)


FILES = "file_id bigint, path string, station_id string, size_bytes bigint, modified_at timestamp_ntz"


def landed(spark, station, day, times):
    """One made-up daily file with a good line at each time."""
    name = f"{day:%Y_%m_%d}_weather_station_data.csv"
    files = spark.createDataFrame([(-1, f"/landing/{station}/{name}", station, 1, dt.datetime(2024, 12, 1))], FILES)
    lines = [(-1, k + 2, f"{t},1,1,1,1,1,1,1,1,1,1,1,0") for k, t in enumerate(times)]
    return files, spark.createDataFrame(lines, "file_id bigint, line_no bigint, text string"), name


def test_large_file_ids_get_sequence_numbers_of_their_own(spark):
    files, lines, _ = landed(spark, "a", dt.date(2024, 11, 30), ["2024-11-30 00:00:00", "2024-11-30 00:00:01"])
    ids = [5, 1 << 31, 200_000_000_000]
    each = F.explode(F.array(*map(F.lit, ids))).alias("file_id")
    rows = store.new_rows(files.select(each, *files.columns[1:]), lines.select(each, *lines.columns[1:])).orderBy("seq").collect()
    assert len({r["seq"] for r in rows}) == 6 and [r["ts"].second for r in rows] == [0, 1] * 3


@pytest.mark.parametrize("job", [
    jobs.ingest_daily_files, jobs.nightly_load, range_report.range_report,
])
def test_jobs_take_large_file_ids(spark, sf0001, scratch, job):
    load_table(spark, sf0001, "readings").write.parquet(f"{scratch}/readings.parquet")
    for name in ("landed_files", "feed_lines"):
        load_table(spark, sf0001, name).withColumn("file_id", F.col("file_id") + (1 << 31)).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == job(spark, sf0001).count() > 0


def test_file_ids_of_any_size_get_sequence_numbers(spark):
    # Made-up lines of files whose ids leave no room for line numbers.
    ids = [7, 1 << 38, 10 ** 15, (1 << 63) - 1, -4]
    files = spark.createDataFrame([(i, f"/landing/s{k}/2024_11_27_weather_station_data.csv", f"s{k}", dt.datetime(2024, 11, 28)) for k, i in enumerate(ids)],
                                  "file_id bigint, path string, station_id string, modified_at timestamp_ntz")
    lines = spark.createDataFrame([(i, n, f"2024-11-27 00:00:0{n}") for i in ids for n in (1, 2)], "file_id bigint, line_no bigint, text string")
    got = store.new_rows(files, lines).orderBy("station_id", "ts").collect()
    assert len({r["seq"] for r in got}) == 10 and all(a["seq"] + 1 == b["seq"] for a, b in zip(got[::2], got[1::2]))


@pytest.mark.parametrize("nightly", [True, False])
def test_reload_removes_rows_past_midnight(spark, sf0001, nightly):
    table = jobs._scratch_table(spark, sf0001)
    before = spark.table(table).count()
    station = spark.table(table).first()["station_id"]
    day = dt.date(2025, 3, 1)
    files, lines, name = landed(spark, station, day, ["2025-03-01 23:59:59", "2025-03-02 00:00:00", "2025-03-02 00:00:01"])
    shorter = landed(spark, station, day, ["2025-03-01 23:59:58"])
    other = landed(spark, station, day + dt.timedelta(days=1), ["2025-03-02 08:00:00"])

    def load(files, lines, _):
        if nightly:
            return store.load_files(spark, table, files, lines, "2025-03-01", "2025-03-02")[0].first()
        return store.load_days(spark, table, files, lines)

    load(files, lines, name)
    load(*other)
    # Loading the next day by file keeps what this run logged past midnight; loading whole days replaces it.
    assert spark.table(table).count() == before + (4 if nightly else 2)
    report = load(*shorter)
    assert spark.table(table).where(F.col("source_file") == name).select("ts").collect() == [(dt.datetime(2025, 3, 1, 23, 59, 58),)]
    assert spark.table(table).count() == before + 2
    if nightly:
        assert (report["replaced_rows"], report["loaded_rows"]) == (3, 1)
        again = load(*shorter)
        assert again["replaced_rows"] == again["loaded_rows"] == 1


def test_load_range():
    day = dt.date
    assert store.load_range(today="2024-12-01") == (day(2024, 11, 29), day(2024, 12, 1))
    assert store.load_range("2024-11-05") == (day(2024, 11, 5), day(2024, 11, 5))
    assert store.load_range("2024-11-05", "2024-11-07") == (day(2024, 11, 5), day(2024, 11, 7))
    with pytest.raises(ValueError):
        store.load_range(None, "2024-11-07")


def test_every_row_is_valid_or_invalid(spark, odd_dir, scratch):
    readings = load_table(spark, odd_dir, "readings")
    valid, invalid = validity.write_checked(readings, f"{scratch}/checked")
    assert valid.columns == readings.columns == READINGS_COLUMNS
    assert valid.count() + invalid.count() == readings.count()
    assert valid.select(F.size(validity.broken_rules()).alias("n")).where("n > 0").count() == 0


def test_rows_are_set_aside_without_sorting_them(spark, odd_dir, scratch, monkeypatch):
    writers = []
    partition_by = DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *cols: writers.append(
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) or partition_by(self, *cols))
    validity.write_checked(load_table(spark, odd_dir, "readings"), f"{scratch}/unsorted")
    assert writers == ["2"] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_rules_take_limits_and_missing_values_as_valid(spark):
    values = [(0.0, []), (360.0, []), (-0.001, ["azimuth"]), (math.inf, ["azimuth"]), (math.nan, []), (None, [])]
    rows = spark.createDataFrame([(v,) for v, _ in values], "azimuth_deg double")
    got = rows.select(validity.broken_rules(validity.RANGE_RULES[:1]).alias("r")).collect()
    assert [r["r"] for r in got] == [reasons for _, reasons in values]


def test_episodes_cross_bucket_borders(spark):
    rng = random.Random(3)
    start, rows, level, ts = dt.datetime(2024, 10, 1, 23, 50), [], 9.0, dt.datetime(2024, 10, 1, 23, 50)
    for k in range(900):
        level = min(14.0, max(7.0, level + rng.uniform(-1, 1.02)))
        ts += dt.timedelta(minutes=31) if rng.random() < 0.01 else dt.timedelta(seconds=1)
        rows.append(("a", k, ts, ts.date(), None if rng.random() < 0.002 else level, rng.choice([0.0, None, 99000.0 + k])))
    assert rows[0][2] > start
    frame = spark.createDataFrame(rows, "station_id string, seq bigint, ts timestamp_ntz, date date, speed_3d double, press_pa double")
    expected, before = [], None
    for k, (_, _, ts, _, speed, press) in enumerate(rows):
        frame_speeds = [r[4] for r in rows[k - 3:k + 1]] if k >= 3 else [None]
        mean = None if None in frame_speeds else round(sum(frame_speeds) / 4, 6)
        if mean is not None and mean >= 10:
            if before is None or ts - before > dt.timedelta(minutes=30):
                expected.append(["a", ts, ts, 0, mean, speed, None])
            e = expected[-1]
            pressures = [p for p in (e[6], press) if p]
            expected[-1] = ["a", e[1], ts, e[3] + 1, max(e[4], mean), max(e[5], speed), min(pressures, default=None)]
            before = ts
        else:
            before = None
    got = episodes.strong_wind_episodes(index_by_time(frame), n=4, bucket_rows=16).orderBy("start_ts").collect()
    assert len(expected) > 5 and max(e[3] for e in expected) > 40
    assert [list(r) for r in got] == expected


def test_each_station_gets_one_export_with_one_header(spark, sf0001, scratch):
    files, lines = load_table(spark, sf0001, "landed_files"), load_table(spark, sf0001, "feed_lines")
    report = store.export_landed_days(files, lines, f"{scratch}/out", "2024-11-25", "2024-12-01").collect()
    assert report
    for r in report:
        folder = f"{scratch}/out/station_id={r['station_id']}"
        if r["n_rows"]:
            assert [name for name in os.listdir(folder) if not name.startswith(".")] == [r["file_name"]]
            with open(f"{folder}/{r['file_name']}") as export:
                text = export.read().splitlines()
            assert text[0] == CSV_HEADER_LINE and CSV_HEADER_LINE not in text[1:] and len(text) == r["n_rows"] + 1
    with pytest.raises(ValueError):
        store.export_landed_days(files, lines, f"{scratch}/none", "1999-01-01")


def test_a_filter_on_good_lines_splits_each_line_a_few_times(spark, sf0001):
    good = jobs.read_daily_csv(spark, sf0001)
    filters = [line for line in good._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and max(line.count("split(") for line in filters) <= 4
