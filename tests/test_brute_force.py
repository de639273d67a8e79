"""Queries without equivalent SQL, checked against straightforward Python versions."""

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from anemolog.operators import monitoring, ordering, rolling
from anemolog.operators.coverage import PERIODS
from anemolog.plans import jobs
from anemolog.sources.tables import load_table


def _file_days(readings: pd.DataFrame) -> dict:
    days = {}
    for sid, name in readings[["station_id", "source_file"]].drop_duplicates().itertuples(index=False):
        m = re.match(r"^(\d{4})_(\d{2})_(\d{2})", name)
        if not m:
            continue
        try:
            day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            continue
        days.setdefault(sid, set()).add(day)
    return days


def _month_bounds(day: dt.date, back: int):
    first = day.replace(day=1)
    for _ in range(back):
        first = (first - dt.timedelta(days=1)).replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def _resolve(text: str, days: set) -> list:
    if not days:
        return []
    latest = max(days)
    lowered = text.lower()
    ranges = {
        "today": (latest, latest), "yesterday": None,
        "this week": (latest - dt.timedelta(days=6), latest),
        "last week": (latest - dt.timedelta(days=13), latest - dt.timedelta(days=7)),
        "this month": _month_bounds(latest, 0), "last month": _month_bounds(latest, 1),
    }
    for period in PERIODS:
        if period in lowered:
            if period == "yesterday":
                return [latest - dt.timedelta(days=1)]
            lo, hi = ranges[period]
            found = sorted(d for d in days if lo <= d <= hi)
            if found:
                return found
    mentions = []
    for m in re.finditer(r"(\d{4})-(\d{2})-(\d{2})|(\d{4})_(\d{2})_(\d{2})", lowered):
        parts = [g for g in m.groups() if g is not None]
        try:
            day = dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
        except ValueError:
            continue
        if day in days:
            mentions.append(day)
    if not mentions:
        return []
    lo, hi = mentions[0], mentions[-1]
    return sorted(d for d in days if lo <= d <= hi)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_question_context_matches_python(spark, sf001, odd_dir, folder):
    tables = odd_dir if folder == "odd" else sf001
    readings = load_table(spark, tables, "readings").select("station_id", "source_file").distinct().toPandas()
    per_station = _file_days(readings)
    everything = set().union(*per_station.values()) if per_station else set()
    questions = load_table(spark, tables, "questions").toPandas()
    got = {r["question_id"]: list(r["days"]) for r in jobs.question_context(spark, tables).collect()}
    assert len(got) == len(questions)
    for q in questions.itertuples(index=False):
        scope = everything if q.station_id is None else per_station.get(q.station_id, set())
        assert got[q.question_id] == _resolve(q.text, scope), q.text


def _ks_statistic(values: np.ndarray) -> float:
    x = np.sort(values)
    n = len(x)
    cdf = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in x])
    upper = np.arange(1, n + 1) / n - cdf
    lower = cdf - np.arange(0, n) / n
    return float(max(upper.max(), lower.max()))


def test_ks_normal_statistic_matches_python(spark, sf001):
    merged = jobs.merged(spark, sf001).select("station_id", "speed_3d").toPandas().dropna()
    got = {r["station_id"]: r for r in jobs.ks_normal(spark, sf001).collect()}
    for sid, g in merged.groupby("station_id"):
        assert got[sid]["n"] == len(g)
        assert got[sid]["statistic"] == pytest.approx(_ks_statistic(g["speed_3d"].to_numpy()), abs=1e-6)


def _replay(readings: pd.DataFrame, stations, start, end, every=180, max_age=1800, cooldown=900):
    alerts = []
    for sid in stations:
        times = np.sort(readings.loc[readings.station_id == sid, "ts"].to_numpy())
        last_alert = None
        check = start
        while check <= end:
            pos = np.searchsorted(times, np.datetime64(check), side="right")
            latest = pd.Timestamp(times[pos - 1]).to_pydatetime() if pos else None
            stale = latest is None or (check - latest).total_seconds() > max_age
            if stale and (last_alert is None or (check - last_alert).total_seconds() >= cooldown):
                alerts.append((sid, check, latest))
                last_alert = check
            check += dt.timedelta(seconds=every)
    return sorted(alerts, key=lambda a: (a[0], a[1]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_alerts_match_replay(spark, sf001, odd_dir, folder):
    tables = odd_dir if folder == "odd" else sf001
    readings = load_table(spark, tables, "readings").select("station_id", "ts").toPandas()
    stations = [r[0] for r in load_table(spark, tables, "stations").where("active").select("station_id").collect()]
    start, end = dt.datetime(2024, 11, 20), dt.datetime(2024, 11, 27)
    expected = _replay(readings, stations, start, end)
    got = sorted(((r[0], r[1], r[2]) for r in jobs.stale_alerts(spark, tables).collect()), key=lambda a: (a[0], a[1]))
    assert got == expected


def test_stale_alert_cooldown_worked_case(spark):
    stations = spark.createDataFrame([("s",)], "station_id string")
    readings = spark.createDataFrame([("s", dt.datetime(2024, 1, 1, 0, 0))], "station_id string, ts timestamp_ntz")
    alerts = monitoring.stale_alerts(readings, stations, "2024-01-01 00:00:00", "2024-01-01 01:06:00").collect()
    assert [a["check_time"].minute + 60 * a["check_time"].hour for a in alerts] == [33, 48, 63]


def test_speed_quantiles_within_rank_tolerance(spark, sf001):
    merged = jobs.merged(spark, sf001).select("station_id", "speed_3d").toPandas().dropna()
    got = jobs.speed_quantiles_approx(spark, sf001).collect()
    for r in got:
        values = np.sort(merged.loc[merged.station_id == r["station_id"], "speed_3d"].to_numpy())
        n = len(values)
        ranks = np.nonzero(values == r["value"])[0] + 1
        assert ranks.size and np.min(np.abs(ranks - r["q"] * n)) <= 0.01 * n


def test_bucketed_row_frames_equal_plain_windows(spark, sf001):
    indexed = jobs.indexed(spark, sf001)
    small = rolling.over_row_frames(
        indexed, lambda w: {"g": rolling.full_frame(F.col("speed_3d"), w, 10, F.stddev_samp),
                            "p": F.col("press_pa") - F.lag("press_pa", 1).over(w)}, 9, bucket_rows=37)
    plain_w = Window.partitionBy("station_id").orderBy("idx")
    plain = indexed.select("station_id", "idx",
                           rolling.full_frame(F.col("speed_3d"), plain_w, 10, F.stddev_samp).alias("g"),
                           (F.col("press_pa") - F.lag("press_pa", 1).over(plain_w)).alias("p"))
    a = {(r[0], r[1]): (r[2], r[3]) for r in small.select("station_id", "idx", "g", "p").collect()}
    b = {(r[0], r[1]): (r[2], r[3]) for r in plain.collect()}
    assert a.keys() == b.keys()
    for k, (g, p) in b.items():
        assert (a[k][0] is None and g is None) or a[k][0] == pytest.approx(g, rel=1e-9)
        assert a[k][1] == p or (a[k][1] is None and p is None)


def test_positions_match_a_plain_row_number(spark, sf001):
    merged = jobs.merged(spark, sf001)
    ours = {(r[0], r[1]): r[2] for r in ordering.index_by_time(merged).select("station_id", "ts", "idx").collect()}
    plain = merged.select("station_id", "ts", (F.row_number().over(
        Window.partitionBy("station_id").orderBy("ts", "seq")) - 1).alias("idx"))
    assert ours == {(r[0], r[1]): r[2] for r in plain.collect()}


def test_wind_rose_shares_sum_to_100(spark, sf001):
    totals = jobs.wind_rose(spark, sf001).groupBy("station_id").agg(F.sum("pct").alias("t")).collect()
    assert totals and all(r["t"] == pytest.approx(100.0) for r in totals)


def test_filter_dates_rejects_reversed_range(spark, sf001):
    with pytest.raises(ValueError):
        jobs.filter_dates(spark, sf001, "2024-10-15", "2024-10-01")


def test_gust_on_a_worked_case(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("s", base, 1, 9.0 / 2.23694), ("s", base + dt.timedelta(seconds=179), 2, 1.0 / 2.23694),
            ("s", base + dt.timedelta(seconds=180), 3, 2.0 / 2.23694)]
    df = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, seq long, speed_2d double")
    got = [r["gust_mph"] for r in rolling.rolling_gust(df).orderBy("ts").collect()]
    assert got == pytest.approx([9.0, 9.0, 2.0])


def test_question_summaries_follow_resolved_days(spark, sf001):
    out = {r["question_id"]: r for r in jobs.question_summaries(spark, sf001).collect()}
    ctx = {r["question_id"]: r for r in jobs.question_context(spark, sf001).collect()}
    assert out.keys() == ctx.keys()
    for qid, row in out.items():
        if ctx[qid]["n_days"] == 0:
            assert row["n_records"] == 0 and row["context"] == ""
        lines = [line for line in row["context"].split("\n") if line]
        dates = [line[9:19] for line in lines]
        assert dates == sorted(dates) and len(lines) == row["n_records"]
