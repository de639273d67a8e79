"""Windows over dense readings: exact after any history, and equal to SQL."""

import datetime as dt

import pytest

from anemolog.operators import rolling
from anemolog.operators.ordering import index_by_time
from anemolog.plans import jobs
from tests.compare import assert_same, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_dense_windows_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.dense_day_windows(spark, tables), duckdb_frame(tables, rolling.DENSE_DAY_WINDOWS_SQL), ["station_id", "ts"])


@pytest.mark.parametrize("bucket_rows", [1 << 20, 37])
def test_equal_speeds_after_a_storm_give_exactly_one(spark, bucket_rows):
    # Made-up speeds for the test: a storm of uneven speeds, then a steady breeze with one dropout.
    speeds = [40.1 + k / 7 for k in range(75)] + [0.1] * 60 + [None] + [3.3] * 40
    start = dt.datetime(2024, 10, 1)
    rows = [("a", k, start + dt.timedelta(seconds=k), start.date(), v) for k, v in enumerate(speeds)]
    frame = spark.createDataFrame(rows, "station_id string, seq bigint, ts timestamp_ntz, date date, speed_3d double")
    got = [r["gust_factor"] for r in rolling.gust_factors(index_by_time(frame), 20, bucket_rows=bucket_rows).orderBy("ts").collect()]
    for k, value in enumerate(got):
        last = speeds[max(0, k - 19):k + 1]
        if len(last) < 20 or None in last:
            assert value is None
        elif len(set(last)) == 1:
            assert value == 1.0
        else:
            assert value == pytest.approx(speeds[k] / (sum(last) / 20), rel=1e-12)
