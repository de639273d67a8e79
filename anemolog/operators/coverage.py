"""Coverage and quality of stored readings: extents, days present and gaps.

Every result here is per station and per calendar day at most, so the
tables these operators build are bounded by stations x days, never by the
number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemolog.operators.merge import MERGED_READINGS_CTE
from anemolog.schema import PHYSICAL

KEYS = ["station_id"]


def file_day(source_file: str | Column = "source_file") -> Column:
    """Date in a daily file name ``YYYY_MM_DD_...``; NULL when it is not a real date."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    stamp = F.regexp_extract(c, r"^(\d{4}_\d{2}_\d{2})", 1)
    return F.when(stamp != "", F.try_to_date(stamp, "yyyy_MM_dd"))


def seconds_between(a: Column, b: Column) -> Column:
    """b - a in seconds, with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", a, b) / F.lit(1_000_000.0)


def time_extent(readings: DataFrame) -> DataFrame:
    """First and last reading time per station and the span between them."""
    return readings.groupBy("station_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).select(
        "station_id", "first_ts", "last_ts", seconds_between(F.col("first_ts"), F.col("last_ts")).alias("duration_seconds")
    )


def available_days(readings: DataFrame) -> DataFrame:
    """Distinct (station, day) where day comes from the daily file name of stored rows."""
    return readings.select("station_id", file_day().alias("day")).where(F.col("day").isNotNull()).distinct()


def missing_days(readings: DataFrame, month: str | None = None) -> DataFrame:
    """Days without a file strictly between each station's first and last file day.

    With ``month`` ('YYYY-MM'), every day of that month without a file, for
    each station with any file.
    """
    days = available_days(readings)
    if month is not None:
        first = F.to_date(F.lit(f"{month}-01"))
        stations = days.select("station_id").distinct()
        calendar = stations.select("station_id", F.explode(F.sequence(first, F.last_day(first))).alias("day"))
        return calendar.join(days, ["station_id", "day"], "left_anti")
    spans = days.groupBy("station_id").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).where(
        F.col("_lo") < F.col("_hi")
    )
    inner = spans.where(F.date_add("_lo", 1) <= F.date_sub("_hi", 1)).select(
        "station_id", F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("day")
    )
    return inner.join(days, ["station_id", "day"], "left_anti")


def gap_report(readings: DataFrame, long_run: int = 7) -> DataFrame:
    """Runs of days without rows: a run longer than ``long_run`` days is one range, shorter runs are listed per day."""
    days = readings.select("station_id", F.to_date("ts").alias("day")).distinct()
    spans = days.groupBy("station_id").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).where(
        F.date_add("_lo", 1) <= F.date_sub("_hi", 1)
    )
    calendar = spans.select("station_id", F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("day"))
    empty = calendar.join(days, ["station_id", "day"], "left_anti")
    # Consecutive missing days share day - row_number; the table holds at
    # most one row per calendar day of each station.
    run_key = F.date_sub("day", F.row_number().over(Window.partitionBy("station_id").orderBy("day")).cast("int"))
    runs = empty.withColumn("_run", run_key).groupBy("station_id", "_run").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("gap_days")
    )
    long_runs = runs.where(F.col("gap_days") > long_run).select("station_id", "gap_start", "gap_end", "gap_days")
    short_days = runs.where(F.col("gap_days") <= long_run).select(
        "station_id", F.explode(F.sequence("gap_start", "gap_end")).alias("gap_start")
    ).select("station_id", "gap_start", F.col("gap_start").alias("gap_end"), F.lit(1).alias("gap_days"))
    return long_runs.unionByName(short_days)


def quality_report(readings: DataFrame) -> DataFrame:
    """Per station and day: rows, time extent and flagged error rows (readings with NaN already NULL)."""
    err = F.col("error_value")
    return readings.groupBy("station_id", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(err > 0).alias("error_rows"),
        F.count_if(err != 0).alias("nonzero_error_rows"),
    ).select(
        "station_id", "date", "rows", "first_ts", "last_ts",
        seconds_between(F.col("first_ts"), F.col("last_ts")).alias("duration_seconds"),
        "error_rows", "nonzero_error_rows",
    )


def column_stats(readings: DataFrame, measures=PHYSICAL) -> DataFrame:
    """Median, mean, min, max and range of each measure per station and day.

    One aggregate pass computes all statistics of all measures; only the
    small per-day result is reshaped into one row per measure. The exact
    median keeps the distinct values of one station-day.
    """
    aggs = []
    for m in measures:
        aggs += [
            F.count(m).alias(f"{m}__n"), F.median(m).alias(f"{m}__median"), F.avg(m).alias(f"{m}__mean"),
            F.min(m).alias(f"{m}__min"), F.max(m).alias(f"{m}__max"),
        ]
    per_day = readings.groupBy("station_id", F.to_date("ts").alias("date")).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("n"), F.col(f"{m}__median").alias("median"),
                 F.col(f"{m}__mean").alias("mean"), F.col(f"{m}__min").alias("min"), F.col(f"{m}__max").alias("max"))
        for m in measures
    ])
    return per_day.select("station_id", "date", F.explode(rows).alias("_s")).select(
        "station_id", "date", "_s.measure", "_s.n", "_s.median", "_s.mean", "_s.min", "_s.max",
        (F.col("_s.max") - F.col("_s.min")).alias("range"),
    )


# Named periods, in the order a question is matched against them.
PERIODS = ["today", "yesterday", "this week", "last week", "this month", "last month"]


def period_bounds(latest: Column) -> dict[str, tuple[Column, Column]]:
    """Inclusive day range of each named period, relative to the latest day with data."""
    month = F.trunc(latest, "month")
    return {
        "today": (latest, latest),
        "yesterday": (F.date_sub(latest, 1), F.date_sub(latest, 1)),
        "this week": (F.date_sub(latest, 6), latest),
        "last week": (F.date_sub(latest, 13), F.date_sub(latest, 7)),
        "this month": (month, F.last_day(latest)),
        "last month": (F.add_months(month, -1), F.date_sub(month, 1)),
    }


def filter_period(readings: DataFrame) -> DataFrame:
    """Days with data of each named period, per station (days from file names).

    'today' is the latest day with data and 'yesterday' the day before it,
    with or without data; the other periods keep only days with data.
    """
    days = available_days(readings)
    latest = days.groupBy("station_id").agg(F.max("day").alias("_latest"))
    bounds = period_bounds(F.col("_latest"))
    spec = F.array(*[F.struct(F.lit(p).alias("period"), lo.alias("lo"), hi.alias("hi")) for p, (lo, hi) in bounds.items()])
    periods = latest.select("station_id", "_latest", F.explode(spec).alias("_p")).select(
        "station_id", "_latest", "_p.period", "_p.lo", "_p.hi"
    )
    in_range = periods.join(days, "station_id").where(F.col("day").between(F.col("lo"), F.col("hi")))
    listed = in_range.groupBy("station_id", "period").agg(F.array_sort(F.collect_list("day")).alias("_days"))
    out = periods.join(listed, ["station_id", "period"], "left")
    days_col = (
        F.when(F.col("period") == "yesterday", F.array(F.date_sub("_latest", 1)))
        .otherwise(F.coalesce("_days", F.array().cast("array<date>")))
    )
    return out.select("station_id", "period", days_col.alias("days")).withColumn(
        "n_days", F.size("days").cast("int")
    )


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables.
FILE_DAYS_CTE = r"""
file_days AS (
  SELECT DISTINCT station_id,
    CAST(try_strptime(regexp_extract(source_file, '^(\d{4}_\d{2}_\d{2})', 1), '%Y_%m_%d') AS DATE) AS day
  FROM readings
  WHERE CAST(try_strptime(regexp_extract(source_file, '^(\d{4}_\d{2}_\d{2})', 1), '%Y_%m_%d') AS DATE) IS NOT NULL
)"""

TIME_EXTENT_SQL = """
SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM readings GROUP BY station_id"""

AVAILABLE_DAYS_SQL = "WITH" + FILE_DAYS_CTE + "\nSELECT station_id, day FROM file_days"

MISSING_DAYS_SQL = "WITH" + FILE_DAYS_CTE + """,
spans AS (SELECT station_id, min(day) AS lo, max(day) AS hi FROM file_days GROUP BY station_id HAVING count(*) >= 2),
cal AS (SELECT station_id, lo + CAST(unnest(range(1, hi - lo)) AS INTEGER) AS day FROM spans)
SELECT station_id, day FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM file_days d WHERE d.station_id = c.station_id AND d.day = c.day)"""

GAP_REPORT_SQL = """
WITH days AS (SELECT DISTINCT station_id, CAST(ts AS DATE) AS day FROM readings),
spans AS (SELECT station_id, min(day) AS lo, max(day) AS hi FROM days GROUP BY station_id),
cal AS (SELECT station_id, lo + CAST(unnest(range(1, hi - lo)) AS INTEGER) AS day FROM spans),
empty AS (SELECT * FROM cal c WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.station_id = c.station_id AND d.day = c.day)),
runs AS (SELECT station_id, day, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS grp FROM empty),
sized AS (SELECT *, count(*) OVER (PARTITION BY station_id, grp) AS len FROM runs)
SELECT station_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
FROM sized WHERE len > 7 GROUP BY station_id, grp
UNION ALL
SELECT station_id, day, day, 1 FROM sized WHERE len <= 7"""

QUALITY_REPORT_SQL = "WITH" + MERGED_READINGS_CTE + """
SELECT station_id, CAST(ts AS DATE) AS date, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
  count(*) FILTER (WHERE error_value > 0) AS error_rows,
  count(*) FILTER (WHERE error_value <> 0) AS nonzero_error_rows
FROM src GROUP BY 1, 2"""

COLUMN_STATS_SQL = "WITH" + MERGED_READINGS_CTE + """,
long AS (
  SELECT * FROM (SELECT station_id, CAST(ts AS DATE) AS date, u, v, w, speed_2d, speed_3d, azimuth_deg,
    elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c FROM src) UNPIVOT INCLUDE NULLS (x FOR measure IN (u, v, w, speed_2d, speed_3d, azimuth_deg, elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c))
)
SELECT station_id, date, measure, count(x) AS n, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
  min(x) AS min, max(x) AS max, max(x) - min(x) AS range
FROM long GROUP BY 1, 2, 3"""

FILTER_PERIOD_SQL = "WITH" + FILE_DAYS_CTE + """,
latest AS (SELECT station_id, max(day) AS l FROM file_days GROUP BY station_id),
p AS (
  SELECT station_id, 'today' AS period, l AS lo, l AS hi, l FROM latest UNION ALL
  SELECT station_id, 'yesterday', l - 1, l - 1, l FROM latest UNION ALL
  SELECT station_id, 'this week', l - 6, l, l FROM latest UNION ALL
  SELECT station_id, 'last week', l - 13, l - 7, l FROM latest UNION ALL
  SELECT station_id, 'this month', CAST(date_trunc('month', l) AS DATE), last_day(l), l FROM latest UNION ALL
  SELECT station_id, 'last month', CAST(date_trunc('month', l) - INTERVAL 1 MONTH AS DATE),
    CAST(date_trunc('month', l) AS DATE) - 1, l FROM latest
),
listed AS (
  SELECT p.station_id, p.period, p.l,
    list_sort(list(d.day) FILTER (WHERE d.day IS NOT NULL)) AS days
  FROM p LEFT JOIN file_days d ON d.station_id = p.station_id AND d.day BETWEEN p.lo AND p.hi
  GROUP BY p.station_id, p.period, p.l
)
SELECT station_id, period,
  CASE WHEN period = 'yesterday' THEN [l - 1] ELSE coalesce(days, []) END AS days,
  CAST(len(CASE WHEN period = 'yesterday' THEN [l - 1] ELSE coalesce(days, []) END) AS INTEGER) AS n_days
FROM listed"""
