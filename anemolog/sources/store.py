"""The stored readings table: partitioned writes, daily loads, deletes and CSV export.

The table is Parquet partitioned by ``date`` (calendar day of ``ts``) and
``station_id``, sorted by ``ts`` inside each file, so a day range of one
station reads only its folders and Parquet statistics skip row groups.
A station-day is the unit of replacement: loads overwrite exactly the
station-days they touch (dynamic partition overwrite) and deletes drop
whole partitions through the catalog.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemolog.functions.numeric import micros_of
from anemolog.operators.selection import check_range
from anemolog.schema import CSV_HEADER, MEASURES, READINGS_COLUMNS
from anemolog.session import checkpoint_root
from anemolog.sources import landed
from anemolog.sources.tables import clean_measures

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ["date", "station_id"]
# Column order of the stored table: data columns, then partition columns.
TABLE_COLUMNS = [c for c in READINGS_COLUMNS if c != "station_id"] + PARTITION_COLUMNS

# Sequence numbers of loaded lines: a fixed high range keyed by file and
# line, so reloading a file yields the same numbers and replaces them.
# A day has 2.8 million lines at 32 Hz. The range has room for file ids below 2^38; a
# file with another id takes the place that the hash of its id gives.
LANDED_SEQ_BASE = 1 << 62
LINES_PER_FILE = 1 << 24
FILE_PLACES = 1 << 38


@contextlib.contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Overwrite only the partitions a write produces rows for, then restore the setting."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def as_table_rows(readings: DataFrame) -> DataFrame:
    """Readings in table column order, with the ``date`` partition column."""
    return clean_measures(readings).withColumn("date", F.to_date("ts")).select(*TABLE_COLUMNS)


def create_readings_table(spark: SparkSession, name: str, readings: DataFrame) -> None:
    """Create the partitioned readings table ``name`` in the warehouse from ``readings``.

    Spark manages its files, so dropping a partition also removes the rows from storage.
    """
    rows = as_table_rows(readings).repartition(*PARTITION_COLUMNS).sortWithinPartitions("ts", "seq")
    rows.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).format("parquet").saveAsTable(name)


def drop_station_days(spark: SparkSession, table: str, station_days: DataFrame, at_once: int = 500) -> None:
    """Drop the partitions (date, station_id) of ``table`` that ``station_days`` lists, many with each statement."""
    _drop_partitions(spark, table, station_days.select("date", "station_id").distinct().collect(), at_once)


def _drop_partitions(spark: SparkSession, table: str, station_days: list[Row], at_once: int = 500) -> None:
    parts = [f"PARTITION (date='{r['date']}', station_id='" + r["station_id"].replace("\\", "\\\\").replace("'", "\\'") + "')"
             for r in station_days]
    for start in range(0, len(parts), at_once):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(parts[start:start + at_once]))


def new_rows(landed_files: DataFrame, feed_lines: DataFrame, loaded_at=None) -> DataFrame:
    """Good landed lines as stored rows.

    ``seq`` is fixed by (file_id, line_no), so it increases with the line
    and a reload of the same file yields the same numbers. ``loaded_at``
    defaults to the file's modification time, which keeps reloads equal.
    """
    good = landed.read_daily_csv(landed_files, feed_lines)
    files = landed.daily_files(landed_files).select("file_id", "name", "modified_at")
    place = F.when(F.col("file_id").between(0, FILE_PLACES - 1), F.col("file_id")).otherwise(F.pmod(F.xxhash64("file_id"), F.lit(FILE_PLACES)))
    stamp = F.lit(str(loaded_at)).cast("timestamp_ntz") if loaded_at is not None else F.col("modified_at")
    return good.join(files, "file_id").select(
        "station_id", F.col("name").alias("source_file"),
        (F.lit(LANDED_SEQ_BASE) + place * F.lit(LINES_PER_FILE) + F.col("line_no")).alias("seq"),
        "ts", stamp.alias("loaded_at"), *MEASURES, "file_date",
    )


def apply_load(stored: DataFrame, incoming: DataFrame, whole_days: bool = True) -> DataFrame:
    """The whole table after loading ``incoming`` rows (from ``new_rows``).

    A file with incoming rows replaces all stored rows of its station that came from a
    file of that name, whatever day they fall on, and with ``whole_days`` also those
    of its own day that came from elsewhere. All other rows stay, duplicates included.
    """
    kept = stored.join(incoming.select("station_id", "source_file").distinct(), ["station_id", "source_file"], "left_anti")
    if whole_days:
        days = incoming.select("station_id", F.col("file_date").alias("_day")).distinct()
        kept = kept.withColumn("_day", F.to_date("ts")).join(days, ["station_id", "_day"], "left_anti")
    return clean_measures(kept).select(*READINGS_COLUMNS).unionByName(incoming.select(*READINGS_COLUMNS))


def _rewrite(spark: SparkSession, table: str, incoming: DataFrame, whole_days: bool) -> None:
    """Load ``incoming`` rows into ``table`` and rewrite only the partitions that change.

    Those are the station-days that incoming rows fall on or replace. Their new content is
    staged under the checkpoint root first (a table cannot be overwritten while it is read),
    then written with dynamic partition overwrite.
    """
    stored = spark.table(table)
    reloaded = stored.join(incoming.select("station_id", "source_file").distinct(), ["station_id", "source_file"], "left_semi")
    touched = incoming.select("station_id", F.to_date("ts").alias("date")).unionByName(reloaded.select("station_id", "date"))
    if whole_days:
        touched = touched.unionByName(incoming.select("station_id", F.col("file_date").alias("date")))
    affected = stored.join(touched.distinct(), ["station_id", "date"], "left_semi")
    affected_days = affected.select("station_id", "date").distinct()
    content = as_table_rows(apply_load(affected.drop("date"), incoming, whole_days))
    staging = scratch_path(spark, "load-staging")
    content.repartition(*PARTITION_COLUMNS).sortWithinPartitions("ts", "seq").write.parquet(staging)
    staged = spark.read.schema(stored.schema).parquet(staging)
    # An overwrite leaves partitions alone that get no rows; those that lost all of theirs are dropped.
    emptied = affected_days.join(staged.select("station_id", "date").distinct(), ["station_id", "date"], "left_anti").collect()
    with dynamic_overwrite(spark):
        staged.select(*TABLE_COLUMNS).write.mode("overwrite").insertInto(table)
    if emptied:
        drop_station_days(spark, table, spark.createDataFrame(emptied, affected_days.schema))


def _quarantine(spark: SparkSession, rejected: DataFrame, path: str | None) -> None:
    """Keep rejected lines by file, so that a reload replaces those of its files."""
    if path is not None:
        with dynamic_overwrite(spark):
            rejected.write.mode("overwrite").partitionBy("file_id").parquet(path)


def load_days(spark: SparkSession, table: str, landed_files: DataFrame, feed_lines: DataFrame,
              quarantine_path: str | None = None, loaded_at=None) -> DataFrame:
    """Load landed daily files into the readings table ``table``; returns rows loaded per station and day.

    Running the same load again rewrites the same content.
    """
    incoming = new_rows(landed_files, feed_lines, loaded_at).persist()
    _rewrite(spark, table, incoming, whole_days=True)
    _quarantine(spark, landed.rejected_lines(landed_files, feed_lines), quarantine_path)
    return incoming.groupBy("station_id", F.col("file_date").alias("day")).agg(F.count(F.lit(1)).alias("rows_loaded"))


def load_range(start=None, end=None, today=None, days: int = 3) -> tuple[dt.date, dt.date]:
    """First and last day to load: a chosen range, a chosen day, or the last ``days`` up to today."""
    if start is not None:
        return check_range(start, start if end is None else end)
    if end is not None:
        raise ValueError("an end without a start")
    last = dt.date.fromisoformat(str(today)) if today is not None else dt.date.today()
    return last - dt.timedelta(days=days - 1), last


def load_files(spark: SparkSession, table: str, landed_files: DataFrame, feed_lines: DataFrame, start=None, end=None,
               today=None, quarantine_path: str | None = None, loaded_at=None) -> tuple[DataFrame, DataFrame]:
    """Bring ``table`` up to date with the daily files of a range of days (see ``load_range``), file by file.

    A file with good lines replaces the rows that came from a file of its name, and nothing else:
    what the file before it logged past midnight stays. Returns two tables. The first has one row per
    file of the range with the rows it replaced, loaded and had rejected; the second the days of the
    range for which a station with files has none. Running the load again replaces as many rows as it loads.
    """
    a, b = load_range(start, end, today)
    files = landed.daily_files(landed_files).where(F.col("file_date").between(F.lit(a), F.lit(b)))
    ids = files.select("file_id")
    lines = feed_lines.join(ids, "file_id", "left_semi")
    chosen = landed_files.join(ids, "file_id", "left_semi")
    rows = new_rows(chosen, lines, loaded_at)
    path = scratch_path(spark, "incoming")
    rows.write.parquet(path)
    incoming = spark.read.schema(rows.schema).parquet(path)
    rejected = landed.rejected_lines(chosen, lines)
    name = ["station_id", "source_file"]
    loaded = incoming.groupBy(*name).agg(F.count(F.lit(1)).alias("loaded_rows"))
    replaced = spark.table(table).join(loaded, name, "left_semi").groupBy(*name).agg(F.count(F.lit(1)).alias("replaced_rows"))
    counts = ["replaced_rows", "loaded_rows", "rejected_lines"]
    report = files.withColumnRenamed("name", "source_file").join(loaded, name, "left").join(replaced, name, "left").join(
        rejected.groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected_lines")), "file_id", "left").select(
        "file_id", "station_id", "file_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    report_path = scratch_path(spark, "load-report")
    report.write.parquet(report_path)  # before the stored rows change
    _rewrite(spark, table, incoming, whole_days=False)
    _quarantine(spark, rejected, quarantine_path)
    return spark.read.schema(report.schema).parquet(report_path), missing_file_days(files, landed_files, a, b)


def missing_file_days(files: DataFrame, landed_files: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days from ``first`` to ``last`` without one of ``files`` (from ``daily_files``), for each station with any landed file."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    return landed_files.select("station_id").distinct().select("station_id", days).join(
        files.select("station_id", F.col("file_date").alias("day")), ["station_id", "day"], "left_anti")


def audit_load(landed_files: DataFrame, feed_lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Check for each landed daily file how many of its good lines ``readings`` holds.

    A line is stored if its station has a row of its time, whatever the row's measures. Each
    line counts once, however many rows match it: the times of stored rows are made unique first.
    """
    lines = landed.classified_lines(landed_files, feed_lines).select(
        "file_id", "station_id", "ts", F.to_date("ts").alias("date"), F.col("reason").isNull().alias("good"))
    # Where the readings are partitioned by date, the join reads only the days that have lines.
    times = readings if "date" in readings.columns else readings.withColumn("date", F.to_date("ts"))
    times = times.select("station_id", "date", "ts").distinct().withColumn("stored", F.lit(True))
    counts = lines.join(times, ["station_id", "date", "ts"], "left").groupBy("file_id").agg(
        F.count_if("good").alias("good_lines"), F.count_if(~F.col("good")).alias("rejected_lines"),
        F.count_if(F.col("good") & F.col("stored").isNotNull()).alias("stored_lines"))
    named = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("good_lines", "rejected_lines", "stored_lines")]
    return landed.daily_files(landed_files).join(counts, "file_id", "left").select("file_id", "station_id", "file_date", *named).withColumn(
        "missing_lines", F.col("good_lines") - F.col("stored_lines"))


def delete_days(spark: SparkSession, table: str, start, end) -> DataFrame:
    """Delete every row with start <= ts < end + 1 day from ``table``; one summary row.

    The deleted rows are counted from the pruned partitions, then those
    partitions are dropped through the catalog. A start after the end is
    rejected before anything changes.
    """
    a, b = check_range(start, end)
    rows = spark.table(table)
    in_range = rows.where(F.col("date").between(F.lit(a), F.lit(b)))
    emptied = in_range.groupBy(*PARTITION_COLUMNS).count().collect()
    deleted = sum(r["count"] for r in emptied)
    _drop_partitions(spark, table, emptied)
    spark.catalog.refreshTable(table)
    remaining = spark.table(table).count()
    schema = T.StructType([
        T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
        T.StructField("deleted_rows", T.LongType()), T.StructField("remaining_rows", T.LongType()),
    ])
    return spark.createDataFrame([(a, b, deleted, remaining)], schema)


def t_now_text(ts: str = "ts") -> F.Column:
    """Reading time as the loggers write it: seconds, plus microseconds when not zero."""
    micros = F.pmod(micros_of(ts), F.lit(1_000_000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )


def export_csv(spark: SparkSession, readings: DataFrame, out_dir: str, start, end, station_id: str) -> str | None:
    """Write one station's rows of a day range as one CSV file with one header; return its path.

    Rows keep duplicates and are ordered by (ts, seq). The file is named
    after the first and last day that had rows; no rows writes nothing.
    """
    a, b = check_range(start, end)
    rows = clean_measures(readings).where(
        (F.col("station_id") == F.lit(station_id)) & F.to_date("ts").between(F.lit(a), F.lit(b))
    )
    span = rows.agg(F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi")).first()
    if span is None or span["lo"] is None:
        return None
    out = rows.orderBy("ts", "seq").select(
        t_now_text().alias(CSV_HEADER[0]), *[F.col(m).alias(h) for m, h in zip(MEASURES, CSV_HEADER[1:])]
    )
    part_dir = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}"
    # The sorted ranges are concatenated in order into one writer task.
    out.coalesce(1).write.option("header", True).csv(part_dir)
    name = f"{station_id}_{span['lo']:%Y_%m_%d}_{span['hi']:%Y_%m_%d}_weather_station_data.csv"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(part_dir)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{name}")
    fs.rename(parts[0], target)
    return target.toString()


def export_landed_days(landed_files: DataFrame, feed_lines: DataFrame, out_dir: str, start, end=None) -> DataFrame:
    """Combine each station's landed daily files from ``start`` to ``end`` (or of one day) into one CSV in its own folder.

    All stations are written side by side, each file with one header and its lines in file order,
    repeats included. Returns one row per station: its first and last day with a file, the
    number of files and rows, the days without a file, and the name of the export. Days without a
    file are also logged as a warning. A range without any file is an error.
    """
    spark = landed_files.sparkSession
    a, b = load_range(start, end)
    files = landed.daily_files(landed_files).where(F.col("file_date").between(F.lit(a), F.lit(b)))
    if files.isEmpty():
        raise ValueError(f"no daily file from {a} to {b}")
    rows = landed.read_daily_csv(landed_files, feed_lines.join(files, "file_id", "left_semi"))
    stamp = "yyyy_MM_dd"
    first, last = F.date_format("first_day", stamp), F.date_format("last_day", stamp)
    sizes = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    summary = files.groupBy("station_id").agg(
        F.min("file_date").alias("first_day"), F.max("file_date").alias("last_day"), F.count(F.lit(1)).alias("n_files"),
        F.array_sort(F.array_except(F.sequence(F.lit(a), F.lit(b)), F.collect_set("file_date"))).alias("missing_days")).join(
        sizes, "station_id", "left").select(
        "station_id", "first_day", "last_day", "n_files", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "missing_days",
        F.concat(F.when(F.col("first_day") == F.col("last_day"), first).otherwise(F.concat(first, F.lit("_to_"), last)),
                 F.lit("_weather_data.csv")).alias("file_name"))
    # A station's days lie in one task, so each folder gets one file; the days of a range bound its size.
    names = [F.col(m).alias(h) for m, h in zip(MEASURES, CSV_HEADER[1:])]
    rows.repartition("station_id").sortWithinPartitions("station_id", "file_date", "file_id", "line_no").select(
        "station_id", t_now_text().alias(CSV_HEADER[0]), *names).write.option("header", True).partitionBy("station_id").csv(out_dir)
    report = summary.collect()  # one row per station
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    file_names = {r["station_id"]: r["file_name"] for r in report}
    for folder in fs.listStatus(root):
        if folder.isDirectory():
            station = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(
                folder.getPath().getName().split("=", 1)[1])
            for part in fs.listStatus(folder.getPath()):
                if part.getPath().getName().startswith("part-"):
                    fs.rename(part.getPath(), path(folder.getPath(), file_names[station]))
    for r in report:
        if r["missing_days"]:
            log.warning("%s: no file for %s", r["station_id"], ", ".join(map(str, r["missing_days"])))
    return spark.createDataFrame(report, summary.schema)


EXPORT_SCHEMA = T.StructType(
    [T.StructField("t_now", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV back with a declared schema."""
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(path)


def write_merged(merged: DataFrame, path: str) -> None:
    """Write merged readings partitioned by date and station, sorted by ts within each file."""
    merged.repartition(*PARTITION_COLUMNS).sortWithinPartitions("ts").write.mode("overwrite").partitionBy(
        *PARTITION_COLUMNS).parquet(path)


# Equivalent SQL over views named after the tables, used by tests to check
# the Spark jobs on small tables (with the jobs' default parameters).
_MEASURE_LIST = "u, v, w, speed_2d, speed_3d, azimuth_deg, elev_deg, press_pa, temp_c, hum_rh, sonic_temp_c, error_value"
_NAN_FREE = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)

INGEST_DAILY_FILES_SQL = "WITH" + landed.CLASSIFIED_LINES_CTE + """,
incoming AS (
  SELECT c.station_id, regexp_extract(f.path, '([^/]*)$', 1) AS source_file,
    4611686018427387904 + c.file_id * 16777216 + c.line_no AS seq, c.ts, f.modified_at AS loaded_at, """ + ", ".join(
    f"{landed._number_sql(i + 2)} AS {m}" for i, m in enumerate(MEASURES)) + """, c.file_date
  FROM classified c JOIN landed_files f USING (file_id) WHERE c.reason IS NULL
),
days AS (SELECT DISTINCT station_id, file_date FROM incoming),
kept AS (
  SELECT station_id, source_file, seq, ts, loaded_at, """ + _NAN_FREE + """ FROM readings r
  WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.station_id = r.station_id AND d.file_date = CAST(r.ts AS DATE))
    AND NOT EXISTS (SELECT 1 FROM incoming i WHERE i.station_id = r.station_id AND i.source_file = r.source_file)
)
SELECT * FROM kept
UNION ALL
SELECT station_id, source_file, seq, ts, loaded_at, """ + _MEASURE_LIST + """ FROM incoming"""

DELETE_DAYS_SQL = """
SELECT DATE '2024-10-01' AS start_date, DATE '2024-10-07' AS end_date,
  count(*) FILTER (WHERE ts >= TIMESTAMP '2024-10-01' AND ts < TIMESTAMP '2024-10-08') AS deleted_rows,
  count(*) FILTER (WHERE NOT (ts >= TIMESTAMP '2024-10-01' AND ts < TIMESTAMP '2024-10-08')) AS remaining_rows
FROM readings"""

EXPORT_CSV_SQL = """
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(ts) % 1000000 <> 0
    THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS t_now, """ + _NAN_FREE + """
FROM readings
WHERE station_id = 'stn_roofmast_a' AND CAST(ts AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'"""

LOAD_AUDIT_SQL = "WITH" + landed.CLASSIFIED_LINES_CTE + """,
checked AS (
  SELECT file_id, reason IS NULL AS good,
    EXISTS (SELECT 1 FROM readings r WHERE r.station_id = c.station_id AND r.ts = c.ts) AS stored FROM classified c),
counts AS (
  SELECT file_id, count(*) FILTER (good) AS good, count(*) FILTER (NOT good) AS bad, count(*) FILTER (good AND stored) AS held
  FROM checked GROUP BY file_id)
SELECT file_id, station_id, file_date, coalesce(good, 0) AS good_lines, coalesce(bad, 0) AS rejected_lines,
  coalesce(held, 0) AS stored_lines, coalesce(good - held, 0) AS missing_lines
FROM files LEFT JOIN counts USING (file_id) WHERE file_date IS NOT NULL"""

# The report of a load of the three days up to 1 December 2024.
NIGHTLY_LOAD_SQL = "WITH" + landed.CLASSIFIED_LINES_CTE + """,
f AS (
  SELECT *, strftime(file_date, '%Y_%m_%d') || '_weather_station_data.csv' AS name FROM files
  WHERE file_date BETWEEN DATE '2024-11-29' AND DATE '2024-12-01'),
counts AS (SELECT file_id, count(*) FILTER (reason IS NULL) AS good, count(reason) AS bad FROM classified GROUP BY file_id),
old AS (SELECT station_id, source_file AS name, count(*) AS n FROM readings GROUP BY ALL)
SELECT file_id, f.station_id, file_date, CASE WHEN good > 0 THEN coalesce(n, 0) ELSE 0 END AS replaced_rows,
  coalesce(good, 0) AS loaded_rows, coalesce(bad, 0) AS rejected_lines
FROM f LEFT JOIN counts USING (file_id) LEFT JOIN old ON old.station_id = f.station_id AND old.name = f.name"""

EXPORT_LANDED_DAYS_SQL = "WITH" + landed.CLASSIFIED_LINES_CTE + """,
f AS (SELECT * FROM files WHERE file_date BETWEEN DATE '2024-11-25' AND DATE '2024-12-01'),
n AS (SELECT station_id, count(*) AS n_rows FROM classified WHERE reason IS NULL AND file_id IN (SELECT file_id FROM f) GROUP BY station_id),
s AS (SELECT station_id, min(file_date) AS first_day, max(file_date) AS last_day, count(*) AS n_files, list(file_date) AS days FROM f GROUP BY station_id)
SELECT station_id, first_day, last_day, n_files, coalesce(n_rows, 0) AS n_rows,
  list_filter(list_transform(range(7), lambda k: CAST(DATE '2024-11-25' + CAST(k AS INTEGER) AS DATE)), lambda d: NOT list_contains(days, d)) AS missing_days,
  strftime(first_day, '%Y_%m_%d') || CASE WHEN first_day < last_day THEN '_to_' || strftime(last_day, '%Y_%m_%d') ELSE '' END
    || '_weather_data.csv' AS file_name
FROM s LEFT JOIN n USING (station_id)"""
