"""Jobs over a folder of station tables, one per report or dataset.

Each job takes a session and the folder holding the tables
(``readings.parquet``, ``stations.parquet``, ...) and returns a lazy
DataFrame. Nothing is collected: the caller decides where results go.
Parameters have defaults so a job can run as is; pass others to change
the period, station or threshold.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.operators import coverage, episodes, monitoring, neighbours, ordering, questions, rolling, rollups, selection, stats, storms, wind
from anemolog.operators import merge as merging
from anemolog.operators import wind_classes
from anemolog.schema import CLASSIFIER_MEASURES, MEASURES, PCA_FEATURES
from anemolog.sources.tables import load_readings, load_stations, load_table


def merged(spark: SparkSession, tables_dir: str, measures: list[str] = MEASURES) -> DataFrame:
    """One row per station and timestamp, the lowest seq, with the measures a job needs; NaN as NULL."""
    return merging.merge_readings(load_readings(spark, tables_dir), measures=measures)


def indexed(spark: SparkSession, tables_dir: str, measures: list[str] = MEASURES) -> DataFrame:
    """Merged readings with their 0-based position per station."""
    return ordering.index_by_time(merged(spark, tables_dir, measures))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table under the checkpoint folder, read from there."""
    from anemolog.sources.store import scratch_path

    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Coverage and quality -------------------------------------------------------

def time_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.time_extent(load_readings(spark, tables_dir))


def available_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.available_days(load_readings(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.missing_days(load_readings(spark, tables_dir))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.gap_report(load_readings(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.quality_report(load_readings(spark, tables_dir))


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.column_stats(load_readings(spark, tables_dir))


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.filter_period(load_readings(spark, tables_dir))


def question_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.question_context(load_table(spark, tables_dir, "questions"), load_readings(spark, tables_dir))


# Selections and views -------------------------------------------------------

def merge_readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged(spark, tables_dir)


def scan_readings(spark: SparkSession, tables_dir: str, min_ts: str = "2024-10-01 00:00:00",
                  max_ts: str = "2024-10-07 23:59:59.999999") -> DataFrame:
    """Stored rows of a time range, from a table partitioned by date of which only the days of the range are read."""
    return selection.scan_readings(spark.table(_scratch_table(spark, tables_dir)), min_ts, max_ts)


def filter_dates(spark: SparkSession, tables_dir: str, start_date: str = "2024-10-01",
                 end_date: str = "2024-10-15") -> DataFrame:
    out = selection.filter_dates(merged(spark, tables_dir), start_date, end_date)
    return out.drop("date").select("station_id", "ts", "seq", *[c for c in out.columns if c not in ("station_id", "ts", "seq", "date")])


def filter_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last three days of each station; only their rows are merged."""
    readings = load_readings(spark, tables_dir)
    out = merging.merge_readings(selection.filter_recent(readings.withColumn("date", F.to_date("ts"))))
    return out.select("station_id", "ts", "seq", *[c for c in out.columns if c not in ("station_id", "ts", "seq", "date")])


def error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.error_rows(merged(spark, tables_dir, ["error_value"]))


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.complete_cases(merged(spark, tables_dir))


def display_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.display_readings(merged(spark, tables_dir, ["press_pa", "temp_c", "hum_rh", "speed_3d"]))


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.scatter_points(merged(spark, tables_dir, ["temp_c", "speed_2d", "hum_rh"]))


def derived_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.derived_measures(merged(spark, tables_dir))


def first_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.first_readings(load_readings(spark, tables_dir))


def last_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.last_readings(load_readings(spark, tables_dir))


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latest reading; only the rows of that time are merged."""
    measures = ["temp_c", "press_pa", "hum_rh", "speed_3d", "azimuth_deg"]
    readings = load_readings(spark, tables_dir)
    last = readings.groupBy("station_id").agg(F.max("ts").alias("ts"))
    return ordering.current_conditions(merging.merge_readings(readings.join(last, ["station_id", "ts"], "left_semi"), measures=measures))


# Ordering and thinning ------------------------------------------------------

def index_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexed(spark, tables_dir, []).select("station_id", "ts", "seq", "idx")


def every_nth(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ordering.every_nth(indexed(spark, tables_dir), 10)
    return out.select("station_id", "idx", "ts", "seq", *[c for c in out.columns if c not in ("station_id", "idx", "ts", "seq", "date")])


def evenly_spaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.evenly_spaced(indexed(spark, tables_dir, ["speed_3d", "azimuth_deg"])).select(
        "station_id", "i", "pos", "ts", "seq", "speed_3d", "azimuth_deg"
    )


def environment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.environment_series(indexed(spark, tables_dir, ["temp_c", "sonic_temp_c", "hum_rh", "press_pa"]))


def wind_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    gusts = rolling.rolling_gust(merged(spark, tables_dir, ["speed_2d", "speed_3d", "u", "v", "w"]))
    return selection.wind_series(ordering.index_by_time(gusts))


def wind_arrows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.wind_arrows(ordering.downsample_to(indexed(spark, tables_dir, ["speed_2d", "azimuth_deg"]), 200))


# Rolling indicators ---------------------------------------------------------

def rolling_gust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.rolling_gust(merged(spark, tables_dir, ["speed_2d"])).select("station_id", "ts", "seq", "gust_mph")


def gustiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.gustiness(indexed(spark, tables_dir, ["speed_3d"])).select("station_id", "ts", "seq", "gustiness")


def direction_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.direction_variability(indexed(spark, tables_dir, ["azimuth_deg"])).select("station_id", "ts", "seq", "dir_std")


def pressure_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.pressure_change(indexed(spark, tables_dir, ["press_pa"])).select("station_id", "ts", "seq", "press_change")


def sustained_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.sustained_wind(indexed(spark, tables_dir, ["speed_3d"]))


def strong_wind_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of a sustained wind of 10 m/s or more, with their length, peak speed and lowest pressure."""
    return episodes.strong_wind_episodes(indexed(spark, tables_dir, ["speed_3d", "press_pa"]))


def storm_impact(spark: SparkSession, tables_dir: str, first_day: str = "2024-10-08", last_day: str = "2024-10-10") -> DataFrame:
    """Every measure before, during and after a storm, with the size and significance of its change."""
    return storms.storm_impact(merged(spark, tables_dir, storms.STORM_MEASURES), first_day, last_day)


def turbulence_fluxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbulence intensity, kinetic energy, friction velocity and heat flux of each half hour."""
    return storms.turbulence_fluxes(merged(spark, tables_dir, storms.SONIC_MEASURES))


def neighbour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each station's temperature and humidity from its five nearest stations, day by day."""
    return neighbours.neighbour_check(merged(spark, tables_dir, neighbours.COMPARED_MEASURES), load_stations(spark, tables_dir, active_only=False))


def thermal_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.thermal_stability(indexed(spark, tables_dir, ["temp_c", "w"]))


def wind_shear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.wind_shear(indexed(spark, tables_dir, ["u", "v", "elev_deg"]))


def gust_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.gust_factor(indexed(spark, tables_dir, ["speed_3d"]))


def dense_day_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gust and gust factor at every reading of the 32 Hz days; the seconds that each window took go to a table beside them."""
    readings = _written(merging.merge_readings(load_table(spark, tables_dir, "dense_readings"), measures=["speed_2d", "speed_3d"]), "dense-merged")
    windows = {
        "gust_mph": lambda: rolling.rolling_gust(readings),
        "gust_factor": lambda: rolling.gust_factors(ordering.index_by_time(readings)),
    }
    results, seconds = [], []
    for name, window in windows.items():
        start = time.monotonic()
        results.append(_written(window().select("station_id", "ts", "seq", name), name.replace("_", "-")))
        seconds.append((name, time.monotonic() - start))
    _written(spark.createDataFrame(seconds, "window string, seconds double"), "window-seconds")
    return results[0].join(results[1], ["station_id", "ts", "seq"])


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = indexed(spark, tables_dir).withColumns({"hour": F.hour("ts"), "day": F.dayofmonth("ts")})
    return rolling.lag_features(feats, PCA_FEATURES, 10)


# Statistics -----------------------------------------------------------------

def describe_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe_wind(merged(spark, tables_dir, ["speed_2d", "speed_3d", "azimuth_deg", "w"]))


def quadrant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.quadrant_stats(merged(spark, tables_dir, ["speed_3d", "azimuth_deg"]))


def correlation_matrix(spark: SparkSession, tables_dir: str, created_at: str = "2024-12-02 00:00:00") -> DataFrame:
    """Correlations per station, also published as one result document each, rounded to 4 decimals."""
    from anemolog.sources import results

    matrix = _written(stats.correlation_matrix(merged(spark, tables_dir, stats.CORRELATION_VARIABLES)), "correlations")
    _written(results.publish(load_table(spark, tables_dir, "analysis_results"),
                             results.correlation_documents(matrix, created_at)), "analysis-results")
    return matrix


def wind_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.wind_extremes(merged(spark, tables_dir, ["speed_3d", "w"]))


def ks_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.ks_normal(merged(spark, tables_dir, ["speed_3d"]))


def speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.speed_quantiles(merged(spark, tables_dir, ["speed_3d"]))


# Wind -------------------------------------------------------------------------

def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind.wind_rose(merged(spark, tables_dir, ["speed_2d", "azimuth_deg"]))


def wind_rose_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind.wind_rose_fixed(merged(spark, tables_dir, ["speed_3d", "azimuth_deg"]))


def mean_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind.mean_direction(merged(spark, tables_dir, ["azimuth_deg"]))


def direction_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind.direction_surface(ordering.evenly_spaced(indexed(spark, tables_dir, ["speed_3d", "azimuth_deg", "speed_2d"])))


def dominant_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind.dominant_direction(merged(spark, tables_dir, ["azimuth_deg"]), load_stations(spark, tables_dir))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.hourly_rollup(merged(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_summary(merged(spark, tables_dir))


# Monitoring ---------------------------------------------------------------------

def freshness(spark: SparkSession, tables_dir: str, as_of: str = "2024-11-20 00:00:00") -> DataFrame:
    return monitoring.freshness(load_readings(spark, tables_dir), load_stations(spark, tables_dir), as_of)


def stale_alerts(spark: SparkSession, tables_dir: str, start: str = "2024-11-20 00:00:00",
                 end: str = "2024-11-27 00:00:00") -> DataFrame:
    return monitoring.stale_alerts(load_readings(spark, tables_dir), load_stations(spark, tables_dir), start, end)


def sampling_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.sampling_rate(merged(spark, tables_dir, []), load_stations(spark, tables_dir))


def stalled_feeds(spark: SparkSession, tables_dir: str, as_of: str = "2024-12-01 12:00:00") -> DataFrame:
    return monitoring.stalled_feeds(load_table(spark, tables_dir, "landed_files"), load_stations(spark, tables_dir), as_of)


# Landed files ---------------------------------------------------------------

def read_daily_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.sources import landed

    return landed.read_daily_csv(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "feed_lines"))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unreadable lines to a quarantine table; return that table."""
    from anemolog.sources import landed

    return _written(landed.rejected_lines(load_table(spark, tables_dir, "landed_files"),
                                          load_table(spark, tables_dir, "feed_lines")), "quarantine")


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.sources import landed

    return landed.file_inventory(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "feed_lines"))


# Stored table -----------------------------------------------------------------

def _scratch_table(spark: SparkSession, tables_dir: str) -> str:
    """A new readings table holding a copy of the folder's stored readings."""
    import uuid

    from anemolog.sources import store

    name = f"readings_{uuid.uuid4().hex[:12]}"
    store.create_readings_table(spark, name, load_table(spark, tables_dir, "readings"))
    return name


def ingest_daily_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files into a copy of the stored table; return the table after the load."""
    from anemolog.schema import READINGS_COLUMNS
    from anemolog.sources import store

    table = _scratch_table(spark, tables_dir)
    store.load_days(spark, table, load_table(spark, tables_dir, "landed_files"),
                    load_table(spark, tables_dir, "feed_lines"), store.scratch_path(spark, "quarantine"))
    return spark.table(table).select(*READINGS_COLUMNS)


def nightly_load(spark: SparkSession, tables_dir: str, start_date: str | None = None, end_date: str | None = None,
                 today: str = "2024-12-01") -> DataFrame:
    """Load the daily files of a range, or of the last three days, into a copy of the stored table; report on each file."""
    from anemolog.sources import store

    report, missing = store.load_files(spark, _scratch_table(spark, tables_dir), load_table(spark, tables_dir, "landed_files"),
                                       load_table(spark, tables_dir, "feed_lines"), start_date, end_date, today,
                                       store.scratch_path(spark, "quarantine"))
    _written(missing, "missing-file-days")
    return report


def export_landed_days(spark: SparkSession, tables_dir: str, start_date: str = "2024-11-25", end_date: str | None = "2024-12-01") -> DataFrame:
    """Write one CSV for each station with the landed lines of a range of days; one row for each."""
    from anemolog.sources import store

    return store.export_landed_days(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "feed_lines"),
                                    store.scratch_path(spark, "landed-export"), start_date, end_date)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, rejected, stored and missing lines of every landed daily file."""
    from anemolog.sources import store

    return store.audit_load(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "feed_lines"),
                            load_table(spark, tables_dir, "readings"))


def invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort all stored rows into a valid and a quarantine table; return the quarantined ones with their reasons."""
    from anemolog.operators import validity
    from anemolog.sources import store

    _, invalid = validity.write_checked(load_table(spark, tables_dir, "readings"), store.scratch_path(spark, "checked-readings"))
    return invalid.select("station_id", "source_file", "seq", "ts", "azimuth_deg", "elev_deg", "hum_rh", "error_value", "reasons")


def delete_days(spark: SparkSession, tables_dir: str, start_date: str = "2024-10-01",
                end_date: str = "2024-10-07") -> DataFrame:
    """Delete a day range from a copy of the stored table; one summary row."""
    from anemolog.sources import store

    return store.delete_days(spark, _scratch_table(spark, tables_dir), start_date, end_date)


def export_csv(spark: SparkSession, tables_dir: str, start_date: str = "2024-10-01", end_date: str = "2024-10-31",
               station_id: str = "stn_roofmast_a") -> DataFrame:
    """Export one station's day range as CSV and read the file back."""
    from anemolog.sources import store

    out_dir = store.scratch_path(spark, "export")
    path = store.export_csv(spark, load_table(spark, tables_dir, "readings"), out_dir, start_date, end_date, station_id)
    if path is None:
        return spark.createDataFrame([], store.EXPORT_SCHEMA)
    return store.read_export(spark, path)


def merge_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged table (partitioned by date and station, sorted by ts) and read it back."""
    from anemolog.operators.merge import MERGED_COLUMNS
    from anemolog.sources import store

    out = merged(spark, tables_dir)
    path = store.scratch_path(spark, "merged")
    store.write_merged(out, path)
    return spark.read.schema(out.schema).parquet(path).select(*MERGED_COLUMNS)


# Published results --------------------------------------------------------------

def read_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.sources import results

    return results.read_correlations(load_table(spark, tables_dir, "analysis_results"))


def read_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.sources import results

    return results.read_curves(load_table(spark, tables_dir, "analysis_results"))


def read_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.sources import results

    return results.read_predictions(load_table(spark, tables_dir, "analysis_results"))


def read_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.sources import results

    return results.read_pca(load_table(spark, tables_dir, "analysis_results"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.sources import results

    return results.table_profile(load_table(spark, tables_dir, "readings"), load_table(spark, tables_dir, "analysis_results"))


# Features and PCA -------------------------------------------------------------

def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import features

    return features.standardize(merged(spark, tables_dir))


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import pca

    return pca.pca_variance(pca.pca(merged(spark, tables_dir))[1])


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import pca

    return pca.pca_loadings(pca.pca(merged(spark, tables_dir))[1])


def pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import pca

    rows, comps = pca.pca(merged(spark, tables_dir))
    return pca.pca_scores(rows, comps)


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import pca

    return pca.top_features(pca.pca(merged(spark, tables_dir))[1])


def label_high_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import features

    return features.label_high_wind(merged(spark, tables_dir, ["speed_3d"]))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import features

    return features.holdout_split(merged(spark, tables_dir, []).select("station_id", "ts")).select("station_id", "ts", "is_test")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import features

    return features.chronological_split(indexed(spark, tables_dir, [])).select("station_id", "ts", "is_test")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import features

    labelled = merged(spark, tables_dir, ["speed_3d"]).select("station_id", "ts", features.high_wind_label(5.0).alias("label"))
    return features.stratified_folds(labelled).select("station_id", "ts", "label", "fold")


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import features

    split = features.chronological_split(indexed(spark, tables_dir, ["speed_3d"]))
    train = split.where(~split["is_test"]).select("station_id", "ts", features.high_wind_label(5.0).alias("label"))
    return features.balanced_weights(train).select("station_id", "ts", "label", "weight")


# Metrics on stand-in scores (2D speed scoring high 3D speed) ---------------------

def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import metrics

    scored = metrics.stand_in_scores(merged(spark, tables_dir, ["speed_2d", "speed_3d"]))
    return metrics.classification_report(
        scored.withColumn("prediction", F.when(F.col("score") >= 5.0, 1.0).otherwise(0.0)))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import metrics

    return metrics.roc_curve(metrics.stand_in_scores(merged(spark, tables_dir, ["speed_2d", "speed_3d"])))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import metrics

    return metrics.pr_curve(metrics.stand_in_scores(merged(spark, tables_dir, ["speed_2d", "speed_3d"])))


# Classifiers and forecasting -------------------------------------------------------

def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import models

    return models.fit_model(merged(spark, tables_dir, CLASSIFIER_MEASURES), "LR")


def fit_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import models

    return models.fit_model(merged(spark, tables_dir, CLASSIFIER_MEASURES), "DT")


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import models

    return models.fit_model(merged(spark, tables_dir, CLASSIFIER_MEASURES), "RF")


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import models

    return models.cross_validate(models.prepared_rows(merged(spark, tables_dir, CLASSIFIER_MEASURES), 5.0))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import models

    return models.threshold_sweep(merged(spark, tables_dir, CLASSIFIER_MEASURES))


def predicted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import models

    return models.predicted_events(merged(spark, tables_dir, CLASSIFIER_MEASURES))


def temporal_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.operators.ml import models

    return models.temporal_importance(lag_features(spark, tables_dir), PCA_FEATURES, 10)


# Streams -------------------------------------------------------------------------

def rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.streaming import rollups as stream_rollups

    return stream_rollups.rollup_stream(spark, tables_dir)


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from anemolog.streaming import ingest

    return ingest.ingest_stream(spark, tables_dir)


# Further views ---------------------------------------------------------------------

def daily_summary_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day summary as the nested JSON record that answers a chat question."""
    return rollups.daily_summary_documents(rollups.daily_summary(merged(spark, tables_dir)))


def inventory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, data lines, MiB and date range of each station's landed daily files."""
    from anemolog.sources import landed

    inventory = landed.file_inventory(load_table(spark, tables_dir, "landed_files"), load_table(spark, tables_dir, "feed_lines"))
    return landed.inventory_totals(inventory)


def environment_report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed report's environment series: every reading, rule-of-thumb dew point, pressure in hPa."""
    return selection.environment_series(indexed(spark, tables_dir, ["temp_c", "hum_rh", "press_pa"]), report=True)


def missing_days_in_month(spark: SparkSession, tables_dir: str, month: str = "2024-11") -> DataFrame:
    """Days of one month without a daily file, per station."""
    return coverage.missing_days(load_readings(spark, tables_dir), month=month)


def question_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat question with the daily summary records of the days it refers to, in date order."""
    readings = load_readings(spark, tables_dir)
    qs = load_table(spark, tables_dir, "questions")
    context = _written(questions.question_context(qs, readings), "question-context")
    summaries = _written(rollups.daily_summary_documents(rollups.daily_summary(merging.merge_readings(readings))), "daily-summaries")
    return questions.question_summaries(context, qs, summaries)


def wind_class_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each station-day's readings in every named wind class."""
    return wind_classes.wind_class_days(merged(spark, tables_dir, ["speed_3d"]))
