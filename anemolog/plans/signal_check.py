"""Hold the high-wind classifiers and the speed forecaster against readings with a known signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.functions.numeric import nan_to_null
from anemolog.operators import ordering, rolling
from anemolog.operators.merge import merge_readings
from anemolog.operators.ml import metrics, models
from anemolog.schema import PCA_FEATURES
from anemolog.sources.store import scratch_path
from anemolog.sources.tables import clean_measures, load_table

STEPS = 10


def _areas(scored: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Area under the ROC curve for each of ``keys``; none where the rows hold one class."""
    return metrics.roc_curve(scored, keys).where("point = 0").select(*keys, F.col("auc").alias(name))


def classifier_fits(merged: DataFrame) -> DataFrame:
    """Test AUC of each classifier, beside the AUC of ranking all rows by falling pressure."""
    rows = models.prepared_rows(merged)
    scored = models.holdout_predictions(rows).withColumn("score", F.col("probability"))
    known = _areas(rows.withColumn("score", -F.col("press_pa")), ["station_id"], "known")
    sizes = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    every_model = sizes.withColumn("model", F.explode(F.array(*map(F.lit, models.MODELS))))
    return every_model.join(_areas(scored, ["station_id", "model"], "value"), ["station_id", "model"], "left").join(
        known, "station_id", "left").select("station_id", "model", "n_rows", "value", "known")


def forecast_fits(merged: DataFrame) -> DataFrame:
    """Test R² of the speed forecast, beside the squared correlation of speed with the previous horizontal speed."""
    timed = ordering.index_by_time(merged).withColumns({"hour": F.hour("ts"), "day": F.dayofmonth("ts")})
    lagged = rolling.lag_features(timed, PCA_FEATURES, STEPS)
    value = models.temporal_importance(lagged, PCA_FEATURES, STEPS).groupBy("station_id").agg(F.max("test_r2").alias("value"))
    previous = F.get("lags", F.lit((STEPS - 1) * len(PCA_FEATURES) + PCA_FEATURES.index("speed_2d")))
    tested = F.when(F.col("is_test"), F.col("target"))
    known = models.forecast_rows(lagged).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.pow(F.corr(tested, F.when(F.col("is_test"), previous)), 2).alias("known"),
        (F.min(tested) < F.max(tested)).alias("varies"))
    return known.join(value, "station_id", "left").select(
        "station_id", F.lit("FORECAST").alias("model"), "n_rows", F.when(F.col("varies"), nan_to_null("value")).alias("value"),
        nan_to_null("known").alias("known"))


def planted_signal_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality that each model reaches on ``signal_readings``, and the quality that the planted signal allows."""
    path = scratch_path(spark, "signal")
    merged = merge_readings(clean_measures(load_table(spark, tables_dir, "signal_readings")))
    merged.write.parquet(path)
    merged = spark.read.schema(merged.schema).parquet(path)
    return classifier_fits(merged).unionByName(forecast_fits(merged))
