"""Whole analysis runs: exploratory report, model evaluation and result publication.

Each run computes its tables with the operators, publishes the documents
a dashboard reads (one current document per station and type) and returns
a per-station summary. Curves and predicted readings come whole, in numbered
parts of bounded length: one for each block of a curve's points, or of a
station's positions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemolog.operators import rolling, stats
from anemolog.operators.ml import metrics, models, pca
from anemolog.operators.ordering import index_by_time, with_positions
from anemolog.plans import jobs
from anemolog.schema import CLASSIFIER_MEASURES, PCA_FEATURES
from anemolog.sources import results
from anemolog.sources.store import scratch_path
from anemolog.sources.tables import load_table

KEYS = ["station_id"]
# Positions of a station that one part of its predictions covers: some 8 MB of JSON at most.
PART_POSITIONS = 1 << 16
# Points that one part of a curve holds at most.
PART_POINTS = 1 << 16


def pca_documents(comps: DataFrame, created_at) -> DataFrame:
    """One PCA document per station: variance ratios, loadings and biplot arrows (first three components x 3)."""
    variance = pca.pca_variance(comps)
    per_station = variance.groupBy(*KEYS).agg(
        F.array_sort(F.collect_list(F.struct("component", "variance_ratio", "cumulative_ratio"))).alias("_v"))
    loads = comps.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("component", "loadings"))).alias("_l"))
    names = F.array(*[F.lit(f) for f in PCA_FEATURES])
    doc = per_station.join(loads, KEYS).select(
        *KEYS,
        F.struct(
            F.transform("_v", lambda x: x["variance_ratio"]).alias("explained_variance_ratio"),
            F.transform("_v", lambda x: x["cumulative_ratio"]).alias("cumulative_variance_ratio"),
            F.map_from_entries(F.transform("_l", lambda x: F.struct(
                F.concat(F.lit("PC"), x["component"].cast("string")), F.map_from_arrays(names, x["loadings"])))).alias(
                "loadings"),
            F.struct(
                names.alias("feature_names"),
                F.transform(F.slice("_l", 1, 3), lambda x: F.transform(x["loadings"], lambda v: v * 3.0)).alias(
                    "pc_coordinates"),
                F.transform(F.slice("_v", 1, 3), lambda x: x["variance_ratio"]).alias("explained_variance_3d"),
            ).alias("biplot_data"),
        ).alias("_doc"),
    )
    return doc.select(*KEYS, F.lit("pca_results").alias("collection"), F.lit("pca_data").alias("type"),
                      F.to_json("_doc").alias("data"), F.lit(str(created_at)).cast("timestamp_ntz").alias("created_at"))


def _write_results(spark: SparkSession, table: DataFrame, name: str = "analysis-results") -> DataFrame:
    path = scratch_path(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def eda_report(spark: SparkSession, tables_dir: str, created_at=None) -> DataFrame:
    """Exploratory run per station; publishes correlation and PCA documents, returns one summary row per station."""
    created_at = created_at or dt.datetime(2024, 12, 2)
    # Merged and numbered once: every figure below reads these rows.
    indexed = _write_results(spark, index_by_time(jobs.merged(spark, tables_dir)), "indexed-readings")
    merged = indexed.drop("idx")
    corr = stats.correlation_matrix(merged)
    rows, comps = pca.pca(merged)
    docs = results.correlation_documents(corr, created_at).unionByName(pca_documents(comps, created_at))
    published = _write_results(spark, results.publish(load_table(spark, tables_dir, "analysis_results"), docs))
    described = stats.describe_wind(merged).where(F.col("column") == "speed_3d").select(
        *KEYS, F.col("count").alias("speed_3d_count"), F.col("mean").alias("speed_3d_mean"),
        F.col("std").alias("speed_3d_std"))
    first_pc = pca.pca_variance(comps).where(F.col("component") == 1).select(*KEYS, F.col("variance_ratio").alias(
        "pc1_variance_ratio"))
    quadrants = stats.quadrant_stats(merged).groupBy(*KEYS).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("quadrant", "mean")))).alias("quadrant_mean_speed"))
    rolled = rolling.gustiness(indexed).groupBy(*KEYS).agg(F.avg("gustiness").alias("mean_gustiness")).join(
        rolling.direction_variability(indexed).groupBy(*KEYS).agg(F.avg("dir_std").alias("mean_direction_variability")), KEYS)
    summary = (
        described
        .join(quadrants, KEYS, "left")
        .join(rolled, KEYS, "left")
        .join(stats.wind_extremes(merged), KEYS, "left")
        .join(stats.ks_normal(merged).select(*KEYS, F.col("statistic").alias("ks_statistic"),
                                             F.col("p_value").alias("ks_p_value")), KEYS, "left")
        .join(rolling.sustained_wind(indexed).select(*KEYS, "max_sustained"), KEYS, "left")
        .join(rolling.thermal_stability(indexed).select(*KEYS, "stability_corr"), KEYS, "left")
        .join(rolling.wind_shear(indexed).select(*KEYS, "mean_shear"), KEYS, "left")
        .join(rolling.gust_factor(indexed).select(*KEYS, "max_gust_factor"), KEYS, "left")
        .join(first_pc, KEYS, "left")
    )
    counts = published.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("published_documents"))
    return summary.join(counts, KEYS, "left")


def publish_results(spark: SparkSession, tables_dir: str, created_at=None, threshold: float = 5.0) -> DataFrame:
    """Publish each station's correlations, components, curves and predictions; return the whole results table after it."""
    created_at = created_at or dt.datetime(2024, 12, 2)
    # Merged once: correlations, components and models read these rows many times.
    merged = _write_results(spark, jobs.merged(spark, tables_dir), "merged-readings")
    docs = results.correlation_documents(stats.correlation_matrix(merged), created_at).unionByName(
        pca_documents(pca.pca(merged)[1], created_at)).unionByName(_evaluated(spark, merged, threshold, created_at)[2])
    return _write_results(spark, results.publish(load_table(spark, tables_dir, "analysis_results"), docs))


def write_events(spark: SparkSession, predicted: DataFrame) -> DataFrame:
    """Write predicted events as rows of a table partitioned by station and model, and read them from there."""
    events = predicted.select(*KEYS, "model", "ts", "idx", "speed_3d")
    path = scratch_path(spark, "predicted-events")
    events.write.partitionBy(*KEYS, "model").parquet(path)
    return spark.read.schema(events.schema).parquet(path)


def prediction_documents(predictions: DataFrame, threshold: float, speeds: DataFrame) -> DataFrame:
    """Predicted events per station in numbered parts; ``first`` counts a model's events in earlier parts.

    ``speeds`` has the measured speed at every position of a station. Those of a part's
    positions go with it, from ``actual_first`` on.
    """
    keys = [*KEYS, "part", "model"]
    placed = predictions.withColumn("part", F.floor(F.col("idx") / F.lit(PART_POSITIONS)))
    earlier = Window.partitionBy(*KEYS, "model").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("first"))
    events = placed.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        "idx", "speed_3d", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("t")))).alias("events"))
    parts = events.join(first, keys).groupBy(*KEYS, "part").pivot("model", list(models.MODELS)).agg(F.first(F.struct("first", "events")))

    def values(model: str, field: str, kind: str):
        listed = F.transform(F.col(f"{model}.events"), lambda x: x[field])
        return F.coalesce(listed, F.array().cast(f"array<{kind}>"))

    lists = [F.struct(F.col(f"{m}.first").alias("first"), values(m, "idx", "bigint").alias("indices"),
                      values(m, "speed_3d", "double").alias("speeds"), values(m, "t", "string").alias("times")).alias(f"{m}_predictions")
             for m in models.MODELS]
    actual = speeds.groupBy(*KEYS, F.floor(F.col("idx") / F.lit(PART_POSITIONS)).alias("part")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "speed_3d"))), lambda x: x["speed_3d"]).alias("actual_speed"))
    start = (F.col("part") * PART_POSITIONS).alias("actual_first")
    return parts.join(actual, [*KEYS, "part"], "left").select(
        *KEYS, F.lit("ml_results").alias("collection"), F.lit("ml_prediction_data").alias("type"),
        F.to_json(F.struct("part", F.lit(threshold).alias("threshold"), start, "actual_speed", *lists)).alias("data"))


def _curve_parts(points: DataFrame, name: str, x: str, y: str, area: str, score: str) -> DataFrame:
    """Each station's curve of each model in numbered parts, one row for each."""
    keys = [*KEYS, "model", "part"]
    parts = points.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("point", x, y))).alias("_p"), F.first(area).alias("_area"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*KEYS, "model").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("first", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        *KEYS, "part", F.concat("model", F.lit(f"_{name}")).alias("curve"),
        F.to_json(F.struct("first", F.transform("_p", lambda p: p[x]).alias(x), F.transform("_p", lambda p: p[y]).alias(y),
                           F.col("_area").alias(score))).alias("json"))


def curve_documents(scored: DataFrame) -> DataFrame:
    """ROC and precision-recall curves of each station's models in numbered parts.

    Points of a ROC curve on the straight line between their neighbours are left out, which
    changes neither the line nor the area. Each part keeps its first and last point.
    """
    keys = [*KEYS, "model"]
    part = F.floor(F.col("point") / F.lit(PART_POINTS)).alias("part")
    in_part = Window.partitionBy(*keys, "part").orderBy("point")
    roc = metrics.roc_curve(scored, keys).select("*", part)
    sides = {f"_{c}_{side}": F.abs(F.col(c) - f(c).over(in_part)) for c in ("fpr", "tpr") for side, f in (("in", F.lag), ("out", F.lead))}
    # Straight on: the steps before and after both go up, or both go right.
    straight = ((F.col("_fpr_in") == 0) & (F.col("_fpr_out") == 0)) | ((F.col("_tpr_in") == 0) & (F.col("_tpr_out") == 0))
    roc = roc.withColumns(sides).where(~F.coalesce(straight, F.lit(False)))
    pr = metrics.pr_curve(scored, keys).select("*", part)
    curves = _curve_parts(roc, "ROC", "fpr", "tpr", "auc", "auc_score").unionByName(
        _curve_parts(pr, "PR", "recall", "precision", "ap", "ap_score"))
    body = F.array_join(F.array_sort(F.collect_list(F.concat(F.lit('"'), "curve", F.lit('":'), "json"))), ",")
    return curves.groupBy(*KEYS, "part").agg(body.alias("_curves")).select(
        *KEYS, F.lit("ml_results").alias("collection"), F.lit("ml_plot_data").alias("type"),
        F.concat(F.lit('{"part":'), F.col("part").cast("string"), F.lit(","), "_curves", F.lit("}")).alias("data"))


def ml_documents(scored: DataFrame, predictions: DataFrame, speeds: DataFrame, created_at, threshold: float) -> DataFrame:
    """Curve and prediction documents per station from scored test rows and all-row predictions."""
    docs = curve_documents(scored.withColumnRenamed("probability", "score")).unionByName(
        prediction_documents(predictions, threshold, speeds))
    return docs.withColumn("created_at", F.lit(str(created_at)).cast("timestamp_ntz"))


def _evaluated(spark: SparkSession, merged: DataFrame, threshold: float, created_at) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scored test rows of the three classifiers, their predicted events on all rows, and the documents of both."""
    rows = models.prepared_rows(merged, threshold)
    every = models.holdout_predictions(rows, score_all=True)
    scored = every.where(F.col("is_test")).drop("is_test")
    positions = with_positions(rows.withColumn("date", F.to_date("ts")), KEYS).select(*KEYS, "ts", "idx", "speed_3d")
    positions = _write_results(spark, positions, "positions")
    predicted = write_events(spark, every.where(F.col("prediction") == 1.0).join(positions, [*KEYS, "ts"]))
    return scored, predicted, ml_documents(scored, predicted, positions, created_at, threshold)


def ml_evaluate(spark: SparkSession, tables_dir: str, threshold: float = 5.0, created_at=None,
                sweep: bool = True) -> DataFrame:
    """Model run per station: holdout fits, curves, predictions, threshold sweep and publication.

    Returns one row per station and model with holdout accuracy, AUC and
    average precision, the number of rows predicted high, and (with
    ``sweep``) the cross-validated AUC at every threshold as a map.
    """
    created_at = created_at or dt.datetime(2024, 12, 2)
    merged = _write_results(spark, jobs.merged(spark, tables_dir, CLASSIFIER_MEASURES), "merged-readings")
    scored, predicted, docs = _evaluated(spark, merged, threshold, created_at)
    published = _write_results(spark, results.publish(load_table(spark, tables_dir, "analysis_results"), docs))
    keys = [*KEYS, "model"]
    s = scored.withColumnRenamed("probability", "score")
    summary = (
        scored.groupBy(*keys).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
        .join(metrics.auc_of(s, keys), keys, "left")
        .join(metrics.pr_curve(s, keys).groupBy(*keys).agg(F.first("ap").alias("ap")), keys, "left")
        .join(predicted.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_predicted")), keys, "left")
    )
    if sweep:
        cv = models.threshold_sweep(merged).groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(F.struct(F.col("threshold"), F.col("auc_mean")))).alias("cv_auc_by_threshold"))
        summary = summary.join(cv, keys, "left")
    counts = published.where(F.col("collection") == "ml_results").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("ml_documents"))
    return summary.join(counts, KEYS, "left")
