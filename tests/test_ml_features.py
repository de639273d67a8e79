"""Labels, splits, folds, weights and PCA."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from anemolog.operators.ml import features
from anemolog.plans import jobs
from tests.compare import assert_same, duckdb_frame

SQL_CASES = [
    ("label_high_wind", jobs.label_high_wind, features.LABEL_HIGH_WIND_SQL, ["station_id", "ts"]),
    ("chronological_split", jobs.chronological_split, features.CHRONOLOGICAL_SPLIT_SQL, ["station_id", "ts"]),
    ("balanced_weights", jobs.balanced_weights, features.BALANCED_WEIGHTS_SQL, ["station_id", "ts"]),
    ("standardize", jobs.standardize, features.STANDARDIZE_SQL, ["station_id", "ts"]),
]


@pytest.mark.parametrize("name,job,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_jobs_match_sql(spark, sf001, odd_dir, name, job, sql, key, folder):
    tables = odd_dir if folder == "odd" else sf001
    assert_same(job(spark, tables), duckdb_frame(tables, sql), key, rel=1e-7, abs_tol=1e-7)


def test_holdout_split_sizes_and_stability(spark, sf001):
    split = jobs.holdout_split(spark, sf001)
    counts = {r["station_id"]: (r["n"], r["t"]) for r in split.groupBy("station_id").agg(
        F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    for n, t in counts.values():
        assert t == int(np.ceil(0.2 * n))
    again = jobs.holdout_split(spark, sf001).repartition(3)
    assert sorted(split.collect()) == sorted(again.collect())


def test_folds_are_balanced_per_label(spark, sf001):
    folds = jobs.stratified_folds(spark, sf001)
    sizes = folds.groupBy("station_id", "label", "fold").count().groupBy("station_id", "label").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.countDistinct("fold").alias("k")).collect()
    for row in sizes:
        assert row["spread"] <= 1


def test_pca_scores_dominant_component(spark, sf001):
    scores = jobs.pca_scores(spark, sf001).toPandas()
    absolute = scores[["pc1", "pc2", "pc3"]].abs().to_numpy()
    assert (np.argmax(absolute, axis=1) + 1 == scores["dominant"].to_numpy()).all()


def test_top_features_rank_by_absolute_loading(spark, sf001):
    top = jobs.top_features(spark, sf001).toPandas()
    for _, g in top.groupby(["station_id", "component"]):
        assert list(g.sort_values("rank")["loading"].abs()) == sorted(g["loading"].abs(), reverse=True)
