"""Whole analysis runs: what they publish is complete and agrees with the operators."""

import pytest
from pyspark.sql import functions as F
from anemolog.plans import jobs, reports


@pytest.fixture(scope="module")
def published(spark, sf0001):
    return reports.publish_results(spark, sf0001).where("created_at = TIMESTAMP_NTZ '2024-12-02'").cache()


def test_every_kind_of_result_is_published(spark, sf0001, published):
    stations = {r["station_id"] for r in jobs.merged(spark, sf0001, []).select("station_id").distinct().collect()}
    kinds = {t: {r["station_id"] for r in published.where(F.col("type") == t).collect()}
             for t in ("correlation_data", "pca_data", "ml_plot_data", "ml_prediction_data")}
    assert kinds["correlation_data"] == kinds["pca_data"] == stations
    assert kinds["ml_plot_data"] and kinds["ml_prediction_data"]


def test_model_run_summarises_each_station_and_model(spark, sf0001):
    rows = reports.ml_evaluate(spark, sf0001, sweep=False).collect()
    assert len({(r["station_id"], r["model"]) for r in rows}) == len(rows) == 3 * len({r["station_id"] for r in rows})
    assert all(0 <= r["accuracy"] <= 1 and r["ml_documents"] >= 1 for r in rows)
