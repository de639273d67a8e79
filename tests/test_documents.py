"""Published model documents hold whole curves and every prediction."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from anemolog.operators import questions
from anemolog.plans.reports import ml_documents


def test_long_curves_and_prediction_lists_are_complete(spark):
    rows = spark.range(6000).select(
        F.lit("stn").alias("station_id"), F.lit("LR").alias("model"), (F.col("id") / 6000).alias("probability"),
        F.when(F.col("id") % 3 == 0, 1.0).otherwise(0.0).alias("label"), F.col("id").alias("idx"), F.lit(9.0).alias("speed_3d"),
        F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts"))
    docs = {r["type"]: json.loads(r["data"]) for r in ml_documents(rows, rows, rows, dt.datetime(2024, 12, 2), 5.0).collect()}
    curves = docs["ml_plot_data"]
    assert len(curves["LR_PR"]["recall"]) >= 6000
    # Two steps of three go right, one goes up: only the point between the two is on a straight line.
    assert len(curves["LR_ROC"]["fpr"]) >= 4000
    assert np.trapezoid(curves["LR_ROC"]["tpr"], curves["LR_ROC"]["fpr"]) == pytest.approx(curves["LR_ROC"]["auc_score"])
    assert docs["ml_prediction_data"]["LR_predictions"]["indices"] == list(range(6000))


def test_questions_for_the_same_days_share_their_text(spark):
    # Made-up questions: two about one station, two about all of them, and one without data.
    day = dt.date(2024, 11, 30)
    asked = [(1, "a", [day]), (2, "a", [day]), (3, None, [day]), (4, None, [day]), (5, "c", [])]
    context = spark.createDataFrame([(i, days, len(days)) for i, _, days in asked], "question_id bigint, days array<date>, n_days int")
    listed = spark.createDataFrame([(i, station) for i, station, _ in asked], "question_id bigint, station_id string")
    records = spark.createDataFrame([("a", day, "A"), ("b", day, "B")], "station_id string, date date, summary string")
    got = questions.question_summaries(context, listed, records).orderBy("question_id").collect()
    assert [(r["n_records"], r["context"]) for r in got] == [(1, "A"), (1, "A"), (2, "A\nB"), (2, "A\nB"), (0, "")]
