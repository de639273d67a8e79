"""Published curves and predictions are read back whole."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from anemolog.plans import jobs


def test_stored_documents_have_rows_of_every_model(spark, sf001):
    assert jobs.read_curves(spark, sf001).select("model", "curve").distinct().count() == 6
    assert jobs.read_predictions(spark, sf001).where(F.col("actual_speed").isNotNull() & F.col("ts").isNotNull()).count() > 0
