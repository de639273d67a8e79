"""Wind classes per station-day against equivalent SQL."""

import pytest

from anemolog.operators.wind_classes import WIND_CLASS_DAYS_SQL
from anemolog.plans import jobs
from tests.compare import assert_same, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wind_classes_match_sql(spark, sf001, odd_dir, folder):
    tables = odd_dir if folder == "odd" else sf001
    assert_same(jobs.wind_class_days(spark, tables), duckdb_frame(tables, WIND_CLASS_DAYS_SQL))
