"""Storm and turbulence jobs equal SQL; dashboard panels equal the single jobs over the same days."""

import pytest

from anemolog.operators import ordering, selection, storms, wind
from anemolog.plans import dashboard, jobs
from anemolog.sources.tables import load_readings
from tests.compare import assert_same, duckdb_frame

CASES = [("storm_impact", storms.STORM_IMPACT_SQL, ["station_id", "measure"]),
         ("turbulence_fluxes", storms.TURBULENCE_FLUXES_SQL, ["station_id", "bucket_start"])]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, name, sql, key, folder):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), duckdb_frame(tables, sql), key, rel=1e-6, abs_tol=1e-7)


def test_panels_agree_with_their_operators(spark, sf0001, scratch):
    days = ("2024-10-01", "2024-10-20")
    done = dashboard.refresh(load_readings(spark, sf0001), f"{scratch}/dashboard", *days)
    merged = selection.filter_dates(jobs.merged(spark, sf0001), *days)
    indexed = ordering.index_by_time(merged)
    expected = {"wind_rose": wind.wind_rose(merged), "mean_direction": wind.mean_direction(merged),
                "scatter_points": selection.scatter_points(merged), "environment_series": selection.environment_series(indexed)}
    assert merged.count() > 0 and all(panel.count() > 0 for panel in done.values())
    for name, frame in expected.items():
        assert_same(done[name], frame.toPandas())


def test_readings_are_read_once(spark, sf0001, scratch):
    readings = load_readings(spark, sf0001)
    plan = dashboard.select_range(readings, "2024-10-01", "2024-10-20")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "GreaterThanOrEqual(ts" in plan
    for panel in dashboard.refresh(readings, f"{scratch}/dashboard", "2024-10-01", "2024-10-20").values():
        assert not any("readings.parquet" in path for path in panel.inputFiles())
