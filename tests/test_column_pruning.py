"""Merged readings scan only the columns a job uses."""

import re

import pytest

from anemolog.plans import jobs


JOBS = {
    "index_by_time": [], "rolling_gust": ["speed_2d"], "mean_direction": ["azimuth_deg"], "error_rows": ["error_value"],
    "display_readings": ["press_pa", "temp_c", "hum_rh", "speed_3d"], "scatter_points": ["temp_c", "speed_2d", "hum_rh"],
    "environment_series": ["temp_c", "sonic_temp_c", "hum_rh", "press_pa"], "wind_series": ["speed_2d", "speed_3d", "u", "v", "w"],
    "describe_wind": ["speed_2d", "speed_3d", "azimuth_deg", "w"], "wind_rose": ["speed_2d", "azimuth_deg"],
    "wind_extremes": ["speed_3d", "w"], "gustiness": ["speed_3d"], "thermal_stability": ["temp_c", "w"],
    "wind_shear": ["u", "v", "elev_deg"], "wind_arrows": ["speed_2d", "azimuth_deg"], "evenly_spaced": ["speed_3d", "azimuth_deg"],
    "current_conditions": ["temp_c", "press_pa", "hum_rh", "speed_3d", "azimuth_deg"], "label_high_wind": ["speed_3d"],
    "holdout_split": [], "chronological_split": [], "stratified_folds": ["speed_3d"], "balanced_weights": ["speed_3d"],
    "classification_report": ["speed_2d", "speed_3d"], "roc_curve": ["speed_2d", "speed_3d"], "pr_curve": ["speed_2d", "speed_3d"],
    "strong_wind_episodes": ["speed_3d", "press_pa"],
}


@pytest.mark.parametrize("job, measures", JOBS.items(), ids=JOBS)
def test_scan_reads_needed_columns_only(spark, sf0001, job, measures):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # the plan lists whole schemas
    plan = getattr(jobs, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = set(re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<([^>]*)>", plan))))
    assert {"station_id", "ts"} <= read and read - {"station_id", "seq", "ts"} == set(measures)
