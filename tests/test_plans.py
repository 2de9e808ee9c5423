"""Plan shape: filters reach the Parquet scan, unused columns are pruned, Python stays out of SQL plans."""

from __future__ import annotations

import re

from carelake.plans import catalog, cdc, events, forecast, kpi


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def scans(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Scan parquet.*?(?=\n\(\d+\)|\Z)", plan, flags=re.S)


def test_daily_counts_push_the_date_range_and_run_in_the_jvm(spark, small_dir, capsys):
    plan = plan_of(kpi.daily_measurement_counts(spark, small_dir), capsys)
    facts = [s for s in scans(plan) if "measurements.parquet" in s]
    assert facts and all("PushedFilters" in s and "date" in s.split("PushedFilters")[1][:300] for s in facts)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    sensors = [s for s in scans(plan) if "device_measurement.parquet" in s]
    assert sensors and all("name" not in s.split("ReadSchema")[1] for s in sensors)


def test_event_day_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = plan_of(events.daily_event_totals(spark, small_dir), capsys)
    ev = [s for s in scans(plan) if "sensor_events.parquet" in s]
    assert ev and all("GreaterThanOrEqual(date,2023-02-01)" in s and "LessThanOrEqual(date,2023-02-01)" in s
                      for s in ev)
    assert "EvalPython" not in plan


def test_cdc_and_catalog_plans_have_no_python(spark, small_dir, capsys):
    for df in (cdc.apply_changes(spark, small_dir), catalog.sensors_per_tenant(spark, small_dir),
               forecast.breach_runs(spark, small_dir)):
        plan = plan_of(df, capsys)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_forecast_uses_fixed_size_python_steps_only(spark, small_dir, capsys):
    plan = plan_of(forecast.seasonal_forecast(spark, small_dir), capsys)
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_no_cartesian_or_nested_loop_joins(spark, small_dir, capsys):
    queries = [kpi.daily_measurement_counts, kpi.unmatched_measurements, events.tenant_daily_activity,
               events.daily_event_totals, cdc.merge_changes_incremental, forecast.label_anomalous_samples,
               forecast.forecast_residuals, forecast.breach_runs, catalog.catalog_problems]
    for query in queries:
        plan = plan_of(query(spark, small_dir), capsys)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, query.__name__
