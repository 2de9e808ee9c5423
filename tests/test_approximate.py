"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

from carelake.plans import forecast, kpi
from tests.oracle import duckdb_result

EXACT_REPORTING_SENSORS = """
WITH active AS (
  SELECT DISTINCT t.id AS tk, t.name AS tenant, dm.id AS sid, lower(t.uuid) AS tu, lower(d.uuid) AS du,
         lower(dm.uuid) AS su
  FROM device_measurement dm JOIN device d ON d.id = dm.device_id JOIN tenant t ON t.id = d.tenant_id
  WHERE dm.date_last_value_reported IS NOT NULL),
m AS (SELECT DISTINCT lower(tenant_id) AS tu, lower(device_id) AS du, lower(sensor_id) AS su,
             coalesce(date, CAST(timezone('Europe/Madrid', ts) AS DATE)) AS day FROM measurements)
SELECT a.tenant, m.day AS date, count(DISTINCT a.sid) AS sensors
FROM m JOIN active a USING (tu, du, su)
WHERE m.day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY a.tk, a.tenant, m.day
"""


def test_reporting_sensor_estimates_within_bounds(spark, data_dir):
    got = {(r["tenant"], r["date"]): r["sensors"] for r in kpi.approx_reporting_sensors(spark, data_dir).collect()}
    want = duckdb_result(EXACT_REPORTING_SENSORS, data_dir)
    exact = {(t, d): n for t, d, n in want.itertuples(index=False, name=None)}
    assert set(got) == set(exact)
    for key, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(got[key] - n) <= bound, (key, got[key], n)


def test_residual_quantiles_are_values_of_the_right_rank(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    flags = forecast.breach_flags(spark, data).where("diff IS NOT NULL").collect()
    by_series: dict[str, list[float]] = {}
    for r in flags:
        by_series.setdefault(r["sensor_id"], []).append(abs(r["diff"]))
    for row in forecast.approx_residual_quantiles(spark, data).collect():
        values = sorted(by_series[row["sensor_id"]])
        n = len(values)
        assert row["n"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            # the i-th smallest value covers ranks i/n .. (i+1)/n
            spans = [(i / n, (i + 1) / n) for i, v in enumerate(values) if v == est]
            assert any(lo - 0.01 <= q <= hi + 0.01 for lo, hi in spans), (row["sensor_id"], q, est)
