"""Every query that has oracle SQL returns the same rows as DuckDB running that SQL.

Run on the small tables and on the odd tables (nulls, repeated rows, repeated keys,
mixed-case UUIDs, invalid change messages).
"""

from __future__ import annotations

import os

import pytest

from carelake.plans import catalog, cdc, events, forecast, kpi
from tests.oracle import assert_same

CASES = [
    (catalog, "list_tenants"), (catalog, "active_sensors"), (catalog, "triggered_sensors"),
    (catalog, "sensors_per_tenant"), (catalog, "owner_tenant_id"), (catalog, "catalog_problems"),
    (kpi, "daily_measurement_counts"), (kpi, "tenant_day_measurement_totals"),
    (kpi, "sensor_day_measurement_counts"), (kpi, "unmatched_measurements"),
    (kpi, "hourly_measurement_series"), (kpi, "missing_kpis"), (kpi, "first_kpi_per_name"),
    (kpi, "kpi_daily_values"), (kpi, "refresh_last_values"), (kpi, "backfill_summary"),
    (kpi, "measurements_to_fact_table"), (kpi, "ensure_kpis"), (kpi, "kpi_backfill_job"),
    (events, "sensor_day_event_counts"), (events, "daily_event_totals"), (events, "event_totals_backfill"),
    (events, "tenant_daily_activity"), (events, "event_totals_job"),
    (cdc, "parse_change_messages"), (cdc, "invalid_change_messages"), (cdc, "latest_change_per_key"),
    (cdc, "apply_changes"), (cdc, "merge_changes_incremental"), (cdc, "replica_as_of_time"), (cdc, "replica_history"),
    (cdc, "replica_delta_publish_job"), (kpi, "late_data_repair_job"), (kpi, "kpi_series_gaps"),
    (kpi, "refresh_sensor_last_reported"), (events, "event_gold_table_job"),
    (kpi, "kpi_catch_up_job"), (cdc, "replica_audit_job"), (events, "event_totals_as_of_day"),
    (events, "event_last_readings"), (events, "trigger_replay_job"),
    (forecast, "read_series_export"), (forecast, "training_window"), (forecast, "future_grid"),
    (forecast, "trend_only_forecast"), (forecast, "series_profile"), (forecast, "breach_flags"),
    (forecast, "breach_runs"), (forecast, "sustained_anomalies"), (forecast, "label_anomalous_samples"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[name for _, name in CASES])
def test_matches_oracle_sql(spark, module, name, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(spark, data)
    assert_same(df, getattr(module, name.upper() + "_SQL"), data)
