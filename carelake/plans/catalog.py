"""Catalog queries: covered tenants, sensor sets, catalog size and catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import catalog as ops
from carelake.plans.params import EXCLUDED_TENANTS, OWNER_TENANT
from carelake.sources.sinks import new_run_dir
from carelake.sources.tables import LakeTables


def list_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant names a KPI run covers: every name except the excluded ones."""
    return ops.list_tenants(LakeTables(spark, data_dir).tenant, EXCLUDED_TENANTS)


LIST_TENANTS_SQL = """
SELECT name FROM tenant WHERE name NOT IN ('DEMO_SANDBOX', 'QA_LAB')
"""


def active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that have reported, with the UUID triple their facts carry."""
    t = LakeTables(spark, data_dir)
    return ops.active_sensors(t.tenant, t.device, t.device_measurement)


ACTIVE_SENSORS_SQL = """
SELECT dm.id AS sensor_id, t.name AS tenant, lower(t.uuid) AS tenant_uuid,
       lower(d.uuid) AS device_uuid, lower(dm.uuid) AS sensor_uuid
FROM device_measurement dm
JOIN device d ON d.id = dm.device_id
JOIN tenant t ON t.id = d.tenant_id
WHERE dm.date_last_value_reported IS NOT NULL
"""


def triggered_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with at least one evaluated trigger, each once, with the trigger count."""
    t = LakeTables(spark, data_dir)
    return ops.triggered_sensors(t.tenant, t.device, t.device_measurement, t.sensor_trigger)


TRIGGERED_SENSORS_SQL = """
SELECT dm.id AS sensor_id, t.name AS tenant, lower(t.uuid) AS tenant_uuid,
       lower(d.uuid) AS device_uuid, lower(dm.uuid) AS sensor_uuid, tr.n_triggers
FROM device_measurement dm
JOIN device d ON d.id = dm.device_id
JOIN tenant t ON t.id = d.tenant_id
JOIN (SELECT device_measurement_id, count(*) AS n_triggers FROM sensor_trigger
      WHERE device_measurement_id IS NOT NULL AND last_evaluation IS NOT NULL
      GROUP BY device_measurement_id) tr ON tr.device_measurement_id = dm.id
"""


def sensors_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices, sensors, active and triggered sensors per tenant (zeros included)."""
    t = LakeTables(spark, data_dir)
    return ops.sensors_per_tenant(t.tenant, t.device, t.device_measurement, t.sensor_trigger)


SENSORS_PER_TENANT_SQL = """
WITH trig AS (SELECT DISTINCT device_measurement_id AS sid FROM sensor_trigger
              WHERE device_measurement_id IS NOT NULL AND last_evaluation IS NOT NULL),
dev AS (SELECT tenant_id, count(*) AS devices FROM device GROUP BY tenant_id),
sen AS (SELECT d.tenant_id, count(*) AS sensors,
               count(*) FILTER (WHERE dm.date_last_value_reported IS NOT NULL) AS active_sensors,
               count(*) FILTER (WHERE trig.sid IS NOT NULL) AS triggered_sensors
        FROM device_measurement dm JOIN device d ON d.id = dm.device_id
        LEFT JOIN trig ON trig.sid = dm.id GROUP BY d.tenant_id)
SELECT t.name AS tenant, coalesce(dev.devices, 0) AS devices, coalesce(sen.sensors, 0) AS sensors,
       coalesce(sen.active_sensors, 0) AS active_sensors,
       coalesce(sen.triggered_sensors, 0) AS triggered_sensors
FROM tenant t LEFT JOIN dev ON dev.tenant_id = t.id LEFT JOIN sen ON sen.tenant_id = t.id
"""


def owner_tenant_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id of the tenant that owns created KPIs; evaluating it fails unless exactly one matches."""
    return ops.owner_tenant(LakeTables(spark, data_dir).tenant, OWNER_TENANT).select("owner_id")


OWNER_TENANT_ID_SQL = """
SELECT id AS owner_id FROM tenant WHERE name = 'CENTRAL_OPS'
"""


def catalog_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with a dangling reference, a malformed or repeated UUID, or a repeated name."""
    t = LakeTables(spark, data_dir)
    return ops.catalog_problems(t.tenant, t.device, t.device_measurement, t.sensor_trigger, t.kpi)


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog check run before the jobs: writes the problem rows as a quarantine report."""
    problems = catalog_problems(spark, data_dir)
    report = f"{new_run_dir(spark, 'catalog_validation')}/catalog_problems"
    problems.write.parquet(report)
    return spark.read.schema(problems.schema).parquet(report)


CATALOG_PROBLEMS_SQL = """
WITH uuid_rows AS (
  SELECT 'tenant' AS source_table, CAST(id AS VARCHAR) AS row_key, uuid FROM tenant
  UNION ALL SELECT 'device', CAST(id AS VARCHAR), uuid FROM device
  UNION ALL SELECT 'device_measurement', CAST(id AS VARCHAR), uuid FROM device_measurement
  UNION ALL SELECT 'kpi', uuid, uuid FROM kpi),
problems AS (
  SELECT 'device' AS source_table, CAST(id AS VARCHAR) AS row_key, 'orphan' AS problem FROM device
  WHERE tenant_id NOT IN (SELECT id FROM tenant)
  UNION ALL SELECT 'device_measurement', CAST(id AS VARCHAR), 'orphan' FROM device_measurement
  WHERE device_id NOT IN (SELECT id FROM device)
  UNION ALL SELECT 'sensor_trigger', CAST(id AS VARCHAR), 'orphan' FROM sensor_trigger
  WHERE device_measurement_id IS NOT NULL AND device_measurement_id NOT IN (SELECT id FROM device_measurement)
  UNION ALL SELECT source_table, row_key, 'bad_uuid' FROM uuid_rows
  WHERE uuid IS NULL OR NOT regexp_full_match(uuid,
      '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  UNION ALL SELECT u.source_table, u.row_key, 'duplicate_uuid' FROM uuid_rows u
  JOIN (SELECT source_table, lower(uuid) AS lu FROM uuid_rows WHERE uuid IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) r
    ON r.source_table = u.source_table AND r.lu = lower(u.uuid)
  UNION ALL SELECT 'tenant', CAST(id AS VARCHAR), 'duplicate_name' FROM tenant
  WHERE name IN (SELECT name FROM tenant GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'kpi', uuid, 'duplicate_name' FROM kpi
  WHERE name IN (SELECT name FROM kpi GROUP BY name HAVING count(*) > 1))
SELECT DISTINCT source_table, row_key, problem FROM problems
"""
