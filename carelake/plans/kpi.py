"""KPI queries and the daily KPI backfill job.

The job, for every covered tenant and every day of the range at once:

1. completes the KPI registry with a daily-count KPI for tenants lacking one;
2. counts the measurements of each tenant's active sensors per local day;
3. upserts the KPI series on (tenant_id, kpi_id, date), keeping other rows;
4. advances each KPI's last value to the final day unless already newer;
5. reports per tenant the KPI, range, active sensors and total measures.

Registry and series are versioned tables (see ``carelake.sources.sinks``),
written in that order, so a rerun after a stop produces the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.uuids import KPI_NAMESPACE
from carelake.operators import catalog as cat
from carelake.operators import facts as fct
from carelake.operators import kpi as ops
from carelake.operators import repair
from carelake.plans.params import (EXCLUDED_TENANTS, KPI_END, KPI_PREFIX, KPI_START, OWNER_TENANT,
                                   ZONE)
from carelake.sources.sinks import VersionedTable, new_run_dir
from carelake.sources.tables import SCHEMAS, LakeTables


def resolve_owner(tenant: DataFrame, owner_name: str) -> tuple[int, str]:
    """(id, uuid) of the owner tenant; fails unless exactly one tenant has the name."""
    rows = tenant.where(F.col("name") == F.lit(owner_name)).select("id", "uuid").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"owner tenant {owner_name!r} must exist exactly once, found {len(rows)}")
    return rows[0]["id"], rows[0]["uuid"]


def require_unique_names(tenant: DataFrame) -> None:
    """Fail when two tenant rows share a name: names link tenants to their KPIs."""
    repeated = tenant.groupBy("name").count().where("count > 1").select("name").limit(5).collect()
    if repeated:
        raise ValueError(f"tenant names repeat: {[r['name'] for r in repeated]}")


def _daily(t: LakeTables, start: str = KPI_START, end: str = KPI_END) -> DataFrame:
    return ops.daily_counts(t.tenant, t.device, t.device_measurement, t.measurements,
                            start, end, EXCLUDED_TENANTS, ZONE)


def daily_measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of each covered tenant's active sensors per local day, zeros filled."""
    return _daily(LakeTables(spark, data_dir)).select("tenant", "date", "timestamp", "value")


_ACTIVE_TRIPLES = """
active AS (
  SELECT DISTINCT t.id AS tk, lower(t.uuid) AS tu, lower(d.uuid) AS du, lower(dm.uuid) AS su
  FROM device_measurement dm JOIN device d ON d.id = dm.device_id JOIN tenant t ON t.id = d.tenant_id
  WHERE dm.date_last_value_reported IS NOT NULL)"""

_MEASUREMENT_DAYS = """
mdays AS (
  SELECT lower(tenant_id) AS tu, lower(device_id) AS du, lower(sensor_id) AS su,
         coalesce(date, CAST(timezone('Europe/Madrid', ts) AS DATE)) AS day
  FROM (SELECT DISTINCT * FROM measurements))"""

_YEAR_DAYS = """
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day)"""

DAILY_MEASUREMENT_COUNTS_SQL = f"""
WITH {_ACTIVE_TRIPLES}, {_MEASUREMENT_DAYS}, {_YEAR_DAYS},
totals AS (SELECT a.tk, m.day, count(*) AS value FROM mdays m JOIN active a USING (tu, du, su)
           WHERE m.day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY a.tk, m.day)
SELECT t.name AS tenant, days.day AS date,
       epoch_ms(timezone('Europe/Madrid', CAST(days.day AS TIMESTAMP))) AS timestamp,
       coalesce(totals.value, 0) AS value
FROM tenant t CROSS JOIN days LEFT JOIN totals ON totals.tk = t.id AND totals.day = days.day
WHERE t.name NOT IN ('DEMO_SANDBOX', 'QA_LAB')
"""


def tenant_day_measurement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-sensor counts per tenant and every day with data, all tenants."""
    t = LakeTables(spark, data_dir)
    return ops.tenant_day_measurement_totals(t.tenant, t.device, t.device_measurement, t.measurements, ZONE)


TENANT_DAY_MEASUREMENT_TOTALS_SQL = f"""
WITH {_ACTIVE_TRIPLES}, {_MEASUREMENT_DAYS}
SELECT t.name AS tenant, m.day AS date, count(*) AS value
FROM mdays m JOIN active a USING (tu, du, su) JOIN tenant t ON t.id = a.tk
GROUP BY t.id, t.name, m.day
"""


def sensor_day_measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements per active sensor and local day of the KPI range (no zero days)."""
    t = LakeTables(spark, data_dir)
    active = cat.active_sensors(t.tenant, t.device, t.device_measurement)
    counts = fct.triple_day_counts(t.measurements, start=KPI_START, end=KPI_END, zone=ZONE)
    return ops.sensor_day_counts(active, counts)


SENSOR_DAY_MEASUREMENT_COUNTS_SQL = f"""
WITH {_MEASUREMENT_DAYS},
sensors AS (
  SELECT dm.id AS sensor_id, lower(t.uuid) AS tu, lower(d.uuid) AS du, lower(dm.uuid) AS su
  FROM device_measurement dm JOIN device d ON d.id = dm.device_id JOIN tenant t ON t.id = d.tenant_id
  WHERE dm.date_last_value_reported IS NOT NULL)
SELECT s.sensor_id, m.day AS date, count(*) AS n
FROM mdays m JOIN sensors s USING (tu, du, su)
WHERE m.day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY s.sensor_id, m.day
"""


def approx_reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active sensors reporting per tenant and day of the KPI range."""
    t = LakeTables(spark, data_dir)
    return ops.reporting_sensors_estimate(t.tenant, t.device, t.device_measurement, t.measurements,
                                          KPI_START, KPI_END, ZONE)


def unmatched_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows whose UUID triple names no catalog sensor, for data-quality follow-up."""
    t = LakeTables(spark, data_dir)
    return fct.unmatched_facts(t.measurements, cat.sensor_catalog(t.tenant, t.device, t.device_measurement))


UNMATCHED_MEASUREMENTS_SQL = """
WITH triples AS (
  SELECT DISTINCT lower(t.uuid) AS tu, lower(d.uuid) AS du, lower(dm.uuid) AS su
  FROM device_measurement dm JOIN device d ON d.id = dm.device_id JOIN tenant t ON t.id = d.tenant_id)
SELECT m.* FROM measurements m
WHERE NOT EXISTS (SELECT 1 FROM triples x WHERE x.tu = lower(m.tenant_id)
                  AND x.du = lower(m.device_id) AND x.su = lower(m.sensor_id))
"""


def hourly_measurement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw measurements bucketed into hourly series per sensor, the input a forecast needs."""
    return fct.hourly_series(LakeTables(spark, data_dir).measurements)


HOURLY_MEASUREMENT_SERIES_SQL = """
SELECT lower(sensor_id) AS sensor_id,
       to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour,
       avg(value) FILTER (WHERE NOT isnan(value)) AS y, count(*) AS n
FROM (SELECT DISTINCT * FROM measurements)
GROUP BY ALL
"""


def measurements_to_fact_table(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Land raw measurements as a clean fact table partitioned by local day.

    A run with the ``root`` of an earlier one replaces its table.
    """
    facts = fct.clean_fact_table(LakeTables(spark, data_dir).measurements, ZONE)
    table = VersionedTable(spark, f"{root or new_run_dir(spark, 'fact_table')}/measurements")
    table.commit(facts, (table.current_version() or 0) + 1, partition_by=["date"], clustered=True)
    return table.read(SCHEMAS["measurements"]).select(*SCHEMAS["measurements"].fieldNames())


MEASUREMENTS_TO_FACT_TABLE_SQL = """
SELECT DISTINCT lower(tenant_id) AS tenant_id, lower(device_id) AS device_id, lower(sensor_id) AS sensor_id,
       coalesce(date, CAST(timezone('Europe/Madrid', ts) AS DATE)) AS date, ts, value, ingested_at
FROM measurements
"""


def missing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered tenants without a KPI of the expected daily-count name."""
    t = LakeTables(spark, data_dir)
    return ops.missing_kpis(t.tenant, t.kpi, KPI_PREFIX, EXCLUDED_TENANTS)


MISSING_KPIS_SQL = """
SELECT name AS tenant, 'TM_' || name AS kpi_name FROM tenant
WHERE name NOT IN ('DEMO_SANDBOX', 'QA_LAB') AND 'TM_' || name NOT IN (SELECT name FROM kpi)
"""


def first_kpi_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One KPI row per name: smallest uuid and the number of rows with the name."""
    return ops.first_kpi_per_name(LakeTables(spark, data_dir).kpi)


FIRST_KPI_PER_NAME_SQL = """
SELECT name, arg_min(uuid, lower(uuid)) AS uuid, count(*) AS n FROM kpi GROUP BY name
"""


def ensure_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI registry completed with missing daily-count KPIs, persisted as a new version."""
    t = LakeTables(spark, data_dir)
    owner_id, _ = resolve_owner(t.tenant, OWNER_TENANT)
    registry = ops.ensure_kpis(t.tenant, t.kpi, owner_id, KPI_PREFIX, EXCLUDED_TENANTS, ZONE)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'kpi_registry')}/kpi")
    table.commit(registry, 1)
    return table.read(SCHEMAS["kpi"])


def kpi_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI series after the backfill's upsert: recomputed tenant-days replace stored ones."""
    t = LakeTables(spark, data_dir)
    _, owner_uuid = resolve_owner(t.tenant, OWNER_TENANT)
    kpis = ops.tenant_kpis(t.tenant, t.kpi, KPI_PREFIX, EXCLUDED_TENANTS)
    series = ops.upsert_series(t.kpi_values, ops.kpi_series_rows(_daily(t), kpis, owner_uuid))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'kpi_series')}/kpi_values")
    table.commit(series, 1)
    return table.read(SCHEMAS["kpi_values"])


_KPI_OF_TENANT = """
kpis AS (
  SELECT t.id AS tk, t.name AS tenant, 'TM_' || t.name AS kpi_name, k.uuid AS kpi_uuid
  FROM tenant t LEFT JOIN (SELECT name, arg_min(uuid, lower(uuid)) AS uuid FROM kpi GROUP BY name) k
    ON k.name = 'TM_' || t.name
  WHERE t.name NOT IN ('DEMO_SANDBOX', 'QA_LAB'))"""

_DAILY = f"""
{_ACTIVE_TRIPLES}, {_MEASUREMENT_DAYS}, {_YEAR_DAYS},
totals AS (SELECT a.tk, m.day, count(*) AS value FROM mdays m JOIN active a USING (tu, du, su)
           WHERE m.day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY a.tk, m.day),
daily AS (
  SELECT t.id AS tk, t.name AS tenant, days.day AS date,
         epoch_ms(timezone('Europe/Madrid', CAST(days.day AS TIMESTAMP))) AS timestamp,
         coalesce(totals.value, 0) AS value
  FROM tenant t CROSS JOIN days LEFT JOIN totals ON totals.tk = t.id AND totals.day = days.day
  WHERE t.name NOT IN ('DEMO_SANDBOX', 'QA_LAB'))"""

KPI_DAILY_VALUES_SQL = f"""
WITH {_DAILY}, {_KPI_OF_TENANT},
fresh AS (
  SELECT (SELECT uuid FROM tenant WHERE name = 'CENTRAL_OPS') AS tenant_id, k.kpi_uuid AS kpi_id,
         d.date, d.timestamp, CAST(d.value AS VARCHAR) AS value
  FROM daily d JOIN kpis k ON k.tk = d.tk WHERE k.kpi_uuid IS NOT NULL)
SELECT * FROM fresh
UNION ALL
SELECT v.tenant_id, v.kpi_id, v.date, v.timestamp, v.value FROM kpi_values v
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.tenant_id = v.tenant_id AND f.kpi_id = v.kpi_id
                  AND f.date = v.date)
"""


def refresh_last_values(spark: SparkSession, data_dir: str, *, day: str = KPI_END) -> DataFrame:
    """Registry with each covered KPI's last value advanced to the final day unless newer."""
    t = LakeTables(spark, data_dir)
    kpis = ops.tenant_kpis(t.tenant, t.kpi, KPI_PREFIX, EXCLUDED_TENANTS)
    final = _daily(t, day, day).select("tenant_key", "value")
    registry = ops.refresh_last_values(t.kpi, kpis, final, day, ZONE)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'kpi_registry')}/kpi")
    table.commit(registry, 1)
    return table.read(SCHEMAS["kpi"])


REFRESH_LAST_VALUES_SQL = f"""
WITH {_DAILY}, {_KPI_OF_TENANT},
target AS (
  SELECT DISTINCT k.kpi_uuid, CAST(d.value AS VARCHAR) AS v FROM daily d JOIN kpis k ON k.tk = d.tk
  WHERE d.date = DATE '2023-12-31' AND k.kpi_uuid IS NOT NULL)
SELECT r.uuid, r.name, r.tenant_id, r.time_period, r.operation, r.timezone,
       CASE WHEN t.kpi_uuid IS NOT NULL AND (r.date_last_value_reported IS NULL
                 OR r.date_last_value_reported <= TIMESTAMPTZ '2023-12-30 23:00:00+00')
            THEN TIMESTAMPTZ '2023-12-30 23:00:00+00' ELSE r.date_last_value_reported END
         AS date_last_value_reported,
       CASE WHEN t.kpi_uuid IS NOT NULL AND (r.date_last_value_reported IS NULL
                 OR r.date_last_value_reported <= TIMESTAMPTZ '2023-12-30 23:00:00+00')
            THEN t.v ELSE r.last_value_reported END AS last_value_reported
FROM kpi r LEFT JOIN target t ON t.kpi_uuid = r.uuid
"""


def backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per covered tenant: KPI name and id, range, active sensors and total measures."""
    t = LakeTables(spark, data_dir)
    kpis = ops.tenant_kpis(t.tenant, t.kpi, KPI_PREFIX, EXCLUDED_TENANTS)
    active = cat.sensor_catalog(t.tenant, t.device, t.device_measurement).where("reported")
    return ops.backfill_summary(kpis, active, _daily(t), KPI_START, KPI_END)


BACKFILL_SUMMARY_SQL = f"""
WITH {_DAILY}, {_KPI_OF_TENANT},
sens AS (SELECT d.tenant_id AS tk, count(*) AS total_sensors FROM device_measurement dm
         JOIN device d ON d.id = dm.device_id WHERE dm.date_last_value_reported IS NOT NULL
         GROUP BY d.tenant_id),
meas AS (SELECT tk, sum(value) AS total_measures FROM daily GROUP BY tk)
SELECT k.tenant, k.kpi_name, k.kpi_uuid, DATE '2023-01-01' AS start_date, DATE '2023-12-31' AS end_date,
       coalesce(s.total_sensors, 0) AS total_sensors, coalesce(m.total_measures, 0) AS total_measures
FROM kpis k LEFT JOIN sens s ON s.tk = k.tk LEFT JOIN meas m ON m.tk = k.tk
"""


@dataclass
class KpiBackfillTables:
    """Where the backfill keeps its state: registry and series (versioned) and the report."""

    registry: str
    series: str
    report: str

    @classmethod
    def under(cls, root: str) -> "KpiBackfillTables":
        return cls(f"{root}/kpi", f"{root}/kpi_values", f"{root}/backfill_report")


def run_kpi_backfill(spark: SparkSession, catalog: LakeTables, measurements: DataFrame,
                     tables: KpiBackfillTables, start: str = KPI_START, end: str = KPI_END,
                     excluded=EXCLUDED_TENANTS, prefix: str = KPI_PREFIX, owner: str = OWNER_TENANT,
                     zone: str = ZONE, seed_registry: DataFrame | None = None,
                     seed_series: DataFrame | None = None) -> DataFrame:
    """Run the whole backfill; returns each covered tenant-day's KPI-series row after the run.

    ``seed_*`` give the registry and series as stored before the first run;
    later runs continue from the latest committed versions.
    """
    tenant = catalog.tenant
    owner_id, owner_uuid = resolve_owner(tenant, owner)
    require_unique_names(ops.covered_tenants(tenant, excluded))

    registry_t, series_t = VersionedTable(spark, tables.registry), VersionedTable(spark, tables.series)
    registry = registry_t.read(SCHEMAS["kpi"]) if registry_t.exists() else seed_registry
    series = series_t.read(SCHEMAS["kpi_values"]) if series_t.exists() else seed_series
    if registry is None or series is None:
        raise ValueError("no stored registry or series: pass seed_registry and seed_series")
    version = max(registry_t.current_version() or 0, series_t.current_version() or 0) + 1

    # 1. Registry with the missing KPI definitions.
    registry_t.commit(ops.ensure_kpis(tenant, registry, owner_id, prefix, excluded, zone), version)
    registry = registry_t.read(SCHEMAS["kpi"])
    kpis = ops.tenant_kpis(tenant, registry, prefix, excluded).persist()

    # 2. Daily counts for every covered tenant and day (reused three times below).
    daily = ops.daily_counts(tenant, catalog.device, catalog.device_measurement, measurements,
                             start, end, excluded, zone).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # 3. Upsert the series.
        series_t.commit(ops.upsert_series(series, ops.kpi_series_rows(daily, kpis, owner_uuid)), version)
        # 4. Advance last values from the final day.
        final = daily.where(F.col("date") == F.lit(end).cast("date")).select("tenant_key", "value")
        registry_t.commit(ops.refresh_last_values(registry, kpis, final, end, zone), version + 1)
        # 5. Report.
        active = cat.sensor_catalog(tenant, catalog.device, catalog.device_measurement).where("reported")
        ops.backfill_summary(kpis, active, daily, start, end).write.mode("append").parquet(
            f"{tables.report}/run_version={version}")
    finally:
        daily.unpersist()
        kpis.unpersist()
    result = (series_t.read(SCHEMAS["kpi_values"])
              .where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
              .join(kpis.select("tenant", "kpi_name", F.col("kpi_uuid").alias("kpi_id")), "kpi_id")
              .where(F.col("tenant_id") == F.lit(owner_uuid))
              .select("tenant", "kpi_name", "kpi_id", "tenant_id", "date", "timestamp", "value"))
    return result


def kpi_backfill_job(spark: SparkSession, data_dir: str, *, start: str = KPI_START, end: str = KPI_END,
                     root: str | None = None) -> DataFrame:
    """Whole daily KPI backfill over the tables in ``data_dir``.

    Registry, series and reports stand below ``root`` (a new folder unless given); a run with the ``root``
    of an earlier one goes on from its tables.
    """
    t = LakeTables(spark, data_dir)
    tables = KpiBackfillTables.under(root or new_run_dir(spark, "kpi_backfill"))
    return run_kpi_backfill(spark, t, t.measurements, tables, start, end, seed_registry=t.kpi, seed_series=t.kpi_values)


def kpi_catch_up_job(spark: SparkSession, data_dir: str, *, start: str = KPI_START, end: str = KPI_END,
                     excluded=EXCLUDED_TENANTS, root: str | None = None) -> DataFrame:
    """Nightly KPI run that goes on from the last one: each KPI's values from the day after its last reported day.

    It uses the backfill's registry and series below ``root`` (a new folder unless given) and returns the
    tenant-days that it wrote.  The registry moves on last, so a run after a stop writes the same days again.
    """
    t = LakeTables(spark, data_dir)
    root = root or new_run_dir(spark, "kpi_catch_up")
    tables = KpiBackfillTables.under(root)
    registry_t, series_t, days_t = (VersionedTable(spark, p) for p in (tables.registry, tables.series, f"{root}/caught_up"))
    owner_id, owner_uuid = resolve_owner(t.tenant, OWNER_TENANT)
    require_unique_names(ops.covered_tenants(t.tenant, excluded))
    stored = registry_t.read(SCHEMAS["kpi"]) if registry_t.exists() else t.kpi
    series = series_t.read(SCHEMAS["kpi_values"]) if series_t.exists() else t.kpi_values
    version = max(table.current_version() or 0 for table in (registry_t, series_t, days_t)) + 1

    registry_t.commit(ops.ensure_kpis(t.tenant, stored, owner_id, KPI_PREFIX, excluded, ZONE), version)
    registry = registry_t.read(SCHEMAS["kpi"])
    kpis = ops.tenant_kpis(t.tenant, registry, KPI_PREFIX, excluded)
    due = ops.unreported_days(kpis, registry, start, end, ZONE)
    first = due.agg(F.min("date")).first()[0]  # measurements of earlier days are not read
    daily = ops.daily_counts(t.tenant, t.device, t.device_measurement, t.measurements, first or end, end, excluded, ZONE)
    days_t.commit(daily.join(due, ["tenant_key", "date"]), version)
    written = days_t.read(version=version)
    if first is not None:
        series_t.commit(ops.upsert_series(series, ops.kpi_series_rows(written, kpis, owner_uuid)), version)
        final = written.where(F.col("date") == F.lit(end).cast("date")).select("tenant_key", "value")
        registry_t.commit(ops.refresh_last_values(registry, kpis, final, end, ZONE), version + 1)
    return written.select("tenant", "kpi_name", "date", "value")


KPI_CATCH_UP_JOB_SQL = f"""
WITH {_DAILY}, {_KPI_OF_TENANT},
r AS (SELECT uuid, CAST(timezone('Europe/Madrid', max(date_last_value_reported)) AS DATE) AS last_day FROM kpi GROUP BY uuid)
SELECT k.tenant, k.kpi_name, d.date, d.value FROM daily d JOIN kpis k ON k.tk = d.tk LEFT JOIN r ON r.uuid = k.kpi_uuid
WHERE r.last_day IS NULL OR d.date > r.last_day
"""


def kpi_backfill_report(spark: SparkSession, data_dir: str, *, start: str = KPI_START, end: str = KPI_END,
                        root: str | None = None) -> DataFrame:
    """Run the KPI backfill and return the report it wrote: one row per covered tenant, with the run's version."""
    root = root or new_run_dir(spark, "kpi_backfill")
    kpi_backfill_job(spark, data_dir, start=start, end=end, root=root)
    reports = spark.read.parquet(KpiBackfillTables.under(root).report)
    latest = reports.agg(F.max("run_version")).first()[0]
    return reports.where(F.col("run_version") == latest).select(
        "tenant", "kpi_name", "kpi_uuid", "start_date", "end_date", "total_sensors", "total_measures",
        F.col("run_version").cast("bigint").alias("run_version"))


def kpi_series_gaps(spark: SparkSession, data_dir: str, *, start: str = KPI_START, end: str = KPI_END) -> DataFrame:
    """Days of the range without a stored value of a covered tenant's KPI, as a backfill would find them."""
    t = LakeTables(spark, data_dir)
    _, owner_uuid = resolve_owner(t.tenant, OWNER_TENANT)
    kpis = ops.tenant_kpis(t.tenant, t.kpi, KPI_PREFIX, EXCLUDED_TENANTS)
    return ops.series_gaps(kpis, t.kpi_values, owner_uuid, start, end)


KPI_SERIES_GAPS_SQL = """
WITH k AS (SELECT 'TM_' || t.name AS kpi_name,
                  (SELECT arg_min(uuid, lower(uuid)) FROM kpi WHERE kpi.name = 'TM_' || t.name) AS kpi_uuid
           FROM tenant t WHERE t.name NOT IN ('DEMO_SANDBOX', 'QA_LAB')),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT kpi_name, kpi_uuid, date FROM k CROSS JOIN days
WHERE NOT EXISTS (SELECT 1 FROM kpi_values v WHERE v.date = days.date AND lower(v.kpi_id) = lower(k.kpi_uuid)
                  AND lower(v.tenant_id) = (SELECT lower(uuid) FROM tenant WHERE name = 'CENTRAL_OPS'))
"""


KNOWN_VALUES_SCHEMA = "tenant_key long, tenant string, date date, value long, replaced long, known_at timestamp"


def late_data_repair_job(spark: SparkSession, data_dir: str, *, start: str = KPI_START, end: str = KPI_END,
                         excluded=EXCLUDED_TENANTS, root: str | None = None) -> DataFrame:
    """Tenant-days that the nightly runs counted too low, with the value first stored and the repaired one.

    The values stand below ``root`` (a new folder unless given) with the moment each was known.  Days of the
    range that no nightly run has stored are stored first, as of the midnight that ends them.  The repair
    then adds the values that later facts changed; repeated without new facts it changes nothing.
    """
    t = LakeTables(spark, data_dir)
    table = VersionedTable(spark, f"{root or new_run_dir(spark, 'late_data_repair')}/daily_values")
    schema = spark.createDataFrame([], KNOWN_VALUES_SCHEMA).schema
    # One pass over the facts counts both what had landed in time and what has landed by now.
    daily = ops.daily_counts(t.tenant, t.device, t.device_measurement, t.measurements, start, end, excluded, ZONE,
                             also={"in_time": repair.landed_in_time("day", ZONE)}).persist(StorageLevel.MEMORY_AND_DISK)

    def add(rows: DataFrame) -> DataFrame:
        version = (table.current_version() or 0) + 1
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if rows.isEmpty():
                return spark.createDataFrame([], schema)
            table.commit(rows.select(*schema.fieldNames()), version)
            return table.read(schema, version)
        finally:
            rows.unpersist()

    try:
        nightly = (daily.withColumn("value", F.col("in_time")).withColumn("replaced", F.lit(None).cast("long"))
                   .withColumn("known_at", repair.day_end("date", ZONE)))
        stored = table.read_all(schema)
        add(nightly if stored is None else nightly.join(stored, repair.KNOWN_VALUE_KEY, "left_anti"))
        repaired = add(repair.changed_values(table.read_all(schema), daily).withColumn("known_at", F.current_timestamp()))
    finally:
        daily.unpersist()
    return repaired.select("tenant", "date", F.col("replaced").alias("first_value"), F.col("value").alias("final_value"))


LATE_DATA_REPAIR_JOB_SQL = f"""
WITH {_ACTIVE_TRIPLES},
m AS (SELECT lower(tenant_id) AS tu, lower(device_id) AS du, lower(sensor_id) AS su, ingested_at,
             coalesce(date, CAST(timezone('Europe/Madrid', ts) AS DATE)) AS day
      FROM (SELECT DISTINCT * FROM measurements)),
c AS (SELECT a.tk, m.day, count(*) AS final_value,
             count(*) FILTER (WHERE ingested_at < timezone('Europe/Madrid', CAST(m.day + 1 AS TIMESTAMP))) AS first_value
      FROM m JOIN active a USING (tu, du, su) WHERE m.day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY a.tk, m.day)
SELECT t.name AS tenant, c.day AS date, c.first_value, c.final_value FROM c JOIN tenant t ON t.id = c.tk
WHERE c.first_value <> c.final_value AND t.name NOT IN ('DEMO_SANDBOX', 'QA_LAB')
"""


def refresh_sensor_last_reported(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Sensor catalog with each last-reported date advanced to the sensor's newest measurement.

    The catalog stands below ``root`` (a new folder unless given).  Dates only move forward, so neither the
    order of runs nor repeated ones matter.
    """
    t = LakeTables(spark, data_dir)
    table = VersionedTable(spark, f"{root or new_run_dir(spark, 'sensor_catalog')}/device_measurement")
    stored = table.read(SCHEMAS["device_measurement"])
    sensors = t.device_measurement if stored is None else stored
    newest = fct.newest_measurements(t.measurements, cat.sensor_catalog(t.tenant, t.device, sensors))
    table.commit(cat.advance_last_reported(sensors, newest), (table.current_version() or 0) + 1)
    return table.read(SCHEMAS["device_measurement"])


REFRESH_SENSOR_LAST_REPORTED_SQL = """
WITH n AS (SELECT lower(tenant_id) AS tu, lower(device_id) AS du, lower(sensor_id) AS su, max(ts) AS newest
           FROM measurements WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
s AS (SELECT dm.id, max(n.newest) AS newest FROM device_measurement dm JOIN device d ON d.id = dm.device_id
      JOIN tenant t ON t.id = d.tenant_id
      JOIN n ON n.tu = lower(t.uuid) AND n.du = lower(d.uuid) AND n.su = lower(dm.uuid) GROUP BY dm.id)
SELECT dm.id, dm.uuid, dm.device_id, dm.name, greatest(dm.date_last_value_reported, s.newest) AS date_last_value_reported
FROM device_measurement dm LEFT JOIN s ON s.id = dm.id
"""


def _name_uuid_sql(digest: str) -> str:
    """SQL text of the version-5 UUID layout of a SHA-1 hex ``digest`` (see ``name_based_uuid``)."""
    return (f"lower(substr({digest},1,8) || '-' || substr({digest},9,4) || '-5' || substr({digest},14,3) || '-' "
            f"|| printf('%x', (CAST(('0x' || substr({digest},17,1)) AS INTEGER) & 3) | 8) "
            f"|| substr({digest},18,3) || '-' || substr({digest},21,12))")


_NAMESPACE_HEX = KPI_NAMESPACE.hex

ENSURE_KPIS_SQL = f"""
WITH missing AS (
  SELECT 'TM_' || name AS kpi_name FROM tenant
  WHERE name NOT IN ('DEMO_SANDBOX', 'QA_LAB') AND 'TM_' || name NOT IN (SELECT name FROM kpi)),
h AS (SELECT kpi_name, sha1(unhex('{_NAMESPACE_HEX}') || encode(kpi_name)) AS d FROM missing)
SELECT uuid, name, tenant_id, time_period, operation, timezone, date_last_value_reported, last_value_reported
FROM kpi
UNION ALL
SELECT {_name_uuid_sql("d")}, kpi_name, (SELECT id FROM tenant WHERE name = 'CENTRAL_OPS'), 'DAILY', 'COUNT',
       'Europe/Madrid', CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS VARCHAR)
FROM h
"""

KPI_BACKFILL_JOB_SQL = f"""
WITH {_DAILY}, {_KPI_OF_TENANT},
ids AS (SELECT tk, tenant, kpi_name, kpi_uuid, sha1(unhex('{_NAMESPACE_HEX}') || encode(kpi_name)) AS d FROM kpis)
SELECT i.tenant, i.kpi_name, coalesce(i.kpi_uuid, {_name_uuid_sql("i.d")}) AS kpi_id,
       (SELECT uuid FROM tenant WHERE name = 'CENTRAL_OPS') AS tenant_id, dl.date, dl.timestamp,
       CAST(dl.value AS VARCHAR) AS value
FROM daily dl JOIN ids i ON i.tk = dl.tk
"""
