"""Daily-count KPIs: per-tenant daily counts, the KPI registry and the KPI series.

One plan covers every tenant and every day of the range at once: the
per-sensor-day counts are summed per tenant and day and left-joined onto
the grid of covered tenants and days, so empty days and tenants without
sensors come out as 0.  Registry and series updates are joins and unions
(an upsert is an anti-join of the stored rows plus the new rows).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.time import days_in_range, local_day, local_midnight_ms
from carelake.functions.uuids import canonical_uuid, name_based_uuid
from carelake.operators.catalog import covered_tenants, sensor_catalog
from carelake.operators.facts import MEASUREMENT_IDS, facts_in_days, tenant_day_totals, triple_day_counts

REGISTRY_COLUMNS = ["uuid", "name", "tenant_id", "time_period", "operation", "timezone",
                    "date_last_value_reported", "last_value_reported"]
SERIES_KEY = ["tenant_id", "kpi_id", "date"]


def tenant_day_grid(tenants: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per tenant row and calendar day of the range (tenant_key, tenant, date)."""
    return tenants.select(F.col("id").alias("tenant_key"), F.col("name").alias("tenant"),
                          F.explode(days_in_range(start, end)).alias("date"))


def daily_counts(tenant: DataFrame, device: DataFrame, sensor: DataFrame, measurements: DataFrame,
                 start: str | dt.date, end: str | dt.date, excluded: Iterable[str] = (),
                 zone: str = "Europe/Madrid", also: dict[str, Column] | None = None) -> DataFrame:
    """Active-sensor measurement counts per covered tenant and day, zero days filled.

    Columns: tenant_key, tenant, date, timestamp, value and the further counts ``also`` (see ``triple_day_counts``).
    """
    active = sensor_catalog(tenant, device, sensor).where("reported")
    counts = triple_day_counts(measurements, start=start, end=end, zone=zone, also=also)
    totals = tenant_day_totals(counts, active)
    grid = tenant_day_grid(covered_tenants(tenant, excluded), start, end)
    return (grid.join(totals, ["tenant_key", "date"], "left")
            .select("tenant_key", "tenant", "date", local_midnight_ms("date", zone).alias("timestamp"),
                    *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("value", *(also or ()))]))


def tenant_day_measurement_totals(tenant: DataFrame, device: DataFrame, sensor: DataFrame,
                                  measurements: DataFrame, zone: str = "Europe/Madrid") -> DataFrame:
    """Active-sensor counts per tenant and every day with data (no zero rows)."""
    active = sensor_catalog(tenant, device, sensor).where("reported")
    totals = tenant_day_totals(triple_day_counts(measurements, zone=zone), active)
    names = tenant.select(F.col("id").alias("tenant_key"), F.col("name").alias("tenant"))
    return totals.join(names, "tenant_key").select("tenant", "date", "value")


def sensor_day_counts(sensors: DataFrame, counts: DataFrame) -> DataFrame:
    """Per-sensor-day counts (sensor_id, date, n) for the sensors listed."""
    return (sensors.select("sensor_id", "tenant_uuid", "device_uuid", "sensor_uuid")
            .join(counts, ["tenant_uuid", "device_uuid", "sensor_uuid"])
            .select("sensor_id", "date", "n"))


def reporting_sensors_estimate(tenant: DataFrame, device: DataFrame, sensor: DataFrame,
                               measurements: DataFrame, start: str | dt.date, end: str | dt.date,
                               zone: str = "Europe/Madrid", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active sensors reporting per tenant and day (HyperLogLog++).

    Facts meet the catalog first, so the sketches are combined map-side and only they are shuffled
    for the count; repeated rows do not matter to it.
    """
    active = sensor_catalog(tenant, device, sensor).where("reported")
    tenant_id, device_id, sensor_id = MEASUREMENT_IDS
    reports = facts_in_days(measurements, start, end, zone).select(
        canonical_uuid(tenant_id).alias("tenant_uuid"), canonical_uuid(device_id).alias("device_uuid"),
        canonical_uuid(sensor_id).alias("sensor_uuid"), F.col("day").alias("date"))
    return (reports.join(active.select("sensor_id", "tenant_key", "tenant", "tenant_uuid", "device_uuid",
                                     "sensor_uuid"), ["tenant_uuid", "device_uuid", "sensor_uuid"])
            .groupBy("tenant_key", "tenant", "date")
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors"))
            .select("tenant", "date", "sensors"))


def kpi_name(prefix: str, name: Column | str = "name") -> Column:
    return F.concat(F.lit(prefix), F.col(name) if isinstance(name, str) else name)


def first_kpi_per_name(kpi: DataFrame) -> DataFrame:
    """One row per exact KPI name: the smallest uuid (by lower-case text) and the row count."""
    return kpi.groupBy("name").agg(F.min_by("uuid", F.lower("uuid")).alias("uuid"),
                                   F.count(F.lit(1)).alias("n"))


def tenant_kpis(tenant: DataFrame, kpi: DataFrame, prefix: str = "TM_",
                excluded: Iterable[str] = ()) -> DataFrame:
    """Covered tenants with their expected KPI name and chosen KPI uuid (null when none).

    Columns: tenant_key, tenant, kpi_name, kpi_uuid.
    """
    chosen = first_kpi_per_name(kpi).select(F.col("name").alias("kpi_name"), F.col("uuid").alias("kpi_uuid"))
    return (covered_tenants(tenant, excluded)
            .select(F.col("id").alias("tenant_key"), F.col("name").alias("tenant"),
                    kpi_name(prefix).alias("kpi_name"))
            .join(chosen, "kpi_name", "left")
            .select("tenant_key", "tenant", "kpi_name", "kpi_uuid"))


def missing_kpis(tenant: DataFrame, kpi: DataFrame, prefix: str = "TM_",
                 excluded: Iterable[str] = ()) -> DataFrame:
    """Covered tenants whose expected KPI name matches no registry name exactly."""
    return (covered_tenants(tenant, excluded)
            .select(F.col("name").alias("tenant"), kpi_name(prefix).alias("kpi_name"))
            .join(kpi.select(F.col("name").alias("kpi_name")), "kpi_name", "left_anti")
            .select("tenant", "kpi_name"))


def ensure_kpis(tenant: DataFrame, kpi: DataFrame, owner_id: int, prefix: str = "TM_",
                excluded: Iterable[str] = (), zone: str = "Europe/Madrid") -> DataFrame:
    """The registry plus a daily-count KPI for every covered tenant lacking one.

    New identifiers are name-based, so running this on its own output adds nothing.
    """
    new = missing_kpis(tenant, kpi, prefix, excluded).select(
        name_based_uuid("kpi_name").alias("uuid"), F.col("kpi_name").alias("name"),
        F.lit(owner_id).cast("bigint").alias("tenant_id"), F.lit("DAILY").alias("time_period"),
        F.lit("COUNT").alias("operation"), F.lit(zone).alias("timezone"),
        F.lit(None).cast("timestamp").alias("date_last_value_reported"),
        F.lit(None).cast("string").alias("last_value_reported"))
    return kpi.select(*REGISTRY_COLUMNS).unionByName(new)


def kpi_series_rows(daily: DataFrame, kpis: DataFrame, owner_uuid: str) -> DataFrame:
    """KPI-series rows for the tenant-days in ``daily`` of tenants that have a KPI."""
    return (daily.join(kpis.where(F.col("kpi_uuid").isNotNull()).select("tenant_key", "kpi_uuid"),
                       "tenant_key")
            .select(F.lit(owner_uuid).alias("tenant_id"), F.col("kpi_uuid").alias("kpi_id"), "date",
                    "timestamp", F.col("value").cast("string").alias("value")))


def series_gaps(kpis: DataFrame, series: DataFrame, owner_uuid: str, start: str | dt.date,
                end: str | dt.date) -> DataFrame:
    """KPI and day of the range without a row in ``series``; a null ``kpi_uuid`` has no row at all."""
    days = kpis.select("kpi_name", "kpi_uuid", F.explode(days_in_range(start, end)).alias("date"),
                       canonical_uuid("kpi_uuid").alias("_kpi"))
    stored = series.where(canonical_uuid("tenant_id") == F.lit(owner_uuid.lower())).select(
        canonical_uuid("kpi_id").alias("_kpi"), "date")
    return days.join(stored, ["_kpi", "date"], "left_anti").select("kpi_name", "kpi_uuid", "date")


def unreported_days(kpis: DataFrame, registry: DataFrame, start: str | dt.date, end: str | dt.date,
                    zone: str = "Europe/Madrid") -> DataFrame:
    """Days of the range after each KPI's last reported one; all of them if it has reported none."""
    last = registry.groupBy(F.col("uuid").alias("kpi_uuid")).agg(
        local_day(F.max("date_last_value_reported"), zone).alias("last_day"))
    return (kpis.join(last, "kpi_uuid", "left")
            .select("tenant_key", "kpi_name", "last_day", F.explode(days_in_range(start, end)).alias("date"))
            .where("last_day is null or date > last_day").drop("last_day"))


def upsert_series(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows whose key is not recomputed, plus the recomputed rows."""
    keys = fresh.select(*SERIES_KEY).distinct()
    return (stored.select("tenant_id", "kpi_id", "date", "timestamp", "value")
            .join(keys, SERIES_KEY, "left_anti").unionByName(fresh))


def refresh_last_values(kpi: DataFrame, kpis: DataFrame, final_day: DataFrame,
                        final_day_date: str | dt.date, zone: str = "Europe/Madrid") -> DataFrame:
    """Advance each covered KPI's last value to the final day, unless the stored date is later.

    ``final_day`` holds (tenant_key, value) for the final day; an equal
    stored instant is overwritten, a later one is left alone.
    """
    instant = F.timestamp_millis(local_midnight_ms(F.lit(final_day_date).cast("date"), zone))
    targets = (kpis.where(F.col("kpi_uuid").isNotNull()).join(final_day, "tenant_key")
               .select(F.col("kpi_uuid").alias("_target"), F.col("value").cast("string").alias("_value"))
               .distinct())
    joined = kpi.join(targets, kpi["uuid"] == targets["_target"], "left")
    advance = F.col("_target").isNotNull() & (
        F.col("date_last_value_reported").isNull() | (F.col("date_last_value_reported") <= instant))
    return joined.select(
        "uuid", "name", "tenant_id", "time_period", "operation", "timezone",
        F.when(advance, instant).otherwise(F.col("date_last_value_reported")).alias("date_last_value_reported"),
        F.when(advance, F.col("_value")).otherwise(F.col("last_value_reported")).alias("last_value_reported"))


def backfill_summary(kpis: DataFrame, active: DataFrame, daily: DataFrame,
                     start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Per covered tenant: KPI name and id, range, active sensors and total measures."""
    sensors = active.groupBy("tenant_key").agg(F.count(F.lit(1)).alias("total_sensors"))
    measures = daily.groupBy("tenant_key").agg(F.sum("value").alias("total_measures"))
    zero = F.lit(0).cast("bigint")
    return (kpis.join(sensors, "tenant_key", "left").join(measures, "tenant_key", "left")
            .select("tenant", "kpi_name", "kpi_uuid",
                    F.lit(start).cast("date").alias("start_date"), F.lit(end).cast("date").alias("end_date"),
                    F.coalesce("total_sensors", zero).alias("total_sensors"),
                    F.coalesce("total_measures", zero).alias("total_measures")))
