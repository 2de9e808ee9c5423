"""Catalog operators: tenants, sensors, triggers and catalog checks.

The catalog is relational (``tenant`` 1-N ``device`` 1-N ``device_measurement``
1-N ``sensor_trigger``) and joins on integer ids, while fact rows refer to it
by the UUID triple (tenant, device, sensor).  Joins here are left to the
planner: catalog tables are small next to the facts, and adaptive execution
broadcasts a side only when its measured size is under the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.uuids import canonical_uuid, is_uuid_text


def covered_tenants(tenant: DataFrame, excluded: Iterable[str] = ()) -> DataFrame:
    """Tenant rows whose name is not exactly one of ``excluded`` (case and blanks matter)."""
    names = list(excluded)
    return tenant.where(~F.col("name").isin(names)) if names else tenant


def list_tenants(tenant: DataFrame, excluded: Iterable[str] = ()) -> DataFrame:
    return covered_tenants(tenant, excluded).select("name")


def sensor_catalog(tenant: DataFrame, device: DataFrame, sensor: DataFrame) -> DataFrame:
    """Every sensor whose device and tenant exist, with its lower-case UUID triple.

    Columns: sensor_id, tenant_key, tenant, tenant_uuid, device_uuid, sensor_uuid, reported.
    """
    t = tenant.select(F.col("id").alias("tenant_key"), F.col("name").alias("tenant"),
                      canonical_uuid("uuid").alias("tenant_uuid"))
    d = device.select(F.col("id").alias("device_key"), F.col("tenant_id").alias("tenant_key"),
                      canonical_uuid("uuid").alias("device_uuid"))
    s = sensor.select(F.col("id").alias("sensor_id"), F.col("device_id").alias("device_key"),
                      canonical_uuid("uuid").alias("sensor_uuid"),
                      F.col("date_last_value_reported").isNotNull().alias("reported"))
    return (s.join(d, "device_key").join(t, "tenant_key")
             .select("sensor_id", "tenant_key", "tenant", "tenant_uuid", "device_uuid",
                     "sensor_uuid", "reported"))


TRIPLE = ["tenant_uuid", "device_uuid", "sensor_uuid"]


def active_sensors(tenant: DataFrame, device: DataFrame, sensor: DataFrame) -> DataFrame:
    """Sensors that have reported (``date_last_value_reported`` set), all tenants."""
    return (sensor_catalog(tenant, device, sensor).where("reported")
            .select("sensor_id", "tenant", *TRIPLE))


def evaluated_triggers(trigger: DataFrame) -> DataFrame:
    """Number of evaluated triggers per sensor id (``sensor_id``, ``n_triggers``)."""
    return (trigger.where(F.col("device_measurement_id").isNotNull()
                          & F.col("last_evaluation").isNotNull())
                   .groupBy(F.col("device_measurement_id").alias("sensor_id"))
                   .agg(F.count(F.lit(1)).alias("n_triggers")))


def triggered_sensor_catalog(tenant: DataFrame, device: DataFrame, sensor: DataFrame,
                             trigger: DataFrame) -> DataFrame:
    """Sensors with at least one evaluated trigger, reported or not, each once."""
    return sensor_catalog(tenant, device, sensor).join(evaluated_triggers(trigger), "sensor_id")


def triggered_sensors(tenant: DataFrame, device: DataFrame, sensor: DataFrame,
                      trigger: DataFrame) -> DataFrame:
    return (triggered_sensor_catalog(tenant, device, sensor, trigger)
            .select("sensor_id", "tenant", *TRIPLE, "n_triggers"))


def sensors_per_tenant(tenant: DataFrame, device: DataFrame, sensor: DataFrame,
                       trigger: DataFrame) -> DataFrame:
    """Devices, sensors, active sensors and triggered sensors per tenant; zeros included."""
    devices = device.groupBy(F.col("tenant_id").alias("tenant_key")).agg(F.count(F.lit(1)).alias("devices"))
    flagged = (sensor.select(F.col("id").alias("sensor_id"), F.col("device_id"),
                             F.col("date_last_value_reported").isNotNull().alias("reported"))
               .join(evaluated_triggers(trigger).select("sensor_id", F.lit(True).alias("triggered")),
                     "sensor_id", "left"))
    sensors = (flagged.join(device.select(F.col("id").alias("device_id"),
                                          F.col("tenant_id").alias("tenant_key")), "device_id")
               .groupBy("tenant_key")
               .agg(F.count(F.lit(1)).alias("sensors"),
                    F.count(F.when(F.col("reported"), 1)).alias("active_sensors"),
                    F.count(F.when(F.col("triggered"), 1)).alias("triggered_sensors")))
    zero = F.lit(0).cast("bigint")
    return (tenant.select(F.col("id").alias("tenant_key"), F.col("name").alias("tenant"))
            .join(devices, "tenant_key", "left").join(sensors, "tenant_key", "left")
            .select("tenant",
                    F.coalesce("devices", zero).alias("devices"),
                    F.coalesce("sensors", zero).alias("sensors"),
                    F.coalesce("active_sensors", zero).alias("active_sensors"),
                    F.coalesce("triggered_sensors", zero).alias("triggered_sensors")))


def owner_tenant(tenant: DataFrame, owner_name: str) -> DataFrame:
    """One row (owner_id, owner_uuid) for the tenant named exactly ``owner_name``.

    Evaluating it fails when no tenant, or more than one, has that name.
    """
    found = tenant.where(F.col("name") == F.lit(owner_name)).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.min("uuid").alias("uuid"))
    failure = F.raise_error(F.concat(F.lit(f"owner tenant {owner_name!r} must exist exactly once, found "),
                                     F.col("n").cast("string")))
    ok = F.col("n") == 1
    return found.select(F.when(ok, F.col("id")).otherwise(failure).alias("owner_id"),
                        F.when(ok, F.col("uuid")).otherwise(failure).alias("owner_uuid"))


def catalog_problems(tenant: DataFrame, device: DataFrame, sensor: DataFrame,
                     trigger: DataFrame, kpi: DataFrame) -> DataFrame:
    """One row per catalog row and problem: orphan, bad_uuid, duplicate_uuid, duplicate_name."""
    def rows(df: DataFrame, table: str, key: str, problem: str) -> DataFrame:
        return df.select(F.lit(table).alias("source_table"), F.col(key).cast("string").alias("row_key"),
                         F.lit(problem).alias("problem"))

    parts = [
        rows(device.join(tenant.select(F.col("id").alias("tenant_id")), "tenant_id", "left_anti"),
             "device", "id", "orphan"),
        rows(sensor.join(device.select(F.col("id").alias("device_id")), "device_id", "left_anti"),
             "device_measurement", "id", "orphan"),
        rows(trigger.where(F.col("device_measurement_id").isNotNull())
                    .join(sensor.select(F.col("id").alias("device_measurement_id")),
                          "device_measurement_id", "left_anti"),
             "sensor_trigger", "id", "orphan"),
    ]
    keyed = {"tenant": (tenant, "id"), "device": (device, "id"),
             "device_measurement": (sensor, "id"), "kpi": (kpi, "uuid")}
    for table, (df, key) in keyed.items():
        parts.append(rows(df.where(~is_uuid_text("uuid")), table, key, "bad_uuid"))
        with_canon = df.withColumn("_canon", canonical_uuid("uuid"))
        repeated = (with_canon.where(F.col("_canon").isNotNull()).groupBy("_canon")
                    .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_canon"))
        parts.append(rows(with_canon.join(repeated, "_canon", "left_semi"), table, key, "duplicate_uuid"))
    for table, (df, key) in {"tenant": (tenant, "id"), "kpi": (kpi, "uuid")}.items():
        repeated = (df.where(F.col("name").isNotNull()).groupBy("name")
                    .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("name"))
        parts.append(rows(df.join(repeated, "name", "left_semi"), table, key, "duplicate_name"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def advance_last_reported(sensor: DataFrame, newest: DataFrame) -> DataFrame:
    """Sensor rows with ``date_last_value_reported`` moved on to ``newest`` where that is later."""
    latest = F.greatest("date_last_value_reported", "newest")
    return (sensor.join(newest.withColumnRenamed("sensor_id", "id"), "id", "left")
            .select(*[latest.alias(c) if c == "date_last_value_reported" else F.col(c) for c in sensor.columns]))
