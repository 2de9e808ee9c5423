"""Small hand-built catalog and fact tables with known answers.

Tenants 1 OWNER, 2 ACME, 3 EMPTY, 4 SKIPPED.  Sensors (device, tenant):
100 (10, ACME) reported, two evaluated triggers; 101 (10, ACME) never
reported, one evaluated trigger; 102 (11, ACME) reported, one trigger never
evaluated; 103 (12, SKIPPED) reported, no trigger.  Plus rows that must have
no effect: an evaluated trigger without a sensor, and a measurement of
sensor 100 that carries tenant EMPTY's UUID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from carelake.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def uid(kind: int, key: int) -> str:
    return f"{kind:08d}-0000-4000-8000-{key:012d}"


def ts(day: str, hour: int = 12, minute: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, minute, tzinfo=UTC)


def catalog(spark: SparkSession):
    tenant = spark.createDataFrame(
        [(1, uid(1, 1), "OWNER"), (2, uid(1, 2), "ACME"), (3, uid(1, 3), "EMPTY"), (4, uid(1, 4), "SKIPPED")],
        SCHEMAS["tenant"])
    device = spark.createDataFrame(
        [(10, uid(2, 10), 2, "d10", None), (11, uid(2, 11), 2, "d11", None), (12, uid(2, 12), 4, "d12", None)],
        SCHEMAS["device"])
    reported = ts("2023-03-01")
    sensor = spark.createDataFrame(
        [(100, uid(3, 100), 10, "presence", reported), (101, uid(3, 101), 10, "presence", None),
         (102, uid(3, 102), 11, "heart_rate", reported), (103, uid(3, 103), 12, "presence", reported)],
        SCHEMAS["device_measurement"])
    evaluated = ts("2023-01-15")
    trigger = spark.createDataFrame(
        [(1, 100, "x > 1", None, evaluated), (2, 100, "x > 2", None, evaluated),
         (3, 101, "x > 1", None, evaluated), (4, 102, "x > 1", None, None),
         (5, None, "x > 1", None, evaluated)],
        SCHEMAS["sensor_trigger"])
    return tenant, device, sensor, trigger


def _fact(tenant: int, device: int, sensor: int, day: str, minute: int, upper: bool = False):
    ids = [uid(1, tenant), uid(2, device), uid(3, sensor)]
    if upper:
        ids = [i.upper() for i in ids]
    return (*ids, dt.date.fromisoformat(day), ts(day, 12, minute))


def measurements(spark: SparkSession):
    rows = [
        _fact(2, 10, 100, "2023-03-25", 1), _fact(2, 10, 100, "2023-03-25", 2, upper=True),
        _fact(2, 10, 100, "2023-03-27", 1),
        *[_fact(2, 10, 101, "2023-03-25", m) for m in range(5)],
        _fact(2, 11, 102, "2023-03-25", 1),
        *[_fact(4, 12, 103, "2023-03-25", m) for m in range(4)],
        _fact(3, 10, 100, "2023-03-25", 9),  # tenant EMPTY's UUID on ACME's sensor: counts nowhere
    ]
    rows.append(rows[0])  # an exact repeat counts once
    return spark.createDataFrame([(*r, 1.0, r[4]) for r in rows], SCHEMAS["measurements"])


def events(spark: SparkSession):
    rows = [
        *[_fact(2, 10, 100, "2023-02-01", m) for m in range(3)], _fact(2, 10, 100, "2023-02-02", 1),
        *[_fact(2, 10, 101, "2023-02-01", m) for m in range(2)],
        *[_fact(2, 11, 102, "2023-02-01", m) for m in range(7)],
    ]
    rows.append(rows[0])
    return spark.createDataFrame([(*r, "alarm", None, r[4]) for r in rows], SCHEMAS["sensor_events"])


def kpi_registry(spark: SparkSession, acme_last: dt.datetime | None = None):
    return spark.createDataFrame(
        [("aaaaaaaa-0000-4000-8000-000000000001", "TM_ACME", 1, "DAILY", "COUNT", "Europe/Madrid",
          acme_last, None)], SCHEMAS["kpi"])
