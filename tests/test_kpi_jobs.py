"""Daily counts, event totals and the KPI registry on hand-built tables with known answers."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from carelake.functions.uuids import KPI_NAMESPACE
from carelake.operators import catalog as cat
from carelake.operators import events as ev
from carelake.operators import kpi as ops
from carelake.plans.kpi import KpiBackfillTables, resolve_owner, run_kpi_backfill
from carelake.sources.tables import SCHEMAS
from tests import fixtures as fx

ZONE = "Europe/Madrid"


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_daily_counts_zero_fill_case_and_repeats(spark):
    tenant, device, sensor, _ = fx.catalog(spark)
    out = ops.daily_counts(tenant, device, sensor, fx.measurements(spark), "2023-03-25", "2023-03-27",
                           ["SKIPPED"], ZONE).collect()
    assert len(out) == 9
    got = {(r["tenant"], r["date"].isoformat()): r["value"] for r in out}
    assert [got[("ACME", d)] for d in ("2023-03-25", "2023-03-26", "2023-03-27")] == [3, 0, 1]
    assert all(got[(t, d)] == 0 for t in ("OWNER", "EMPTY")
               for d in ("2023-03-25", "2023-03-26", "2023-03-27"))


def test_madrid_midnights_respect_dst(spark):
    tenant, device, sensor, _ = fx.catalog(spark)
    out = ops.daily_counts(tenant, device, sensor, fx.measurements(spark), "2023-03-25", "2023-03-27",
                           [], ZONE).where("tenant = 'ACME'").collect()
    assert {r["date"].isoformat(): r["timestamp"] for r in out} == {
        "2023-03-25": 1679698800000, "2023-03-26": 1679785200000, "2023-03-27": 1679868000000}
    oct_ = spark.createDataFrame([(dt.date(2023, 10, 29),), (dt.date(2023, 10, 30),)], "d date")
    from carelake.functions.time import local_midnight_ms
    assert [r[0] for r in oct_.select(local_midnight_ms("d", ZONE)).orderBy(1).collect()] == [
        1698530400000, 1698620400000]


def test_reversed_range_is_an_error(spark):
    tenant, device, sensor, _ = fx.catalog(spark)
    with pytest.raises(ValueError):
        ops.daily_counts(tenant, device, sensor, fx.measurements(spark), "2023-03-27", "2023-03-25")


def test_event_totals_count_triggered_sensors_once(spark):
    tenant, device, sensor, trigger = fx.catalog(spark)
    out = ev.event_totals(tenant, device, sensor, trigger, fx.events(spark), "2023-02-01", "2023-02-01").collect()
    assert {r["tenant"]: r["total_events"] for r in out} == {"OWNER": 0, "ACME": 5, "EMPTY": 0, "SKIPPED": 0}


def test_triggered_sensors_ignore_reporting_and_null_sensor(spark):
    tenant, device, sensor, trigger = fx.catalog(spark)
    got = {r["sensor_id"]: r["n_triggers"] for r in cat.triggered_sensors(tenant, device, sensor, trigger).collect()}
    assert got == {100: 2, 101: 1}


def test_ensure_kpis_adds_missing_with_name_based_ids_and_is_idempotent(spark):
    tenant, *_ = fx.catalog(spark)
    registry = fx.kpi_registry(spark)
    once = ops.ensure_kpis(tenant, registry, owner_id=1, excluded=["SKIPPED"], zone=ZONE)
    new = {r["name"]: r for r in once.collect() if r["name"] != "TM_ACME"}
    assert set(new) == {"TM_OWNER", "TM_EMPTY"}
    for name, row in new.items():
        assert row["tenant_id"] == 1 and row["time_period"] == "DAILY" and row["operation"] == "COUNT"
        assert row["uuid"] == str(uuid.uuid5(KPI_NAMESPACE, name))
        assert row["date_last_value_reported"] is None and row["last_value_reported"] is None
    twice = ops.ensure_kpis(tenant, once, owner_id=1, excluded=["SKIPPED"], zone=ZONE)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_name_based_uuid_handles_non_ascii(spark):
    from carelake.functions.uuids import name_based_uuid
    names = ["TM_CAÑADA_AGUA", "TM_MONTE_SALUD ", "TM_" + "X" * 170, ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(name_based_uuid("n")).collect()]
    assert got == [str(uuid.uuid5(KPI_NAMESPACE, n)) for n in names]


@pytest.mark.parametrize("stored,advanced", [
    (None, True), ("2023-03-26", True), ("2023-03-27", True), ("2023-03-28", False)])
def test_refresh_last_values_guard(spark, stored, advanced):
    tenant, device, sensor, _ = fx.catalog(spark)
    stored_ts = None if stored is None else dt.datetime.fromisoformat(stored + "T00:00:00+01:00")
    if stored == "2023-03-27":
        stored_ts = dt.datetime(2023, 3, 26, 22, 0, tzinfo=dt.timezone.utc)  # equal instant overwrites
    registry = fx.kpi_registry(spark, stored_ts)
    kpis = ops.tenant_kpis(tenant, registry, excluded=["SKIPPED"])
    daily = ops.daily_counts(tenant, device, sensor, fx.measurements(spark), "2023-03-25", "2023-03-27",
                             ["SKIPPED"], ZONE)
    final = daily.where(F.col("date") == F.lit("2023-03-27").cast("date")).select("tenant_key", "value")
    row = (ops.refresh_last_values(registry, kpis, final, "2023-03-27", ZONE)
           .select(F.unix_millis("date_last_value_reported").alias("ms"), "last_value_reported").collect()[0])
    if advanced:
        assert (row["ms"], row["last_value_reported"]) == (1679868000000, "1")
    else:
        assert (row["ms"], row["last_value_reported"]) == (int(stored_ts.timestamp() * 1000), None)


def test_backfill_summary(spark):
    tenant, device, sensor, _ = fx.catalog(spark)
    kpis = ops.tenant_kpis(tenant, fx.kpi_registry(spark), excluded=["SKIPPED"])
    active = cat.sensor_catalog(tenant, device, sensor).where("reported")
    daily = ops.daily_counts(tenant, device, sensor, fx.measurements(spark), "2023-03-25", "2023-03-27",
                             ["SKIPPED"], ZONE)
    acme = _by(ops.backfill_summary(kpis, active, daily, "2023-03-25", "2023-03-27").collect(), "tenant")[("ACME",)]
    assert (acme["total_sensors"], acme["total_measures"], acme["kpi_name"]) == (2, 4, "TM_ACME")


def test_owner_must_exist_exactly_once(spark):
    tenant, *_ = fx.catalog(spark)
    assert resolve_owner(tenant, "OWNER")[0] == 1
    with pytest.raises(ValueError):
        resolve_owner(tenant, "NOBODY")
    twice = tenant.unionByName(tenant.where("name = 'OWNER'").withColumn("id", F.lit(99).cast("bigint")))
    with pytest.raises(ValueError):
        resolve_owner(twice, "OWNER")
    with pytest.raises(Exception):
        cat.owner_tenant(twice, "OWNER").collect()


def test_backfill_job_rerun_leaves_same_tables(spark, scratch):
    tenant, device, sensor, _ = fx.catalog(spark)

    class Catalog:
        pass

    c = Catalog()
    c.tenant, c.device, c.device_measurement = tenant, device, sensor
    tables = KpiBackfillTables.under(f"{scratch}/backfill")
    seed_series = spark.createDataFrame(
        [(fx.uid(1, 1), "aaaaaaaa-0000-4000-8000-000000000001", dt.date(2023, 3, 25), 0, "77"),
         (fx.uid(1, 1), "aaaaaaaa-0000-4000-8000-000000000001", dt.date(2023, 3, 1), 0, "5")],
        SCHEMAS["kpi_values"])
    kwargs = dict(start="2023-03-25", end="2023-03-27", excluded=["SKIPPED"], owner="OWNER",
                  seed_registry=fx.kpi_registry(spark), seed_series=seed_series)
    first = sorted(map(tuple, run_kpi_backfill(spark, c, fx.measurements(spark), tables, **kwargs).collect()))
    second = sorted(map(tuple, run_kpi_backfill(spark, c, fx.measurements(spark), tables, **kwargs).collect()))
    assert first == second and len(first) == 9
    acme = [r for r in first if r[0] == "ACME"]
    assert [r[6] for r in sorted(acme, key=lambda r: r[4])] == ["3", "0", "1"]
    from carelake.sources.sinks import VersionedTable
    series = VersionedTable(spark, tables.series).read()
    kept = series.where(F.col("date") == F.lit("2023-03-01").cast("date")).collect()
    assert [r["value"] for r in kept] == ["5"]


def test_backfill_rerun_after_a_stop_repairs_the_tables(spark, scratch):
    tenant, device, sensor, _ = fx.catalog(spark)

    class Catalog:
        pass

    c = Catalog()
    c.tenant, c.device, c.device_measurement = tenant, device, sensor
    kwargs = dict(start="2023-03-25", end="2023-03-27", excluded=["SKIPPED"], owner="OWNER",
                  seed_registry=fx.kpi_registry(spark),
                  seed_series=spark.createDataFrame([], SCHEMAS["kpi_values"]))
    clean = KpiBackfillTables.under(f"{scratch}/clean")
    want = sorted(map(tuple, run_kpi_backfill(spark, c, fx.measurements(spark), clean, **kwargs).collect()))
    # A run that stopped after writing only the completed registry.
    stopped = KpiBackfillTables.under(f"{scratch}/stopped")
    from carelake.sources.sinks import VersionedTable
    VersionedTable(spark, stopped.registry).commit(
        ops.ensure_kpis(tenant, fx.kpi_registry(spark), 1, excluded=["SKIPPED"]), 1)
    got = sorted(map(tuple, run_kpi_backfill(spark, c, fx.measurements(spark), stopped, **kwargs).collect()))
    assert got == want
    def registry(tables):
        return sorted(map(tuple, VersionedTable(spark, tables.registry).read().collect()))

    assert registry(stopped) == registry(clean)
