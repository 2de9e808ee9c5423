"""Late facts: nightly values, repairs and the sensor catalog, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from carelake.operators import catalog, facts, repair
from carelake.plans import kpi
from carelake.sources.tables import SCHEMAS
from tests import fixtures as fx

ZONE = "Europe/Madrid"


def _tables(spark, folder, late_minutes):
    """A lake folder with the small catalog and one measurement of sensor 100 per entry of ``late_minutes``,
    landed that long after it was taken at noon UTC on 2023-03-25."""
    names = ("tenant", "device", "device_measurement", "sensor_trigger")
    tables = dict(zip(names, fx.catalog(spark), strict=True))
    ids = [fx.uid(1, 2), fx.uid(2, 10), fx.uid(3, 100)]
    taken = fx.ts("2023-03-25")
    tables["measurements"] = spark.createDataFrame(
        [(*ids, taken.date(), taken + dt.timedelta(seconds=i), 1.0, taken + dt.timedelta(minutes=m))
         for i, m in enumerate(late_minutes)], SCHEMAS["measurements"])
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_repair_lists_changed_days_once(spark, scratch):
    # The day ends at 23:00 UTC, 660 minutes after noon: two rows land in time and one exactly at midnight.
    root = os.path.join(scratch, "late")
    run = lambda folder: sorted(tuple(r) for r in kpi.late_data_repair_job(
        spark, folder, start="2023-03-24", end="2023-03-26", excluded=("SKIPPED",), root=root).collect())
    first = _tables(spark, os.path.join(scratch, "lake1"), [0, 659, 660])
    day = dt.date(2023, 3, 25)
    assert run(first) == [("ACME", day, 2, 3)]
    assert run(first) == []
    later = _tables(spark, os.path.join(scratch, "lake2"), [0, 659, 660, 5000])
    assert run(later) == [("ACME", day, 3, 4)]


def test_days_end_at_local_midnight(spark):
    days = spark.createDataFrame([(dt.date(2023, 3, 25),), (dt.date(2023, 3, 26),)], "date date")
    ends = [r[0] for r in days.select(F.unix_seconds(repair.day_end("date", ZONE))).collect()]
    assert ends[1] - ends[0] == 23 * 3600  # the clocks go forward on the 26th


def test_last_reported_dates_only_move_forward(spark):
    tenant, device, sensor, _ = fx.catalog(spark)
    newest = facts.newest_measurements(
        fx.measurements(spark).withColumn("value", F.when(F.minute("ts") != 4, F.col("value")).otherwise(float("nan"))),
        catalog.sensor_catalog(tenant, device, sensor))
    moved = catalog.advance_last_reported(sensor, newest)
    dates = {r.id: (r.date_last_value_reported.day, r.date_last_value_reported.minute) for r in moved.collect()}
    assert dates == {100: (27, 1), 101: (25, 3), 102: (25, 1), 103: (25, 3)}
    assert not catalog.advance_last_reported(moved, newest).exceptAll(moved).count()
    early = newest.withColumn("newest", F.lit(fx.ts("2020-01-01")))
    assert not catalog.advance_last_reported(moved, early).exceptAll(moved).count()


def test_gaps_of_a_series(spark):
    kpis = spark.createDataFrame([("TM_A", "AB"), ("TM_B", None)], "kpi_name string, kpi_uuid string")
    stored = spark.createDataFrame(
        [("OWN", "ab", dt.date(2023, 1, 2), 0, None), ("else", "ab", dt.date(2023, 1, 1), 0, "1")], SCHEMAS["kpi_values"])
    from carelake.operators.kpi import series_gaps
    gaps = sorted((r.kpi_name, r.date.day) for r in series_gaps(kpis, stored, "own", "2023-01-01", "2023-01-03").collect())
    assert gaps == [("TM_A", 1), ("TM_A", 3), ("TM_B", 1), ("TM_B", 2), ("TM_B", 3)]


def test_reports_of_two_runs_stay_apart(spark, small_dir, scratch):
    root = os.path.join(scratch, "reports")
    run = lambda end: kpi.kpi_backfill_report(spark, small_dir, start="2023-01-01", end=end, root=root)
    first = run("2023-01-31")
    rows = first.collect()
    second = run("2023-01-02").collect()
    assert len(rows) == len(second) and {r.run_version for r in rows}.isdisjoint(r.run_version for r in second)
    assert max(r.run_version for r in rows) < min(r.run_version for r in second)
    assert {r.kpi_uuid for r in rows} == {r.kpi_uuid for r in second} and None not in {r.kpi_uuid for r in rows}
    assert sum(r.total_measures for r in rows) > sum(r.total_measures for r in second) > 0
