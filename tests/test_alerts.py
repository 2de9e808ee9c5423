"""Joins of instants with intervals, and alerts, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from carelake.operators import anomaly
from carelake.operators.intervals import with_intervals
from carelake.sources.sinks import DayTable
from carelake.sources.tables import SCHEMAS
from tests import fixtures as fx


def at(hour):
    return fx.ts("2023-02-01", 0) + dt.timedelta(hours=hour)


@pytest.mark.parametrize("cell_seconds", [3600, 50_000, 10**9])
def test_instants_meet_the_intervals_that_hold_them(spark, cell_seconds):
    intervals = spark.createDataFrame(
        [("a", at(2), at(30), 1), ("a", at(30), at(31), 2), ("b", at(0), at(90), 3), ("a", at(9), at(8), 4)],
        "k string, start timestamp, end timestamp, n int")
    rows = spark.createDataFrame([("a", at(h)) for h in (1, 2, 17, 30, 32)] + [("a", at(17)), ("c", at(5)), (None, at(5)), ("a", None)],
                                 "k string, ts timestamp")
    found = with_intervals(rows, intervals, ["k"], "ts", cell_seconds).collect()
    hour = lambda ts: None if ts is None else (ts.replace(tzinfo=None) - at(0).replace(tzinfo=None)).total_seconds() // 3600
    got = sorted(((r.k or "", hour(r.ts) or 0, sorted(i.n for i in r.intervals)) for r in found))
    assert got == [("", 5, []), ("a", 0, []), ("a", 1, []), ("a", 2, [1]), ("a", 17, [1]), ("a", 17, [1]), ("a", 30, [1, 2]),
                   ("a", 32, []), ("c", 5, [])]


def test_alerts_name_the_sensor_and_count_the_devices_events(spark):
    tenant, device, sensor, _ = fx.catalog(spark)
    known, unknown = fx.uid(3, 100).upper(), "no-such-sensor"
    intervals = spark.createDataFrame([(known, at(10), at(14)), (known, at(20), at(30)), (unknown, at(10), at(14))],
                                      "sensor_id string, start timestamp, end timestamp")
    scored = spark.createDataFrame(
        [(known, at(10), 0.0, 0.0, -9.0), (known, at(14), 0.0, 0.0, 4.0), (known, at(15), 0.0, 0.0, 99.0),
         (known, at(25), 0.0, 0.0, 5.0), (unknown, at(12), 0.0, 0.0, 7.0)],
        "sensor_id string, ds timestamp, y double, yhat double, diff double")
    ids = (fx.uid(1, 2), fx.uid(2, 10).upper())
    event = lambda sensor_id, hour, ids=ids: (*ids, fx.uid(3, sensor_id), at(hour).date(), at(hour), "alarm", None, at(hour))
    events = spark.createDataFrame(
        [event(100, 10), event(100, 10), event(101, 14), event(100, 15), event(102, 12, (fx.uid(1, 2), fx.uid(2, 11)))],
        SCHEMAS["sensor_events"])
    rows = anomaly.alerts(intervals, scored, tenant, device, sensor, events).collect()
    assert sorted((r.sensor_id == known, r.peak, r.events, r.tenant, r.device_uuid, r.sensor_name) for r in rows) == [
        (False, 7.0, 0, None, None, None), (True, 5.0, 0, "ACME", fx.uid(2, 10), "presence"),
        (True, 9.0, 2, "ACME", fx.uid(2, 10), "presence")]


def test_days_are_appended_and_replaced_in_one_table(spark, scratch):
    table = DayTable(spark, f"{scratch}/days", "name string, date string, n long")
    rows = lambda *days: spark.createDataFrame([("x", day, n) for day, n in days], "name string, date string, n long")
    days = lambda *names: spark.createDataFrame([(name,) for name in names], "date string")
    content = lambda: sorted((r.date, r.n) for r in table.read().collect())
    assert content() == []
    table.append(rows(("d1", 1), ("d2", 1)))
    table.append(rows(("d1", 1)))
    assert content() == [("d1", 1), ("d1", 1), ("d2", 1)]
    table.replace(rows(("d1", 5)), days("d1", "d3"))
    table.append(rows(("d1", 6)))
    assert content() == [("d1", 5), ("d1", 6), ("d2", 1)]
    table.replace(rows(("d2", 7)), days("d1", "d2"))  # a replaced day without rows is empty
    assert content() == [("d2", 7)]
