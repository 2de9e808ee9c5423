"""Last values before each row, readings behind events, replayed alarm rules and the replication's audit."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from carelake.operators import cdc, events, replay
from carelake.operators.ordered import with_last_value
from carelake.sources.tables import SCHEMAS
from tests import fixtures
from tests.fixtures import ts, uid

IDS = (uid(1, 2), uid(2, 10), uid(3, 100))


def _measured(spark, *readings):
    """Made-up readings of sensor 100: (day, hour, value) and, if given, the day on which it landed."""
    rows = [(*IDS, None, ts(day, hour), value, ts(landed[0] if landed else day, 23)) for day, hour, value, *landed in readings]
    return spark.createDataFrame(rows, SCHEMAS["measurements"])


@pytest.mark.parametrize("chunk", [1, 3, 100])
def test_last_value_crosses_chunks_and_skips_nulls(spark, chunk):
    values = {0: None, 1: 10, 2: None, 5: 50, 6: None, 9: None, 20: 200, 21: None}
    rows = spark.createDataFrame([(k, n, v) for k in ("a", "b") for n, v in values.items()] + [(None, 1, 7)],
                                 "k string, n long, v long")
    found = with_last_value(rows, ["k"], F.floor(F.col("n") / chunk), ["n"], F.col("v"), "last").collect()
    want = {0: None, 1: None, 2: 10, 5: 10, 6: 50, 9: 50, 20: 50, 21: 200}
    assert {(r.k, r.n): r["last"] for r in found} == {(k, n): v for k in ("a", "b") for n, v in want.items()} | {(None, 1): None}


def test_events_get_the_last_usable_reading(spark):
    measured = _measured(spark, ("2023-03-01", 8, 1.0), ("2023-03-01", 8, 5.0, "2023-03-02"), ("2023-03-01", 8, 3.0, "2023-03-02"),
                         ("2023-03-09", 9, float("nan")), ("2023-03-09", 10, None), ("2023-03-10", 12, 7.0))
    alarm = lambda ids, day, hour: (*ids, dt.date.fromisoformat(day), ts(day, hour), "alarm", None, None)
    upper = tuple(i.upper() for i in IDS)
    asked = [alarm(IDS, "2023-03-01", 7), alarm(upper, "2023-03-09", 11), alarm(IDS, "2023-03-10", 12),
             alarm((None, *IDS[1:]), "2023-03-10", 13)]
    found = replay.last_readings(spark.createDataFrame([*asked, asked[0]], SCHEMAS["sensor_events"]), measured)
    hours = {(r.ts.day, r.ts.hour, r.tenant_id): (r.reading, r.reading_ts and r.reading_ts.day) for r in found.collect()}
    # The reading that landed last wins among equal stamps, then the largest; a reading at the very instant counts.
    assert hours == {(1, 7, IDS[0]): (None, None), (9, 11, upper[0]): (5.0, 1), (10, 12, IDS[0]): (7.0, 10),
                     (10, 13, None): (None, None)}
    assert found.count() == 4


def test_rules_are_replayed_over_all_readings(spark):
    tenant, device, sensor, _ = fixtures.catalog(spark)
    rules = {1: "value > 2", 2: "value <= 2.0", 3: "value == 9", 4: "value > 2 ", 5: None, 6: "value > 2\n"}
    trigger = spark.createDataFrame([(i, 100, rule, None, None) for i, rule in rules.items()]
                                    + [(7, None, "value > 2", None, None), (8, 100, "value > 2", None, None)],
                                    SCHEMAS["sensor_trigger"])
    readings = [("2023-03-01", 8, 3.0), ("2023-03-02", 8, 4.0), ("2023-03-02", 9, 1.0), ("2023-03-05", 9, 8.0)]
    measured = _measured(spark, *readings, readings[0], ("2023-03-03", 9, None))
    found = {r.trigger_id: tuple(r)[1:4] for r in replay.replay_triggers(tenant, device, sensor, trigger, measured).collect()}
    assert found == {1: (4, 3, 2), 2: (4, 1, 1), 3: (4, 0, 0), 4: (4, None, None), 5: (4, None, None), 6: (4, None, None),
                     7: (0, 0, 0), 8: (4, 3, 2)}


def test_event_totals_start_with_the_first_evaluation(spark):
    tenant, device, sensor, trigger = fixtures.catalog(spark)
    totals = lambda *stamps: {(r.tenant, r.date.day): r.total_events for r in events.event_totals_as_of_day(
        tenant, device, sensor, trigger, spark.createDataFrame([(1, s, None) for s in stamps], SCHEMAS["trigger_evaluations"]),
        fixtures.events(spark), "2023-02-01", "2023-02-02", "Europe/Madrid").where("total_events > 0").collect()}
    # 23:30 UTC is already the next day in Madrid, so the three events of the first day do not count.
    late = ts("2023-02-01", 23, 30)
    assert totals(late) == {("ACME", 2): 1}
    assert totals(late, ts("2023-02-01", 22, 30)) == {("ACME", 1): 3, ("ACME", 2): 1}


@pytest.mark.parametrize("chunk_offsets", [1, 4, 100])
def test_audit_finds_lost_changes(spark, chunk_offsets):
    # A made-up topic: row 1 loses a change, row 2 is deleted and comes back, row 3 ends with a broken message.
    row = lambda i, name: {"id": i, "uuid": "u", "task_name": name, "timestamp": "t"}
    log = [(1, "r", None, row(1, "a")), (1, "u", row(1, "a"), row(1, "b")), (1, "u", row(1, "c"), row(1, "d")),
           (2, "c", None, row(2, "x")), (2, "d", row(2, "x"), None), (2, "c", None, row(2, "y")), (2, "c", None, row(2, "z")),
           (3, "u", row(3, "p"), row(3, "q")), (3, "u", row(3, "q"), None), (1, "r", None, row(1, "d"))]
    at = ts("2023-03-01")
    rows = [(json.dumps({"payload": {"id": i}}).encode(), json.dumps(
        {"payload": {"before": before, "after": after, "op": op, "ts_ms": 1}}).encode(), "t", 0, n, at)
        for n, (i, op, before, after) in enumerate(log)]
    rows += [rows[2], (rows[7][0], None, "t", 0, 50, at), (None, rows[0][1], "t", 0, 51, at)]
    found = cdc.replication_audit(spark.createDataFrame(rows, SCHEMAS["change_messages"]), chunk_offsets)
    assert sorted(map(tuple, found.collect())) == [(1, 4, 0, 1, False), (2, 4, 0, 1, False), (3, 1, 1, 1, True)]
