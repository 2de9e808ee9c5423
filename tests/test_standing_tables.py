"""Jobs that are run again with the same root work on the tables of the earlier run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelake.plans import cdc, events, kpi


def _days(df):
    return {str(row.date): row.n for row in df.groupBy("date").agg(F.sum("total_events").alias("n")).collect()}


def test_event_days_are_appended(spark, small_dir, scratch):
    root = os.path.join(scratch, "event_days")
    first = _days(events.event_totals_job(spark, small_dir, day="2023-02-01", root=root))
    both = _days(events.event_totals_job(spark, small_dir, day="2023-02-02", root=root))
    assert set(first) == {"2023-02-01"} and set(both) == {"2023-02-01", "2023-02-02"}
    assert both["2023-02-01"] == first["2023-02-01"]


def test_backfill_replaces_only_its_days(spark, small_dir, scratch):
    root = os.path.join(scratch, "event_backfill")
    first = events.event_totals_backfill(spark, small_dir, start="2023-02-01", end="2023-02-03", root=root)
    rows, days = first.count(), _days(first)
    again = events.event_totals_backfill(spark, small_dir, start="2023-02-03", end="2023-02-04", root=root)
    assert again.count() == rows // 3 * 4
    assert {day: n for day, n in _days(again).items() if day != "2023-02-04"} == days


def test_fact_table_is_replaced(spark, small_dir, scratch):
    root = os.path.join(scratch, "facts_again")
    first = kpi.measurements_to_fact_table(spark, small_dir, root=root).count()
    assert kpi.measurements_to_fact_table(spark, small_dir, root=root).count() == first > 0


def test_replication_goes_on_from_its_checkpoint(spark, small_dir, scratch):
    root = os.path.join(scratch, "replication_again")
    first = cdc.cdc_replication_job(spark, small_dir, root=root)
    again = cdc.cdc_replication_job(spark, small_dir, root=root)
    assert again.count() == first.count() > 0 and not again.exceptAll(first).count()


def test_last_values_read_only_the_final_day(spark, small_dir):
    from carelake.sources.tables import LakeTables

    plan = kpi._daily(LakeTables(spark, small_dir), "2023-12-31", "2023-12-31")._jdf.queryExecution().toString()
    assert "2023-01-01" not in plan


def test_nightly_run_goes_on_from_the_last_reported_day(spark, small_dir, scratch):
    run = lambda name, end: kpi.kpi_catch_up_job(spark, small_dir, end=end, root=os.path.join(scratch, name))
    rows = lambda df: {(r.kpi_name, r.date): r.value for r in df.collect()}
    spring, rest = rows(run("nightly", "2023-05-31")), rows(run("nightly", "2023-12-31"))
    assert spring and rest and not spring.keys() & rest.keys()
    assert spring | rest == rows(run("nightly_at_once", "2023-12-31"))
    assert not rows(run("nightly", "2023-12-31"))
