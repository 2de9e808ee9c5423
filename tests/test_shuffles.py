"""Facts are shuffled once and packed, and nothing of them is lost on the way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions.uuids import packed_uuid, unpacked_uuid
from carelake.operators import facts, kpi, repair
from carelake.sources.tables import SCHEMAS
from tests import fixtures as fx

ZONE = "Europe/Madrid"
IDS = [fx.uid(1, 2), fx.uid(2, 10), fx.uid(3, 100)]


def _measurements(spark):
    """Made-up readings of one sensor: one, its repeat, the same with other spelling, and one that landed late."""
    taken = fx.ts("2023-03-25")
    row = (*IDS, taken.date(), taken, 1.0, taken)
    late = (*IDS, taken.date(), taken, 1.0, taken + dt.timedelta(days=3))
    return spark.createDataFrame([row, row, (IDS[0].upper() + "F", *row[1:]), (*row[:2], "X" + IDS[2], *row[3:]),
                                  (*row[:2], "x" + IDS[2], *row[3:]), late], SCHEMAS["measurements"])


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line]


def test_packing_keeps_every_text(spark):
    texts = [IDS[0], "ab" + IDS[0][2:].upper(), "", "no uuid", "sixteen letters!", "ñ", IDS[0] + "\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed_uuid("t").alias("p"))
    found = rows.select("t", unpacked_uuid("p").alias("back"), F.length("p").alias("size")).collect()
    assert [r["back"] for r in found] == texts
    assert found[0]["size"] == 16


def test_counting_shuffles_facts_once(spark):
    counts = facts.triple_day_counts(_measurements(spark))
    assert len(_shuffles(counts)) == 1
    assert sorted(r["n"] for r in counts.collect()) == [1, 2, 2]  # spellings of one id stay apart but count together


def test_fact_table_is_cleaned_and_dealt_out_in_one_shuffle(spark):
    clean = facts.clean_fact_table(_measurements(spark))
    assert ["rangepartitioning" in line for line in _shuffles(clean)] == [True]
    assert clean.count() == 4


def test_one_pass_counts_facts_that_landed_in_time(spark):
    tenant, device, sensor, _ = fx.catalog(spark)
    daily = kpi.daily_counts(tenant, device, sensor, _measurements(spark), "2023-03-25", "2023-03-25",
                             also={"in_time": repair.landed_in_time("day", ZONE)})
    assert {(r["value"], r["in_time"]) for r in daily.where("tenant = 'ACME'").collect()} == {(2, 1)}
