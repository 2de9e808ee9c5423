"""Event queries and the daily event job.

Events count on sensors with at least one evaluated trigger, reported or
not, through the case-insensitive UUID triple and the stored date.  The
job appends its day to the gold ``total_events`` table (a rerun of a day
appends it again); the range backfill instead replaces the days it
recomputes in the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import catalog as cat
from carelake.operators import events as ops
from carelake.operators import kpi as kpi_ops
from carelake.operators import replay
from carelake.plans.params import EVENT_DAY, EXCLUDED_TENANTS, KPI_END, KPI_START, ZONE
from carelake.functions.time import days_in_range
from carelake.sources.sinks import DayTable, new_run_dir
from carelake.sources.tables import LakeTables


def _totals(t: LakeTables, start: str, end: str, excluded=()) -> DataFrame:
    return ops.event_totals(t.tenant, t.device, t.device_measurement, t.sensor_trigger, t.sensor_events,
                            start, end, excluded)


def sensor_day_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per triggered sensor and stored date, over the whole events table."""
    t = LakeTables(spark, data_dir)
    triggered = cat.triggered_sensor_catalog(t.tenant, t.device, t.device_measurement, t.sensor_trigger)
    return kpi_ops.sensor_day_counts(triggered, ops.event_triple_day_counts(t.sensor_events))


_TRIGGERED = """
trig AS (
  SELECT DISTINCT dm.id AS sensor_id, t.id AS tk, lower(t.uuid) AS tu, lower(d.uuid) AS du,
         lower(dm.uuid) AS su
  FROM device_measurement dm JOIN device d ON d.id = dm.device_id JOIN tenant t ON t.id = d.tenant_id
  WHERE dm.id IN (SELECT device_measurement_id FROM sensor_trigger
                  WHERE device_measurement_id IS NOT NULL AND last_evaluation IS NOT NULL)),
edays AS (
  SELECT lower(tenant_id) AS tu, lower(entity_id) AS du, lower(sensor_id) AS su, date AS day
  FROM (SELECT DISTINCT * FROM sensor_events))"""

SENSOR_DAY_EVENT_COUNTS_SQL = f"""
WITH {_TRIGGERED}
SELECT g.sensor_id, e.day AS date, count(*) AS n FROM edays e JOIN trig g USING (tu, du, su)
GROUP BY g.sensor_id, e.day
"""


def daily_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per tenant on the job's day from triggered sensors; every tenant listed."""
    return _totals(LakeTables(spark, data_dir), EVENT_DAY, EVENT_DAY).select("tenant", "date", "total_events")


_TENANT_EVENT_TOTALS = f"""
{_TRIGGERED},
ttotals AS (SELECT x.tk, e.day, count(*) AS n FROM edays e
            JOIN (SELECT DISTINCT tk, tu, du, su FROM trig) x USING (tu, du, su) GROUP BY x.tk, e.day)"""

DAILY_EVENT_TOTALS_SQL = f"""
WITH {_TENANT_EVENT_TOTALS}
SELECT t.name AS tenant, DATE '2023-02-01' AS date, coalesce(x.n, 0) AS total_events
FROM tenant t LEFT JOIN ttotals x ON x.tk = t.id AND x.day = DATE '2023-02-01'
"""


def event_totals_backfill(spark: SparkSession, data_dir: str, *, start: str = KPI_START, end: str = KPI_END,
                          root: str | None = None) -> DataFrame:
    """Daily event totals for every tenant and day of the range, replacing those days in the gold table.

    The table stands below ``root`` (a new folder unless given) and is returned whole.
    """
    totals = _totals(LakeTables(spark, data_dir), start, end)
    return _replace_days(spark, totals, start, end, root or new_run_dir(spark, "event_totals"))


def _replace_days(spark: SparkSession, totals: DataFrame, start: str, end: str, root: str) -> DataFrame:
    gold = gold_table(spark, root)
    gold.replace(ops.gold_rows(totals), spark.range(1).select(
        F.explode(days_in_range(start, end)).alias("day")).select(F.date_format("day", "yyyy-MM-dd")))
    return _with_dates(gold.read())


def gold_table(spark: SparkSession, root: str) -> DayTable:
    """The gold events table below ``root``, which daily jobs append to and backfills replace days of."""
    return DayTable(spark, f"{root}/total_events", "tenant string, date string, total_events long")


def _with_dates(rows: DataFrame) -> DataFrame:
    return rows.select("tenant", F.to_date("date").alias("date"), "total_events")


EVENT_TOTALS_BACKFILL_SQL = f"""
WITH {_TENANT_EVENT_TOTALS},
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT t.name AS tenant, days.day AS date, coalesce(x.n, 0) AS total_events
FROM tenant t CROSS JOIN days LEFT JOIN ttotals x ON x.tk = t.id AND x.day = days.day
"""


def event_totals_as_of_day(spark: SparkSession, data_dir: str, *, start: str = KPI_START, end: str = KPI_END,
                           root: str | None = None) -> DataFrame:
    """Backfill of the daily event totals as each day's own run would have found them.

    A sensor counts from the day one of its triggers was first evaluated.  The days are replaced in the gold
    table below ``root`` (a new folder unless given), which is returned whole.
    """
    t = LakeTables(spark, data_dir)
    totals = ops.event_totals_as_of_day(t.tenant, t.device, t.device_measurement, t.sensor_trigger,
                                        t.trigger_evaluations, t.sensor_events, start, end, ZONE)
    return _replace_days(spark, totals, start, end, root or new_run_dir(spark, "event_totals_as_of_day"))


EVENT_TOTALS_AS_OF_DAY_SQL = """
WITH since AS (
  SELECT t.id AS tk, lower(t.uuid) AS tu, lower(d.uuid) AS du, lower(dm.uuid) AS su, min(e.evaluated_at) AS first
  FROM device_measurement dm JOIN device d ON d.id = dm.device_id JOIN tenant t ON t.id = d.tenant_id
  JOIN sensor_trigger s ON s.device_measurement_id = dm.id JOIN trigger_evaluations e ON e.trigger_id = s.id
  GROUP BY ALL),
x AS (SELECT s.tk, e.date, count(*) AS n FROM (SELECT DISTINCT * FROM sensor_events) e
      JOIN since s ON s.tu = lower(e.tenant_id) AND s.du = lower(e.entity_id) AND s.su = lower(e.sensor_id)
      WHERE s.first < timezone('Europe/Madrid', CAST(e.date + 1 AS TIMESTAMP)) GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT t.name AS tenant, days.day AS date, coalesce(x.n, 0) AS total_events
FROM tenant t CROSS JOIN days LEFT JOIN x ON x.tk = t.id AND x.date = days.day
"""


def event_last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor event with the last value its sensor had measured by then, to judge whether it was justified."""
    t = LakeTables(spark, data_dir)
    return replay.last_readings(t.sensor_events, t.measurements)


EVENT_LAST_READINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (tu, du, su, ts) lower(tenant_id) AS tu, lower(device_id) AS du, lower(sensor_id) AS su,
                  ts, value FROM measurements WHERE value IS NOT NULL AND NOT isnan(value)
           ORDER BY tu, du, su, ts, ingested_at DESC NULLS LAST, value DESC)
SELECT e.tenant_id, e.entity_id, e.sensor_id, e.ts, e.event_type, r.value AS reading, r.ts AS reading_ts
FROM (SELECT DISTINCT * FROM sensor_events) e ASOF LEFT JOIN r
ON r.tu = lower(e.tenant_id) AND r.du = lower(e.entity_id) AND r.su = lower(e.sensor_id) AND e.ts >= r.ts
"""


def trigger_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alarm rule replayed over all landed measurements, to find rules that never or always fire."""
    t = LakeTables(spark, data_dir)
    return replay.replay_triggers(t.tenant, t.device, t.device_measurement, t.sensor_trigger, t.measurements)


TRIGGER_REPLAY_JOB_SQL = r"""
WITH g AS (SELECT s.id AS trigger_id, regexp_extract(s.expression, '^value (>=|<=|==|>|<) -?[0-9]+(\.[0-9]+)?$', 1) AS sign,
                  TRY_CAST(regexp_extract(s.expression, '(-?[0-9.]+)$', 1) AS DOUBLE) AS bound,
                  lower(t.uuid) AS tu, lower(d.uuid) AS du, lower(dm.uuid) AS su
           FROM sensor_trigger s LEFT JOIN device_measurement dm ON dm.id = s.device_measurement_id
           LEFT JOIN device d ON d.id = dm.device_id LEFT JOIN tenant t ON t.id = d.tenant_id),
m AS (SELECT lower(tenant_id) AS tu, lower(device_id) AS du, lower(sensor_id) AS su, ts, value
      FROM (SELECT DISTINCT * FROM measurements) WHERE value IS NOT NULL AND NOT isnan(value)),
h AS (SELECT trigger_id, ts, value, CASE sign WHEN '>' THEN value > bound WHEN '<' THEN value < bound
             WHEN '>=' THEN value >= bound WHEN '<=' THEN value <= bound WHEN '==' THEN value = bound END AS holds
      FROM g JOIN m USING (tu, du, su)),
a AS (SELECT *, holds AND NOT coalesce(lag(holds) OVER (PARTITION BY trigger_id ORDER BY ts, value), false) AS starts FROM h),
c AS (SELECT trigger_id, count(*) AS readings, count(*) FILTER (holds) AS held, count(*) FILTER (starts) AS alarms,
             min(ts) FILTER (holds) AS first_held, max(ts) FILTER (holds) AS last_held FROM a GROUP BY trigger_id)
SELECT g.trigger_id, coalesce(c.readings, 0) AS readings, CASE WHEN g.sign <> '' THEN coalesce(c.held, 0) END AS held,
       CASE WHEN g.sign <> '' THEN coalesce(c.alarms, 0) END AS alarms, c.first_held, c.last_held
FROM g LEFT JOIN c USING (trigger_id)
"""


def tenant_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per covered tenant and day: measurement count and event total side by side."""
    t = LakeTables(spark, data_dir)
    measures = kpi_ops.daily_counts(t.tenant, t.device, t.device_measurement, t.measurements,
                                    KPI_START, KPI_END, EXCLUDED_TENANTS, ZONE)
    events = _totals(t, KPI_START, KPI_END, EXCLUDED_TENANTS)
    return (measures.join(events.select("tenant_key", "date", "total_events"), ["tenant_key", "date"])
            .select("tenant", "date", F.col("value").alias("measures"), F.col("total_events").alias("events")))


def event_totals_job(spark: SparkSession, data_dir: str, *, day: str = EVENT_DAY,
                     root: str | None = None) -> DataFrame:
    """Whole daily event job: totals for the day appended to the gold events table.

    The table stands below ``root`` (a new folder unless given) and is returned whole.
    """
    t = LakeTables(spark, data_dir)
    totals = _totals(t, day, day)
    gold = gold_table(spark, root or new_run_dir(spark, "event_totals_job"))
    gold.append(ops.gold_rows(totals))
    return _with_dates(gold.read())


def event_gold_table_job(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """The gold events table after a backfill, daily runs, one day run twice, and a later backfill."""
    root = root or new_run_dir(spark, "event_gold_table")
    event_totals_backfill(spark, data_dir, start="2023-01-01", end="2023-01-31", root=root)
    for day in ("2023-02-01", "2023-02-02", "2023-02-03", "2023-02-01"):
        event_totals_job(spark, data_dir, day=day, root=root)
    event_totals_backfill(spark, data_dir, start="2023-02-03", end="2023-12-31", root=root)
    return gold_table(spark, root).read()


EVENT_GOLD_TABLE_JOB_SQL = f"""
WITH {_TENANT_EVENT_TOTALS},
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day
         UNION ALL SELECT DATE '2023-02-01')
SELECT t.name AS tenant, strftime(days.day, '%Y-%m-%d') AS date, coalesce(x.n, 0) AS total_events
FROM tenant t CROSS JOIN days LEFT JOIN ttotals x ON x.tk = t.id AND x.day = days.day
"""


TENANT_DAILY_ACTIVITY_SQL = f"""
WITH {_TENANT_EVENT_TOTALS},
active AS (
  SELECT DISTINCT t.id AS tk, lower(t.uuid) AS tu, lower(d.uuid) AS du, lower(dm.uuid) AS su
  FROM device_measurement dm JOIN device d ON d.id = dm.device_id JOIN tenant t ON t.id = d.tenant_id
  WHERE dm.date_last_value_reported IS NOT NULL),
mdays AS (
  SELECT lower(tenant_id) AS tu, lower(device_id) AS du, lower(sensor_id) AS su,
         coalesce(date, CAST(timezone('Europe/Madrid', ts) AS DATE)) AS day
  FROM (SELECT DISTINCT * FROM measurements)),
mtotals AS (SELECT a.tk, m.day, count(*) AS n FROM mdays m JOIN active a USING (tu, du, su) GROUP BY a.tk, m.day),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT t.name AS tenant, days.day AS date, coalesce(m.n, 0) AS measures, coalesce(e.n, 0) AS events
FROM tenant t CROSS JOIN days
LEFT JOIN mtotals m ON m.tk = t.id AND m.day = days.day
LEFT JOIN ttotals e ON e.tk = t.id AND e.day = days.day
WHERE t.name NOT IN ('DEMO_SANDBOX', 'QA_LAB')
"""

# The job's output is the day it appended, read back from the gold table.
EVENT_TOTALS_JOB_SQL = DAILY_EVENT_TOTALS_SQL
