"""Fact operators: day attribution, exact-repeat removal and per-sensor-day counts.

Fact tables are the large, skewed side of every job (one tenant can hold a
large share of the rows and sensor activity is heavy-tailed).  The counting
plan therefore never joins raw facts to the catalog: it shuffles them once,
by UUID triple and day (which spreads a hot sensor over its days), removes
exact repeats and counts there, and only then joins the per-sensor-day
counts to the sensor set.  UUIDs are shuffled as 16 bytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.time import hour_start, local_day
from carelake.functions.uuids import canonical_uuid, unpacked_uuid, with_packed_uuids
from carelake.operators.catalog import TRIPLE
from carelake.sources.sinks import distinct_for_partitions

MEASUREMENT_IDS = ("tenant_id", "device_id", "sensor_id")
EVENT_IDS = ("tenant_id", "entity_id", "sensor_id")


def fact_day(zone: str) -> Column:
    """The stored ``date``, or the local day of ``ts`` in ``zone`` when it is missing."""
    return F.coalesce(F.col("date"), local_day("ts", zone))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def facts_in_days(facts: DataFrame, start: str | dt.date | None, end: str | dt.date | None,
                  zone: str | None) -> DataFrame:
    """Rows whose day (see :func:`fact_day`) lies in ``[start, end]``, with a ``day`` column.

    The stored-date bounds are written so that they reach the Parquet scan.
    When ``zone`` is None the stored date is the day (it is never null).
    """
    day = fact_day(zone) if zone else F.col("date")
    if start is None:
        return facts.withColumn("day", day)
    s, e = _as_date(start), _as_date(end)
    stored_in_range = F.col("date").between(F.lit(s), F.lit(e))
    pre = facts.where(stored_in_range | F.col("date").isNull()) if zone else facts.where(stored_in_range)
    return pre.withColumn("day", day).where(F.col("day").between(F.lit(s), F.lit(e)))


def distinct_facts(facts: DataFrame, id_cols: tuple[str, ...], by: list[str]) -> DataFrame:
    """``facts`` with exact repeats once, dealt out by the columns ``by`` and the UUIDs packed in lower case.

    Rows that spell a UUID differently are not repeats.  Grouping the result by ``by`` needs no other shuffle.
    """
    spelled = F.array(*id_cols)
    respelled = spelled != F.transform(spelled, F.lower)
    rows = with_packed_uuids(facts.withColumn("_spelling", F.when(respelled, spelled)), id_cols, lower=True)
    return rows.repartition(*by).dropDuplicates().drop("_spelling")


def triple_day_counts(facts: DataFrame, id_cols: tuple[str, str, str] = MEASUREMENT_IDS,
                      start: str | dt.date | None = None, end: str | dt.date | None = None,
                      zone: str | None = "Europe/Madrid", distinct: bool = True,
                      also: dict[str, Column] | None = None) -> DataFrame:
    """Rows per lower-case UUID triple and day, exact repeats counted once.

    ``distinct=False`` skips the removal of repeats, for facts that have none.  ``also`` names further counts:
    of the rows for which a condition on ``day`` and the columns that are no UUIDs is true.
    Columns: tenant_uuid, device_uuid, sensor_uuid, date, n and those of ``also``.
    """
    in_days = facts_in_days(facts, start, end, zone)
    if distinct:
        rows = distinct_facts(in_days, id_cols, [*id_cols, "day"])
    else:
        rows = with_packed_uuids(in_days, id_cols, lower=True)
    further = {name: F.count_if(condition) for name, condition in (also or {}).items()}
    counts = rows.groupBy(*id_cols, "day").agg(F.count(F.lit(1)).alias("n"), *[c.alias(k) for k, c in further.items()])
    return counts.select(*[unpacked_uuid(c).alias(name) for c, name in zip(id_cols, TRIPLE, strict=True)],
                         F.col("day").alias("date"), "n", *further)


def tenant_day_totals(counts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sum triple-day counts over each tenant's sensor set.

    ``sensors`` needs tenant_key and the UUID triple; a triple listed twice
    for one tenant still counts its rows once.  Further counts are summed under their own names.
    """
    triples = sensors.select("tenant_key", *TRIPLE).distinct()
    further = [c for c in counts.columns if c not in (*TRIPLE, "date", "n")]
    return (counts.join(triples, TRIPLE).groupBy("tenant_key", "date")
            .agg(F.sum("n").alias("value"), *[F.sum(c).alias(c) for c in further]))


def normalize_measurements(measurements: DataFrame, zone: str = "Europe/Madrid") -> DataFrame:
    """UUIDs in lower case and the day filled from ``ts`` when missing; nothing dropped."""
    return measurements.select(
        canonical_uuid("tenant_id").alias("tenant_id"), canonical_uuid("device_id").alias("device_id"),
        canonical_uuid("sensor_id").alias("sensor_id"), fact_day(zone).alias("date"),
        "ts", "value", "ingested_at")


def clean_fact_table(measurements: DataFrame, zone: str = "Europe/Madrid") -> DataFrame:
    """Normalised measurements with rows equal after normalising kept once, dealt out for a write by ``date``."""
    return distinct_for_partitions(normalize_measurements(measurements, zone), ["date"], MEASUREMENT_IDS)


def unmatched_facts(facts: DataFrame, catalog: DataFrame,
                    id_cols: tuple[str, str, str] = MEASUREMENT_IDS) -> DataFrame:
    """Fact rows whose case-insensitive UUID triple is not in ``catalog``; repeats kept."""
    t, d, s = id_cols
    keyed = facts.select("*", canonical_uuid(t).alias("_t"), canonical_uuid(d).alias("_d"),
                         canonical_uuid(s).alias("_s"))
    triples = catalog.select(F.col("tenant_uuid").alias("_t"), F.col("device_uuid").alias("_d"),
                             F.col("sensor_uuid").alias("_s")).distinct()
    return keyed.join(triples, ["_t", "_d", "_s"], "left_anti").select(*facts.columns)


def hourly_series(measurements: DataFrame) -> DataFrame:
    """Hourly buckets per lower-case sensor: mean of usable values and distinct-row count."""
    usable = F.when(~F.isnan("value"), F.col("value"))
    rows = distinct_facts(measurements.withColumn("hour", hour_start("ts")), MEASUREMENT_IDS, ["sensor_id", "hour"])
    return (rows.groupBy("sensor_id", "hour").agg(F.avg(usable).alias("y"), F.count(F.lit(1)).alias("n"))
            .withColumn("sensor_id", unpacked_uuid("sensor_id")))


def newest_measurements(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Latest stamp of a usable value (neither null nor NaN) per sensor of ``sensors`` (sensor_id, newest)."""
    t, d, s = MEASUREMENT_IDS
    newest = (measurements.where(F.col("value").isNotNull() & ~F.isnan("value"))
              .groupBy(canonical_uuid(t).alias("tenant_uuid"), canonical_uuid(d).alias("device_uuid"),
                       canonical_uuid(s).alias("sensor_uuid")).agg(F.max("ts").alias("newest")))
    return sensors.join(newest, TRIPLE).groupBy("sensor_id").agg(F.max("newest").alias("newest"))
