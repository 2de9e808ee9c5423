"""Daily event totals: events per tenant and day on sensors with an evaluated trigger.

Events are attributed through the same case-insensitive UUID triple as
measurements (the device column is called ``entity_id``) and by the stored
``date``.  A sensor qualifies once however many evaluated triggers it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.time import local_day
from carelake.operators.catalog import TRIPLE, covered_tenants, sensor_catalog, triggered_sensor_catalog
from carelake.operators.facts import EVENT_IDS, tenant_day_totals, triple_day_counts
from carelake.operators.kpi import tenant_day_grid


def event_triple_day_counts(events: DataFrame, start: str | dt.date | None = None,
                            end: str | dt.date | None = None) -> DataFrame:
    """Distinct event rows per lower-case triple and stored date."""
    return triple_day_counts(events, EVENT_IDS, start=start, end=end, zone=None)


def event_totals(tenant: DataFrame, device: DataFrame, sensor: DataFrame, trigger: DataFrame,
                 events: DataFrame, start: str | dt.date, end: str | dt.date,
                 excluded: Iterable[str] = ()) -> DataFrame:
    """Events per tenant and day of the range on triggered sensors, zero-filled.

    Columns: tenant_key, tenant, date, total_events.
    """
    triggered = triggered_sensor_catalog(tenant, device, sensor, trigger)
    return _filled(tenant, tenant_day_totals(event_triple_day_counts(events, start, end), triggered), start, end, excluded)


def _filled(tenant: DataFrame, totals: DataFrame, start: str | dt.date, end: str | dt.date,
            excluded: Iterable[str]) -> DataFrame:
    grid = tenant_day_grid(covered_tenants(tenant, excluded), start, end)
    return (grid.join(totals, ["tenant_key", "date"], "left")
            .select("tenant_key", "tenant", "date",
                    F.coalesce("value", F.lit(0).cast("bigint")).alias("total_events")))


def first_evaluations(trigger: DataFrame, evaluations: DataFrame, zone: str) -> DataFrame:
    """The local day on which a trigger of each sensor was first evaluated (``sensor_id``, ``since``)."""
    first = evaluations.groupBy(F.col("trigger_id").alias("id")).agg(F.min("evaluated_at").alias("first"))
    return (trigger.join(first, "id").groupBy(F.col("device_measurement_id").alias("sensor_id"))
            .agg(local_day(F.min("first"), zone).alias("since")))


def event_totals_as_of_day(tenant: DataFrame, device: DataFrame, sensor: DataFrame, trigger: DataFrame,
                           evaluations: DataFrame, events: DataFrame, start: str | dt.date, end: str | dt.date,
                           zone: str, excluded: Iterable[str] = ()) -> DataFrame:
    """:func:`event_totals` as each day's own run would have found them.

    A sensor counts from the day on which one of its triggers was first evaluated; later evaluations do not
    change the totals of earlier days.
    """
    since = (sensor_catalog(tenant, device, sensor).join(first_evaluations(trigger, evaluations, zone), "sensor_id")
             .groupBy("tenant_key", *TRIPLE).agg(F.min("since").alias("since")))
    totals = (event_triple_day_counts(events, start, end).join(since, TRIPLE).where("date >= since")
              .groupBy("tenant_key", "date").agg(F.sum("n").alias("value")))
    return _filled(tenant, totals, start, end, excluded)


def gold_rows(totals: DataFrame) -> DataFrame:
    """Rows of the gold ``total_events`` table: the date as YYYY-MM-DD text."""
    return totals.select("tenant", F.date_format("date", "yyyy-MM-dd").alias("date"), "total_events")
