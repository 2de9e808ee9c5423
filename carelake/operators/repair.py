"""Daily values that late facts changed.

A value has two times: the day it describes and the moment it was known.  The nightly run stores what
had landed by the midnight that ends the day; a repair adds the values that late facts changed, with
the moment of the repair.  The latest known value of a day is the valid one, and earlier ones remain
to show what reports of the time were based on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.time import local_midnight_ms

KNOWN_VALUE_KEY = ["tenant_key", "date"]


def day_end(day: Column | str, zone: str) -> Column:
    """Instant of the local midnight that ends ``day``."""
    return F.timestamp_millis(local_midnight_ms(F.date_add(day, 1), zone))


def landed_in_time(day: Column | str, zone: str) -> Column:
    """Whether a fact had landed before the local midnight that ends its ``day``."""
    return F.col("ingested_at") < day_end(day, zone)


def latest_known(values: DataFrame) -> DataFrame:
    """The value of each tenant-day that was known last (tenant_key, date, stored)."""
    return values.groupBy(*KNOWN_VALUE_KEY).agg(F.max_by("value", "known_at").alias("stored"))


def changed_values(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """``counts`` of the tenant-days whose stored value differs, with the value each replaces.

    A tenant-day that was never stored counts as 0, as does one without facts.
    """
    first = F.coalesce("stored", F.lit(0).cast("bigint"))
    return (counts.join(latest_known(stored), KNOWN_VALUE_KEY, "left").where(F.col("value") != first)
            .select("tenant_key", "tenant", "date", "value", first.alias("replaced")))
