"""Readings set against events and alarm rules: what a sensor had measured, and when a rule would have fired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.uuids import canonical_uuid, with_packed_uuids
from carelake.operators.catalog import TRIPLE, sensor_catalog
from carelake.operators.facts import EVENT_IDS, MEASUREMENT_IDS, distinct_facts
from carelake.operators.ordered import day_chunk, with_last_value

#: ``value``, a comparison and a number, with single blanks between them.
RULE_PATTERN = r"^value (>=|<=|==|>|<) (-?[0-9]+(?:\.[0-9]+)?)\z"


def _triple(id_cols: tuple[str, str, str]) -> list[Column]:
    return [canonical_uuid(c).alias(name) for c, name in zip(id_cols, TRIPLE, strict=True)]


def usable(measurements: DataFrame) -> DataFrame:
    """Measurements with a value that is neither null nor NaN."""
    return measurements.where(F.col("value").isNotNull() & ~F.isnan("value"))


def last_readings(events: DataFrame, measurements: DataFrame) -> DataFrame:
    """Each distinct event with the ``reading`` its sensor had last measured by then, and its ``reading_ts``.

    Of several readings with one stamp the one that landed last counts, then the largest value.
    """
    shown = ["tenant_id", "entity_id", "sensor_id", "ts", "event_type"]
    asked = events.distinct().select(*_triple(EVENT_IDS), F.col("ts").alias("at"), F.struct(*shown).alias("event"))
    readings = usable(measurements).where("ts is not null").dropna(subset=list(MEASUREMENT_IDS)).select(
        *_triple(MEASUREMENT_IDS), F.col("ts").alias("at"), "ingested_at", "value")
    # A reading at the very instant of an event comes before it.
    rows = (readings.withColumn("is_event", F.lit(False))
            .unionByName(asked.withColumn("is_event", F.lit(True)), allowMissingColumns=True))
    reading = F.when(~F.col("is_event"), F.struct("value", "at"))
    found = with_last_value(rows, TRIPLE, day_chunk("at"), ["at", "is_event", "ingested_at", "value"], reading, "last")
    return found.where("is_event").select("event.*", F.col("last")["value"].alias("reading"),
                                          F.col("last")["at"].alias("reading_ts"))


def is_readable(expression: str) -> Column:
    return F.coalesce(F.col(expression).rlike(RULE_PATTERN), F.lit(False))


def rule_holds(expression: str, value: str) -> Column:
    """Whether an alarm rule such as ``value >= 40.5`` is true for ``value``; null for an unreadable rule."""
    sign, bound = (F.regexp_extract(expression, RULE_PATTERN, i) for i in (1, 2))
    bound, v = F.when(bound != "", bound).cast("double"), F.col(value)
    return (F.when(sign == ">", v > bound).when(sign == "<", v < bound).when(sign == ">=", v >= bound)
            .when(sign == "<=", v <= bound).when(sign == "==", v == bound))


def replay_triggers(tenant: DataFrame, device: DataFrame, sensor: DataFrame, trigger: DataFrame,
                    measurements: DataFrame) -> DataFrame:
    """Every trigger's rule applied to all readings of its sensor.

    ``held`` counts the readings for which it is true and ``alarms`` the times it became true; both are null
    for an unreadable rule.  Equal rules of one sensor are replayed once.
    Columns: trigger_id, readings, held, alarms, first_held, last_held.
    """
    rule = ["device_measurement_id", "expression"]
    sensors = with_packed_uuids(sensor_catalog(tenant, device, sensor).select(F.col("sensor_id").alias(rule[0]), *TRIPLE), TRIPLE).distinct()
    rules = trigger.where(is_readable("expression")).select(*rule).distinct()
    readings = usable(distinct_facts(measurements, MEASUREMENT_IDS, [*MEASUREMENT_IDS, "ts"])).select(
        *[F.col(c).alias(name) for c, name in zip(MEASUREMENT_IDS, TRIPLE, strict=True)], "ts", "value")
    counts = readings.join(sensors, TRIPLE).groupBy(rule[0]).agg(F.count(F.lit(1)).alias("readings"))
    tried = (readings.join(sensors.join(rules, rule[0]), TRIPLE)
             .select(*rule, "ts", "value", rule_holds("expression", "value").alias("holds")))
    known = with_last_value(tried, rule, day_chunk("ts"), ["ts", "value"], F.col("holds"), "held_before")
    fired = known.groupBy(*rule).agg(
        F.count_if("holds").alias("held"),
        F.count_if(F.col("holds") & ~F.coalesce("held_before", F.lit(False))).alias("alarms"),
        F.min(F.when(F.col("holds"), F.col("ts"))).alias("first_held"),
        F.max(F.when(F.col("holds"), F.col("ts"))).alias("last_held"))
    zero = F.lit(0).cast("bigint")
    known_rule = F.when(is_readable("expression"), zero)
    return (trigger.join(counts, rule[0], "left").join(fired, rule, "left")
            .select(F.col("id").alias("trigger_id"), F.coalesce("readings", zero).alias("readings"),
                    F.coalesce("held", known_rule).alias("held"), F.coalesce("alarms", known_rule).alias("alarms"),
                    "first_held", "last_held"))
