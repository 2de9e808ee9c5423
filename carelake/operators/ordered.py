"""The last value before each row, in the order of its key, however many rows a key has.

A window over a whole key would put a busy sensor or row id in one task.  Rows are windowed within
chunks of their key instead; each chunk also reports its last value, and what the chunks before left
is joined to the rows of the next ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.time import DAY_SECONDS


def day_chunk(ts: str) -> Column:
    """Chunk number of an instant: its UTC day."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(DAY_SECONDS * 1_000_000))


def with_last_value(rows: DataFrame, keys: list[str], chunk: Column, order: list[str], value: Column,
                    name: str) -> DataFrame:
    """``rows`` with ``name``: the last ``value`` that is not null among the rows before, null if there is none.

    Rows of equal ``keys`` are ordered by ``order``, nulls first; ``chunk`` must never fall along that order.
    Rows with a null key see no further back than their own chunk.
    """
    within = [*keys, "_chunk"]
    placed = rows.withColumn("_chunk", chunk).withColumn("_value", value)
    before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.last("_value", ignorenulls=True).over(before))
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    left = placed.groupBy(*within).agg(F.max_by("_value", place).alias("_left"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(*within, F.last("_left", ignorenulls=True).over(earlier).alias("_carried"))
    return (local.join(carried.where("_carried is not null"), within, "left")
            .select(*rows.columns, F.coalesce("_local", "_carried").alias(name)))
