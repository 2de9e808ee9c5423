"""Joins of instants with time intervals, by key and time cell.

Time is cut into cells.  Intervals are spread over the cells they cover and gathered by key and cell;
an instant then meets the intervals of its own cell only, by an ordinary equality join.  A busy key is
spread over as many tasks as it has cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells much longer than the intervals gather many of them; much shorter ones repeat each interval.
CELL_SECONDS = 86_400


def _cell(ts: Column, cell_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(cell_seconds * 1_000_000))


def with_intervals(rows: DataFrame, intervals: DataFrame, keys: list[str], at: str,
                   cell_seconds: int = CELL_SECONDS) -> DataFrame:
    """``rows`` with ``intervals``, an array of those of the same keys that hold the instant ``at``.

    Both ends of an interval (``start``, ``end``) belong to it.  The elements have all columns of
    ``intervals`` but the keys.  Every row stays, with an empty array if no interval holds its instant.
    """
    span = F.struct(*[c for c in intervals.columns if c not in keys])
    cells = F.sequence(_cell(F.col("start"), cell_seconds), _cell(F.col("end"), cell_seconds))
    by_cell = (intervals.where("start <= end").select(*keys, span.alias("_span"), F.explode(cells).alias("_cell"))
               .groupBy(*keys, "_cell").agg(F.collect_list("_span").alias("_spans")))
    inside = F.filter(F.coalesce("_spans", F.array()), lambda s: F.col(at).between(s["start"], s["end"]))
    return (rows.withColumn("_cell", _cell(F.col(at), cell_seconds)).join(by_cell, [*keys, "_cell"], "left")
            .select(*rows.columns, inside.alias("intervals")))
