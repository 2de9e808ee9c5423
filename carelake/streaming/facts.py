"""Streaming fact landing and incrementally maintained daily totals.

Landing: each micro-batch is reduced to distinct rows, rows already in the
landed table are removed with a null-safe anti-join restricted to the day
partitions and the ``ingested_at`` range of the batch (exact repeats share
both), and the rest is appended partitioned by day.
A redelivered row — in the same batch or any later one — lands once, and
a replayed batch lands nothing new.

Daily totals: landed rows carry the id of the batch that landed them, so
the rows a batch added can be read back exactly, even when the batch is
replayed after its landing succeeded.  Their counts are added to the
stored totals of the days they touch, written as the batch's version of the
(small) totals table; a replayed batch finds that version committed.  Work
per batch follows the batch's new rows, and rows that land days late still
update their day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from carelake.operators.facts import EVENT_IDS, MEASUREMENT_IDS
from carelake.sources.sinks import (FACT_COMPRESSION, VersionedTable, clustered_for_partitions, distinct_for_partitions,
                                    is_directory, replace_rows)


@dataclass
class StreamPaths:
    landed: str
    totals: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(f"{root}/landed", f"{root}/totals", f"{root}/checkpoint")


BATCH_COL = "_batch"


def arrived_within(spans: list[Row]) -> Column:
    """Rows whose ``ingested_at`` is missing or between the ``first`` and ``last`` microsecond of ``spans``."""
    first = min((span["first"] for span in spans if span["first"] is not None), default=None)
    last = max((span["last"] for span in spans if span["last"] is not None), default=None)
    missing = F.col("ingested_at").isNull()
    if first is None:
        return missing
    return missing | F.col("ingested_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))


def land_new_rows(spark: SparkSession, rows: DataFrame, landed_path: str, day_col: str,
                  batch_id: int | None = None) -> list[dt.date]:
    """Append rows of ``rows`` not yet in the landed table; returns the days the batch touched.

    With ``batch_id`` the appended rows are tagged with it (column ``_batch``).
    The list of touched days is small (a batch spans a bounded number of days).
    """
    ids = [c for c in rows.columns if c in (*MEASUREMENT_IDS, *EVENT_IDS)]
    # Already dealt out for the write; read by two jobs below.
    distinct = distinct_for_partitions(rows, [day_col], ids).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        arrived = F.unix_micros("ingested_at")
        spans = distinct.where(F.col(day_col).isNotNull()).groupBy(day_col).agg(
            F.min(arrived).alias("first"), F.max(arrived).alias("last")).collect()
        days = [span[day_col] for span in spans]
        if not days:
            return []
        fresh, clustered = distinct, True
        if is_directory(spark, landed_path):
            landed = (spark.read.schema(rows.schema).parquet(landed_path)
                      .where(F.col(day_col).isin(days) & arrived_within(spans)))
            same = [distinct[c].eqNullSafe(landed[c]) for c in rows.columns]
            fresh, clustered = distinct.join(landed, same, "left_anti"), False
        if batch_id is not None:
            fresh = fresh.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        (fresh if clustered else clustered_for_partitions(fresh, [day_col])).write.mode("append").partitionBy(
            day_col).parquet(landed_path, compression=FACT_COMPRESSION)
        return days
    finally:
        distinct.unpersist()


def read_landed(spark: SparkSession, landed_path: str, schema: StructType, day_col: str,
                days: Iterable[dt.date] | None = None, batch_id: int | None = None) -> DataFrame:
    """Landed rows (of ``days``, and landed by ``batch_id`` when given), without the batch tag."""
    if batch_id is not None:
        schema = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    landed = spark.read.schema(schema).parquet(landed_path)
    if days is not None:
        landed = landed.where(F.col(day_col).isin(list(days)))
    if batch_id is not None:
        landed = landed.where(F.col(BATCH_COL) == F.lit(batch_id)).drop(BATCH_COL)
    return landed


def start_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                 available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def maintain_daily_totals(spark: SparkSession, stream: DataFrame, prepare: Callable[[DataFrame], DataFrame],
                          update: Callable[[DataFrame, list[dt.date], DataFrame | None], DataFrame],
                          paths: StreamPaths, day_col: str = "day", available_now: bool = True,
                          publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Land each batch (after ``prepare``) and add its new rows to the totals of the days they touch.

    ``update(new_rows, days, stored_totals)`` returns the complete totals of
    ``days`` after adding ``new_rows``; they replace those days in the batch's
    version of the totals table.  ``publish(changed, batch_id)``, when given,
    passes the changed tenant-days on (for example as an upsert into a KPI
    series); it must itself be idempotent per batch.
    """
    handle = daily_totals_handler(spark, prepare, update, paths, day_col, publish)
    return start_stream(stream, handle, paths.checkpoint, available_now)


def daily_totals_handler(spark: SparkSession, prepare: Callable[[DataFrame], DataFrame],
                         update: Callable[[DataFrame, list[dt.date], DataFrame | None], DataFrame],
                         paths: StreamPaths, day_col: str = "day",
                         publish: Callable[[DataFrame, int], None] | None = None
                         ) -> Callable[[DataFrame, int], None]:
    """The per-batch function of :func:`maintain_daily_totals` (idempotent per batch id)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch)
        days = land_new_rows(spark, rows, paths.landed, day_col, batch_id)
        if not days:
            return
        totals = VersionedTable(spark, paths.totals)
        version = batch_id + 1
        if not totals.is_committed(version):
            new_rows = read_landed(spark, paths.landed, rows.schema, day_col, days, batch_id)
            replace_rows(totals, update(new_rows, days, totals.read()), "date", days, version=version)
        if publish is not None:
            changed = totals.read(version=version).where(F.col("date").isin(days))
            publish(changed, batch_id)

    return handle
