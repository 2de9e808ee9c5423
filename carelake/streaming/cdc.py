"""Continuous replication of the change topic into the replica table.

The state keeps, per row id, the last applied change *with its partition
and offset*, deletes included.  It is stored as a base and slices: each
micro-batch is decoded, its unusable messages are quarantined, and its last
change per id is written as one slice, so a batch writes no more than it
brought.  Readers compact base and slices by offset.  Every so many slices
are folded into a new base, which keeps reading cheap.  Comparing offsets
makes a redelivered old message, or a replayed batch, a no-op; keeping
deletes stops a late copy of an older change from resurrecting a deleted
row.  The replica is the state's rows whose last change is not a delete.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.operators import cdc as ops
from carelake.sources.sinks import VersionedTable
from carelake.sources.tables import schema_of

STATE_SCHEMA = schema_of(
    "id BIGINT, partition INT, offset BIGINT, at BIGINT, op STRING, uuid STRING, task_name STRING, "
    "timestamp STRING")

QUARANTINE_SCHEMA = schema_of(
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, reason STRING, batch_id BIGINT")


#: Slices that are folded into a new base together.
FOLD_SLICES = 24


@dataclass
class ReplicationPaths:
    base: str
    slices: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "ReplicationPaths":
        return cls(f"{root}/state", f"{root}/slices", f"{root}/quarantine", f"{root}/checkpoint")


def apply_batch(spark: SparkSession, messages: DataFrame, batch_id: int, paths: ReplicationPaths,
                fold_slices: int = FOLD_SLICES) -> None:
    """Apply one micro-batch of messages to the state (idempotent per batch id)."""
    base, slices = VersionedTable(spark, paths.base), VersionedTable(spark, paths.slices)
    version = batch_id + 1
    if version <= (base.current_version() or 0) or slices.is_committed(version):
        return
    decoded = ops.decode_changes(messages, distinct=False).persist(StorageLevel.MEMORY_AND_DISK)  # quarantine and slice
    try:
        bad = ops.invalid_changes(decoded).select("topic", "partition", "offset", "timestamp", "value", "reason")
        VersionedTable(spark, paths.quarantine).commit(
            bad.withColumn("batch_id", F.lit(batch_id).cast("bigint")), version)
        latest = ops.latest_change_per_key(ops.valid_changes(decoded))
        slices.commit(latest.select(*STATE_SCHEMA.fieldNames()), version)
    finally:
        decoded.unpersist()
    if len(slices.committed(after=base.current_version() or 0)) >= fold_slices:
        base.commit(current_state(spark, paths), version)


def current_state(spark: SparkSession, paths: ReplicationPaths) -> DataFrame:
    """The last applied change of every id: the newest base and the slices written since."""
    base = VersionedTable(spark, paths.base)
    folded = base.current_version() or 0
    slices = VersionedTable(spark, paths.slices).read_all(STATE_SCHEMA, after=folded)
    stored = [part for part in (base.read(STATE_SCHEMA, folded) if folded else None, slices) if part is not None]
    if slices is None:
        return stored[0] if stored else spark.createDataFrame([], STATE_SCHEMA)
    return ops.latest_change_per_key(functools.reduce(DataFrame.unionByName, stored)).select(*STATE_SCHEMA.fieldNames())


def start_replication(spark: SparkSession, messages: DataFrame, paths: ReplicationPaths,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the replication stream over streaming ``messages`` (Kafka or landed files)."""
    writer = (messages.writeStream
              .foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, paths))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def current_replica(spark: SparkSession, paths: ReplicationPaths) -> DataFrame:
    """Replica rows: ids whose last applied change is not a delete."""
    return ops.live_rows(current_state(spark, paths))


def quarantined(spark: SparkSession, paths: ReplicationPaths) -> DataFrame:
    """Unusable messages with their bytes, reason and the first batch that met them, each message once."""
    found = VersionedTable(spark, paths.quarantine).read_all(QUARANTINE_SCHEMA)
    if found is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    first = F.min_by(F.struct("timestamp", "value", "reason", "batch_id"), "batch_id").alias("first")
    return found.groupBy("topic", "partition", "offset").agg(first).select("topic", "partition", "offset", "first.*")
