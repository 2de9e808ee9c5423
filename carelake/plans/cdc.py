"""Change-topic queries: decoding, quarantine, compaction and the batch replica.

The streaming replication job is in ``carelake.streaming.cdc``; it applies
the same operators per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.time import utc_instant
from carelake.operators import cdc as ops
from carelake.plans.params import CDC_CUTOFF, CHANGE_TOPIC
from carelake.sources.connectors import write_topic
from carelake.sources.sinks import VersionedTable, new_run_dir
from carelake.sources.tables import LakeTables, schema_of

# The replica declares every column NOT NULL; writes are checked by require_not_null.
REPLICA_SCHEMA = schema_of("at BIGINT, op STRING, id BIGINT, uuid STRING, task_name STRING, timestamp STRING",
                           not_null=True)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode_changes(LakeTables(spark, data_dir).change_messages)


def parse_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat change rows, one per usable non-tombstone message, duplicates once."""
    return ops.valid_changes(_decoded(spark, data_dir))


_DECODED = """
m AS (SELECT DISTINCT "partition", "offset", value FROM change_messages WHERE value IS NOT NULL),
t AS (SELECT "partition", "offset", try(decode(value)) AS txt FROM m),
j AS (SELECT "partition", "offset", txt,
             CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CAST(txt AS JSON) END AS js FROM t),
p AS (SELECT "partition", "offset", txt, js,
             json_extract_string(js, '$.payload.op') AS op,
             TRY_CAST(json_extract_string(js, '$.payload.ts_ms') AS BIGINT) AS "at",
             CASE WHEN json_extract_string(js, '$.payload.op') = 'd' THEN json_extract(js, '$.payload.before')
                  ELSE json_extract(js, '$.payload.after') END AS img FROM j),
d AS (SELECT "partition", "offset", "at", op,
             TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) AS id,
             json_extract_string(img, '$.uuid') AS uuid,
             json_extract_string(img, '$.task_name') AS task_name,
             json_extract_string(img, '$.timestamp') AS "timestamp",
             CASE WHEN txt IS NULL THEN 'utf8'
                  WHEN js IS NULL OR json_type(js) <> 'OBJECT' OR op IS NULL OR "at" IS NULL THEN 'json'
                  WHEN img IS NULL OR json_type(img) <> 'OBJECT' THEN 'image'
                  WHEN TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) IS NULL
                       OR json_extract_string(img, '$.uuid') IS NULL
                       OR json_extract_string(img, '$.task_name') IS NULL
                       OR json_extract_string(img, '$.timestamp') IS NULL THEN 'null_field'
             END AS reason FROM p)"""

PARSE_CHANGE_MESSAGES_SQL = f"""
WITH {_DECODED}
SELECT "partition", "offset", "at", op, id, uuid, task_name, "timestamp" FROM d WHERE reason IS NULL
"""


def invalid_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable messages with the first failing check, written with their bytes to a quarantine table."""
    bad = ops.invalid_changes(_decoded(spark, data_dir))
    path = f"{new_run_dir(spark, 'change_quarantine')}/quarantine"
    bad.select("topic", "partition", "offset", "timestamp", "value", "reason").write.parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "reason")


INVALID_CHANGE_MESSAGES_SQL = f"""
WITH {_DECODED}
SELECT "partition", "offset", reason FROM d WHERE reason IS NOT NULL
"""


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log compacted to the last usable change per id, deletes included."""
    return ops.compacted(LakeTables(spark, data_dir).change_messages)


LATEST_CHANGE_PER_KEY_SQL = f"""
WITH {_DECODED}
SELECT id, arg_max("partition", "offset") AS "partition", max("offset") AS "offset",
       arg_max("at", "offset") AS "at", arg_max(op, "offset") AS op, arg_max(uuid, "offset") AS uuid,
       arg_max(task_name, "offset") AS task_name, arg_max("timestamp", "offset") AS "timestamp"
FROM d WHERE reason IS NULL GROUP BY id
"""


def _write_replica(spark: SparkSession, replica: DataFrame, job: str) -> DataFrame:
    table = VersionedTable(spark, f"{new_run_dir(spark, job)}/replica")
    table.commit(replica, 1)
    return table.read(REPLICA_SCHEMA)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replica: every usable change of the topic applied to an empty table."""
    replica = ops.apply_changes(LakeTables(spark, data_dir).change_messages)
    return _write_replica(spark, replica, "replica").select(*ops.REPLICA_COLUMNS)


APPLY_CHANGES_SQL = f"""
WITH {_DECODED},
latest AS (SELECT id, arg_max("at", "offset") AS "at", arg_max(op, "offset") AS op, arg_max(uuid, "offset") AS uuid,
                  arg_max(task_name, "offset") AS task_name, arg_max("timestamp", "offset") AS "timestamp"
           FROM d WHERE reason IS NULL GROUP BY id)
SELECT "at", op, id, uuid, task_name, "timestamp" FROM latest WHERE op <> 'd'
"""


def merge_changes_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica built from the topic before the cut-off, then the rest merged in as one slice."""
    messages = LakeTables(spark, data_dir).change_messages
    cutoff = utc_instant(CDC_CUTOFF)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'replica_merge')}/replica")
    table.commit(ops.apply_changes(messages.where(F.col("timestamp") < cutoff)), 1)
    later = messages.where(F.col("timestamp") >= cutoff)
    merge_slice(table, later, 2)
    return table.read().select(*ops.REPLICA_COLUMNS)


def merge_slice(table: VersionedTable, messages: DataFrame, version: int) -> bool:
    """Merge one slice of the topic into the replica as a new version (replays are no-ops)."""
    return table.commit(ops.merge_changes(table.read(), ops.compacted(messages)), version)


def replica_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica as it stood at the audit instant (broker time)."""
    return ops.replica_as_of(LakeTables(spark, data_dir).change_messages, CDC_CUTOFF)


_DECODED_BEFORE_CUTOFF = _DECODED.replace(
    "FROM change_messages WHERE value IS NOT NULL",
    "FROM change_messages WHERE value IS NOT NULL AND \"timestamp\" < TIMESTAMPTZ '2023-07-01 00:00:00+00'")

REPLICA_AS_OF_TIME_SQL = f"""
WITH {_DECODED_BEFORE_CUTOFF},
latest AS (SELECT id, arg_max("at", "offset") AS "at", arg_max(op, "offset") AS op, arg_max(uuid, "offset") AS uuid,
                  arg_max(task_name, "offset") AS task_name, arg_max("timestamp", "offset") AS "timestamp"
           FROM d WHERE reason IS NULL GROUP BY id)
SELECT "at", op, id, uuid, task_name, "timestamp" FROM latest WHERE op <> 'd'
"""


def replica_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every replicated row with the time it was valid, written as a table of its own."""
    path = f"{new_run_dir(spark, 'replica_history')}/history"
    ops.row_history(LakeTables(spark, data_dir).change_messages).write.parquet(path)
    return spark.read.parquet(path)


REPLICA_HISTORY_SQL = f"""
WITH {_DECODED},
c AS (SELECT d.*, b."timestamp" AS valid_from FROM d
      JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM change_messages WHERE value IS NOT NULL) b
      USING ("partition", "offset") WHERE reason IS NULL),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY "offset") AS valid_to FROM c)
SELECT id, "offset", "at", op, uuid, task_name, "timestamp", valid_from, valid_to FROM v WHERE op <> 'd'
"""


def replica_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ids lost changes on the way to the replica, and whose row may be outdated and must be copied anew."""
    return ops.replication_audit(LakeTables(spark, data_dir).change_messages)


REPLICA_AUDIT_JOB_SQL = f"""
WITH {_DECODED},
k AS (SELECT DISTINCT "partition", "offset",
             TRY_CAST(json_extract_string(decode(key), '$.payload.id') AS BIGINT) AS key_id
      FROM change_messages WHERE value IS NOT NULL AND key IS NOT NULL),
a AS (SELECT k.key_id, d."offset", d.reason, d.op,
             CASE WHEN json_type(js, '$.payload.before') = 'OBJECT' THEN
                 {{'id': TRY_CAST(json_extract_string(js, '$.payload.before.id') AS BIGINT),
                  'uuid': json_extract_string(js, '$.payload.before.uuid'),
                  'task_name': json_extract_string(js, '$.payload.before.task_name'),
                  'timestamp': json_extract_string(js, '$.payload.before.timestamp')}} END AS before,
             CASE WHEN d.op <> 'd' THEN {{'id': d.id, 'uuid': d.uuid, 'task_name': d.task_name,
                                         'timestamp': d."timestamp"}} END AS after
      FROM d JOIN p USING ("partition", "offset") JOIN k USING ("partition", "offset") WHERE key_id IS NOT NULL),
v AS (SELECT key_id, "offset", op <> 'r' AND before IS DISTINCT FROM
             lag(after) OVER (PARTITION BY key_id ORDER BY "offset") AS gap FROM a WHERE reason IS NULL)
SELECT a.key_id AS id, count(*) FILTER (reason IS NULL) AS changes, count(*) FILTER (reason IS NOT NULL) AS skipped,
       count(*) FILTER (v.gap) AS gaps, arg_max(reason IS NOT NULL, a."offset") AS stale
FROM a LEFT JOIN v ON v.key_id = a.key_id AND v."offset" = a."offset" GROUP BY a.key_id
"""


def publish_changes(spark: SparkSession, replica: DataFrame, root: str) -> DataFrame | None:
    """Publish what differs between ``replica`` and the state last published below ``root``; None if nothing does.

    The changes are stored first, then sent to the topic, and the published state is moved on last.  A run
    that stops in between sends its changes again: records are keyed by id, so that does no harm.
    """
    published, changes = (VersionedTable(spark, f"{root}/{name}") for name in ("published", "changes"))
    version = max(published.current_version() or 0, changes.current_version() or 0) + 1
    current = VersionedTable(spark, f"{root}/current")  # both steps below read the same state
    current.commit(replica, (current.current_version() or 0) + 1)
    old = published.read(REPLICA_SCHEMA)
    new = current.read(REPLICA_SCHEMA)
    delta = ops.replica_delta(new.limit(0) if old is None else old, new)
    if delta.isEmpty():
        return None
    changes.commit(delta, version)
    delta = changes.read(version=version)
    write_topic(ops.delta_records(delta), f"{CHANGE_TOPIC}.changes", landed_path=f"{root}/topic")
    published.commit(new, version)
    return delta


def replica_delta_publish_job(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """What changed in the replica since it was last published, deletions included, sent to an output topic.

    A new ``root`` starts with the state at the audit instant as already published.  Later runs with it
    publish what is new since the run before.
    """
    root = root or new_run_dir(spark, "replica_delta")
    messages = LakeTables(spark, data_dir).change_messages
    if not VersionedTable(spark, f"{root}/published").exists():
        publish_changes(spark, ops.replica_as_of(messages, CDC_CUTOFF), root)
    delta = publish_changes(spark, ops.apply_changes(messages), root)
    if delta is None:
        none = spark.createDataFrame([], REPLICA_SCHEMA)
        delta = ops.replica_delta(none, none)
    return delta.select("id", "change", "at", "op", "uuid", "task_name", "timestamp")


REPLICA_DELTA_PUBLISH_JOB_SQL = f"""
WITH {_DECODED},
latest AS (SELECT id, arg_max("at", "offset") AS "at", arg_max(op, "offset") AS op, arg_max(uuid, "offset") AS uuid,
                  arg_max(task_name, "offset") AS task_name, arg_max("timestamp", "offset") AS "timestamp"
           FROM d WHERE reason IS NULL GROUP BY id),
early AS (SELECT DISTINCT "partition", "offset" FROM change_messages WHERE "timestamp" < TIMESTAMPTZ '2023-07-01 00:00:00+00'),
before AS (SELECT id, arg_max("at", "offset") AS "at", arg_max(op, "offset") AS op, arg_max(uuid, "offset") AS uuid,
                  arg_max(task_name, "offset") AS task_name, arg_max("timestamp", "offset") AS "timestamp"
           FROM d JOIN early USING ("partition", "offset") WHERE reason IS NULL GROUP BY id),
o AS (SELECT * FROM before WHERE op <> 'd'), n AS (SELECT * FROM latest WHERE op <> 'd')
SELECT id, CASE WHEN o.op IS NULL THEN 'insert' WHEN n.op IS NULL THEN 'delete' ELSE 'update' END AS change,
       n."at", n.op, n.uuid, n.task_name, n."timestamp"
FROM o FULL JOIN n USING (id)
WHERE (o."at", o.op, o.uuid, o.task_name, o."timestamp") IS DISTINCT FROM (n."at", n.op, n.uuid, n.task_name, n."timestamp")
"""


def publish_replica_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica rows as keyed JSON records, published as UTF-8 bytes to an output topic."""
    records = ops.replica_records(ops.apply_changes(LakeTables(spark, data_dir).change_messages))
    landed = f"{new_run_dir(spark, 'replica_topic')}/topic"
    write_topic(records, f"{CHANGE_TOPIC}.replica", landed_path=landed)
    return (spark.read.parquet(landed)
            .select(F.get_json_object(F.decode("key", "UTF-8"), "$.id").cast("bigint").alias("id"),
                    F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value")))


# Merging the later slice into the earlier replica must equal the whole-topic replica.
MERGE_CHANGES_INCREMENTAL_SQL = APPLY_CHANGES_SQL


def cdc_replication_job(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Replicate the change topic continuously (here until the landed topic is drained).

    A run with the ``root`` of an earlier one goes on from its checkpoint.
    """
    from carelake.sources.tables import stream_table
    from carelake.streaming.cdc import ReplicationPaths, current_replica, start_replication

    paths = ReplicationPaths.under(root or new_run_dir(spark, "cdc_replication"))
    stream = stream_table(spark, data_dir, "change_messages")
    query = start_replication(spark, stream, paths)
    query.awaitTermination()
    return current_replica(spark, paths)


CDC_REPLICATION_JOB_SQL = APPLY_CHANGES_SQL


def change_quarantine(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Messages that the continuous replication set aside: where each came from, why, and its bytes."""
    from carelake.streaming.cdc import ReplicationPaths, quarantined

    root = root or new_run_dir(spark, "change_quarantine")
    cdc_replication_job(spark, data_dir, root=root)
    return quarantined(spark, ReplicationPaths.under(root)).select("partition", "offset", "batch_id", "reason", "value")
