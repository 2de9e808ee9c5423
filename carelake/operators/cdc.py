"""Change-data-capture operators for the change topic of the catalog ``task`` table.

Messages are change envelopes ``{"payload": {"before", "after", "op", "ts_ms"}}``
parsed with a declared schema.  Per row id the change that comes last in
offset order wins, whatever its ``ts_ms`` says; a delete removes the row
and any other operation writes the whole row.  Because each change writes
or removes a whole row, compacting a log to its last change per id and
merging that once is the same as applying the changes one by one, so any
batching of the topic gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelake.functions.time import utc_instant
from carelake.operators.ordered import with_last_value
from carelake.sources.tables import schema_of

ROW_SCHEMA = schema_of("id BIGINT, uuid STRING, task_name STRING, timestamp STRING")
ENVELOPE_SCHEMA = StructType([StructField("payload", StructType([
    StructField("before", ROW_SCHEMA), StructField("after", ROW_SCHEMA),
    StructField("op", StringType()), StructField("ts_ms", LongType()),
]))])
ROW_FIELDS = ["id", "uuid", "task_name", "timestamp"]
REPLICA_COLUMNS = ["at", "op", "id", "uuid", "task_name", "timestamp"]
CHANGE_COLUMNS = ["partition", "offset", "at", "op", "id", "uuid", "task_name", "timestamp"]
# Order of the checks that make a message unusable, first failing check wins.
REASONS = ("utf8", "json", "image", "null_field")


def decode_changes(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Decode non-tombstone messages once each; ``reason`` is null for usable changes.

    With ``distinct=False`` a message delivered twice is decoded twice, and no message body is shuffled.

    Columns: topic, partition, offset, timestamp, value, reason, at, op, id,
    uuid, task_name, timestamp_text (the row's ``timestamp`` field).
    """
    present = messages.where(F.col("value").isNotNull())
    if distinct:
        present = present.dropDuplicates(["topic", "partition", "offset"])
    # Each step is a lambda over an array of one element: its argument is computed once, however often it is named.
    step = F.array(F.col("value").cast("string"))
    for decode in (_payload, _image, _fields):
        step = F.transform(step, decode)
    return present.select("topic", "partition", "offset", "timestamp", "value", F.inline(step))


JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object.

    The parser stops after the first value, so the text is framed in an array with its own digest behind
    it: the text cannot hold its digest, and only a single value leaves the array with these two elements.
    """
    digest = F.md5(text)
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", JSON_OPTIONS)
    return F.exists(F.array(framed), lambda parts: F.coalesce(
        (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == digest) & F.get(parts, F.lit(0)).startswith("{"), F.lit(False)))


def _payload(text: Column) -> Column:
    utf8 = F.is_valid_utf8(text)
    message = F.from_json(F.when(utf8 & is_json_object(text), text), ENVELOPE_SCHEMA, JSON_OPTIONS)
    return F.struct(utf8.alias("utf8"), message["payload"].alias("payload"))


def _image(message: Column) -> Column:
    p = message["payload"]
    return F.struct(message["utf8"].alias("utf8"), p["op"].alias("op"), p["ts_ms"].alias("at"),
                    F.when(p["op"] == "d", p["before"]).otherwise(p["after"]).alias("image"))


def _fields(change: Column) -> Column:
    image, fields_ok = change["image"], F.lit(True)
    for name in ROW_FIELDS:
        fields_ok = fields_ok & image[name].isNotNull()
    reason = (F.when(~change["utf8"], "utf8").when(change["op"].isNull() | change["at"].isNull(), "json")
              .when(image.isNull(), "image").when(~fields_ok, "null_field"))
    return F.struct(reason.alias("reason"), change["at"].alias("at"), change["op"].alias("op"), image["id"].alias("id"),
                    image["uuid"].alias("uuid"), image["task_name"].alias("task_name"),
                    image["timestamp"].alias("timestamp_text"))


def valid_changes(decoded: DataFrame) -> DataFrame:
    """Usable changes: partition, offset, at, op and the row image's fields."""
    return (decoded.where(F.col("reason").isNull())
            .select("partition", "offset", "at", "op", "id", "uuid", "task_name",
                    F.col("timestamp_text").alias("timestamp")))


def invalid_changes(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be applied, with the first failing check."""
    return decoded.where(F.col("reason").isNotNull())


def latest_change_per_key(changes: DataFrame) -> DataFrame:
    """The last change per id in offset order (deletes kept).

    ``max_by`` is a partial aggregate, so a hot key is combined map-side
    before the shuffle instead of sending all its changes to one task.
    """
    last = F.max_by(F.struct(*CHANGE_COLUMNS), F.struct("offset", "partition"))
    return (changes.groupBy("id").agg(last.alias("_c"))
            .select("id", *[F.col("_c")[c].alias(c) for c in CHANGE_COLUMNS if c != "id"]))


def compacted(messages: DataFrame) -> DataFrame:
    """The last usable change per id of ``messages``; repeated deliveries cannot alter which one is last."""
    return latest_change_per_key(valid_changes(decode_changes(messages, distinct=False)))


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the write when a required column is null (the replica declares every column NOT NULL)."""
    def checked(name: str) -> Column:
        return F.when(F.col(name).isNull(),
                      F.raise_error(F.lit(f"null in required column {name}"))).otherwise(F.col(name))
    return df.select(*[checked(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def live_rows(latest: DataFrame) -> DataFrame:
    """Replica rows of the ids whose last change is not a delete."""
    return require_not_null(latest.where(F.col("op") != "d").select(*REPLICA_COLUMNS), REPLICA_COLUMNS)


def apply_changes(messages: DataFrame) -> DataFrame:
    """Current state after applying every usable change of ``messages`` to an empty table."""
    return live_rows(compacted(messages))


def merge_changes(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge compacted changes into a replica.

    Matched and delete: removed; matched otherwise: overwritten; unmatched:
    inserted unless a delete; ids without a change: unchanged.
    """
    kept = target.select(*REPLICA_COLUMNS).join(latest.select("id"), "id", "left_anti")
    return kept.select(*REPLICA_COLUMNS).unionByName(live_rows(latest))


#: Offsets in which the changes of one id are put in order together; bounds the rows of a window.
HISTORY_OFFSETS = 100_000


def row_history(messages: DataFrame, chunk_offsets: int = HISTORY_OFFSETS) -> DataFrame:
    """Every version of every row with the broker time from which and up to which it was valid.

    A change other than a delete opens a version, and the next usable change of the id closes it.  Changes
    are linked within chunks of offsets; the last one of a chunk is linked with the first one of the id's
    next chunk.  So a busy id is spread over many windows, none with more rows than a chunk has offsets.
    Columns: id, offset, at, op, uuid, task_name, timestamp, valid_from, valid_to.
    """
    changes = (decode_changes(messages, distinct=False).where(F.col("reason").isNull())
               .select("partition", "offset", "at", "op", "id", "uuid", "task_name",
                       F.col("timestamp_text"), F.col("timestamp").alias("valid_from"))
               .dropDuplicates(["id", "partition", "offset"])
               .withColumn("chunk", F.floor(F.col("offset") / chunk_offsets)))
    place = ["offset", "partition"]
    firsts = changes.groupBy("id", "chunk").agg(F.min_by("valid_from", F.struct(*place)).alias("first"))
    later = firsts.select("id", "chunk", F.lead("first").over(Window.partitionBy("id").orderBy("chunk")).alias("next_chunk"))
    following = F.lead("valid_from").over(Window.partitionBy("id", "chunk").orderBy(*place))
    return (changes.withColumn("following", following).join(later, ["id", "chunk"]).where("op <> 'd'")
            .select("id", "offset", "at", "op", "uuid", "task_name", F.col("timestamp_text").alias("timestamp"),
                    "valid_from", F.coalesce("following", "next_chunk").alias("valid_to")))


def history_at(history: DataFrame, instant: str) -> DataFrame:
    """The replica as it stood at a past broker time, from the versions of :func:`row_history`."""
    at = utc_instant(instant)
    return history.where((F.col("valid_from") < at) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at))).select(
        *REPLICA_COLUMNS)


def replica_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the replica ``old`` into ``new``: one row per id whose row differs.

    ``change`` is insert, update or delete; the other columns are those of the new row, null for a delete.
    """
    rows = [side.select("id", F.struct(*[c for c in REPLICA_COLUMNS if c != "id"]).alias(name))
            for side, name in ((old, "old"), (new, "new"))]
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (rows[0].join(rows[1], "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("id", change.alias("change"), *[F.col("new")[c].alias(c) for c in REPLICA_COLUMNS if c != "id"]))


def delta_records(delta: DataFrame) -> DataFrame:
    """Keyed JSON records of a replica delta; the value of a deleted row is null."""
    return delta.select(F.to_json(F.struct("id")).alias("key"), F.when(
        F.col("change") != "delete", F.to_json(F.struct(*REPLICA_COLUMNS))).alias("value"))


def _audited(change: Column) -> Column:
    """Why a message is unusable, and prints of the row it expects before it and the row it leaves."""
    row_print = lambda row: F.sha2(F.to_json(row, {"ignoreNullFields": "false"}), 256)
    fields = change["fields"]
    left = F.struct(*[fields[f"{c}_text" if c == "timestamp" else c].alias(c) for c in ROW_FIELDS])
    return F.struct(fields["reason"].alias("reason"), fields["op"].alias("op"), row_print(change["before"]).alias("before"),
                    F.when(fields["op"] != "d", row_print(left)).alias("after"))


def replication_audit(messages: DataFrame, chunk_offsets: int = HISTORY_OFFSETS) -> DataFrame:
    """Per row id of the message keys: usable and unusable messages, and changes that do not fit the one before.

    A change has a gap if the row that it says it found is not the row that the id's previous usable change
    left; snapshot reads (op r) name no earlier row.  ``stale`` marks ids whose last message was unusable.
    Columns: id, changes, skipped, gaps, stale.
    """
    step = F.array(F.col("value").cast("string"))
    for decode in (_payload, lambda m: F.struct(_image(m).alias("image"), m["payload"]["before"].alias("before")),
                   lambda c: F.struct(_fields(c["image"]).alias("fields"), c["before"].alias("before")), _audited):
        step = F.transform(step, decode)
    key = F.get_json_object(F.col("key").cast("string"), "$.payload.id").cast("bigint")
    checked = (messages.where("value is not null").select(key.alias("id"), "partition", "offset", F.inline(step))
               .where("id is not null").dropDuplicates(["id", "partition", "offset"]))
    usable = F.col("reason").isNull()
    # The row a change left is wrapped, so that a deleted row still counts as the state left last.
    state = F.when(usable, F.struct(F.col("after").alias("row")))
    linked = with_last_value(checked, ["id"], F.floor(F.col("offset") / chunk_offsets), ["offset", "partition"],
                             state, "found")
    gap = usable & (F.col("op") != "r") & ~F.col("before").eqNullSafe(F.col("found")["row"])
    return linked.groupBy("id").agg(
        F.count_if(usable).alias("changes"), F.count_if(~usable).alias("skipped"), F.count_if(gap).alias("gaps"),
        F.max_by(~usable, F.struct("offset", "partition")).alias("stale"))


def before_instant(messages: DataFrame, instant: str) -> DataFrame:
    """Messages whose broker time is before ``instant`` (UTC text ``YYYY-MM-DD HH:MM:SS``)."""
    return messages.where(F.col("timestamp") < utc_instant(instant))


def replica_as_of(messages: DataFrame, instant: str) -> DataFrame:
    """The replica as it stood at a past broker time: only messages stamped before it count."""
    return apply_changes(before_instant(messages, instant))


def replica_records(replica: DataFrame) -> DataFrame:
    """Keyed JSON records of replica rows: key ``{"id": …}``, value with every replica field."""
    return replica.select("id", F.to_json(F.struct("id")).alias("key"),
                          F.to_json(F.struct(*REPLICA_COLUMNS)).alias("value"))
