"""Change-topic replication: the operation table, batching laws, quarantine reasons, streaming restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.operators import cdc as ops
from carelake.plans.cdc import publish_changes
from carelake.sources.sinks import VersionedTable
from carelake.sources.tables import SCHEMAS
from carelake.streaming.cdc import ReplicationPaths, apply_batch, current_replica, quarantined, start_replication

TOPIC = "lake.catalog.task"
UTC = dt.timezone.utc


def envelope(op, ident, ts_ms, name):
    row = {"id": ident, "uuid": f"u-{ident}", "task_name": name, "timestamp": "2023-02-10 10:00:00"}
    before, after = (row, None) if op == "d" else (None, row)
    return json.dumps({"schema": None, "payload": {"before": before, "after": after, "op": op,
                                                   "ts_ms": ts_ms}}).encode()


# (offset, op, id, ts_ms, task_name); None is a tombstone.
LOG = [(0, "r", 1, 100, "a"), (1, "c", 2, 110, "b"), (2, "u", 1, 120, "a2"), (3, "d", 2, 130, "b"),
       (4, None, None, None, None), (5, "d", 9, 140, "z"), (6, "u", 3, 150, "c"), (7, "c", 2, 160, "b2"),
       (8, "u", 1, 90, "a3"), (9, "c", 4, 170, "x"), (10, "d", 4, 180, "x")]
EXPECTED = {(1, "u", 90, "a3"), (2, "c", 160, "b2"), (3, "u", 150, "c")}


def messages(spark, log=LOG, extra=()):
    rows = []
    for offset, op, ident, ts_ms, name in log:
        value = None if op is None else envelope(op, ident, ts_ms, name)
        key = json.dumps({"payload": {"id": ident}}).encode()
        rows.append((key, value, TOPIC, 0, offset, dt.datetime(2023, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=offset)))
    rows.extend(extra)
    return spark.createDataFrame(rows, SCHEMAS["change_messages"])


def replica_set(df):
    return {(r["id"], r["op"], r["at"], r["task_name"]) for r in df.collect()}


def test_change_log_applies_by_offset(spark):
    assert replica_set(ops.apply_changes(messages(spark))) == EXPECTED


@pytest.mark.parametrize("split", range(1, len(LOG)))
def test_any_two_way_split_merges_to_the_same_table(spark, split):
    first = ops.apply_changes(messages(spark, LOG[:split]))
    latest = ops.latest_change_per_key(ops.valid_changes(ops.decode_changes(messages(spark, LOG[split:]))))
    assert replica_set(ops.merge_changes(first, latest)) == EXPECTED


def test_redelivered_message_applies_once(spark):
    dup = messages(spark)
    assert replica_set(ops.apply_changes(dup.unionByName(dup))) == EXPECTED


def test_quarantine_reasons_in_check_order(spark):
    # Made-up broken messages for the test.
    at = dt.datetime(2023, 1, 2, tzinfo=UTC)
    bad = [
        (b"k", b"\xff\xfe{", TOPIC, 1, 0, at),
        (b"k", b'{"payload": {"op": "u", "ts_ms": 1, "after": {"id": 1', TOPIC, 1, 1, at),
        (b"k", json.dumps({"payload": {"op": "u", "ts_ms": 1, "after": None}}).encode(), TOPIC, 1, 2, at),
        (b"k", json.dumps({"payload": {"op": "c", "ts_ms": 1, "after": {"id": 5, "uuid": "u",
                                                                        "task_name": None,
                                                                        "timestamp": "t"}}}).encode(),
         TOPIC, 1, 3, at),
        (b"k", json.dumps({"payload": {"ts_ms": 1, "after": {}}}).encode(), TOPIC, 1, 4, at),
        (b"k", None, TOPIC, 1, 5, at),
    ]
    decoded = ops.decode_changes(messages(spark, extra=bad))
    got = {(r["partition"], r["offset"]): r["reason"] for r in ops.invalid_changes(decoded).collect()}
    assert got == {(1, 0): "utf8", (1, 1): "json", (1, 2): "image", (1, 3): "null_field", (1, 4): "json"}
    assert replica_set(ops.apply_changes(messages(spark, extra=bad))) == EXPECTED


@pytest.mark.parametrize("after", [b" trailing", b"}", b'{"payload":{}}'])
def test_text_behind_a_message_is_not_json(spark, after):
    # Deliberately broken copies of a valid message, made up for this test.
    bad = envelope("u", 1, 999, "broken") + after
    extra = [(b"{}", bad, TOPIC, 0, 50, dt.datetime(2023, 1, 2, tzinfo=UTC)),
             (b"{}", envelope("u", 1, 999, "q").replace(b'"', b"'"), TOPIC, 0, 51, dt.datetime(2023, 1, 2, tzinfo=UTC))]
    topic = messages(spark, extra=extra)
    reasons = ops.decode_changes(topic).where("offset >= 50").select("reason").collect()
    assert [row.reason for row in reasons] == ["json", "json"]


def test_redelivered_bad_message_is_quarantined_once(spark, scratch):
    # A made-up broken message, delivered twice in one batch and again in a later one.
    bad = [(b"k", b"{", TOPIC, 1, 0, dt.datetime(2023, 1, 2, tzinfo=UTC))]
    paths = ReplicationPaths.under(os.path.join(scratch, "bad_twice"))
    apply_batch(spark, messages(spark, extra=bad * 2), 0, paths)
    apply_batch(spark, messages(spark, extra=bad), 1, paths)
    found = quarantined(spark, paths).collect()
    assert [(row.offset, row.reason, row.batch_id, bytes(row.value)) for row in found] == [(0, "json", 0, b"{")]
    assert replica_set(current_replica(spark, paths)) == EXPECTED


@pytest.mark.parametrize("fold_slices", [2, 100])
def test_a_batch_writes_only_its_own_changes(spark, scratch, fold_slices):
    paths = ReplicationPaths.under(os.path.join(scratch, f"slices_{fold_slices}"))
    assert current_replica(spark, paths).count() == 0
    batches = [LOG[:7], LOG[7:9], LOG[2:3], LOG[9:]]  # the third delivers an old change again
    for number, batch in enumerate([*batches, batches[0]]):
        apply_batch(spark, messages(spark, batch), number % len(batches), paths, fold_slices)  # the last is a replay
    slices, base = VersionedTable(spark, paths.slices), VersionedTable(spark, paths.base)
    assert [slices.read(version=v).count() for v in (1, 2, 3, 4)] == [4, 2, 1, 1]
    assert sorted(base.committed()) == ([2, 4] if fold_slices == 2 else [])
    assert replica_set(current_replica(spark, paths)) == EXPECTED


def test_compaction_shuffles_changes_once(spark):
    plan = ops.compacted(messages(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_text_is_kept_exactly(spark):
    name = "  Visita baño 🙂 é "  # made-up task name with blanks, emoji and a combining accent
    log = [(0, "c", 7, 1, name)]
    row = ops.apply_changes(messages(spark, log)).collect()[0]
    assert row["task_name"] == name
    record = ops.replica_records(ops.apply_changes(messages(spark, log))).collect()[0]
    assert json.loads(record["value"])["task_name"] == name and json.loads(record["key"]) == {"id": 7}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=len(LOG)), min_size=1, max_size=3))
def test_any_batching_gives_the_same_replica(spark, cuts):
    bounds = sorted(set([0, *cuts, len(LOG)]))
    table_state = None
    for lo, hi in zip(bounds, bounds[1:]):
        if lo == hi:
            continue
        latest = ops.latest_change_per_key(ops.valid_changes(ops.decode_changes(messages(spark, LOG[lo:hi]))))
        if table_state is None:
            table_state = ops.live_rows(latest)
        else:
            table_state = ops.merge_changes(table_state, latest)
        table_state = spark.createDataFrame(table_state.collect(), table_state.schema)
    assert replica_set(table_state) == EXPECTED


def test_streaming_replication_survives_restart_and_redelivery(spark, scratch):
    root = os.path.join(scratch, "cdc_stream")
    landed = os.path.join(root, "landed")
    df = messages(spark)
    # Three files of the topic, the last one redelivering an older update of id 1.
    df.where("offset <= 3").write.parquet(os.path.join(landed, "part=0"))
    paths = ReplicationPaths.under(os.path.join(root, "job"))

    def run():
        stream = (spark.readStream.schema(SCHEMAS["change_messages"]).option("maxFilesPerTrigger", "1")
                  .option("recursiveFileLookup", "true").parquet(landed))
        start_replication(spark, stream, paths).awaitTermination()

    run()
    df.where("offset > 3").write.parquet(os.path.join(landed, "part=1"))
    run()  # restart from the checkpoint
    df.where("offset = 2").write.parquet(os.path.join(landed, "part=2"))
    run()
    assert replica_set(current_replica(spark, paths)) == EXPECTED
    assert len(VersionedTable(spark, paths.slices).committed()) >= 3
    assert quarantined(spark, paths).count() == 0


@pytest.mark.parametrize("bad", ['{"x":1}', "[1]", "1", "null", "", " "])
def test_only_one_json_object_counts(spark, bad):
    good = json.dumps({"a": 'é "}]', "b": [1]})
    texts = {good: True, f" {good}\n": True, bad: bad == '{"x":1}', f'{good},"x":1': False, f'{good},"end":1}} junk': False,
             f"{good} {good}": False, '{"a": NaN}': False, "{'a': 1}": False, good[:-1]: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", ops.is_json_object(F.col("t")).alias("ok"))
    assert {row.t: row.ok for row in rows.collect()} == texts


@pytest.mark.parametrize("chunk_offsets", [1, 3, 100])
def test_history_links_each_version_to_the_next_change(spark, chunk_offsets):
    history = ops.row_history(messages(spark, LOG + LOG[2:3]), chunk_offsets)  # one change is delivered twice
    minute = lambda t: None if t is None else t.minute
    assert {(r.id, r.offset, minute(r.valid_from), minute(r.valid_to)) for r in history.collect()} == {
        (1, 0, 0, 2), (1, 2, 2, 8), (1, 8, 8, None), (2, 1, 1, 3), (2, 7, 7, None), (3, 6, 6, None), (4, 9, 9, 10)}
    assert history.count() == 7
    assert replica_set(history.where("valid_to is null")) == EXPECTED
    for minutes in range(12):
        instant = f"2023-01-01 00:{minutes:02d}:00"
        assert replica_set(ops.history_at(history, instant)) == replica_set(ops.replica_as_of(messages(spark), instant))


def test_only_differences_are_published(spark, scratch):
    root = os.path.join(scratch, "delta")
    first = publish_changes(spark, ops.apply_changes(messages(spark, LOG[:3])), root)
    assert {(r.id, r.change) for r in first.collect()} == {(1, "insert"), (2, "insert")}
    # Row 2 has gone and row 3 is new; row 1 is as it was.
    second = publish_changes(spark, ops.apply_changes(messages(spark, LOG[:7])), root)
    assert {(r.id, r.change, r.task_name) for r in second.collect()} == {(2, "delete", None), (3, "insert", "c")}
    topic = spark.read.parquet(f"{root}/topic")
    assert topic.count() == 4 and [bytes(r.key) for r in topic.where("value is null").collect()] == [b'{"id":2}']
    assert publish_changes(spark, ops.apply_changes(messages(spark, LOG[:7])), root) is None
    assert spark.read.parquet(f"{root}/topic").count() == 4
