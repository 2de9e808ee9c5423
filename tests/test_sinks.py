"""Versioned tables: whole versions become visible only when committed; replays are no-ops."""

from __future__ import annotations

import os

from carelake.sources.sinks import VersionedTable, replace_rows


def test_versions_commit_replay_and_retention(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "versioned"))
    assert table.read() is None and table.current_version() is None and not table.exists()
    one = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert table.commit(one, 1) is True
    assert table.commit(spark.createDataFrame([(9, "z")], "k int, v string"), 1) is False  # replayed
    # A half-written attempt (no _SUCCESS marker) is ignored by readers.
    os.makedirs(os.path.join(table.path, "v-000000000002-deadbeef"))
    assert table.current_version() == 1 and not table.is_committed(2)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")]
    table.commit(spark.createDataFrame([(3, "c")], "k int, v string"), 2)
    assert table.current_version() == 2 and table.is_committed(2)
    assert sorted(map(tuple, table.read_all().collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert table.superseded(keep=1) == [table.committed()[1]]


def test_replace_rows_replaces_only_the_given_keys(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "gold"))
    table.commit(spark.createDataFrame([(1, "old"), (2, "old"), (3, "old")], "day int, v string"), 1)
    replace_rows(table, spark.createDataFrame([(2, "new"), (4, "new")], "day int, v string"), "day", [2, 4])
    assert sorted(map(tuple, table.read().collect())) == [(1, "old"), (2, "new"), (3, "old"), (4, "new")]
