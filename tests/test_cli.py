"""The command-line runner prints or writes any query's result."""

from __future__ import annotations

import os

import pytest

from carelake.__main__ import QUERIES, main


def test_every_query_is_runnable_by_name():
    assert {"daily_measurement_counts", "replica_history", "event_gold_table_job"} <= set(QUERIES)
    assert not {"run_kpi_backfill", "publish_changes"} & set(QUERIES)


def test_show_and_write(spark, small_dir, scratch, capsys):
    main(["list_tenants", small_dir, "--show", "3"])
    assert "name" in capsys.readouterr().out
    out = os.path.join(scratch, "cli_out")
    main(["owner_tenant_id", small_dir, "--out", out])
    assert spark.read.parquet(out).first()["owner_id"] == 1


def test_days_and_root_reach_the_job(small_dir, scratch, capsys):
    root = os.path.join(scratch, "cli_root")
    main(["event_totals_job", small_dir, "--root", root, "--day", "2023-03-04"])
    assert "2023-03-04" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["list_tenants", small_dir, "--day", "2023-03-04"])
