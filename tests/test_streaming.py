"""Streaming jobs over several micro-batches, with redelivered rows and restarts, equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carelake.plans import events, forecast, kpi, streams
from carelake.sources.sinks import VersionedTable
from carelake.sources.tables import SCHEMAS, read_table
from tests.oracle import normalized_rows, spark_rows


def _rows(df):
    return normalized_rows(spark_rows(df), df.columns)


@pytest.fixture(scope="module")
def split_dir(spark, odd_dir, scratch):
    """The odd tables, with each streamed table split into three files in arrival order.

    The last file repeats rows of the first (redelivery across batches).
    """
    out = os.path.join(scratch, "split")
    for name in ("tenant", "device", "device_measurement", "sensor_trigger", "kpi", "kpi_values"):
        read_table(spark, odd_dir, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    for name in ("measurements", "sensor_events", "series_export"):
        df = read_table(spark, odd_dir, name).withColumn("_i", F.monotonically_increasing_id())
        n = df.count()
        target = os.path.join(out, f"{name}.parquet")
        parts = [df.where(F.col("_i") < F.lit(n // 3)), df.where(F.col("_i") >= F.lit(n // 3))]
        if name != "series_export":
            parts.append(parts[0].limit(50))
        for part in parts:  # appended one after another: one file per micro-batch, in order
            part.drop("_i").coalesce(1).write.mode("append").parquet(target)
    return out


def test_fact_landing_over_batches_equals_batch_table(spark, split_dir, odd_dir, scratch):
    root = os.path.join(scratch, "landing")
    got = streams.streaming_fact_landing(spark, split_dir, max_files_per_trigger=1, root=root)
    want = kpi.measurements_to_fact_table(spark, odd_dir)
    assert _rows(got) == _rows(want)
    again = streams.streaming_fact_landing(spark, split_dir, max_files_per_trigger=1, root=root)
    assert _rows(again) == _rows(want)


def test_daily_counts_over_batches_equal_batch_counts(spark, split_dir, odd_dir, scratch):
    root = os.path.join(scratch, "daily")
    got = streams.streaming_daily_measurement_counts(spark, split_dir, max_files_per_trigger=1, root=root)
    assert _rows(got) == _rows(kpi.daily_measurement_counts(spark, odd_dir))
    # The KPI series upserted batch by batch equals the batch job's upsert.
    series = VersionedTable(spark, os.path.join(root, "totals_kpi_values")).read()
    assert _rows(series.select(*SCHEMAS["kpi_values"].fieldNames())) == _rows(kpi.kpi_daily_values(spark, odd_dir))


def test_event_totals_over_batches_equal_backfill(spark, split_dir, odd_dir, scratch):
    got = streams.streaming_event_totals(spark, split_dir, max_files_per_trigger=1,
                                         root=os.path.join(scratch, "events"))
    want = events.event_totals_backfill(spark, odd_dir)
    assert _rows(got) == _rows(want)


def test_anomaly_stream_reports_the_batch_intervals(spark, small_dir, scratch):
    # Exported series arrive in time order; cut the export into three consecutive files.
    data = os.path.join(scratch, "ordered")
    target = os.path.join(data, "series_export.parquet")
    df = read_table(spark, small_dir, "series_export").withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    for lo, hi in ((0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)):
        (df.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i").coalesce(1)
         .write.mode("append").parquet(target))
    got = streams.streaming_sustained_anomalies(spark, data, max_files_per_trigger=1,
                                                root=os.path.join(scratch, "anomalies"))
    want = forecast.sustained_anomalies(spark, small_dir)
    assert want.count() > 0 and _rows(got) == _rows(want)


def test_drained_stream_reports_short_and_shuffled_series(spark, scratch):
    # Made-up series of ten days with one shift of eleven hours, delivered out of order.
    data = os.path.join(scratch, "short_series")
    hours = spark.range(240).select(
        F.lit("s1").alias("sensor_id"), F.date_format((F.lit(1_680_000_000) + F.col("id") * 3600).cast("timestamp"), "yyyy-MM-dd HH:mm:ss")
        .alias("timestamp"),
        F.when(F.col("id").between(100, 110), 9.0).otherwise(1.0).alias("value"))
    for part in (2, 0, 1):
        (hours.where(F.pmod(F.hash("timestamp"), F.lit(3)) == part).coalesce(1)
         .write.mode("append").parquet(os.path.join(data, "series_export.parquet")))
    got = streams.streaming_sustained_anomalies(spark, data, max_files_per_trigger=1,
                                                root=os.path.join(scratch, "short_anomalies"))
    assert got.count() == 1 and _rows(got) == _rows(forecast.sustained_anomalies(spark, data))


def test_late_samples_withdraw_reported_intervals(spark, scratch):
    # Made-up series with a shift of eleven hours each; later samples show that the one of s1 was none.
    from carelake.streaming.anomalies import AnomalyStreamPaths, report_batch, reported_intervals

    def samples(sensors, minute, shifted):
        return spark.range(240).select(
            F.explode(F.array(*map(F.lit, sensors))).alias("sensor_id"),
            F.date_format((F.lit(1_680_000_000 + 60 * minute) + F.col("id") * 3600).cast("timestamp"),
                          "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
            F.when(F.col("id").between(100, 110), shifted).otherwise(1.0).alias("value")).coalesce(1)

    data, root = os.path.join(scratch, "late_samples"), os.path.join(scratch, "late_anomalies")
    paths = AnomalyStreamPaths.under(os.path.join(scratch, "late_batches"))
    for batch_id, (batch, left) in enumerate([(samples(["s1", "s2"], 0, 9.0), ["s1", "s2"]),
                                              (samples(["s1"], 30, 1.0), ["s2"])]):
        batch.write.mode("append").parquet(os.path.join(data, "series_export.parquet"))
        drained = streams.streaming_sustained_anomalies(spark, data, root=root)
        report_batch(spark, batch, batch_id, paths, 28, 3.0, 14_400)
        assert sorted(row.sensor_id for row in drained.collect()) == left
        assert _rows(drained) == _rows(reported_intervals(spark, paths)) == _rows(forecast.sustained_anomalies(spark, data))


def test_replayed_batches_change_nothing(spark, small_dir, scratch):
    from carelake.operators import catalog as cat
    from carelake.plans.streams import _day_updater
    from carelake.sources.tables import LakeTables
    from carelake.streaming.facts import StreamPaths, daily_totals_handler, land_new_rows

    t = LakeTables(spark, small_dir)
    active = cat.sensor_catalog(t.tenant, t.device, t.device_measurement).where("reported")
    update = _day_updater(active, t.tenant, ("tenant_id", "device_id", "sensor_id"), "Europe/Madrid", "value", True)
    facts = t.measurements.withColumn("day", F.coalesce("date", F.to_date("ts")))
    first, second = facts.where("ts < timestamp'2023-06-01 00:00:00'"), facts.where("ts >= timestamp'2023-06-01 00:00:00'")

    def totals(paths):
        return _rows(VersionedTable(spark, paths.totals).read().select("tenant_key", "date", "value"))

    clean = StreamPaths.under(os.path.join(scratch, "replay_clean"))
    handle = daily_totals_handler(spark, lambda b: b, update, clean)
    handle(first, 0)
    handle(second, 1)

    replayed = StreamPaths.under(os.path.join(scratch, "replay"))
    handle = daily_totals_handler(spark, lambda b: b, update, replayed)
    handle(first, 0)
    handle(first, 0)  # replay of a committed batch
    land_new_rows(spark, second, replayed.landed, "day", 1)  # stopped after landing, before totals
    handle(second, 1)
    handle(second, 1)
    assert totals(replayed) == totals(clean)


def test_landed_rows_are_compared_within_the_arrival_range(spark, scratch):
    # Made-up rows of one day: two arrivals, one of them missing, then all of them again with a new one.
    from carelake.streaming.facts import arrived_within, land_new_rows

    def rows(*arrivals):
        return spark.createDataFrame([("s1", n) for n in arrivals], "sensor_id string, n long").select(
            "sensor_id", F.lit("2023-03-26").cast("date").alias("day"), F.timestamp_micros("n").alias("ingested_at"))

    landed = os.path.join(scratch, "arrivals")
    land_new_rows(spark, rows(1_679_792_400_000_001, None), landed, "day")
    land_new_rows(spark, rows(None, 1_679_792_400_000_001, 1_679_796_000_000_002), landed, "day")
    assert spark.read.parquet(landed).count() == 3
    spans = rows(1_679_792_400_000_001).select(F.unix_micros("ingested_at").alias("first"),
                                               F.unix_micros("ingested_at").alias("last")).collect()
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # the plan's text shortens filters otherwise
    plan = spark.read.parquet(landed).where(arrived_within(spans))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ingested_at" in plan and "LessThanOrEqual(ingested_at" in plan
