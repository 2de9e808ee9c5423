"""Streaming jobs over the landed tables: each reads its source as a file stream
and runs until the files present are processed (``availableNow``); on a live
source the same handlers run on a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.time import local_midnight_ms
from carelake.operators import catalog as cat
from carelake.operators import facts as fct
from carelake.operators.facts import EVENT_IDS, MEASUREMENT_IDS
from carelake.operators import kpi as kpi_ops
from carelake.operators.kpi import tenant_day_grid
from carelake.plans import events as event_plans
from carelake.plans import forecast as forecast_plans
from carelake.plans import kpi as kpi_plans
from carelake.plans.params import (EXCLUDED_TENANTS, KPI_END, KPI_PREFIX, KPI_START, MIN_SECONDS,
                                   OWNER_TENANT, THRESHOLD, TRAIN_DAYS, ZONE)
from carelake.sources.sinks import VersionedTable, new_run_dir
from carelake.sources.tables import SCHEMAS, LakeTables, stream_table
from carelake.streaming.anomalies import (AnomalyStreamPaths, report_drained, reported_intervals,
                                          start_anomaly_stream)
from carelake.streaming.facts import StreamPaths, land_new_rows, maintain_daily_totals, start_stream

FACT_COLUMNS = SCHEMAS["measurements"].fieldNames()


def land_measurements(spark: SparkSession, stream: DataFrame, landed_path: str, checkpoint: str,
                      zone: str = ZONE, available_now: bool = True):
    """Continuously land normalised measurements, each distinct row once, partitioned by day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        land_new_rows(spark, fct.normalize_measurements(batch, zone), landed_path, "date")

    return start_stream(stream, handle, checkpoint, available_now)


def streaming_fact_landing(spark: SparkSession, data_dir: str, *, max_files_per_trigger: int | None = None,
                           root: str | None = None) -> DataFrame:
    """Raw measurements landed continuously into the day-partitioned fact table.

    ``root`` keeps landed table and checkpoint across runs (a fresh folder by default).
    """
    paths = StreamPaths.under(root or new_run_dir(spark, "fact_landing"))
    land_measurements(spark, stream_table(spark, data_dir, "measurements", max_files_per_trigger), paths.landed,
                      paths.checkpoint).awaitTermination()
    return spark.read.schema(SCHEMAS["measurements"]).parquet(paths.landed).select(*FACT_COLUMNS)


def _in_range(day: F.Column, start: str, end: str) -> F.Column:
    return day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def _day_updater(sensors: DataFrame, tenants: DataFrame, id_cols, zone: str | None, out_col: str,
                 with_ts: bool):
    """Totals of the touched days: stored totals plus the counts of a batch's new rows."""
    triples = sensors.select("tenant_key", *cat.TRIPLE).distinct()

    def update(new_rows: DataFrame, days: list[dt.date], stored: DataFrame | None) -> DataFrame:
        counts = fct.triple_day_counts(new_rows.drop("day"), id_cols, zone=zone, distinct=False)  # landed once
        added = (counts.join(triples, cat.TRIPLE).groupBy("tenant_key", "date")
                 .agg(F.sum("n").alias("_added")))
        grid = tenants.select(F.col("id").alias("tenant_key"), F.col("name").alias("tenant"),
                              F.explode(F.array(*[F.lit(d) for d in days])).alias("date"))
        out = grid.join(added, ["tenant_key", "date"], "left")
        before = F.lit(0).cast("bigint")
        if stored is not None:
            out = out.join(stored.where(F.col("date").isin(days)).select(
                "tenant_key", "date", F.col(out_col).alias("_before")), ["tenant_key", "date"], "left")
            before = F.coalesce("_before", before)
        out = out.select("tenant_key", "tenant", "date",
                         (before + F.coalesce("_added", F.lit(0).cast("bigint"))).alias(out_col))
        return out.withColumn("timestamp", local_midnight_ms("date", zone)) if with_ts else out

    return update


def _finish(spark: SparkSession, totals_path: str, tenants: DataFrame, out_col: str,
            columns: list[str], zone: str | None) -> DataFrame:
    grid = tenant_day_grid(tenants, KPI_START, KPI_END)
    stored = VersionedTable(spark, totals_path).read()
    if stored is None:
        stored = grid.select("tenant_key", "date", F.lit(0).cast("bigint").alias(out_col)).limit(0)
    stored = stored.select("tenant_key", "date", out_col)
    out = grid.join(stored, ["tenant_key", "date"], "left").withColumn(
        out_col, F.coalesce(out_col, F.lit(0).cast("bigint")))
    if zone:
        out = out.withColumn("timestamp", local_midnight_ms("date", zone))
    return out.select(*columns)


def streaming_daily_measurement_counts(spark: SparkSession, data_dir: str, *,
                                       max_files_per_trigger: int | None = None,
                                       root: str | None = None) -> DataFrame:
    """Per-tenant daily measurement counts kept current while raw measurements land."""
    t = LakeTables(spark, data_dir)
    tenants = cat.covered_tenants(t.tenant, EXCLUDED_TENANTS)
    active = cat.sensor_catalog(t.tenant, t.device, t.device_measurement).where("reported")
    paths = StreamPaths.under(root or new_run_dir(spark, "daily_counts_stream"))

    def prepare(batch: DataFrame) -> DataFrame:
        day = fct.fact_day(ZONE)
        return batch.withColumn("day", day).where(_in_range(F.col("day"), KPI_START, KPI_END))

    update = _day_updater(active, tenants, MEASUREMENT_IDS, ZONE, "value", with_ts=True)
    publish = kpi_series_publisher(spark, t, f"{paths.totals}_kpi_values")
    maintain_daily_totals(spark, stream_table(spark, data_dir, "measurements", max_files_per_trigger), prepare,
                          update, paths, publish=publish).awaitTermination()
    return _finish(spark, paths.totals, tenants, "value", ["tenant", "date", "timestamp", "value"], ZONE)


def kpi_series_publisher(spark: SparkSession, t: LakeTables, series_path: str):
    """Upsert changed tenant-days into a KPI series table (seeded from the stored series),
    one committed version per micro-batch."""
    _, owner_uuid = kpi_plans.resolve_owner(t.tenant, OWNER_TENANT)
    kpis = kpi_ops.tenant_kpis(t.tenant, t.kpi, KPI_PREFIX, EXCLUDED_TENANTS)
    series = VersionedTable(spark, series_path)

    def publish(changed: DataFrame, batch_id: int) -> None:
        if series.is_committed(batch_id + 1):
            return
        stored = series.read(SCHEMAS["kpi_values"]) if series.exists() else t.kpi_values
        series.commit(kpi_ops.upsert_series(stored, kpi_ops.kpi_series_rows(changed, kpis, owner_uuid)),
                      batch_id + 1)

    return publish


def streaming_event_totals(spark: SparkSession, data_dir: str, *, max_files_per_trigger: int | None = None,
                           root: str | None = None) -> DataFrame:
    """Daily event totals per tenant maintained continuously as sensor events land."""
    t = LakeTables(spark, data_dir)
    triggered = cat.triggered_sensor_catalog(t.tenant, t.device, t.device_measurement, t.sensor_trigger)
    paths = StreamPaths.under(root or new_run_dir(spark, "event_totals_stream"))

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.withColumn("day", F.col("date")).where(_in_range(F.col("day"), KPI_START, KPI_END))

    update = _day_updater(triggered, t.tenant, EVENT_IDS, None, "total_events", with_ts=False)
    maintain_daily_totals(spark, stream_table(spark, data_dir, "sensor_events", max_files_per_trigger), prepare,
                          update, paths).awaitTermination()
    return _finish(spark, paths.totals, t.tenant, "total_events", ["tenant", "date", "total_events"], None)


def streaming_sustained_anomalies(spark: SparkSession, data_dir: str, *, max_files_per_trigger: int | None = None,
                                  root: str | None = None) -> DataFrame:
    """Sustained anomaly intervals reported as exported samples stream in."""
    paths = AnomalyStreamPaths.under(root or new_run_dir(spark, "anomaly_stream"))
    start_anomaly_stream(spark, stream_table(spark, data_dir, "series_export", max_files_per_trigger), paths,
                         TRAIN_DAYS, THRESHOLD, MIN_SECONDS).awaitTermination()
    report_drained(spark, paths, TRAIN_DAYS, THRESHOLD, MIN_SECONDS)
    return reported_intervals(spark, paths)


# Once the whole table has streamed through, each job equals its batch counterpart.
STREAMING_FACT_LANDING_SQL = kpi_plans.MEASUREMENTS_TO_FACT_TABLE_SQL
STREAMING_DAILY_MEASUREMENT_COUNTS_SQL = kpi_plans.DAILY_MEASUREMENT_COUNTS_SQL
STREAMING_EVENT_TOTALS_SQL = event_plans.EVENT_TOTALS_BACKFILL_SQL
STREAMING_SUSTAINED_ANOMALIES_SQL = forecast_plans.SUSTAINED_ANOMALIES_SQL
