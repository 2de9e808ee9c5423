"""Residual scoring and sustained-anomaly runs.

A sample *breaches* when ``|diff| > threshold`` strictly; a missing diff
never breaches (and so closes a run).  Rows of a series are ordered by
``ds`` (equal stamps by ``y``, nulls first) and time gaps are ignored.  A
*run* is a maximal stretch of consecutive breaching rows; it is *closed*
when a non-breaching row follows it.  A sustained anomaly is a closed run
lasting at least ``min_seconds`` from its first to its last row.

Runs are found without putting a whole series in one task: rows are
numbered within (series, time chunk) partitions — chunks sized per series so
that each holds a bounded number of rows on average — each chunk reports its
last non-breaching position, a running maximum over the chunks of a series
carries that position forward, and every breaching row is labelled with the
position of the last non-breaching row before it — its run id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.time import DAY_SECONDS, plus_seconds, seconds_between
from carelake.functions.uuids import canonical_uuid
from carelake.operators.intervals import with_intervals
from carelake.operators.series import training_window
from carelake.operators.stats import exact_median

# Rows of a series are numbered within time chunks.  By default each series gets a chunk length
# that puts about this many of its rows in a chunk on average, so window partitions stay bounded
# and the per-series step over chunk summaries stays small, however large a series is.
ROWS_PER_CHUNK = 100_000
POSITION_STRIDE = 1_000_000_000


def median_baseline(samples: DataFrame, days: int = 28) -> DataFrame:
    """Per series: the exact median of its non-null training values (sensor_id, yhat)."""
    return exact_median(training_window(samples, days), "sensor_id", "y", "yhat")


def score_against_median(samples: DataFrame, days: int = 28, digits: int = 4,
                         baseline: DataFrame | None = None) -> DataFrame:
    """Samples with the training-median forecast and ``diff = round(y - yhat, digits)``.

    ``baseline`` has the medians if they are known already (sensor_id, yhat).
    """
    if baseline is None:
        baseline = median_baseline(samples, days)
    return (samples.join(baseline, "sensor_id", "left")
            .select("sensor_id", "ds", "y", "yhat", F.round(F.col("y") - F.col("yhat"), digits).alias("diff")))


def score_in_steps(samples: DataFrame, days: int, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``score_against_median`` with training values, medians and scores each written and read back by ``written``.

    In one plan every use of the training values computes them anew, and all those sorts share one task's memory.
    """
    training = written(training_window(samples, days).select("sensor_id", "y"), "training")
    medians = written(exact_median(training, "sensor_id", "y", "yhat"), "medians")
    return written(score_against_median(samples, baseline=medians), "scored")


def breach_flag(threshold: float, diff: str = "diff"):
    """``|diff| > threshold``, false when diff is missing (or NaN)."""
    d = F.col(diff)
    return F.coalesce(~F.isnan(d) & (F.abs(d) > F.lit(threshold)), F.lit(False))


def flag_breaches(scored: DataFrame, threshold: float = 3.0) -> DataFrame:
    return scored.withColumn("breach", breach_flag(threshold))


def _chunked(rows: DataFrame, chunk_seconds: int | None, rows_per_chunk: int) -> DataFrame:
    """Add ``chunk``: a fixed-length time chunk, or one sized per series from its row density."""
    micros = F.unix_micros("ds")
    if chunk_seconds is not None:
        return rows.withColumn("chunk", F.floor(micros / F.lit(chunk_seconds * 1_000_000)))
    density = rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_t0"), F.max(micros).alias("_t1"))
    length = F.greatest(F.floor((F.col("_t1") - F.col("_t0") + 1) * F.lit(float(rows_per_chunk)) / F.col("_n")),
                        F.lit(1_000_000))
    sizes = density.select("sensor_id", "_t0", length.alias("_len"))
    return (rows.join(sizes, "sensor_id")
            .withColumn("chunk", F.floor((micros - F.col("_t0")) / F.col("_len")))
            .drop("_t0", "_len"))


def breach_runs(scored: DataFrame, threshold: float = 3.0, chunk_seconds: int | None = None,
                rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Every maximal run of consecutive breaching rows per series.

    Columns: sensor_id, start, end, n_rows, closed.  ``chunk_seconds`` fixes
    the chunk length instead of sizing it per series.
    """
    rows = _chunked(scored.select("sensor_id", "ds", "y", breach_flag(threshold).alias("breach")),
                    chunk_seconds, rows_per_chunk)
    in_chunk = Window.partitionBy("sensor_id", "chunk").orderBy(F.col("ds"), F.col("y").asc_nulls_first())
    positioned = rows.withColumn(
        "pos", F.col("chunk") * F.lit(POSITION_STRIDE) + F.row_number().over(in_chunk))
    nb_pos = F.when(~F.col("breach"), F.col("pos"))
    labelled = positioned.withColumn(
        "local_prev", F.max(nb_pos).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    chunks = positioned.groupBy("sensor_id", "chunk").agg(F.max(nb_pos).alias("chunk_last_nb"))
    carried = chunks.withColumn("before_chunk", F.max("chunk_last_nb").over(
        Window.partitionBy("sensor_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)))
    series_last_nb = chunks.groupBy("sensor_id").agg(F.max("chunk_last_nb").alias("series_last_nb"))

    breaching = (labelled.where("breach")
                 .join(carried.select("sensor_id", "chunk", "before_chunk"), ["sensor_id", "chunk"])
                 .withColumn("run", F.coalesce("local_prev", "before_chunk", F.lit(-1))))
    runs = breaching.groupBy("sensor_id", "run").agg(
        F.min("ds").alias("start"), F.max("ds").alias("end"), F.count(F.lit(1)).alias("n_rows"),
        F.max("pos").alias("last_pos"))
    return (runs.join(series_last_nb, "sensor_id", "left")
            .select("sensor_id", "start", "end", "n_rows",
                    F.coalesce(F.col("series_last_nb") > F.col("last_pos"), F.lit(False)).alias("closed")))


def sustained_anomalies(scored: DataFrame, threshold: float = 3.0, min_seconds: float = 14_400,
                        include_open: bool = False, chunk_seconds: int | None = None,
                        rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Closed runs (or all runs with ``include_open``) lasting at least ``min_seconds``."""
    runs = breach_runs(scored, threshold, chunk_seconds, rows_per_chunk)
    if not include_open:
        runs = runs.where("closed")
    return (runs.where(seconds_between("start", "end") >= F.lit(float(min_seconds)))
            .select("sensor_id", "start", "end"))


def label_samples(scored: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every scored row with ``anomalous``: its stamp lies in an interval of its series."""
    return (with_intervals(scored, intervals.select("sensor_id", "start", "end"), ["sensor_id"], "ds")
            .select("sensor_id", "ds", "y", "diff", (F.size("intervals") > 0).alias("anomalous")))


def alerts(intervals: DataFrame, scored: DataFrame, tenant: DataFrame, device: DataFrame, sensor: DataFrame,
           events: DataFrame) -> DataFrame:
    """Each interval with its sensor's name, device and tenant, its ``peak`` and the device's ``events`` meanwhile.

    ``peak`` is the largest ``|diff|`` of the series from start to end.  Events of any sensor of the device
    count, exact repeats once.  An interval stays when catalog rows are missing, with nulls in their place.
    """
    which = ["sensor_id", "start", "end"]
    intervals = intervals.select(*which)
    # The series' sensor is the one with the same UUID, the smallest id if several have it.
    named = (sensor.groupBy(canonical_uuid("uuid").alias("_uuid"))
             .agg(F.min_by(F.struct("name", "device_id"), "id").alias("_sensor")))
    owners = (device.select(F.col("id").alias("_device"), canonical_uuid("uuid").alias("device_uuid"), "tenant_id")
              .join(tenant.select(F.col("id").alias("tenant_id"), F.col("name").alias("tenant"),
                                  canonical_uuid("uuid").alias("tenant_uuid")), "tenant_id", "left"))
    placed = (intervals.withColumn("_uuid", canonical_uuid("sensor_id")).join(named, "_uuid", "left")
              .withColumn("_device", F.col("_sensor")["device_id"]).join(owners, "_device", "left")
              .select(*which, "tenant", "tenant_uuid", "device_uuid", F.col("_sensor")["name"].alias("sensor_name")))

    def per_interval(rows: DataFrame, keys: list[str], at: str, of: DataFrame, *measures: Column) -> DataFrame:
        found = with_intervals(rows, of, keys, at).where(F.size("intervals") > 0)
        names = [c for c in which if c not in keys]
        return (found.select("*", F.explode("intervals").alias("_one"))
                .select(*rows.columns, *[F.col("_one")[c].alias(c) for c in names]).groupBy(*which).agg(*measures))

    peaks = per_interval(scored.select("sensor_id", "ds", "diff"), ["sensor_id"], "ds", intervals,
                         F.max(F.abs(F.when(~F.isnan("diff"), F.col("diff")))).alias("peak"))
    raised = events.distinct().select(canonical_uuid("tenant_id").alias("tenant_uuid"),
                                      canonical_uuid("entity_id").alias("device_uuid"), "ts")
    device_keys = ["tenant_uuid", "device_uuid"]
    counts = per_interval(raised, device_keys, "ts", placed.select(*device_keys, *which).dropna(subset=device_keys),
                          F.count(F.lit(1)).alias("events"))
    return (placed.join(peaks, which, "left").join(counts, which, "left")
            .select(*which, "tenant", "device_uuid", "sensor_name", "peak",
                    F.coalesce("events", F.lit(0).cast("bigint")).alias("events")))


def residual_quantiles(scored: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per series: exact count of scored rows with a diff and approximate |diff| quantiles."""
    q = F.percentile_approx(F.abs("diff"), list(quantiles), accuracy)
    return (scored.where(F.col("diff").isNotNull() & ~F.isnan("diff"))
            .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sensor_id", "n", *[F.col("q")[i].alias(f"p{int(round(p * 100))}")
                                        for i, p in enumerate(quantiles)]))


def holdout_error(residual_rows: DataFrame, days: int = 28) -> DataFrame:
    """Forecast error per series over rows after its training window with y and yhat."""
    starts = residual_rows.groupBy("sensor_id").agg(F.min("ds").alias("first_ds"))
    held = (residual_rows.join(starts, "sensor_id")
            .where((F.col("ds") > plus_seconds("first_ds", days * DAY_SECONDS))
                   & F.col("y").isNotNull() & F.col("yhat").isNotNull()))
    return held.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("diff")).alias("mae"),
        F.sqrt(F.avg(F.col("diff") * F.col("diff"))).alias("rmse"))
