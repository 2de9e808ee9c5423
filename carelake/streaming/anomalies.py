"""Sustained anomaly intervals reported while exported samples stream in.

Samples are landed as one committed slice per batch (a replayed batch
finds its slice committed and lands nothing).  A stream that runs on scores the series each batch
touched from all their landed samples with the median baseline, and replaces what was reported of them.
A stream that ends when its source is drained only lands samples; ``report_drained`` then scores all
series once.

Each report is a whole new version of the interval table.  A sample that arrives late can change a
series' training median, or split, join or close runs; the intervals that it refutes are not in
the next version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.operators import anomaly as an
from carelake.operators import series as sr
from carelake.sources.sinks import VersionedTable, replace_rows, step_writer
from carelake.sources.tables import schema_of
from carelake.streaming.facts import start_stream

SAMPLE_SCHEMA = schema_of("sensor_id STRING, ds TIMESTAMP, y DOUBLE, batch_id BIGINT")
INTERVAL_SCHEMA = schema_of("sensor_id STRING, start TIMESTAMP, end TIMESTAMP")


@dataclass
class AnomalyStreamPaths:
    samples: str
    intervals: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "AnomalyStreamPaths":
        return cls(f"{root}/samples", f"{root}/intervals", f"{root}/checkpoint")


def land_samples(spark: SparkSession, batch: DataFrame, batch_id: int, paths: AnomalyStreamPaths) -> DataFrame:
    """Commit the batch's samples as one version (a replay is a no-op) and return them."""
    samples = sr.read_samples(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    VersionedTable(spark, paths.samples).commit(samples, batch_id + 1)
    return samples


def report_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: AnomalyStreamPaths,
                 days: int, threshold: float, min_seconds: float) -> None:
    """Land the batch and replace the reported intervals of its series."""
    samples = land_samples(spark, batch, batch_id, paths)
    intervals = VersionedTable(spark, paths.intervals)
    if not intervals.exists():  # series that landed earlier are not reported yet either
        report_drained(spark, paths, days, threshold, min_seconds)
        return
    touched = samples.select("sensor_id").distinct()
    series = _landed(spark, paths).join(touched, "sensor_id", "left_semi")
    replace_rows(intervals, _intervals(spark, series, days, threshold, min_seconds), "sensor_id", touched)


def report_drained(spark: SparkSession, paths: AnomalyStreamPaths, days: int = 28, threshold: float = 3.0,
                   min_seconds: float = 14_400) -> None:
    """Report the sustained intervals of all landed samples in place of those reported before."""
    intervals = VersionedTable(spark, paths.intervals)
    intervals.commit(_intervals(spark, _landed(spark, paths), days, threshold, min_seconds),
                     (intervals.current_version() or 0) + 1)


def _landed(spark: SparkSession, paths: AnomalyStreamPaths) -> DataFrame:
    landed = VersionedTable(spark, paths.samples).read_all(SAMPLE_SCHEMA)
    if landed is None:  # the source had no rows
        landed = spark.createDataFrame([], SAMPLE_SCHEMA)
    return landed.select("sensor_id", "ds", "y")


def _intervals(spark: SparkSession, samples: DataFrame, days: int, threshold: float, min_seconds: float) -> DataFrame:
    scored = an.score_in_steps(samples, days, step_writer(spark, "median_scores"))
    return an.sustained_anomalies(scored, threshold, min_seconds).select("sensor_id", "start", "end")


def start_anomaly_stream(spark: SparkSession, stream: DataFrame, paths: AnomalyStreamPaths, days: int = 28,
                         threshold: float = 3.0, min_seconds: float = 14_400,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now``, call :func:`report_drained` once it has ended."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if available_now:
            land_samples(spark, batch, batch_id, paths)
        else:
            report_batch(spark, batch, batch_id, paths, days, threshold, min_seconds)

    return start_stream(stream, handle, paths.checkpoint, available_now)


def reported_intervals(spark: SparkSession, paths: AnomalyStreamPaths) -> DataFrame:
    """The intervals of the latest report."""
    return VersionedTable(spark, paths.intervals).read(INTERVAL_SCHEMA)
