"""Sensor series: typed samples, training windows, forecast grids and profiles.

Per-series scalars (first stamp, last training stamp, sizes) are computed
with grouped aggregates and joined back, never with a window over a whole
series, so one very long series does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.time import DAY_SECONDS, is_whole_utc_hour, parse_utc_text, plus_seconds, seconds_between


def read_samples(export: DataFrame, key: str = "sensor_id", stamp: str = "timestamp",
                 value: str = "value") -> DataFrame:
    """Typed samples (key, ds, y): UTC stamps parsed strictly, NaN values turned into null."""
    return export.select(F.col(key).alias("sensor_id"), parse_utc_text(stamp).alias("ds"),
                         F.when(~F.isnan(value), F.col(value)).alias("y"))


def _after_days(col: str, n: int):
    """The instant exactly ``n`` x 24 hours after ``col``."""
    return plus_seconds(col, n * DAY_SECONDS)


def series_starts(samples: DataFrame) -> DataFrame:
    """First stamp of every series over all its rows (sensor_id, first_ds)."""
    return samples.groupBy("sensor_id").agg(F.min("ds").alias("first_ds"))


def training_window(samples: DataFrame, days: int = 28) -> DataFrame:
    """Rows with ds at most ``days`` after their series' first stamp (inclusive); repeats kept."""
    return (samples.join(series_starts(samples), "sensor_id")
            .where(F.col("ds") <= _after_days("first_ds", days))
            .select(*samples.columns))


def training_stats(samples: DataFrame, days: int = 28) -> DataFrame:
    """Per series with a training value: first_ds, last_ds (last training stamp with a value),
    n (training values), y_min, y_max, y_absmax."""
    starts = series_starts(samples)
    return (samples.join(starts, "sensor_id")
            .where((F.col("ds") <= _after_days("first_ds", days)) & F.col("y").isNotNull())
            .groupBy("sensor_id", "first_ds")
            .agg(F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("n"),
                 F.min("y").alias("y_min"), F.max("y").alias("y_max"),
                 F.max(F.abs("y")).alias("y_absmax")))


def future_grid(samples: DataFrame, days: int = 28, horizon_hours: int = 336) -> DataFrame:
    """Distinct training stamps with a value, plus ``horizon_hours`` hourly steps after the last."""
    train = training_window(samples, days).where(F.col("y").isNotNull())
    stamps = train.select("sensor_id", "ds").distinct()
    last = train.groupBy("sensor_id").agg(F.max("ds").alias("last_ds"))
    steps = last.select("sensor_id", "last_ds", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("h"))
    horizon = steps.select("sensor_id", plus_seconds("last_ds", F.col("h") * F.lit(3600)).alias("ds"))
    return stamps.unionByName(horizon)


def trend_only(samples: DataFrame, days: int = 28) -> DataFrame:
    """Least-squares line y = intercept + slope * x per series, x in hours from the first stamp.

    Uses the numerically stable covariance aggregates; slope and intercept
    are null when the training values have fewer than two distinct x.
    """
    starts = series_starts(samples)
    rows = (samples.join(starts, "sensor_id")
            .where((F.col("ds") <= _after_days("first_ds", days)) & F.col("y").isNotNull())
            .select("sensor_id", (seconds_between("first_ds", "ds") / 3600.0).alias("x"), "y"))
    agg = rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"), F.min("x").alias("x0"), F.max("x").alias("x1"))
    slope = F.when(F.col("x1") > F.col("x0"), F.col("cxy") / F.col("vx"))
    return agg.select("sensor_id", slope.alias("slope"),
                      (F.col("my") - slope * F.col("mx")).alias("intercept"), "n")


def series_profile(samples: DataFrame, days: int = 28) -> DataFrame:
    """Per series: rows, distinct stamps, missing values, off-grid stamps, span, training cut-off
    and training values."""
    cut = _after_days("first_ds", days)
    base = samples.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ds").alias("distinct_stamps"),
        F.count(F.when(F.col("y").isNull(), 1)).alias("missing_values"),
        F.count(F.when(~is_whole_utc_hour("ds"), 1)).alias("off_grid"),
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
    train = (samples.join(series_starts(samples), "sensor_id")
             .where((F.col("ds") <= cut) & F.col("y").isNotNull())
             .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("train_values")))
    return (base.join(train, "sensor_id", "left")
            .select("sensor_id", "rows", "distinct_stamps", "missing_values", "off_grid", "first_ds",
                    "last_ds", cut.alias("train_end"),
                    F.coalesce("train_values", F.lit(0).cast("bigint")).alias("train_values")))
