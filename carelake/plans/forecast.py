"""Forecast and anomaly queries over the exported sensor series, and the whole forecast job.

Two forecasts are used.  The seasonal model (``carelake.operators.forecast``)
is the job's forecast.  The *median baseline* — the median of a series'
training values — is a model-free forecast whose residuals, breach flags,
runs and intervals follow exactly from the data, which makes it the
model-free scoring for threshold and run-rule checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import anomaly as an
from carelake.operators import forecast as fc
from carelake.operators import series as sr
from carelake.operators.facts import hourly_series
from carelake.plans.params import HORIZON_HOURS, MIN_SECONDS, THRESHOLD, TRAIN_DAYS
from carelake.sources.sinks import new_run_dir, step_writer
from carelake.sources.tables import LakeTables, schema_of

RESIDUAL_SCHEMA = schema_of("sensor_id STRING, ds TIMESTAMP, y DOUBLE, yhat DOUBLE, diff DOUBLE")


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.read_samples(LakeTables(spark, data_dir).series_export)


def read_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported series as typed samples (sensor_id, ds as UTC instant, y with NaN as null)."""
    return _samples(spark, data_dir)


_SAMPLES = """
s AS (SELECT sensor_id, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ds,
             CASE WHEN isnan(value) THEN NULL ELSE value END AS y FROM series_export),
f AS (SELECT sensor_id, min(ds) AS first_ds FROM s GROUP BY sensor_id),
tw AS (SELECT s.* FROM s JOIN f USING (sensor_id) WHERE s.ds <= f.first_ds + INTERVAL 28 DAY)"""

READ_SERIES_EXPORT_SQL = f"""
WITH {_SAMPLES}
SELECT sensor_id, ds, y FROM s
"""


def training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series cut to samples up to 28 days after its first sample."""
    return sr.training_window(_samples(spark, data_dir), TRAIN_DAYS)


TRAINING_WINDOW_SQL = f"""
WITH {_SAMPLES}
SELECT sensor_id, ds, y FROM tw
"""


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast stamps per series: distinct training stamps plus a 14-day hourly horizon."""
    return sr.future_grid(_samples(spark, data_dir), TRAIN_DAYS, HORIZON_HOURS)


FUTURE_GRID_SQL = f"""
WITH {_SAMPLES},
tr AS (SELECT * FROM tw WHERE y IS NOT NULL),
last AS (SELECT sensor_id, max(ds) AS last_ds FROM tr GROUP BY sensor_id)
SELECT DISTINCT sensor_id, ds FROM tr
UNION ALL
SELECT sensor_id, last_ds + to_hours(CAST(h AS BIGINT)) AS ds FROM last CROSS JOIN range(1, 337) AS r(h)
"""


def trend_only_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line per series on its training window (x in hours from the first stamp)."""
    return sr.trend_only(_samples(spark, data_dir), TRAIN_DAYS)


TREND_ONLY_FORECAST_SQL = f"""
WITH {_SAMPLES},
x AS (SELECT tw.sensor_id, epoch(tw.ds - f.first_ds) / 3600.0 AS x, tw.y FROM tw JOIN f USING (sensor_id)
      WHERE tw.y IS NOT NULL)
SELECT sensor_id,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       count(*) AS n
FROM x GROUP BY sensor_id
"""


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, missing values, off-grid stamps, span and training cut-off of each series."""
    return sr.series_profile(_samples(spark, data_dir), TRAIN_DAYS)


SERIES_PROFILE_SQL = f"""
WITH {_SAMPLES},
tv AS (SELECT sensor_id, count(*) AS train_values FROM tw WHERE y IS NOT NULL GROUP BY sensor_id)
SELECT s.sensor_id, count(*) AS "rows", count(DISTINCT s.ds) AS distinct_stamps,
       count(*) FILTER (WHERE s.y IS NULL) AS missing_values,
       count(*) FILTER (WHERE date_trunc('hour', s.ds) <> s.ds) AS off_grid,
       min(s.ds) AS first_ds, max(s.ds) AS last_ds, min(s.ds) + INTERVAL 28 DAY AS train_end,
       coalesce(any_value(tv.train_values), 0) AS train_values
FROM s LEFT JOIN tv USING (sensor_id) GROUP BY s.sensor_id
"""


def fit_seasonal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal model coefficients per series (weekly order 20, daily order 4, 25 changepoints)."""
    return fc.fit_seasonal(_samples(spark, data_dir), fc.SeasonalModel(), TRAIN_DAYS)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series forecast on its grid with a seasonal model fit on its training window."""
    return fc.forecast(_samples(spark, data_dir), fc.SeasonalModel(), TRAIN_DAYS, HORIZON_HOURS)


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported sample with the seasonal forecast at its exact stamp and the residual."""
    samples = _samples(spark, data_dir)
    return fc.residuals(samples, fc.forecast(samples, fc.SeasonalModel(), TRAIN_DAYS, HORIZON_HOURS))


def forecast_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy per series on samples after the training window (n, MAE, RMSE).

    The residuals are written first, so that the errors can be traced to them.
    """
    path = f"{new_run_dir(spark, 'forecast_holdout')}/residuals"
    forecast_residuals(spark, data_dir).write.parquet(path)
    return an.holdout_error(spark.read.schema(RESIDUAL_SCHEMA).parquet(path), TRAIN_DAYS)


def _median_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples scored against their series' training median.

    The steps of the median and of the run finder each name their input several times, so training values,
    medians and scores are written once; otherwise planning would take longer than the work.
    """
    return an.score_in_steps(_samples(spark, data_dir), TRAIN_DAYS, step_writer(spark, "median_scores"))


_SCORED = f"""
{_SAMPLES},
base AS (SELECT sensor_id, median(y) AS yhat FROM tw WHERE y IS NOT NULL GROUP BY sensor_id),
sc AS (SELECT s.sensor_id, s.ds, s.y, round(s.y - b.yhat, 4) AS diff FROM s LEFT JOIN base b USING (sensor_id)),
fl AS (SELECT *, coalesce(abs(diff) > 3, false) AS breach FROM sc),
o AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ds, y NULLS FIRST) AS rn FROM fl),
g AS (SELECT *, sum(CASE WHEN breach THEN 0 ELSE 1 END)
                    OVER (PARTITION BY sensor_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS grp,
             max(CASE WHEN NOT breach THEN rn END) OVER (PARTITION BY sensor_id) AS last_nb FROM o),
runs AS (SELECT sensor_id, min(ds) AS "start", max(ds) AS "end", count(*) AS n_rows,
                coalesce(max(last_nb) > max(rn), false) AS closed
         FROM g WHERE breach GROUP BY sensor_id, grp),
sustained AS (SELECT sensor_id, "start", "end" FROM runs
              WHERE closed AND epoch("end" - "start") >= 14400)"""


def breach_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample scored against its training median, flagged when |diff| > 3."""
    return (an.flag_breaches(_median_scored(spark, data_dir), THRESHOLD)
            .select("sensor_id", "ds", "y", "diff", "breach"))


BREACH_FLAGS_SQL = f"""
WITH {_SCORED}
SELECT sensor_id, ds, y, diff, breach FROM fl
"""


def breach_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive breaching samples per series, closed or still open."""
    return an.breach_runs(_median_scored(spark, data_dir), THRESHOLD)


BREACH_RUNS_SQL = f"""
WITH {_SCORED}
SELECT sensor_id, "start", "end", n_rows, closed FROM runs
"""


def sustained_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed runs beyond the threshold lasting at least four hours."""
    return an.sustained_anomalies(_median_scored(spark, data_dir), THRESHOLD, MIN_SECONDS)


SUSTAINED_ANOMALIES_SQL = f"""
WITH {_SCORED}
SELECT sensor_id, "start", "end" FROM sustained
"""


def label_anomalous_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored sample marked when it lies inside a sustained interval of its series."""
    scored = _median_scored(spark, data_dir)
    return an.label_samples(scored, an.sustained_anomalies(scored, THRESHOLD, MIN_SECONDS))


LABEL_ANOMALOUS_SAMPLES_SQL = f"""
WITH {_SCORED}
SELECT sc.sensor_id, sc.ds, sc.y, sc.diff,
       EXISTS (SELECT 1 FROM sustained u WHERE u.sensor_id = sc.sensor_id
               AND sc.ds BETWEEN u."start" AND u."end") AS anomalous
FROM sc
"""


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50/90/99th percentiles of |diff| per series, for choosing thresholds."""
    return an.residual_quantiles(_median_scored(spark, data_dir))


def run_forecast_anomalies(spark: SparkSession, samples: DataFrame, residual_path: str,
                           model: fc.SeasonalModel = fc.SeasonalModel(), days: int = TRAIN_DAYS,
                           horizon_hours: int = HORIZON_HOURS, threshold: float = THRESHOLD,
                           min_seconds: float = MIN_SECONDS) -> DataFrame:
    """Fit, score and write per-row residuals, then find sustained intervals in the written rows."""
    scored = fc.residuals(samples, fc.forecast(samples, model, days, horizon_hours))
    return _write_and_judge(spark, scored, residual_path, threshold, min_seconds)


def _write_and_judge(spark: SparkSession, scored: DataFrame, residual_path: str, threshold: float = THRESHOLD,
                     min_seconds: float = MIN_SECONDS) -> DataFrame:
    scored.write.parquet(residual_path)
    written = spark.read.schema(RESIDUAL_SCHEMA).parquet(residual_path)
    return an.sustained_anomalies(written, threshold, min_seconds)


def forecast_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forecast job: seasonal fit per exported series, residuals written, sustained intervals."""
    path = f"{new_run_dir(spark, 'forecast_anomaly')}/residuals"
    return run_forecast_anomalies(spark, _samples(spark, data_dir), path)


def anomaly_alerts_job(spark: SparkSession, data_dir: str, *, root: str | None = None) -> DataFrame:
    """Whole alert job: sustained anomalies with tenant, device and sensor, and the device's events meanwhile."""
    t = LakeTables(spark, data_dir)
    root = root or new_run_dir(spark, "anomaly_alerts")
    run_forecast_anomalies(spark, _samples(spark, data_dir), f"{root}/residuals").write.parquet(f"{root}/intervals")
    written = spark.read.schema(RESIDUAL_SCHEMA).parquet(f"{root}/residuals")
    intervals = spark.read.schema("sensor_id string, start timestamp, end timestamp").parquet(f"{root}/intervals")
    return an.alerts(intervals, written, t.tenant, t.device, t.device_measurement, t.sensor_events)


def measurement_hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sustained deviations of each sensor's hourly measurement series from its seasonal forecast.

    The series are written once, because fit and scoring read them several times.
    """
    root = new_run_dir(spark, "hourly_anomalies")
    hourly_series(LakeTables(spark, data_dir).measurements).select(
        "sensor_id", F.col("hour").alias("ds"), "y").write.parquet(f"{root}/hourly")
    hourly = spark.read.schema("sensor_id string, ds timestamp, y double").parquet(f"{root}/hourly")
    scored = fc.score_distinct_stamps(hourly, fc.SeasonalModel(), TRAIN_DAYS, HORIZON_HOURS)
    return _write_and_judge(spark, scored, f"{root}/residuals")
