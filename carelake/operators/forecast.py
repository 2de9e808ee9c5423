"""Seasonal forecasts for many series at once.

Model (per series): a piecewise-linear trend with changepoints spread over
the first part of the training span, plus weekly and daily Fourier
seasonality — the model form of Taylor & Letham, "Forecasting at Scale"
(The American Statistician 72(1), 2018).  It is estimated by ridge
regression on scaled values: trend intercept and slope nearly unpenalised,
changepoint hinges penalised strongly (a smooth trend) and seasonal terms
lightly (the weekly and daily harmonics overlap, so some penalty is needed).

Execution:

1. Spark joins each training sample with its series' first stamp and span
   (grouped aggregates) and hands (stamp, first stamp, span, value) to
   ``mapInPandas``, which builds the design rows with vectorised NumPy and
   reduces each partition to partial normal equations (XᵀX, Xᵀy) per series —
   a fixed-size summary, however many rows the series has in that partition.
   Samples that take less room than that summary are passed on as they are;
2. the partials are shuffled by series and summed, and the small system is
   solved per series (``applyInPandas`` over at most a few rows per series);
3. forecasts: Spark joins each grid stamp with its series' coefficients and
   ``mapInPandas`` evaluates the same design rows and their dot product in
   Arrow batches.

So no task ever holds a whole series, and the Python steps are fixed-size
vectorised algebra over Arrow batches.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from pyspark import cloudpickle

from carelake.functions.time import MICROS_PER_HOUR
from carelake.operators.series import training_stats, training_window

# The pandas functions below run in Python workers; ship them by value so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SeasonalModel:
    """Model settings; the defaults are those of the forecast job."""

    weekly_order: int = 20
    daily_order: int = 4
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_penalty: float = 10.0
    seasonality_penalty: float = 0.01
    trend_penalty: float = 1e-8
    seasonal: bool = True
    changepoints: bool = True

    @property
    def changepoint_positions(self) -> list[float]:
        """Changepoints in training-span units (0 = first stamp, 1 = last)."""
        if not self.changepoints or self.n_changepoints == 0:
            return []
        k = self.n_changepoints
        return [self.changepoint_range * (j + 1) / k for j in range(k)]

    @property
    def n_features(self) -> int:
        seasonal = 2 * (self.weekly_order + self.daily_order) if self.seasonal else 0
        return 2 + len(self.changepoint_positions) + seasonal

    def penalties(self) -> np.ndarray:
        hinges = len(self.changepoint_positions)
        seasonal = self.n_features - 2 - hinges
        return np.concatenate([np.full(2, self.trend_penalty), np.full(hinges, self.changepoint_penalty),
                               np.full(seasonal, self.seasonality_penalty)])


def design_matrix(model: SeasonalModel, ds_us: np.ndarray, first_us: np.ndarray,
                  span_s: np.ndarray) -> np.ndarray:
    """Model features (rows x ``model.n_features``) at instants ``ds_us`` (epoch microseconds)
    for series starting at ``first_us`` with training span ``span_s`` seconds."""
    ds_us = ds_us.astype(np.float64)
    elapsed = (ds_us - first_us.astype(np.float64)) / 1e6
    t = np.divide(elapsed, span_s, out=np.zeros_like(elapsed), where=span_s > 0)
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - p, 0.0) for p in model.changepoint_positions]
    if model.seasonal:
        hours = ds_us / 3.6e9  # calendar-aligned phase
        for period, order in ((168.0, model.weekly_order), (24.0, model.daily_order)):
            for k in range(1, order + 1):
                angle = (2 * math.pi * k / period) * hours
                cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


_PARTIAL_SCHEMA = StructType([
    StructField("sensor_id", StringType()), StructField("n", LongType()),
    StructField("xtx", ArrayType(DoubleType())), StructField("xty", ArrayType(DoubleType())),
    StructField("first_us", LongType()), StructField("span_s", DoubleType()),
    StructField("ds_us", ArrayType(LongType())), StructField("y_s", ArrayType(DoubleType())),
])
_MAX_OPEN_SERIES = 256


def _partial_normal_equations(model: SeasonalModel):
    """Per partition: XᵀX and Xᵀy per series, or its samples if they are fewer; flushed whenever many series are open."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _partials(model, batches)
    return run


def _partials(model: SeasonalModel, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    acc: dict[str, list] = {}  # n, XᵀX, Xᵀy, first stamp, span, stamps, values
    most = model.n_features ** 2 // 4  # samples, of two numbers each: half the room of XᵀX

    def summed(entry: list) -> None:
        """Turn the samples of ``entry`` into its normal equations."""
        xtx, xty = _normal_equations(model, *entry[3:])
        entry[1:3] = (xtx, xty) if entry[1] is None else (entry[1] + xtx, entry[2] + xty)
        entry[5:] = np.empty(0, np.int64), np.empty(0)

    def flush():
        out = pd.DataFrame([[key, n, None if xtx is None else xtx.ravel(), *rest] for key, (n, xtx, *rest) in acc.items()],
                           columns=_PARTIAL_SCHEMA.fieldNames())
        acc.clear()
        return out

    for pdf in batches:
        for key, rows in pdf.groupby("sensor_id", sort=False).indices.items():
            stamps, values = pdf["ds_us"].to_numpy()[rows], pdf["y_s"].to_numpy(dtype=float)[rows]
            entry = acc.setdefault(key, [0, None, None, int(pdf["first_us"].iat[rows[0]]), float(pdf["span_s"].iat[rows[0]]),
                                         np.empty(0, np.int64), np.empty(0)])
            entry[0] += len(rows)
            entry[5:] = np.concatenate([entry[5], stamps]), np.concatenate([entry[6], values])
            if entry[1] is not None or len(entry[5]) > most:
                summed(entry)
        if len(acc) > _MAX_OPEN_SERIES:
            yield flush()
    if acc:
        yield flush()


def _normal_equations(model: SeasonalModel, first_us: int, span_s: float, ds_us: np.ndarray,
                      y_s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = design_matrix(model, ds_us, np.full(len(ds_us), first_us), np.full(len(ds_us), span_s))
    return x.T @ x, x.T @ y_s


def _solver(model: SeasonalModel):
    penalties = model.penalties()
    p = model.n_features

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n = float(pdf["n"].sum())
        xtx, xty = _normal_equations(model, pdf["first_us"].iat[0], pdf["span_s"].iat[0],
                                     np.concatenate(pdf["ds_us"].to_numpy()), np.concatenate(pdf["y_s"].to_numpy()))
        for part_xtx, part_xty in zip(pdf["xtx"], pdf["xty"], strict=True):
            if part_xtx is not None:
                xtx, xty = xtx + part_xtx.reshape(p, p), xty + part_xty
        xtx, xty = xtx / n, xty / n
        a = xtx + np.diag(penalties)
        try:
            beta = np.linalg.solve(a, xty)
        except np.linalg.LinAlgError:
            beta = np.linalg.lstsq(a, xty, rcond=None)[0]
        return pd.DataFrame({"sensor_id": [pdf["sensor_id"].iloc[0]], "coef": [beta.tolist()]})

    return solve


def fit_seasonal(samples: DataFrame, model: SeasonalModel = SeasonalModel(), days: int = 28) -> DataFrame:
    """One coefficient row per series with at least two training values.

    Columns: sensor_id, first_ds, last_ds, n, y_scale, coef (array), plus
    y_min/y_max of the training values.
    """
    stats = training_stats(samples, days).where(F.col("n") >= 2).withColumn(
        "y_scale", F.when(F.col("y_absmax") > 0, F.col("y_absmax")).otherwise(F.lit(1.0)))
    rows = (training_window(samples, days).where(F.col("y").isNotNull())
            .join(stats.select("sensor_id", "first_ds", "last_ds", "y_scale"), "sensor_id")
            .select("sensor_id", F.unix_micros("ds").alias("ds_us"), F.unix_micros("first_ds").alias("first_us"),
                    _span_seconds().alias("span_s"), (F.col("y") / F.col("y_scale")).alias("y_s")))
    partials = rows.mapInPandas(_partial_normal_equations(model), _PARTIAL_SCHEMA)
    coefs = partials.groupBy("sensor_id").applyInPandas(
        _solver(model), "sensor_id string, coef array<double>")
    return stats.join(coefs, "sensor_id").select(
        "sensor_id", "first_ds", "last_ds", "n", "y_scale", "y_min", "y_max", "coef")


def _span_seconds():
    return (F.unix_micros("last_ds") - F.unix_micros("first_ds")) / F.lit(1e6)


def _predict_batches(model: SeasonalModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fitted = pdf["coef"].notna().to_numpy()
            yhat = np.full(len(pdf), np.nan)
            if fitted.any():
                part = pdf[fitted]
                x = design_matrix(model, part["ds_us"].to_numpy(), part["first_us"].to_numpy(),
                                  part["span_s"].to_numpy(dtype=float))
                coef = np.vstack(part["coef"].to_numpy())
                value = np.einsum("ij,ij->i", x, coef) * part["y_scale"].to_numpy(dtype=float)
                constant = (part["y_min"] == part["y_max"]).to_numpy()
                yhat[fitted] = np.where(constant, part["y_min"].to_numpy(dtype=float), value)
            yield pd.DataFrame({"sensor_id": pdf["sensor_id"], "ds_us": pdf["ds_us"].astype("Int64"),
                                **({"y": pdf["y"]} if "y" in pdf else {}),
                                "yhat": pd.Series(yhat).where(~np.isnan(yhat), None)})
    return run


def predict(models: DataFrame, grid: DataFrame, model: SeasonalModel = SeasonalModel()) -> DataFrame:
    """``yhat`` at every grid stamp of every fitted series (null for series without a model).

    A series whose training values are all equal is forecast as that value.
    """
    joined = grid.join(models, "sensor_id", "left").select(
        "sensor_id", F.unix_micros("ds").alias("ds_us"), F.unix_micros("first_ds").alias("first_us"),
        _span_seconds().alias("span_s"), "y_scale", "y_min", "y_max", "coef")
    out = joined.mapInPandas(_predict_batches(model), "sensor_id string, ds_us long, yhat double")
    return out.select("sensor_id", F.timestamp_micros("ds_us").alias("ds"), "yhat")


def forecast(samples: DataFrame, model: SeasonalModel = SeasonalModel(), days: int = 28,
             horizon_hours: int = 336) -> DataFrame:
    """Forecast every series on its grid (training stamps plus the hourly horizon)."""
    from carelake.operators.series import future_grid

    return predict(fit_seasonal(samples, model, days), future_grid(samples, days, horizon_hours), model)


def score_distinct_stamps(samples: DataFrame, model: SeasonalModel = SeasonalModel(), days: int = 28,
                          horizon_hours: int = 336) -> DataFrame:
    """``residuals`` of the samples against ``forecast``, for series in which no stamp repeats.

    The forecast is evaluated at the samples alone, so its cost does not grow with the horizon of short series.
    """
    ahead = F.unix_micros("ds") - F.unix_micros("last_ds")
    in_horizon = ahead.between(1, horizon_hours * MICROS_PER_HOUR) & (F.pmod(ahead, F.lit(MICROS_PER_HOUR)) == 0)
    forecast_here = (F.col("y").isNotNull() & (ahead <= 0)) | in_horizon
    joined = samples.join(fit_seasonal(samples, model, days), "sensor_id", "left").select(
        "sensor_id", F.unix_micros("ds").alias("ds_us"), "y", F.unix_micros("first_ds").alias("first_us"),
        _span_seconds().alias("span_s"), "y_scale", "y_min", "y_max", F.when(forecast_here, F.col("coef")).alias("coef"))
    out = joined.mapInPandas(_predict_batches(model), "sensor_id string, ds_us long, y double, yhat double")
    return out.select("sensor_id", F.timestamp_micros("ds_us").alias("ds"), "y", "yhat",
                      (F.col("y") - F.col("yhat")).alias("diff"))


def residuals(samples: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every sample with the forecast at exactly its stamp (null when none) and y - yhat."""
    return (samples.join(forecasts, ["sensor_id", "ds"], "left")
            .select("sensor_id", "ds", "y", "yhat", (F.col("y") - F.col("yhat")).alias("diff")))
