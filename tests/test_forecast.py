"""Seasonal forecasts on a planted signal, trend-only fits, and the forecast job's edge cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelake.operators import anomaly as an
from carelake.operators import forecast as fc
from carelake.operators import series as sr

START = dt.datetime(2023, 3, 6, tzinfo=dt.timezone.utc)


def planted(h: int, amp_day: float = 5.0, amp_week: float = 2.0) -> float:
    y = 20 + 0.002 * h + amp_day * math.sin(2 * math.pi * h / 24) + amp_week * math.cos(2 * math.pi * h / 168)
    return y + (10 if 800 <= h <= 811 else 0)


@pytest.fixture(scope="module")
def samples(spark):
    rows = [("a", START + dt.timedelta(hours=h), planted(h)) for h in range(1080)]
    rows += [("b", START + dt.timedelta(hours=h), planted(h, 1.0, 4.0) - 10 if h != 30 else None)
             for h in range(1080)]
    rows += [("const", START + dt.timedelta(hours=h), 21.0) for h in range(200)]
    rows += [("single", START, 33.0)]
    rows += [("a", START + dt.timedelta(hours=700, minutes=30), planted(700))]  # off-grid, after training
    return spark.createDataFrame(rows, "sensor_id string, ds timestamp, y double")


def test_grid_and_training_sizes(samples):
    a = samples.where("sensor_id = 'a'")
    assert sr.training_window(a).count() == 673
    assert sr.future_grid(a).count() == 1009


def test_planted_shift_is_the_only_anomaly(samples):
    forecasts = fc.forecast(samples)
    scored = fc.residuals(samples, forecasts).cache()
    a = scored.where("sensor_id = 'a'")
    assert a.count() == 1081
    assert a.where("yhat is null").count() == 72  # 71 hours after the horizon plus the off-grid stamp
    quiet = a.where("yhat is not null and (ds < timestamp'2023-04-08 08:00:00' or ds > timestamp'2023-04-08 19:00:00')")
    assert quiet.agg(F.max(F.abs("diff"))).first()[0] < 3
    got = [(r["start"], r["end"]) for r in an.sustained_anomalies(a, 3.0, 14_400).collect()]
    first = START.replace(tzinfo=None)
    assert [((s.astimezone(dt.timezone.utc).replace(tzinfo=None) - first) / dt.timedelta(hours=1),
             (e.astimezone(dt.timezone.utc).replace(tzinfo=None) - first) / dt.timedelta(hours=1))
            for s, e in got] == [(800.0, 811.0)]


def test_quality_bar_and_edge_series(samples):
    scored = fc.residuals(samples, fc.forecast(samples))
    train = sr.training_window(samples).select("sensor_id", "ds").distinct()
    rms = {r[0]: r[1] for r in scored.join(train, ["sensor_id", "ds"]).where("y is not null")
           .groupBy("sensor_id").agg(F.sqrt(F.avg(F.col("diff") ** 2))).collect()}
    assert rms["a"] < 1.5 and rms["b"] < 1.5
    const = scored.where("sensor_id = 'const'").agg(F.max(F.abs(F.col("yhat") - 21.0))).first()[0]
    assert const < 0.01
    assert scored.where("sensor_id = 'single'").first()["yhat"] is None
    assert scored.where("yhat is not null and (isnan(yhat) or abs(yhat) = double('inf'))").count() == 0


def test_trend_only_matches_numpy(samples):
    got = {r["sensor_id"]: r for r in sr.trend_only(samples).collect()}
    a = [(h, planted(h)) for h in range(673)]
    slope, intercept = np.polyfit([x for x, _ in a], [y for _, y in a], 1)
    assert got["a"]["slope"] == pytest.approx(slope, rel=1e-9)
    assert got["a"]["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert got["const"]["slope"] == 0.0 and got["const"]["intercept"] == pytest.approx(21.0)
    assert got["single"]["slope"] is None and got["single"]["n"] == 1


def test_trend_only_settings_of_the_seasonal_model_fit_a_line(spark):
    rows = [("s", START + dt.timedelta(hours=h), 5.0 + 0.5 * h) for h in range(100)]
    df = spark.createDataFrame(rows, "sensor_id string, ds timestamp, y double")
    model = fc.SeasonalModel(seasonal=False, changepoints=False)
    out = fc.residuals(df, fc.forecast(df, model, horizon_hours=3))
    assert out.agg(F.max(F.abs("diff"))).first()[0] < 1e-3


def test_holdout_error_counts_rows_after_the_training_window(spark):
    import datetime as dt

    from carelake.operators.anomaly import holdout_error

    day = lambda n: dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    rows = [("a", day(0), 1.0, 9.0, -8.0), ("a", day(28), 1.0, 9.0, -8.0), ("a", day(29), 4.0, 1.0, 3.0),
            ("a", day(30), 1.0, 5.0, -4.0), ("a", day(31), None, 5.0, None), ("b", day(0), 1.0, 1.0, 0.0)]
    found = holdout_error(spark.createDataFrame(
        rows, "sensor_id string, ds timestamp, y double, yhat double, diff double"), 28).collect()
    assert [(r.sensor_id, r.n, r.mae, round(r.rmse ** 2, 9)) for r in found] == [("a", 2, 3.5, 12.5)]


def test_short_series_are_scored_at_their_samples_alone(spark):
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"s{s}", start + dt.timedelta(hours=7 * s + step * h), None if h % 9 == 4 else float(h * s % 5))
            for s, step in ((1, 1), (2, 30), (3, 100)) for h in range(40)]
    samples = spark.createDataFrame(rows, "sensor_id string, ds timestamp, y double")
    known = lambda df: {(r["sensor_id"], r["ds"]): r["yhat"] for r in df.collect()}
    whole, here = known(fc.residuals(samples, fc.forecast(samples))), known(fc.score_distinct_stamps(samples))
    assert {k: v is None for k, v in whole.items()} == {k: v is None for k, v in here.items()}
    assert all(abs(v - here[k]) < 1e-6 for k, v in whole.items() if v is not None)
    batch = pd.DataFrame({"sensor_id": ["a"] * 3, "ds_us": [0, 1, 2], "first_us": 0, "span_s": 1.0, "y_s": 1.0})
    assert [len(p["ds_us"][0]) for p in fc._partials(fc.SeasonalModel(), iter([batch]))] == [3]  # no 75 x 75 matrix
