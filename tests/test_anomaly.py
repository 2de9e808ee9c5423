"""Breach runs and sustained anomalies against a sequential model."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.operators import anomaly as an

T0 = dt.datetime(2023, 5, 1, 22, 0, tzinfo=dt.timezone.utc)  # runs cross UTC-day chunks


def scored(spark, series: dict[str, list[tuple[float, float | None]]]):
    rows = [(key, T0 + dt.timedelta(hours=h), 0.0, None if d is None else float(d))
            for key, pts in series.items() for h, d in pts]
    return spark.createDataFrame(rows, "sensor_id string, ds timestamp, y double, diff double")


def sequential_runs(points, threshold):
    """Walk the rows in order, as a single-machine detector would; returns (start, end, n, closed)."""
    runs, current = [], None
    for h, d in sorted(points, key=lambda p: p[0]):
        breach = d is not None and not math.isnan(d) and abs(d) > threshold
        if breach:
            current = [h, h, 1] if current is None else [current[0], h, current[2] + 1]
        elif current is not None:
            runs.append((*current, True))
            current = None
    if current is not None:
        runs.append((*current, False))
    return runs


def hours(ts):
    """Hours after T0 of a timestamp returned by Spark (naive, in local time)."""
    return round((ts.astimezone(dt.timezone.utc) - T0).total_seconds() / 3600, 6)


CASES = {
    "minimum length": ([0, 4, 4, 4, 4, 4, 0], [(1, 5)]),
    "too short": ([0, 4, 4, 4, 4, 0], []),
    "on the threshold": ([0, 3, 3, 3, 3, 3, 0], []),
    "changing sign": ([4, -4, 4, -4, 4, 0], [(0, 4)]),
    "open at the end": ([0, 4, 4, 4, 4, 4], []),
    "closed by a missing value": ([4, 4, 4, 4, 4, None], [(0, 4)]),
    "split by nan": ([4, 4, float("nan"), 4, 4, 4, 0], []),
    "two runs": ([4] * 5 + [0] + [4] * 5 + [0], [(0, 4), (6, 10)]),
}


@pytest.mark.parametrize("name", list(CASES))
def test_run_rule_cases(spark, name):
    diffs, expected = CASES[name]
    df = scored(spark, {"s": list(enumerate(diffs))})
    got = sorted((hours(r["start"]), hours(r["end"])) for r in an.sustained_anomalies(df, 3.0, 14_400).collect())
    assert got == [(float(a), float(b)) for a, b in expected]


def test_time_gaps_are_ignored(spark):
    df = scored(spark, {"s": [(0, 4.0), (10, 4.0), (11, 0.0)]})
    got = [(hours(r["start"]), hours(r["end"])) for r in an.sustained_anomalies(df, 3.0, 14_400).collect()]
    assert got == [(0.0, 10.0)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 80), st.one_of(st.none(), st.floats(-6, 6))), min_size=1, max_size=60))
def test_runs_match_sequential_model(spark, points):
    dedup = {}
    for h, d in points:
        dedup[h] = d  # one row per stamp keeps the order unambiguous
    pts = [(float(h), d) for h, d in dedup.items()]
    df = scored(spark, {"a": pts, "b": [(h, None if d is None else -d) for h, d in pts]})
    got = sorted((r["sensor_id"], hours(r["start"]), hours(r["end"]), r["n_rows"], r["closed"])
                 for r in an.breach_runs(df, 3.0).collect())
    for options in ({"chunk_seconds": 3600}, {"rows_per_chunk": 3}):
        chunked = sorted((r["sensor_id"], hours(r["start"]), hours(r["end"]), r["n_rows"], r["closed"])
                         for r in an.breach_runs(df, 3.0, **options).collect())
        assert chunked == got
    want = sorted((k, float(s), float(e), n, c) for k in ("a", "b")
                  for s, e, n, c in sequential_runs(pts if k == "a" else
                                                   [(h, None if d is None else -d) for h, d in pts], 3.0))
    assert got == want


def test_labels_include_repeated_stamps_inside_an_interval(spark):
    # Breaches at hours 0-6; a non-breaching repeat of hour 3 sorts first (smaller y) and
    # splits the rows into runs 0-2 and 3-6; hour 7 closes the second run.
    rows = [("s", T0 + dt.timedelta(hours=h), float(h), 4.0) for h in range(7)]
    rows += [("s", T0 + dt.timedelta(hours=3), -1.0, 0.0), ("s", T0 + dt.timedelta(hours=7), 7.0, 0.0)]
    df = spark.createDataFrame(rows, "sensor_id string, ds timestamp, y double, diff double")
    intervals = an.sustained_anomalies(df, 3.0, 3 * 3600)
    assert [(hours(r["start"]), hours(r["end"])) for r in intervals.collect()] == [(3.0, 6.0)]
    labels = an.label_samples(df, intervals).collect()
    marked = sorted(hours(r["ds"]) for r in labels if r["anomalous"])
    assert marked == [3.0, 3.0, 4.0, 5.0, 6.0] and len(labels) == len(rows)


def test_median_baseline_uses_mean_of_middle_values(spark):
    rows = [("s", T0 + dt.timedelta(hours=h), y) for h, y in enumerate([1.0, 2.0, None, 10.0, 4.0])]
    rows.append(("s", T0 + dt.timedelta(days=40), 100.0))  # after the training window
    df = spark.createDataFrame(rows, "sensor_id string, ds timestamp, y double")
    assert an.median_baseline(df, 28).collect()[0]["yhat"] == 3.0


def test_written_steps_give_the_same_scores(spark):
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    samples = spark.createDataFrame([("a", start + dt.timedelta(days=d), None if d == 3 else float(d * d % 7)) for d in range(40)],
                                    "sensor_id string, ds timestamp, y double")
    names = []

    def written(df, name):
        names.append(name)
        return spark.createDataFrame(df.collect(), df.schema)

    rows = lambda df: sorted(map(tuple, df.collect()), key=lambda r: r[1])
    assert rows(an.score_in_steps(samples, 28, written)) == rows(an.score_against_median(samples, 28))
    assert names == ["training", "medians", "scored"]
