"""The bracketed exact median equals the plain median, including ties, small groups and a tiny sketch."""

from __future__ import annotations

import random
import statistics

import pytest

from carelake.operators.stats import exact_median


@pytest.mark.parametrize("accuracy", [100_000, 10])
def test_exact_median_matches_python(spark, accuracy):
    rng = random.Random(7)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(2001)],
        "even": [rng.random() for _ in range(1000)],
        "ties": [1.0] * 500 + [2.0] * 499 + [3.0] * 3,
        "one": [4.5],
        "two": [1.0, 2.0],
        "constant": [7.0] * 300,
        "skewed": [float(i % 5) for i in range(5000)] + [1e9] * 7,
    }
    rows = [(k, x) for k, xs in groups.items() for x in xs] + [("nulls", None), ("odd", None), ("odd", float("nan"))]
    df = spark.createDataFrame(rows, "k string, y double")
    got = {r["k"]: r["median"] for r in exact_median(df, "k", "y", accuracy=accuracy).collect()}
    assert set(got) == set(groups)
    for k, xs in groups.items():
        assert got[k] == pytest.approx(statistics.median(xs), abs=1e-12), k
