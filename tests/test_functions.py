"""Column functions: local days, UTC parsing, hour buckets, UUID checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.functions.time import hour_start, is_whole_utc_hour, local_day, parse_utc_text, seconds_between
from carelake.functions.uuids import canonical_uuid, is_uuid_text

UTC = dt.timezone.utc


def test_local_day_crosses_midnight_in_madrid(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 12, 31, 23, 30, tzinfo=UTC),),
                                (dt.datetime(2023, 7, 1, 21, 59, tzinfo=UTC),),
                                (dt.datetime(2023, 7, 1, 22, 0, tzinfo=UTC),)], "ts timestamp")
    assert [r[0].isoformat() for r in df.select(local_day("ts", "Europe/Madrid")).collect()] == [
        "2023-01-01", "2023-07-01", "2023-07-02"]


def test_parse_utc_text_is_strict_and_zone_free(spark):
    df = spark.createDataFrame([("2023-03-26 01:30:00",)], "t string")
    ms = df.select(F.unix_millis(parse_utc_text("t"))).first()[0]
    assert ms == int(dt.datetime(2023, 3, 26, 1, 30, tzinfo=UTC).timestamp() * 1000)
    bad = spark.createDataFrame([("2023-13-40 99:00:00",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_utc_text("t")).collect()


def test_hour_buckets_and_grid_checks(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 5, 1, 10, 59, 59, 999999, tzinfo=UTC),),
                                (dt.datetime(2023, 5, 1, 10, 0, tzinfo=UTC),)], "ts timestamp")
    rows = df.select(F.unix_millis(hour_start("ts")), is_whole_utc_hour("ts"),
                     seconds_between(F.lit(dt.datetime(2023, 5, 1, 9, tzinfo=UTC)), "ts")).collect()
    hour = int(dt.datetime(2023, 5, 1, 10, tzinfo=UTC).timestamp() * 1000)
    assert [r[0] for r in rows] == [hour, hour]
    assert [r[1] for r in rows] == [False, True]
    assert rows[0][2] == pytest.approx(7199.999999)


def test_uuid_checks(spark):
    df = spark.createDataFrame([("C00F99A8-C018-47EB-95EB-7186C7803EA0",), ("not-a-uuid",), (None,)], "u string")
    rows = df.select(canonical_uuid("u"), is_uuid_text("u")).collect()
    assert rows[0][0] == "c00f99a8-c018-47eb-95eb-7186c7803ea0" and [r[1] for r in rows] == [True, False, False]


def test_durations_are_exact_in_any_session_zone(spark):
    from carelake.functions.time import plus_seconds
    from carelake.operators import series as sr

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # DST starts 2023-03-12
    try:
        start = dt.datetime(2023, 3, 1, tzinfo=UTC)
        df = spark.createDataFrame([("s", start + dt.timedelta(hours=h), 1.0) for h in range(0, 1000, 7)],
                                   "sensor_id string, ds timestamp, y double")
        moved = df.select(F.unix_micros(plus_seconds("ds", 28 * 86400)) - F.unix_micros("ds")).first()[0]
        assert moved == 28 * 86400 * 10 ** 6
        last = sr.training_window(df, 28).agg(F.max("ds")).first()[0]
        assert last.astimezone(UTC) <= start + dt.timedelta(days=28)
        assert sr.training_window(df, 28).count() == len(range(0, 28 * 24 + 1, 7))
        assert sr.future_grid(df, 28, 336).count() == len(range(0, 28 * 24 + 1, 7)) + 336
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_uuid_text_ends_with_its_last_digit(spark):
    from carelake.functions.uuids import is_uuid_text

    good = "3d6f4f3e-5b0a-4c53-9a52-6b1c2f0e7a11"
    rows = spark.createDataFrame([(good,), (good + "\n",), (good + " ",), (None,)], "u string")
    assert [r[0] for r in rows.select(is_uuid_text("u")).collect()] == [True, False, False, False]
