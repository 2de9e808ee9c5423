"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_day(ts: Column | str, zone: str) -> Column:
    """Calendar day of instant ``ts`` in ``zone`` (DST-aware)."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), _c(ts)))


def local_midnight_ms(day: Column | str, zone: str) -> Column:
    """Epoch milliseconds of the midnight that starts ``day`` in ``zone``.

    Computed day by day, so 23- and 25-hour days come out right.
    """
    d = _c(day)
    return F.unix_millis(F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(zone)))


def days_in_range(start: str | dt.date, end: str | dt.date) -> Column:
    """Array of every calendar day from ``start`` to ``end``, both included.

    A reversed range is an error rather than a count downwards.
    """
    s, e = _as_date(start), _as_date(end)
    if e < s:
        raise ValueError(f"date range ends before it starts: {s} > {e}")
    return F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def plus_seconds(ts: Column | str, seconds: float | Column) -> Column:
    """``ts`` plus an exact duration in seconds.

    Spark adds day intervals in calendar days of the session time zone, so a
    "28 days" interval would move by an hour across a DST change; epoch
    arithmetic keeps durations exact whatever the session zone.
    """
    if isinstance(seconds, Column):
        delta = (seconds.cast("double") * F.lit(1e6)).cast("long")
    else:
        delta = F.lit(int(round(seconds * 1_000_000)))
    return F.timestamp_micros(F.unix_micros(_c(ts)) + delta)


DAY_SECONDS = 86_400


def hour_start(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def is_whole_utc_hour(ts: Column | str) -> Column:
    return F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_HOUR)) == 0


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end``, with the fraction."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1e6)


def parse_utc_text(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text that is known to be UTC into an instant.

    Text that does not parse fails the job instead of turning into null.
    """
    t = _c(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable timestamp: "), t))).otherwise(parsed)


def utc_instant(text: str) -> Column:
    """Literal instant for UTC wall-clock text such as ``2023-07-01 00:00:00``."""
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc))
