"""Compare a Spark query with its oracle SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import glob
import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=columns, dtype=object)


def _norm_value(v):
    """A comparable form of one value: instants as naive UTC ISO text, floats rounded, NaN as text."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)  # naive values are UTC: the tests run with a UTC session and process
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same(df: DataFrame, sql: str, data_dir: str) -> None:
    got = spark_rows(df)
    want = duckdb_result(sql, data_dir).astype(object)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalized_rows(got, list(got.columns)), normalized_rows(want, list(got.columns))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
