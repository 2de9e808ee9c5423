"""Spark session settings the jobs are written for.

All jobs compare instants, never wall-clock text, so they do not depend on
the session time zone; it is still pinned to UTC so that timestamps print
the same everywhere.  Adaptive query execution is switched on because the
joins between large fact tables and catalog tables rely on it to pick a
broadcast join only when the measured size of a side is small, to split
skewed partitions, and to coalesce small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "carelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
