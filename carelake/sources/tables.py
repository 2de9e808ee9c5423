"""Declared schemas of the lake's tables and a reader that applies them.

Every job reads with a declared schema: a column that changes type upstream
then fails the read instead of silently changing results.  Instants are
``TIMESTAMP`` (UTC), calendar days ``DATE`` and UUIDs text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, BooleanType, DataType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DOUBLE": DoubleType(),
    "DATE": DateType(), "TIMESTAMP": TimestampType(), "BINARY": BinaryType(), "BOOLEAN": BooleanType(),
}


def schema_of(columns: str, not_null: bool = False) -> StructType:
    """StructType from ``"name TYPE, name TYPE"`` with the plain types used by the lake."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], nullable=not not_null))
    return StructType(fields)

SCHEMAS: dict[str, StructType] = {
    # Relational catalog.
    "tenant": schema_of("id BIGINT, uuid STRING, name STRING"),
    "device": schema_of(
        "id BIGINT, uuid STRING, tenant_id BIGINT, name STRING, created_at TIMESTAMP"),
    "device_measurement": schema_of(
        "id BIGINT, uuid STRING, device_id BIGINT, name STRING, date_last_value_reported TIMESTAMP"),
    "sensor_trigger": schema_of(
        "id BIGINT, device_measurement_id BIGINT, expression STRING, created_at TIMESTAMP, "
        "last_evaluation TIMESTAMP"),
    "trigger_evaluations": schema_of("trigger_id BIGINT, evaluated_at TIMESTAMP, fired BOOLEAN"),
    "kpi": schema_of(
        "uuid STRING, name STRING, tenant_id BIGINT, time_period STRING, operation STRING, "
        "timezone STRING, date_last_value_reported TIMESTAMP, last_value_reported STRING"),
    # Raw fact landings.
    "measurements": schema_of(
        "tenant_id STRING, device_id STRING, sensor_id STRING, date DATE, ts TIMESTAMP, "
        "value DOUBLE, ingested_at TIMESTAMP"),
    "sensor_events": schema_of(
        "tenant_id STRING, entity_id STRING, sensor_id STRING, date DATE, ts TIMESTAMP, "
        "event_type STRING, detail STRING, ingested_at TIMESTAMP"),
    # KPI series as stored.
    "kpi_values": schema_of(
        "tenant_id STRING, kpi_id STRING, date DATE, timestamp BIGINT, value STRING"),
    # Change-data-capture topic as landed from the broker.
    "change_messages": schema_of(
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"),
    # Exported sensor series (text stamps, UTC).
    "series_export": schema_of("sensor_id STRING, timestamp STRING, value DOUBLE"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class LakeTables:
    """Readers for every table under one folder, e.g. ``LakeTables(spark, path).tenant``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from ``base_dir`` filtered to that file.
    """
    from carelake.sources.sinks import is_directory

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
