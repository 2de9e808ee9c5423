"""Connectors for the systems around the lake: JDBC catalogs, CSV exports and topics.

Kafka and JDBC drivers are deployment jars; without them the topic
functions fall back to a folder of Parquet files with the broker's columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``),
which is also how the change topic is landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sources.tables import SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, table: str, props: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole catalog table; a numeric ``partition_column`` splits the read."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, sql: str, props: dict[str, str]) -> DataFrame:
    """Read the result of SQL run by the database itself."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in props.items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, props: dict[str, str], mode: str = "append") -> None:
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_series_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read exported series CSV files with a header and a declared schema."""
    return spark.read.csv(path, header=True, schema=schema or SCHEMAS["series_export"])


def read_topic(spark: SparkSession, topic: str, options: dict[str, str] | None = None,
               landed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic: from Kafka when brokers are given, else from landed Parquet files."""
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        reader = spark.readStream.format("kafka").option("subscribe", topic)
        reader = reader.option("startingOffsets", options.pop("startingOffsets", "earliest"))
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
    if landed_path is None:
        raise ValueError("either kafka.bootstrap.servers or landed_path is needed")
    reader = spark.readStream.schema(SCHEMAS["change_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landed_path).where(F.col("topic") == topic)


def write_topic(df: DataFrame, topic: str, options: dict[str, str] | None = None,
                landed_path: str | None = None) -> None:
    """Publish ``key``/``value`` text columns as UTF-8 bytes to a topic."""
    records = df.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    options = options or {}
    if "kafka.bootstrap.servers" in options:
        writer = records.write.format("kafka").option("topic", topic)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    if landed_path is None:
        raise ValueError("either kafka.bootstrap.servers or landed_path is needed")
    records.withColumn("topic", F.lit(topic)).write.mode("append").parquet(landed_path)
