"""CSV exports and topic records round-trip through the connectors."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from carelake.operators import cdc as ops
from carelake.operators import series as sr
from carelake.sources.connectors import read_series_csv, read_topic, write_topic
from carelake.sources.tables import read_table
from tests.oracle import normalized_rows, spark_rows


def test_series_csv_reads_like_the_parquet_export(spark, small_dir, scratch):
    export = read_table(spark, small_dir, "series_export")
    path = os.path.join(scratch, "export_csv")
    export.write.option("header", True).csv(path)
    from_csv = sr.read_samples(read_series_csv(spark, path))
    from_parquet = sr.read_samples(export)
    cols = ["sensor_id", "ds", "y"]
    assert normalized_rows(spark_rows(from_csv), cols) == normalized_rows(spark_rows(from_parquet), cols)


def test_published_records_stream_back_from_the_landed_topic(spark, small_dir, scratch):
    replica = ops.apply_changes(read_table(spark, small_dir, "change_messages"))
    landed = os.path.join(scratch, "topic_out")
    write_topic(ops.replica_records(replica), "replica.out", landed_path=landed)
    stream = read_topic(spark, "replica.out", landed_path=landed)
    query = stream.writeStream.format("memory").queryName("replica_out").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.sql("SELECT decode(key, 'UTF-8') AS k, decode(value, 'UTF-8') AS v FROM replica_out").collect()
    assert len(got) == replica.count() > 0
    back = {json.loads(r["k"])["id"]: json.loads(r["v"]) for r in got}
    for row in replica.limit(20).collect():
        assert back[row["id"]] == row.asDict()
