"""Helpers that the corpus operators share: tables, intermediate results, broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Rows that go to Python at a time; Spark's 10,000 whole texts take a task over 100 MB.
BATCH_ROWS = 1_000


def map_batches(df: DataFrame, rows: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` in batches of at most ``BATCH_ROWS`` rows.

    Spark has no such setting for one call, so the session's own is lowered if it is higher.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= BATCH_ROWS:
        df.sparkSession.conf.set(setting, BATCH_ROWS)
    return df.mapInArrow(rows, schema)


def shared_folder(spark: SparkSession) -> str:
    """A fresh folder name below the session's ``spark.checkpoint.dir``.

    Only a session without that setting (a local run) gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/corpus/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the files, so a lost executor costs one task and not the work before.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, else as it is.

    The rows must be short and cheap to count (a stored table or an aggregate of one).
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def without(docs: DataFrame, dropped: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``dropped``; rows without an id stay.

    Up to ``most_rows`` ids (8 MB) are broadcast, so that the texts are not shuffled.
    """
    return docs.join(small(stored(dropped.distinct()), most_rows), "doc_id", "left_anti").select(*docs.columns)
