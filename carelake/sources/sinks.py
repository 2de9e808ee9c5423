"""Where jobs write, and how a table is replaced without a transaction log.

Job outputs go under the session's ``spark.checkpoint.dir`` (the shared
folder a cluster names for checkpoints); only a local session without that
setting uses its warehouse folder.  Nothing here deletes files.

A *versioned table* is a folder of complete versions ``v-<number>-<token>``;
Spark's committer writes ``_SUCCESS`` only when a version is whole, and the
current version is the highest committed number.  Replacing the table is
therefore atomic for readers, a replayed version number is a no-op, and a
failed attempt leaves an uncommitted folder that readers ignore.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.uuids import unpacked_uuid, with_packed_uuids

#: Codec of tables partitioned by day: their files hold many different UUIDs, which only an entropy coder makes smaller.
FACT_COMPRESSION = "zstd"

_VERSION_DIR = re.compile(r"^v-(\d{12})-[0-9a-f]{8}$")


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the checkpoint folder; a local session may do with its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`output_root`."""
    return f"{output_root(spark)}/carelake/{job}/run-{uuid.uuid4().hex[:12]}"


def step_writer(spark: SparkSession, job: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a step's rows below a fresh folder, under the name given, and reads them back."""
    root = new_run_dir(spark, job)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    return written


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class VersionedTable:
    """A Parquet table replaced atomically by writing whole new versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self) -> dict[int, list[str]]:
        """Version number -> attempt folders (one listing, no marker checks)."""
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return {}
        out: dict[int, list[str]] = {}
        for status in fs.listStatus(jpath):
            m = _VERSION_DIR.match(status.getPath().getName())
            if m and status.isDirectory():
                out.setdefault(int(m.group(1)), []).append(status.getPath().getName())
        return out

    def _committed_folder(self, names: list[str]) -> str | None:
        fs, _ = _fs(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        for name in sorted(names):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/_SUCCESS")):
                return f"{self.path}/{name}"
        return None

    def committed(self, after: int = -1) -> dict[int, str]:
        """Every committed version number above ``after`` -> folder."""
        out = {}
        for version, names in self._folders().items():
            folder = self._committed_folder(names) if version > after else None
            if folder:
                out[version] = folder
        return out

    def is_committed(self, version: int) -> bool:
        names = self._folders().get(version)
        return bool(names) and self._committed_folder(names) is not None

    def _latest(self) -> tuple[int, str] | None:
        folders = self._folders()
        for version in sorted(folders, reverse=True):
            folder = self._committed_folder(folders[version])
            if folder:
                return version, folder
        return None

    def current_version(self) -> int | None:
        latest = self._latest()
        return latest[0] if latest else None

    def read(self, schema: StructType | None = None, version: int | None = None) -> DataFrame | None:
        if version is None:
            latest = self._latest()
            if latest is None:
                return None
            chosen = latest[1]
        else:
            chosen = self.committed()[version]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(chosen)

    def read_all(self, schema: StructType | None = None, after: int = -1) -> DataFrame | None:
        """Union of every committed version above ``after`` (for tables whose versions are per-batch slices)."""
        versions = self.committed(after)
        if not versions:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[versions[v] for v in sorted(versions)])

    def exists(self) -> bool:
        return self._latest() is not None

    def superseded(self, keep: int = 2) -> list[str]:
        """Folders a retention job may remove: committed versions older than the newest ``keep``.

        Nothing here deletes them; uncommitted attempt folders are never listed.
        """
        versions = self.committed()
        return [versions[v] for v in sorted(versions)[:-keep]] if keep else list(versions.values())

    def commit(self, df: DataFrame, version: int, partition_by: list[str] | None = None, clustered: bool = False) -> bool:
        """Write ``df`` as ``version``; returns False when it was already committed.

        ``clustered`` says that the rows are already dealt out for ``partition_by``.
        """
        if self.is_committed(version):
            return False
        target = f"{self.path}/v-{version:012d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            rows = df if clustered else clustered_for_partitions(df, partition_by)
            rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(target, compression=FACT_COMPRESSION)
        else:
            df.write.mode("errorifexists").parquet(target)
        return True


def clustered_for_partitions(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Range-partition rows on the partition columns (then the other columns) before a
    partitioned write: each task then covers a contiguous slice of partition values and writes
    few folders, and a partition value holding many rows is split over several tasks."""
    rest = [c for c in df.columns if c not in partition_by][:3]
    return df.repartitionByRange(*partition_by, *rest)


def distinct_for_partitions(df: DataFrame, partition_by: list[str], uuids: Iterable[str]) -> DataFrame:
    """Distinct rows, dealt out as by :func:`clustered_for_partitions` in the same shuffle.

    The columns ``uuids`` are shuffled packed.
    """
    clustered = clustered_for_partitions(with_packed_uuids(df, uuids), partition_by).distinct()
    return clustered.withColumns({c: unpacked_uuid(c) for c in uuids})


def append_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Append rows to a lake table (a rerun appends again)."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


class DayTable:
    """A table of daily rows that takes appends and replaces whole days.

    Each write is one more slice; nothing is rewritten.  A replacement also holds a mark for each of its
    days, and readers leave out the rows of a day that are older than its latest mark.  A slice counts
    from the moment it is whole, marks and rows at once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str = "date"):
        self.slices, self.day = VersionedTable(spark, path), day
        self.schema = spark.createDataFrame([], schema).schema
        self.stored_schema = spark.createDataFrame([], f"{schema}, slice long, mark boolean").schema

    def append(self, rows: DataFrame) -> None:
        self._write(rows.select(*self.schema.fieldNames(), F.lit(False).alias("mark")))

    def replace(self, rows: DataFrame, days: DataFrame) -> None:
        """Put ``rows`` in the place of all stored rows of the one-column table ``days``."""
        marks = days.toDF(self.day).withColumn("mark", F.lit(True))
        self._write(rows.select(*self.schema.fieldNames(), F.lit(False).alias("mark"))
                    .unionByName(marks, allowMissingColumns=True))

    def _write(self, rows: DataFrame) -> None:
        number = (self.slices.current_version() or 0) + 1
        self.slices.commit(rows.withColumn("slice", F.lit(number).cast("long")).select(*self.stored_schema.fieldNames()), number)

    def read(self) -> DataFrame:
        stored = self.slices.read_all(self.stored_schema)
        if stored is None:
            return self.slices.spark.createDataFrame([], self.schema)
        since = stored.where("mark").groupBy(self.day).agg(F.max("slice").alias("since"))
        return (stored.where("not mark").join(since, self.day, "left")
                .where("since is null or slice >= since").select(*self.schema.fieldNames()))


def replace_rows(table: VersionedTable, rows: DataFrame, key: str, values: DataFrame | list,
                 version: int | None = None, partition_by: list[str] | None = None) -> bool:
    """Commit a new version: stored rows whose ``key`` is not in ``values``, plus ``rows``.

    ``values`` is a list of key values or a one-column DataFrame of them.
    Used to replace a range of days of a gold table without deleting files.
    """
    current = table.read(rows.schema)
    new = rows
    if current is not None:
        if isinstance(values, list):
            kept = current.where(~current[key].isin(values))
        else:
            kept = current.join(values.select(key).distinct(), key, "left_anti")
        new = kept.select(*rows.columns).unionByName(rows)
    return table.commit(new, (table.current_version() or 0) + 1 if version is None else version,
                        partition_by=partition_by)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())
