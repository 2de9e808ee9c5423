"""Exact de-duplication that splits frequent texts from the rest.

A text that has millions of copies would send all of them to one task of an ordinary
grouping.  A Misra-Gries summary (Spark's ``approx_top_k``) names the digests that can be
that frequent; their groups are counted exactly with map-side combining, and the few results
are broadcast back to the rows.  All other digests form small groups and are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored, without

#: Digests that are looked at as frequent ones; also the most rows that are ever broadcast.
HEAVY_DIGESTS = 1000


def find_copies(docs: DataFrame, heavy_digests: int = HEAVY_DIGESTS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical; null counts as the empty text, which is a text
    like any other.  Of equal texts the row with the largest id stays.  A repeated row (same id
    and text) is returned and counted each time; rows without an id stay only if no copy has
    one.  Columns other than ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    digests = stored(docs.select(
        "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")))
    frequent = digests.agg(F.expr(
        f"approx_top_k(xxhash64(digest), {heavy_digests}, {10 * heavy_digests})").alias("top"))
    frequent = frequent.select(F.explode("top.item").alias("short"))
    winners = F.broadcast(stored(
        digests.withColumn("short", F.xxhash64("digest"))
        .join(F.broadcast(frequent), "short", "left_semi")
        .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))))
    group = Window.partitionBy("digest")
    rest = (digests.join(winners, "digest", "left_anti")
            .withColumn("keep_id", F.max("doc_id").over(group))
            .withColumn("group_size", F.count("*").over(group)))
    return digests.join(winners, "digest").unionByName(rest).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts (that of the largest id)."""
    return without(docs, find_copies(docs).where(~F.col("kept")).select("doc_id"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of identical texts."""
    return find_copies(read_table(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
