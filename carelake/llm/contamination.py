"""Benchmark decontamination: find test items inside documents.

A test item is short and a document may be long, so their similarity says little; what counts is
the share of the item's five-word shingles that the document contains.  The smallest hashes of an
item's shingles (its MinHash sample, larger for items of a larger size class) are looked up among
all shingles of all documents.  Documents that hold enough of a sample are then compared with the
whole item, shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, small, stored, without

SHINGLE_WORDS = 5
#: An item counts as contained if the document has this share of its shingles.
CONTAINMENT = 0.8
#: Shingles sampled per size class (the number of times the item's size can be halved), and the
#: share of them that makes a candidate.  An item that is contained by 0.8 is missed with a
#: probability below one in a million.
SAMPLE_PER_CLASS, CANDIDATE_SHARE = 8, 0.4


def text_shingles(text: Column, combine) -> Column:
    """Array of ``combine(words)`` for each run of five words; empty for shorter texts.

    Words are runs of letters and digits, in lower case.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # The outer transform makes the array of words once per text and not once per shingle.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= SHINGLE_WORDS, F.transform(
            F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS),
            lambda i: combine(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])))
        .otherwise(F.array())))


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared`` and ``containment`` for each item that a document contains.

    Null texts and items of fewer than five words contain nothing and are contained nowhere.
    Rows with the same ``item_id`` are one item, of all their shingles; repeated documents are one.
    Other columns are ignored.
    """
    written = lambda *words: F.concat_ws(" ", *words)
    wanted = stored(items.where("text is not null").select(
        "item_id", F.explode(text_shingles(F.col("text"), written)).alias("shingle")).distinct()
        .withColumn("hash", F.xxhash64(F.split("shingle", " "))))
    per_item = wanted.groupBy("item_id").agg(F.count("*").alias("size"), F.array_sort(F.collect_list("hash")).alias("hashes"))
    size_class = F.floor(F.log2("size")) + 1
    per_item = per_item.withColumn("sampled", F.least("size", size_class * SAMPLE_PER_CLASS).cast("int"))
    sample = stored(per_item.select("item_id", "size", "sampled", F.explode(F.slice("hashes", F.lit(1), F.col("sampled"))).alias("hash")))

    hashed = lambda *words: F.xxhash64(F.array(*words))
    found = (docs.select("doc_id", F.explode(text_shingles(F.col("text"), hashed)).alias("hash"))
             .join(small(sample, 1_000_000), "hash")
             .groupBy("doc_id", "item_id").agg(F.countDistinct("hash").alias("hits"), F.first("sampled").alias("sampled")))
    candidates = stored(found.where(F.col("hits") >= CANDIDATE_SHARE * F.col("sampled")).select("doc_id", "item_id"))

    suspects = docs.select("doc_id", "text").join(
        small(stored(candidates.select("doc_id").distinct()), 1_000_000), "doc_id", "left_semi")
    return (suspects.select("doc_id", F.explode(F.array_distinct(text_shingles(F.col("text"), written))).alias("shingle"))
            .join(small(wanted.select("item_id", "shingle"), 1_000_000), "shingle").distinct()
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"))
            .join(candidates, ["doc_id", "item_id"], "left_semi")
            .join(small(per_item.select("item_id", "size"), 1_000_000), "item_id")
            .select("doc_id", "item_id", "shared", (F.col("shared") / F.col("size")).alias("containment"))
            .where(F.col("containment") >= containment))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` less the documents that contain a test item."""
    return without(docs, find_items(docs, items).select("doc_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
