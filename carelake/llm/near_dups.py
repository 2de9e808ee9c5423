"""Near-duplicate detection with BagMinHash signatures.

A document is a bag of five-word shingles, and two documents are near duplicates if the weighted
Jaccard similarity of their bags is 0.8 or more.  BagMinHash draws the points of Poisson processes
over the weights of each shingle; the earliest point in each slot of the signature is the same in
two documents with a probability equal to their similarity.  Bands of slots bring documents
together, and every link is verified on the bags themselves.

Within a band's bucket, documents are first compared with one leader.  That joins a large group
of copies into one class at a cost in proportion to its size.  Documents that are still in different
classes are then compared with each other, in a few buckets before all, as links found there join most
of the classes that belong together.  Buckets that hold the same documents are compared once.  Pairs
are left out if an upper bound of their overlap already rules out a link.  The bound leaves out
shingles that no other document has and counts the others in a few parts: two edited copies lack
different shingles, so the smaller counts add up to little more than what they share.  So no link
between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import map_batches, read_table, small, stored, without
from carelake.llm.words import GOLDEN, find_words, mix, shingles, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 share no band with a probability of 0.893 ** 40 = 0.01, and those of
#: similarity 0.6 share a quarter of a band on average.
BANDS, BAND_SLOTS = 40, 10
#: Parts in which shingles are counted to bound the overlap of two bags.
PARTS = 24
#: One bucket in so many is compared in full before all are.
FIRST_BUCKETS = 16
#: Points of Poisson processes that are drawn at a time; bounds the memory of a step.
BLOCK_POINTS = 100_000


def bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text number << 48 | 48-bit hash), sorted, and their counts."""
    hashes, bounds = shingles(find_words(data, offsets), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(bounds))
    return np.unique(owner << np.uint64(48) | hashes >> np.uint64(16), return_counts=True)


def bag_minhash(keys: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, slots: int) -> np.ndarray:
    """Signature (n texts x slots) of the bags: time of the earliest point in each slot.

    Weights are discretised to whole numbers.  The range of weights is halved again and again
    into cells [0, 1), [1, 2), [2, 4), [4, 8) ..., each with a Poisson process as dense as the
    cell is wide; a point counts for a shingle if it lies below the shingle's weight.  Only the
    points up to a time by which all slots are likely to be filled are drawn; bags with an empty
    slot are drawn again up to twice that time.  Slots of empty bags stay infinite.
    """
    signature = np.full((n, slots), np.inf)
    cells = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 2))).astype(np.int64), 0) + 1
    entry = np.repeat(np.arange(len(keys)), cells)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(cells) - cells, cells)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    owner, top = owner[entry], weights[entry]
    seed = mix(keys[entry] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    size = np.bincount(owner, weights=width, minlength=n)
    until = slots * (np.log(slots) + 3) / np.maximum(size, 1)
    todo = np.arange(len(entry))
    while len(todo):
        left, time, step = todo, np.zeros(len(todo)), 0
        while len(left):
            # Cells with many points get them in growing blocks, which saves passes over short arrays.
            steps = np.arange(step, step + max(1, min(step, BLOCK_POINTS // len(left))), dtype=np.uint64)
            seeds = seed[left][:, None] + steps * np.uint64(2) * GOLDEN
            gaps = -np.log(((mix(seeds) >> np.uint64(11)) + 0.5) * 2.0**-53) / width[left][:, None]
            gaps[:, 0] += time
            times = np.cumsum(gaps, axis=1)
            soon = times <= until[owner[left]][:, None]
            cell, draw = left[np.nonzero(soon)[0]], mix(seeds[soon], 1)
            height = low[cell] + width[cell] * ((draw >> np.uint64(32)) * 2.0**-32)
            counts = height < top[cell]
            slot = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(signature.reshape(-1), (owner[cell] * slots + slot)[counts], times[soon][counts])
            left, time = left[soon[:, -1]], times[soon[:, -1], -1]
            step += len(steps)
        unfilled = np.isinf(signature).any(axis=1)
        until = until * 2
        todo = todo[unfilled[owner[todo]]]
    return signature


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, a 128-bit digest of the bag (``high``, ``low``), ``size``, ``parts`` and ``bands``.

    ``parts`` has the size of each part of the bag; ``bands`` is empty for a text without words.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            n = len(batch)
            keys, counts = bags(data, offsets)
            owner, keys = (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2**48 - 1)
            parts = np.bincount(owner * PARTS + (keys % np.uint64(PARTS)).astype(np.int64), weights=counts,
                                minlength=n * PARTS).astype(np.int32)
            size = parts.reshape(n, PARTS).sum(axis=1, dtype=np.int64)
            bounds = np.searchsorted(owner, np.arange(n + 1))
            full = np.flatnonzero(size > 0)
            digests = []
            for salt in (11, 12):
                digest = np.zeros(n, np.uint64)
                if len(full):
                    digest[full] = np.add.reduceat(mix(mix(keys, salt) + counts.astype(np.uint64), salt), bounds[full])
                digests.append(pa.array(digest.view(np.int64)))
            points = bag_minhash(keys, counts, owner, n, BANDS * BAND_SLOTS)[full].view(np.uint64)
            points = points.reshape(len(full), BANDS, BAND_SLOTS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
            for i in range(BAND_SLOTS):
                band = mix(band + points[:, :, i], i)
            ends = np.concatenate([[0], np.cumsum((size > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *digests, pa.array(size),
                 pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * PARTS, parts),
                 pa.ListArray.from_arrays(ends, np.ascontiguousarray(band).view(np.int64).ravel())],
                ["doc_id", "high", "low", "size", "parts", "bands"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), rows, "doc_id long, high long, low long, size long, parts array<int>, bands array<long>")


def own_sizes(texts: DataFrame) -> DataFrame:
    """``node`` and ``own``: how much of each part of its bag no other row of ``texts`` has.

    Rows that share all they have are left out.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            keys, counts = bags(data, offsets)
            owner = batch.column("doc_id").to_numpy()[(keys >> np.uint64(48)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.array((keys & np.uint64(2**48 - 1)).view(np.int64)),
                 pa.array(counts.astype(np.int32))], ["node", "shingle", "weight"])

    return (map_batches(texts, rows, "node long, shingle long, weight int").groupBy("shingle")
            .agg(F.count("*").alias("n"), F.min("node").alias("node"), F.min("weight").alias("weight"))
            .where("n = 1").groupBy("node").agg(F.array(*[
                F.sum(F.when(F.col("shingle") % PARTS == part, F.col("weight")).otherwise(0)).cast("int")
                for part in range(PARTS)]).alias("own")))


def similar_pairs(pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows (``a``, ``b``) of ``pairs`` whose ``text_a`` and ``text_b`` are that similar."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text_a"):
            _, other, other_offsets = next(text_slices(iter([batch]), "text_b", 2**62))
            keys_a, count_a = bags(data, offsets)
            keys_b, count_b = bags(other, other_offsets)
            common, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
            total = lambda keys, counts: np.bincount(
                (keys >> np.uint64(48)).astype(np.int64), weights=counts, minlength=len(batch))
            both = total(common, np.minimum(count_a[at_a], count_b[at_b]))
            either = total(keys_a, count_a) + total(keys_b, count_b) - both
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array((both >= similarity * either) & (either > 0)))

    return map_batches(pairs, rows, "a long, b long")


def neighbourhoods(links: DataFrame, steps: int = 4) -> DataFrame:
    """``node`` and ``class``, the smallest node at most ``steps`` of the links ``a``-``b`` away."""
    ways = links.select("a", "b").union(links.select("b", "a"))
    near = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("class"))
    for _ in range(steps - 1):
        near = ways.join(near.toDF("b", "class"), "b").groupBy("a").agg(F.min("class").alias("class"))
    return near.toDF("node", "class")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` (its smallest node) of each component of the links ``a``-``b``.

    Each round makes one node of every neighbourhood, which leaves at most half of the nodes that still
    have links, until no link is left.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    classes = None
    while classes is None or not edges.isEmpty():
        near = stored(neighbourhoods(edges))
        classes = near if classes is None else stored(
            classes.join(near.toDF("class", "next"), "class", "left").select("node", F.coalesce("next", "class").alias("class")))
        for side in ("a", "b"):
            edges = edges.join(near.toDF(side, f"class_{side}"), side)
        edges = stored(edges.where("class_a <> class_b").select(
            F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b")).distinct())
    return classes


def shared_buckets(places: DataFrame) -> DataFrame:
    """One ``bucket`` of ``places`` (``node``, ``bucket``) for each set of two or more nodes that a bucket holds.

    Sets of one size with equal 128-bit hashes count as equal.
    """
    held = [F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(f"set_{salt}") for salt in (1, 2)]
    return (places.groupBy("bucket").agg(F.count("*").alias("n"), *held).where("n > 1")
            .groupBy("n", "set_1", "set_2").agg(F.min("bucket").alias("bucket")).select("bucket"))


def total(parts: Column | str) -> Column:
    return F.aggregate(parts, F.lit(0).cast("long"), lambda so_far, part: so_far + part)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents it is linked to, for each row.

    Links are followed, so a class may hold documents that are less similar to each other.  Words
    are runs of letters and digits without regard to case; a text of fewer than five words is one
    shingle.  Null texts and texts without words are in classes of their own.  Repeated rows are in
    one class; other columns are ignored.  A row without an id gets the class of an equal text, or null,
    and never stands for others.
    """
    signed = stored(signatures(docs))
    bag = ["high", "low", "size"]
    # Equal bags need no comparison: the smallest id stands for all of them.
    groups = stored(signed.where("size > 0 and doc_id is not null").groupBy(*bag).agg(F.min(F.struct("doc_id", "parts", "bands")).alias("first")))
    places = groups.select(F.col("first.doc_id").alias("node"), F.explode("first.bands").alias("bucket"))
    members = stored(places.join(shared_buckets(places), "bucket"))
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .join(small(stored(nodes), 1_000_000), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    sizes = groups.select(F.col("first.doc_id").alias("node"), "size", "first.parts")
    members = stored(members.join(sizes.join(own_sizes(texts), "node", "left"), "node")
                     .withColumn("parts", F.when(F.col("own").isNull(), F.col("parts")).otherwise(
                         F.zip_with("parts", "own", lambda part, own: part - own))).drop("own")
                     .withColumn("common", total("parts"))
                     .where(F.col("common") >= SIMILARITY * F.col("size")))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        for side in ("a", "b"):
            pairs = pairs.join(texts.toDF(side, f"text_{side}"), side)
        return stored(similar_pairs(pairs.select("a", "b", "text_a", "text_b")))

    def in_classes(links: DataFrame) -> DataFrame:
        # Classes only save comparisons here, so they need not be whole.
        return stored(members.join(neighbourhoods(links), "node", "left")
                      .withColumn("class", F.coalesce("class", "node")))

    def enough(overlap: Column) -> Column:
        # Names the overlap only once to keep the join's code short; the 0.001 is for rounding.
        return (1 + SIMILARITY) * overlap + 0.001 >= SIMILARITY * (F.col("size") + F.col("size_b"))

    # The overlap of two bags is at most what each has in common with any other, in all and by part.
    # Written out by part, as a lambda over the arrays is not compiled.
    by_part = sum(F.least(F.get("parts", F.lit(part)), F.get("parts_b", F.lit(part))) for part in range(PARTS))
    alike = enough(F.least("common", "common_b")) & enough(by_part)
    fields = ["node", "size", "common", "parts", "class"]
    links, classes = None, members.withColumn("class", F.col("node"))
    for turn in ("leaders", "first buckets", "all buckets"):
        # Buckets whose documents are all in one class are done.
        mixed = classes.groupBy("bucket").agg(
            F.min("class").alias("least"), F.max("class").alias("most"),
            # The document with the least of its own is the hub of a group of edited copies.
            F.max_by(F.struct(*fields), F.struct(F.col("common") / F.col("size"), "node")).alias("leader")
        ).where("least < most")
        if turn == "first buckets":
            mixed = mixed.where(F.pmod("bucket", F.lit(FIRST_BUCKETS)) == 0)
        if turn == "leaders":
            others = mixed.select("bucket", "leader.*")
        else:
            others = classes.join(mixed.select("bucket"), "bucket").select("bucket", *fields)
        others = others.toDF("bucket", "b", "size_b", "common_b", "parts_b", "class_b")
        pairs = (classes.join(others, "bucket").where((F.col("class") != F.col("class_b")) & alike)
                 .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")))
        found = verified(pairs)
        links = found if links is None else links.union(found)
        if turn != "all buckets":
            classes = in_classes(links).select("bucket", *fields)
    linked = (groups.select(*bag, F.col("first.doc_id").alias("node"))
              .join(connected(links), "node", "left").select(*bag, F.coalesce("class", "node").alias("class")))
    return signed.join(linked, bag, "left").select("doc_id", F.coalesce("class", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id."""
    return without(docs, near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
