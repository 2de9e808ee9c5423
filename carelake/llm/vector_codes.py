"""Compression of vectors to a few bytes: product quantisation with ball k-means.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry of its
position's codebook.  An entry and the parts assigned to it form a ball.  By the triangle inequality
an entry further from the ball's centre than twice a part's distance to it cannot be nearer to that
part.  So the entries within twice the radius are the ball's neighbours; parts in its stable core
have none that close and keep their entry; the other parts lie in rings, and those of a ring are
compared with the nearest neighbours only.  A ball is skipped if neither it nor a neighbour has moved.
All numbers are whole, so the codes do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, small, stored
from carelake.llm.vectors import in_bulk, matrix, usable, whole_numbers

PARTS, ENTRIES, TURNS = 4, 256, 4
#: Largest scaled entry; up to this, squared distances of parts of 64 entries are exact in a double.
MOST = 2**21


@dataclass
class Balls:
    """The codebook of one position: ``entries`` and, for each, the others ``by_distance`` with their
    squared distances (``away``).  Balls that are ``still`` keep all of their parts."""

    entries: np.ndarray
    by_distance: np.ndarray
    away: np.ndarray
    still: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, moved: np.ndarray | None = None, radius: np.ndarray | None = None) -> Balls:
        """``radius`` is the largest squared distance in each ball when its parts were assigned."""
        x = entries.astype(np.float64)
        between = distances(x, x)
        order = np.argsort(between, axis=1, kind="stable")
        still = np.zeros(len(x), bool)
        if moved is not None:
            neighbours = between <= 4 * radius[:, None]
            still = ~moved & ~(neighbours & moved).any(axis=1)
        return cls(x, order, np.take_along_axis(between, order, axis=1), still)

    def assign(self, x: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part (the lowest of equals) and its squared distance.

        ``code`` is the entry that each part had before.
        """
        x = x.astype(np.float64)
        own = np.square(x - self.entries[code]).sum(axis=1)
        code, best = code.copy(), own.copy()
        order = np.argsort(code, kind="stable")
        bounds = np.searchsorted(code[order], np.arange(len(self.entries) + 1))
        reach = np.ones(len(x), np.int64)
        for ball in np.flatnonzero(np.diff(bounds)):
            mine = order[bounds[ball]:bounds[ball + 1]]
            if not self.still[ball]:
                reach[mine] = np.searchsorted(self.away[ball], 4 * own[mine], "right")
        # In outer rings most entries are candidates: one product over all balls is quicker there.
        far = reach > len(self.entries) // 4
        groups = [(np.flatnonzero(far), np.arange(len(self.entries)))]
        for ball in np.flatnonzero(np.diff(bounds)):
            mine = order[bounds[ball]:bounds[ball + 1]]
            mine = mine[(reach[mine] > 1) & ~far[mine]]
            if len(mine):
                groups.append((mine, np.sort(self.by_distance[ball, :reach[mine].max()])))
        for which, candidates in groups:
            found = distances(x[which], self.entries[candidates])
            nearest = found.argmin(axis=1)
            code[which], best[which] = candidates[nearest], found[np.arange(len(which)), nearest]
        return code, best


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows, exact for whole numbers of a moderate size."""
    return np.square(x).sum(axis=1)[:, None] + np.square(y).sum(axis=1) - 2 * (x @ y.T)


def _bounds(width: int, parts: int) -> list[int]:
    return [width * part // parts for part in range(parts + 1)]


def _assigned(state: DataFrame, balls: list[Balls]) -> DataFrame:
    """``state`` with the ``codes`` and squared ``distances`` of its parts renewed."""
    names, bounds = state.columns, _bounds(sum(b.entries.shape[1] for b in balls), len(balls))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_bulk(batches):
            x, codes = matrix(batch.column("x")), matrix(batch.column("codes"))
            found = [ball.assign(x[:, bounds[i]:bounds[i + 1]], codes[:, i]) for i, ball in enumerate(balls)]
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(balls)
            lists = [pa.ListArray.from_arrays(ends, np.column_stack(values).astype(kind).ravel())
                     for values, kind in zip(zip(*found, strict=True), (np.int32, np.int64), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-2]), *lists], names)

    return stored(state.mapInArrow(rows, state.schema))


def _ball_sums(state: DataFrame, bounds: list[int], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts in each ball (position x entry), their sums (position x entry x place), largest distances."""
    parts, width = len(bounds) - 1, bounds[-1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, radius = np.zeros((parts, size)), np.zeros((parts, size), np.int64)
        sums = np.zeros((size, width))
        for batch in in_bulk(batches):
            x, codes, away = (matrix(batch.column(c)) for c in ("x", "codes", "distances"))
            for i in range(parts):
                counts[i] += np.bincount(codes[:, i], minlength=size)
                np.maximum.at(radius[i], codes[:, i], away[:, i])
                for place in range(bounds[i], bounds[i + 1]):
                    sums[:, place] += np.bincount(codes[:, i], weights=x[:, place], minlength=size)
        kinds = [np.full(counts.size, 0), np.full(sums.size, 1), np.full(radius.size, 2)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(kinds)), pa.array(np.concatenate([np.arange(len(k)) for k in kinds])),
             pa.array(np.concatenate([counts.ravel(), sums.ravel(), radius.ravel()]).astype(np.int64))],
            ["kind", "place", "value"])

    total = F.when(F.col("kind") == 2, F.max("value")).otherwise(F.sum("value"))
    found = [np.zeros(parts * size, np.int64), np.zeros(size * width, np.int64), np.zeros(parts * size, np.int64)]
    # The number of rows depends on the codebooks alone.
    for kind, place, value in (state.select("x", "codes", "distances").mapInArrow(rows, "kind long, place long, value long")
                               .groupBy("kind", "place").agg(total.alias("value")).collect()):
        found[kind][place] = value
    return found[0].reshape(parts, size), found[1].reshape(size, width), found[2].reshape(parts, size)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     turns: int = TURNS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of the rows with a usable ``embedding``, and the codebook of each position.

    The rows have ``vec_id``, ``label``, ``codes`` (an entry for each part) and the squared ``distances`` to
    these entries; repeated ids are coded each time.  Codebooks start as the parts of the usable vectors
    with the smallest ids; fewer vectors make smaller codebooks.  After each turn an entry becomes the
    mean of its parts, cut to whole numbers; entries without parts stay.  Without vectors there is
    nothing to code and the codebooks are empty.
    """
    kept = stored(usable(vectors).select(
        F.col("vec_id").cast("long"), F.col("label"), whole_numbers("embedding", MOST).alias("x")))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    zeros = F.array_repeat(F.lit(0), parts)
    state = kept.withColumn("codes", zeros).withColumn("distances", zeros.cast("array<long>"))
    if not first:
        return state.drop("x"), [np.zeros((0, 0), np.int64)] * parts
    book = np.array([row["x"] for row in first], np.int64)
    bounds = _bounds(book.shape[1], parts)
    cut = lambda table: [table[:, low:high] for low, high in zip(bounds, bounds[1:], strict=False)]
    balls = [Balls.of(part) for part in cut(book)]
    for _ in range(turns):
        state = _assigned(state, balls)
        counts, sums, radius = _ball_sums(state, bounds, len(book))
        new = book.copy()
        for i, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
            used = counts[i] > 0
            new[used, low:high] = sums[used, low:high] // counts[i, used, None]
        balls = [Balls.of(part, (part != old).any(axis=1), radius[i])
                 for i, (part, old) in enumerate(zip(cut(new), cut(book), strict=True))]
        book = new
    return _assigned(state, balls).drop("x"), cut(book)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error of its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    numbers = ",".join(str(value) for book in codebooks for value in book.ravel())
    coded = coded.withColumn("error", F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d))
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(small(by_label, 100_000), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
