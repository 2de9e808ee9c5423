"""Embeddings as whole numbers: which vectors are usable, and batches of them as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are scaled by this and cut to whole numbers, so that sums and distances are exact.
SCALE = 1024


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers.

    Vectors of another length than most (the longest of equally frequent ones) are left out too.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    lengths = kept.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    return kept.where(F.size(vector) == (lengths["length"] if lengths else 0))


def whole_numbers(vector: str, most: int, shift: int = 0) -> Column:
    """``floor(1024 * entry) + shift`` of each entry; entries beyond ``most`` count as that number."""
    return F.transform(vector, lambda c: (F.floor(F.greatest(F.lit(-float(most)), F.least(
        F.lit(float(most)), c.cast("double") * SCALE))) + shift).cast("int"))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """One row for each list; all have the same length."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def in_bulk(batches: Iterator[pa.RecordBatch], most_rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in larger ones; array operations on many short batches are slow."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= most_rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
