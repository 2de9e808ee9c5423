"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents is a normal distribution over transformed statistics of
the text.  Its covariance is shrunk towards a diagonal one, and a document's score is the
posterior probability of the better class, from the difference of the two log densities.
The class moments are sums over all labelled rows, which Spark adds up; only a few small
matrices reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import map_batches, read_table, stored, without
from carelake.llm.words import find_words, text_slices

#: A document counts as good from this score on.
THRESHOLD = 0.7
#: Share of the diagonal in a class covariance, and what is added to each variance.
SHRINKAGE, RIDGE = 0.1, 1e-3

FEATURES = ["length", "words", "word_length", "upper", "digit", "space", "stop", "symbol", "repeated", "symbol_runs"]

#: Kind of each byte: 0 upper case, 1 other letters, 2 digits, 3 white space, 4 stops, 5 other symbols.
_KIND = np.ones(256, np.int64)
_KIND[65:91] = 0
_KIND[48:58] = 2
_KIND[:33] = 3
for _low, _high in ((33, 48), (58, 65), (91, 97), (123, 128)):
    _KIND[_low:_high] = 5
_KIND[[ord(c) for c in ".,;:'"]] = 4


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; empty texts get a row like any other."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    of_text = np.repeat(np.arange(n), size)
    kinds = np.bincount(of_text * 6 + _KIND[data], minlength=6 * n).reshape(n, 6)
    symbol = _KIND[data] == 5
    pairs = np.flatnonzero(symbol[1:] & symbol[:-1])
    runs = np.bincount(of_text[pairs], minlength=n)
    words = find_words(data, offsets)
    count = np.diff(words.bounds)
    same = np.flatnonzero(words.hashes[1:] == words.hashes[:-1])
    repeated = np.bincount(np.searchsorted(words.bounds, same, "right") - 1, minlength=n)[:n]
    share = lambda part, whole: np.log((part + 0.5) / (whole + 20.0))
    letters = kinds[:, 0] + kinds[:, 1]
    return np.column_stack([
        np.log1p(size), np.log1p(count), np.log((letters + 5.0) / (count + 1.0)), share(kinds[:, 0], size),
        share(kinds[:, 2], size), share(kinds[:, 3], size), share(kinds[:, 4], count),
        share(kinds[:, 5], count), share(repeated, count), share(runs, count)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``x`` of the transformed statistics of each whole text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            x = _statistics(data, offsets)
            values = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "x"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), rows, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Mean, inverse Cholesky factor and log weight of each class, cached for scoring."""

    means: list[np.ndarray]
    inverses: list[np.ndarray]
    logs: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for each row."""
        density = [log - 0.5 * np.square((x - mean) @ inverse.T).sum(axis=1)
                   for mean, inverse, log in zip(self.means, self.inverses, self.logs, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(examples: DataFrame, shrinkage: float = SHRINKAGE, ridge: float = RIDGE) -> Discriminant:
    """Fit on all rows of ``examples`` (``x`` and ``label``, 0 or 1; others are ignored).

    A class without examples gets the moments of a standard normal distribution.
    """
    p = len(FEATURES)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    x = [F.col("x")[i] for i in range(p)]
    sums = examples.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second")).collect()
    by_label = {row["label"]: row for row in sums}
    total = sum(row["n"] for row in sums)
    model = Discriminant([], [], [])
    for label in (0, 1):
        mean, cov, n = np.zeros(p), np.eye(p), 0
        if row := by_label.get(label):
            n = row["n"]
            mean = np.array(row["first"]) / n
            for (i, j), value in zip(pairs, row["second"], strict=True):
                cov[i, j] = cov[j, i] = value / n - mean[i] * mean[j]
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + ridge)
        factor = np.linalg.cholesky(cov)
        model.means.append(mean)
        model.inverses.append(np.linalg.inv(factor))
        model.logs.append(float(np.log((n + 1) / (total + 2)) - np.log(np.diag(factor)).sum()))
    return model


def score_documents(statistics: DataFrame, model: Discriminant, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for each row of ``statistics``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(FEATURES))
            score = model.score(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return statistics.mapInArrow(rows, "doc_id long, score double, predicted int")


def held_out() -> Column:
    """Whether the label of a row's ``doc_id`` is kept for tests."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def classify(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Only the texts are scored.  Rows whose ``crc32(doc_id) % 4`` is 2 are held out: their
    labels are never learnt from.  Null and empty texts are scored as texts of length 0, null
    labels are ignored, and repeated rows are scored each time.
    """
    statistics = stored(document_statistics(docs))
    examples = statistics.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").where(~held_out())
    model = fit_discriminant(examples)
    return score_documents(statistics, model, threshold).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` less the documents that the classifier rejects.

    All documents stay unless both classes have examples to learn from: without them a score says nothing.
    """
    examples = labels.where(~held_out()).join(docs.select("doc_id"), "doc_id", "left_semi")
    if len(examples.where("quality in (0, 1)").select("quality").distinct().take(2)) < 2:
        return docs
    return without(docs, classify(docs, labels).where("predicted = 0").select("doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score."""
    return classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
