"""Whitening of embeddings: uncorrelated components of variance one.

Identical vectors are grouped first.  The covariance is fit on the distinct ones, weighted by how
often each occurs (or by one), and each is whitened once before the result is joined back to the
rows.  Entries are whole numbers centred by the whole number next to their mean, so the sums of
products are exact and do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored
from carelake.llm.vectors import in_bulk, matrix, usable, whole_numbers

COMPONENTS = 8
#: Added to each scaled entry.
SHIFT = 100_000
#: Components with less than this share of the variance are rounding errors and left out.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """``axes`` has a unit eigenvector in each column, by falling eigenvalue in ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def covariance(vectors: DataFrame, column: str, n: int, centre: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of ``column`` over the rows, each counted ``weight`` times.

    Every task multiplies its rows less ``centre``, which must be near the mean; Spark adds up the products.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre) + 1, len(centre) + 1))
        for batch in in_bulk(batches):
            x = np.column_stack([matrix(batch.column(column)) - centre, np.ones(len(batch))])
            total += (x * batch.column("weight").to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "product"])

    products = np.zeros((len(centre) + 1) ** 2)
    for row in (vectors.select(column, "weight").mapInArrow(rows, "place long, product double")
                .groupBy("place").agg(F.sum("product").alias("product")).collect()):
        products[row["place"]] = row["product"]
    products = products.reshape(len(centre) + 1, -1) / n
    return products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the arrays ``x`` of whole numbers, each counted ``weight`` times; None without rows."""
    # One row an entry of the vectors reaches Python, however many vectors there are.
    sums = (distinct.select("weight", F.posexplode("x")).groupBy("pos")
            .agg(F.sum(F.col("col") * F.col("weight")).alias("total"), F.sum("weight").alias("n")).orderBy("pos").collect())
    if not sums:
        return None
    n, totals = sums[0]["n"], np.array([row["total"] for row in sums], np.int64)
    spread = covariance(distinct, "x", n, np.rint(totals / n))
    variances, axes = np.linalg.eigh(spread)
    trace = float(np.trace(spread))
    order = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_SHARE * trace]
    return Whitening(n, totals, axes[:, order], variances[order], variances[order] / max(trace, 1e-300))


def whiten_distinct(distinct: DataFrame, model: Whitening) -> DataFrame:
    """``distinct`` with ``whitened``, one number a component, and ``deviation``.

    ``deviation`` is the squared distance from the mean times the square of ``n``, null if that is too
    large for a long.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = matrix(batch.column("x")).astype(np.int64) * model.n - model.sums
            fits = np.square(away, dtype=np.float64).sum(axis=1) < 2.0**62
            deviation = pa.array(np.square(np.where(fits[:, None], away, 0)).sum(axis=1), mask=~fits)
            white = away / model.n @ model.axes / np.sqrt(model.variances)
            values = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, deviation, values], [*batch.schema.names, "deviation", "whitened"])

    return distinct.mapInArrow(rows, "x array<int>, copies long, weight long, deviation long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS, weighted: bool = True) -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Each row of ``vectors`` with a usable ``embedding`` gets one row a component, repeated ids included;
    the others (null or empty vectors, null or non-finite entries) are left out.  ``weighted`` fits on
    all rows, else every distinct vector counts once; ``n`` is the number of vectors fit on.
    ``explained`` is the component's share of the variance, and ``identity_error`` how far the measured
    covariance of the whitened vectors is from the identity.  Components without variance are left out.
    """
    kept = stored(usable(vectors).select(
        F.col("vec_id").cast("long"), whole_numbers("embedding", 2**31 - 1 - SHIFT, SHIFT).alias("x")))
    distinct = stored(kept.groupBy("x").agg(F.count("*").alias("copies"))
                      .withColumn("weight", F.col("copies") if weighted else F.lit(1).cast("long")))
    model = fit_whitening(distinct, components)
    if model is None or not len(model.variances):
        return kept.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double")))).limit(0)
    white = stored(whiten_distinct(distinct, model))
    error = np.abs(covariance(white, "whitened", model.n, np.zeros(len(model.variances))) - np.eye(len(model.variances))).max()

    # Fewer than 1,000 vectors can make up over a thousandth of the rows each, so these are broadcast.
    total = white.agg(F.sum("copies")).first()[0]
    often = white["copies"] * 1000 > total
    frequent = F.broadcast(white.where(often))
    found = kept.join(frequent, "x").union(
        kept.join(frequent.select("x"), "x", "left_anti").join(white.where(~often), "x"))
    shares = F.array(*map(F.lit, model.explained.tolist()))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every usable embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
