"""Exact order statistics without gathering a whole group in one task.

``exact_median`` finds each group's exact median (the mean of the two middle
values for an even count) in four aggregations that all combine map-side:

1. per group: the count and a quantile sketch (``percentile_approx``), whose
   rank error is bounded by ``n / accuracy``; two sketch quantiles just
   below and above one half bracket the middle ranks;
2. per group: how many values fall below the bracket and inside it, which
   confirms that the bracket holds both middle ranks (if a group's bracket
   does not, that group falls back to its full value range);
3. the values inside the bracket as (value, count) pairs — about
   ``4 n / accuracy`` of them, with repeated values collapsed;
4. a running count over those pairs picks the values at the middle ranks.

Spark's one-pass exact ``median`` keeps every distinct value of a group in
one buffer, so it is not used here; groups of every size take these steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(values: DataFrame, key: str, col: str, out: str = "median",
                 accuracy: int = 100_000) -> DataFrame:
    """Per ``key``: the exact median of non-null, non-NaN ``col`` (groups without values are absent)."""
    v = values.where(F.col(col).isNotNull() & ~F.isnan(col)).select(key, F.col(col).alias("_v"))
    return bracketed_median(v, key, out, accuracy)


def bracketed_median(v: DataFrame, key: str, out: str, accuracy: int) -> DataFrame:
    """Exact median of ``_v`` per ``key`` through a sketch bracket (steps 1-4 above)."""
    eps = 2.0 / accuracy
    sketch = v.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_q"))
    bounds = sketch.select(
        key, "_min", "_max",
        F.floor((F.col("_n") - 1) / 2).cast("long").alias("_lo_rank"),
        F.ceil((F.col("_n") - 1) / 2).cast("long").alias("_hi_rank"),
        F.col("_q")[0].alias("_a"), F.col("_q")[1].alias("_b"))
    placed = (v.join(bounds.select(key, "_a", "_b"), key)
              .groupBy(key).agg(F.count(F.when(F.col("_v") < F.col("_a"), 1)).alias("_below"),
                                F.count(F.when(F.col("_v").between(F.col("_a"), F.col("_b")), 1)).alias("_inside")))
    valid = ((F.col("_below") <= F.col("_lo_rank"))
             & (F.col("_below") + F.col("_inside") - 1 >= F.col("_hi_rank")))
    window = bounds.join(placed, key).select(
        key, "_lo_rank", "_hi_rank",
        F.when(valid, F.col("_a")).otherwise(F.col("_min")).alias("_from"),
        F.when(valid, F.col("_b")).otherwise(F.col("_max")).alias("_to"),
        F.when(valid, F.col("_below")).otherwise(F.lit(0)).alias("_offset"))
    pairs = (v.join(window.select(key, "_from", "_to"), key)
             .where(F.col("_v").between(F.col("_from"), F.col("_to")))
             .groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(key).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (pairs.join(window.select(key, "_lo_rank", "_hi_rank", "_offset"), key)
              .withColumn("_end", F.sum("_c").over(running) + F.col("_offset"))
              .withColumn("_start", F.col("_end") - F.col("_c")))

    def value_at(rank: str) -> DataFrame:
        return (ranked.where((F.col("_start") <= F.col(rank)) & (F.col(rank) < F.col("_end")))
                .select(key, F.col("_v").alias(rank + "_v")))

    lo, hi = value_at("_lo_rank"), value_at("_hi_rank")
    return lo.join(hi, key).select(key, (F.lit(0.5) * F.col("_lo_rank_v") + F.lit(0.5) * F.col("_hi_rank_v"))
                                   .alias(out))
