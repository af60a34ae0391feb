"""Exact medians per key without merging a key's values in one task.

Spark's ``median`` keeps a map of every distinct value of a group and merges
it in one task, so its memory grows with the distinct values of the largest
group. Here the median is found in two passes instead:

1. Values are counted per key in ordered buckets (64 per doubling of the
   magnitude), a map-side aggregate whose size is bounded by the bucket
   range, not by the data. Running counts over those buckets locate the
   bucket(s) holding the middle rank(s).
2. Only the values inside those one or two buckets are counted per distinct
   value and ranked.

The result is exact: the mean of the two middle values for an even count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 64
_OFFSET = 1_000_000


def value_bucket(v: Column) -> Column:
    """A bucket id that never decreases as the value grows (sign aware, log scale)."""
    k = float(BUCKETS_PER_OCTAVE)
    pos = F.lit(_OFFSET) + F.floor(F.log2(v) * k)
    neg = F.lit(-_OFFSET) - F.floor(F.log2(-v) * k)
    return F.when(v > 0, pos).when(v == 0, F.lit(0)).otherwise(neg).cast("bigint")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``keys, name``: the exact median of the non-null ``value`` per key."""
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(
        *keys, F.col(value).cast("double").alias("_v"))
    vals = vals.withColumn("_b", value_bucket(F.col("_v")))
    counts = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_b")
    counts = counts.withColumns({
        "_upto": F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_tot": F.sum("_n").over(Window.partitionBy(*keys))})
    lo = F.floor((F.col("_tot") + 1) / 2)
    hi = F.floor(F.col("_tot") / 2) + 1
    before = F.col("_upto") - F.col("_n")
    targets = counts.where(((before < lo) & (lo <= F.col("_upto"))) | ((before < hi) & (hi <= F.col("_upto"))))
    targets = targets.select(*keys, "_b", before.alias("_before"), lo.alias("_lo"), hi.alias("_hi"))
    picked = vals.join(targets, keys + ["_b"], "inner")
    freq = picked.groupBy(*keys, "_b", "_v", "_before", "_lo", "_hi").agg(F.count(F.lit(1)).alias("_k"))
    wv = Window.partitionBy(*keys, "_b").orderBy("_v")
    freq = freq.withColumn("_end", F.col("_before") + F.sum("_k").over(
        wv.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.col("_end") - F.col("_k")
    out = freq.groupBy(*keys).agg(
        F.min(F.when((start < F.col("_lo")) & (F.col("_lo") <= F.col("_end")), F.col("_v"))).alias("_a"),
        F.min(F.when((start < F.col("_hi")) & (F.col("_hi") <= F.col("_end")), F.col("_v"))).alias("_z"))
    return out.select(*keys, ((F.col("_a") + F.col("_z")) / 2.0).alias(name))
