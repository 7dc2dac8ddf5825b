"""Exact per-group medians without gathering any group in one place.

A group (a blogger's comments) may hold a third of all rows, so neither
sorting a group in one task nor an exact percentile buffer of its values is
acceptable.  The median is found by two histogram passes, each an aggregate
that combines map-side:

1. Count values per (group, coarse bucket), ``bucket = floor(v / width)``.  A
   running sum over a group's buckets (a few thousand rows at most) locates
   the bucket holding each wanted rank.
2. Keep only rows in those buckets (a join to a table of one or two
   rows per group), count them per distinct value, and a running sum over
   those counts yields the value at each wanted rank.

For integer-valued data a bucket holds at most ``width`` distinct values, so
every window in both passes is bounded no matter how large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def order_statistics(df: DataFrame, group_col: str, value_col: str,
                     ranks: DataFrame, width: float = 65536.0) -> DataFrame:
    """Values at given 1-based ranks per group.

    ``ranks`` has columns ``_rg`` (group) and ``_k`` (rank); the result has
    ``_rg``, ``_k`` and ``_value``, the ``_k``-th smallest non-NULL value.
    """
    vals = df.select(F.col(group_col).alias("_vg"), F.col(value_col).alias("_v")).where(
        F.col("_v").isNotNull()).withColumn("_vb", F.floor(F.col("_v") / width))
    hist = vals.groupBy(F.col("_vg").alias("_hg"), F.col("_vb").alias("_hb")).agg(
        F.count(F.lit(1)).alias("_hc"))
    w = Window.partitionBy("_hg").orderBy("_hb").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_hcum", F.sum("_hc").over(w))
    targets = (ranks.join(hist, F.col("_rg").eqNullSafe(F.col("_hg")))
               .where((F.col("_hcum") - F.col("_hc") < F.col("_k")) & (F.col("_k") <= F.col("_hcum")))
               .select(F.col("_rg").alias("_tg"), F.col("_k").alias("_tk"),
                       F.col("_hb").alias("_tb"), (F.col("_hcum") - F.col("_hc")).alias("_before")))
    inside = vals.join(targets, F.col("_vg").eqNullSafe(F.col("_tg")) & (F.col("_vb") == F.col("_tb")))
    fine = inside.groupBy("_tg", "_tk", "_before", "_v").agg(F.count(F.lit(1)).alias("_fc"))
    w2 = Window.partitionBy("_tg", "_tk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_fcum", F.col("_before") + F.sum("_fc").over(w2))
    hit = fine.where((F.col("_fcum") - F.col("_fc") < F.col("_tk")) & (F.col("_tk") <= F.col("_fcum")))
    return hit.select(F.col("_tg").alias("_rg"), F.col("_tk").alias("_k"), F.col("_v").alias("_value"))


def exact_medians(df: DataFrame, group_col: str, value_col: str, out_col: str,
                  width: float = 65536.0) -> DataFrame:
    """Median per group (mean of the two middle values for an even count).

    Returns ``_group`` and ``out_col``; a NULL group is a group of its own.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(
        F.col(group_col).alias("_cg")).agg(F.count(F.lit(1)).alias("_n"))
    middle = counts.select(
        "_cg", F.floor((F.col("_n") + 1) / 2).cast("bigint").alias("_lo"),
        (F.floor(F.col("_n") / 2) + 1).cast("bigint").alias("_hi"))
    ranks = middle.select(F.col("_cg").alias("_rg"),
                          F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_k"))
    values = order_statistics(df, group_col, value_col, ranks, width)
    # One value per wanted rank: the mean over one or two rows is the median.
    return values.groupBy(F.col("_rg").alias("_group")).agg(F.avg("_value").alias(out_col))
