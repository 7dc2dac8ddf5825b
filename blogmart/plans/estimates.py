"""Approximate answers with bounded error and bounded memory per group.

* Distinct commenters per post: HyperLogLog sketches, merged map-side.  A sketch
  lists the few commenters of a quiet post and turns into registers of a fixed size
  as they become many, so memory follows the comments, not the number of posts.
* Delay quantiles per blogger: Greenwald–Khanna summaries
  (``percentile_approx``) with rank error at most n/10000, also mergeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.functions.text import commenter
from blogmart.plans.blog import Blog
from blogmart.plans.insights import _comment_delays

#: Base-2 logarithm of a full sketch's registers; 14 gives a relative standard deviation below 1%.
SKETCH_SIZE = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_commenters_per_post(spark: SparkSession, data_dir: str,
                                        sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct commenters of every post with current comments."""
    cur = Blog(spark, data_dir).current_comments("post_id", "author").where(
        F.col("post_id").isNotNull())
    return cur.groupBy("post_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(commenter(F.col("author")), sketch_size)).alias("est_commenters"))


def approx_comment_delay_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile delay per blogger from mergeable summaries."""
    delays = _comment_delays(Blog(spark, data_dir))
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    per = delays.groupBy("blogger_id").agg(F.count(F.lit(1)).alias("n_comments"), q.alias("q"))
    return per.select("blogger_id", "n_comments",
                      F.col("q")[0].cast("double").alias("p50_delay_s"),
                      F.col("q")[1].cast("double").alias("p90_delay_s"),
                      F.col("q")[2].cast("double").alias("p99_delay_s"))
