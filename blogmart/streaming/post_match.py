"""Comments published with their posts, from two feeds that arrive side by side.

A comment may arrive before its post does.  Spark's stream-stream join keeps it in its
state for ``WAIT``, by the watermark of arrival times, and then gives it up as unmatched.
Posts stay in the state for good, since a comment may come at any time after its post.

The join sees every version of a comment and a post; readers settle which of them came
first, so results depend neither on how the feeds are cut into batches nor on restarts.
A popular post would gather its comments in one task: the comments of a post are dealt to
``parts`` keys, and each post is joined under all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.sources.tables import BLOG_COMMENTS, BLOG_POSTS
from blogmart.streaming.jobs import run_until_read

WAIT = "30 days"
#: How far behind the newest arrival a feed may still deliver.
DISORDER = "1 day"

JOINED = ("comment_id long, post_id long, comment_at timestamp, title string, blogger_id long, "
          "post_at timestamp, matched boolean")


def run_comment_post_match(spark: SparkSession, comment_feed: str, post_feed: str, out: str,
                           checkpoint: str, parts: int = 8) -> None:
    """Join what is new in both feeds and stop; the next run goes on from the checkpoint."""
    comments = spark.readStream.schema(BLOG_COMMENTS).parquet(comment_feed).select(
        "comment_id", "post_id", F.col("ingested_at").alias("comment_at"),
        F.pmod(F.xxhash64("comment_id"), F.lit(parts)).alias("part")).withWatermark("comment_at", DISORDER)
    posts = spark.readStream.schema(BLOG_POSTS).parquet(post_feed).select(
        F.col("post_id").alias("of_post"), "title", "blogger_id", F.col("ingested_at").alias("post_at"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("of_part")) \
        .withWatermark("post_at", DISORDER)
    joined = comments.join(posts, F.expr(
        f"post_id = of_post AND part = of_part AND post_at <= comment_at + INTERVAL {WAIT}"), "left")
    rows = joined.withColumn("matched", F.col("of_post").isNotNull()).drop("part", "of_part", "of_post")
    run_until_read(rows.writeStream.format("parquet").option("path", out).partitionBy("matched")
                   .outputMode("append"), checkpoint)


def _first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Each comment's first arrival, with the first arrival of its post if it has one."""
    rows = spark.read.schema(JOINED).parquet(out).where(F.col("comment_id").isNotNull())
    first = F.min(F.struct("comment_at", "post_at", "post_id", "title", "blogger_id", "matched"))
    return rows.groupBy("comment_id").agg(first.alias("first")).select("comment_id", "first.*")


def read_matched_comments(spark: SparkSession, out: str) -> DataFrame:
    """Comments with their posts.  If a comment comes again while its first arrival still
    waits, it is settled for good once that wait is over."""
    return _first_arrivals(spark, out).where("matched").select(
        "comment_id", "post_id", "title", "blogger_id", (F.col("comment_at") < F.col("post_at")).alias("comment_first"),
        F.greatest("comment_at", "post_at").alias("matched_at"))


def read_unmatched_comments(spark: SparkSession, out: str) -> DataFrame:
    """Comments whose post did not arrive in time.  Those still waiting are in neither table."""
    return _first_arrivals(spark, out).where("not matched").select(
        "comment_id", "post_id", F.col("comment_at").alias("ingested_at"))


STREAM_COMMENT_POST_MATCH_SQL = """
WITH c AS (SELECT comment_id, arg_min(struct_pack(p := post_id), ingested_at).p AS post_id,
                  min(ingested_at) AS comment_at
           FROM blog_comments GROUP BY comment_id),
p AS (SELECT post_id, arg_min(struct_pack(t := title), ingested_at).t AS title,
             arg_min(struct_pack(b := blogger_id), ingested_at).b AS blogger_id, min(ingested_at) AS post_at
      FROM blog_posts GROUP BY post_id)
SELECT comment_id, post_id, title, blogger_id, comment_at < post_at AS comment_first,
       greatest(comment_at, post_at) AS matched_at
FROM c JOIN p USING (post_id) WHERE post_at <= comment_at + INTERVAL 30 DAY
"""
