"""Who belongs together by the links between posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.operators.communities import find_communities
from blogmart.plans.blog import Blog


def blogger_links(blog: Blog) -> DataFrame:
    """(a, b, weight): how many pairs of linked posts join two bloggers, in either direction."""
    posts = blog.current_posts("blogger_id").where("blogger_id is not null").select("post_id", "blogger_id")
    links = blog.table("blog_post_links").select("post_id", "target_post_id").distinct()
    ends = links.join(posts.toDF("post_id", "source"), "post_id").join(
        posts.toDF("target_post_id", "target"), "target_post_id").where("source != target")
    return ends.groupBy(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")) \
        .agg(F.count("*").alias("weight"))


def blogger_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every blogger: those whose posts link to each other more than to others."""
    blog = Blog(spark, data_dir)
    bloggers = blog.current_posts("blogger_id").where("blogger_id is not null").select(
        F.col("blogger_id").alias("id")).distinct()
    return find_communities(bloggers, blogger_links(blog)).withColumnRenamed("id", "blogger_id")
