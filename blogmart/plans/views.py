"""Caller-written SQL over the exports and the star tables, registered as views.

``register_views`` registers each frame under its name, replacing any earlier
view of that name, and ``run_sql`` runs the caller's statement in the same
session, so Catalyst plans it like any DataFrame query (pruning, pushdown and
join selection included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blogmart.plans.star import STAR_TABLES, Exports, build_star_table


def register_views(frames: dict[str, DataFrame]) -> None:
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, frames: dict[str, DataFrame], statement: str) -> DataFrame:
    register_views(frames)
    return spark.sql(statement)


def blog_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw exports under their table names and the five star tables (as plans)."""
    exports = Exports.in_folder(data_dir)
    model = exports.model(spark)
    frames = {t: exports.read(spark, t) for t in ("blog_authors", "blog_posts", "blog_comments")}
    frames.update({name: build_star_table(spark, exports, name, model) for name in STAR_TABLES})
    return frames


#: A caller's question to the views: do bloggers answer their readers?  Per blogger, the
#: posts, the comments on them, and how many of these the blogger wrote.
OWN_REPLIES_STATEMENT = """
SELECT p.blogger_id, count(DISTINCT p.post_id) AS n_posts,
       count(DISTINCT c.comment_id) AS n_comments,
       count(DISTINCT CASE WHEN c.author = CAST(p.blogger_id AS STRING) THEN c.comment_id END)
           AS n_own_comments
FROM blog_posts p LEFT JOIN blog_comments c ON c.post_id = p.post_id
WHERE p.blogger_id IS NOT NULL
GROUP BY p.blogger_id
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw and star views and run a caller-written statement over them."""
    return run_sql(spark, blog_views(spark, data_dir), OWN_REPLIES_STATEMENT)


SQL_OVER_VIEWS_SQL = """
WITH posts AS (SELECT DISTINCT post_id, blogger_id FROM blog_posts WHERE blogger_id IS NOT NULL),
     counts AS (SELECT blogger_id, count(DISTINCT post_id) AS n_posts FROM posts GROUP BY 1),
     received AS (SELECT DISTINCT blogger_id, comment_id, author = blogger_id::VARCHAR AS own
                  FROM posts JOIN blog_comments USING (post_id))
SELECT blogger_id, n_posts, count(DISTINCT comment_id) AS n_comments,
       count(DISTINCT comment_id) FILTER (WHERE own) AS n_own_comments
FROM counts LEFT JOIN received USING (blogger_id) GROUP BY blogger_id, n_posts
"""
