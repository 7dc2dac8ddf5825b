"""Blogger influence: the time-aware indices and a random-walk rank.

meibi (time-aware, comment based).  A post's score is
``S(p) = gamma * comments(p) / (age_years(p) + 1) ** delta`` with gamma = 4,
delta = 1 and the age measured to a reference date; a blogger's index is the
largest m such that m of their posts score at least m (an h-index).

meibx (time-aware, link based).  A post scores ``gamma / (age_years + 1) ** delta``
for every other post that links to it, by the age of the linking post, so that
recent links count most; the index is the h-index of those scores.  A link
written or delivered several times counts once.

The h-index is computed without sorting any blogger's posts in one task: the
posts are counted per (blogger, floor(score)), a blogger's few distinct
score levels are summed from the top, and the index is the best
``min(level, posts at or above it)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.functions import dates, numbers
from blogmart.operators.graph_rank import page_rank
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog, ranked
from blogmart.plans.text_jobs import current_author_records

REFERENCE_DATE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
GAMMA = 4.0
DELTA = 1.0
DAYS_PER_YEAR = 365.25


def h_index(scores: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """(group, n_items, h): the largest m with at least m items scoring >= m."""
    levels = scores.select(group_col, F.floor(F.col(score_col)).cast("bigint").alias("_lvl"))
    hist = levels.groupBy(group_col, "_lvl").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group_col).orderBy(F.col("_lvl").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    hist = hist.withColumn("_at_least", F.sum("_c").over(w))
    return hist.groupBy(group_col).agg(
        F.sum("_c").alias("n_posts"),
        F.greatest(F.max(F.least(F.col("_lvl"), F.col("_at_least"))), F.lit(0))
        .cast("int").alias("h"))


def _aged_posts(blog: Blog, reference: dt.datetime) -> DataFrame:
    return _post_ages(blog, reference).where(F.col("blogger_id").isNotNull())


def _post_ages(blog: Blog, reference: dt.datetime) -> DataFrame:
    posts = blog.current_posts("blogger_id", "date").select(
        "post_id", "blogger_id", dates.blog_time(F.col("date")).alias("post_time")).where(
        F.col("post_time").isNotNull())
    ref_s = reference.timestamp()
    age = (F.lit(ref_s) - dates.epoch_seconds(F.col("post_time"))) / 86400.0 / DAYS_PER_YEAR
    return posts.withColumn("_age", age)


def meibi_recompute(spark: SparkSession, data_dir: str, gamma: float = GAMMA,
                    delta: float = DELTA, reference: dt.datetime = REFERENCE_DATE) -> DataFrame:
    """Each blogger's time-aware comment index from their posts."""
    blog = Blog(spark, data_dir)
    posts = _aged_posts(blog, reference)
    counts = (blog.current_comments("post_id").groupBy("post_id")
              .agg(F.count(F.lit(1)).alias("_c")))
    scored = posts.join(counts, "post_id", "left").withColumn(
        "_s", F.lit(gamma) * F.coalesce("_c", F.lit(0)) / F.pow(F.col("_age") + 1, delta))
    out = h_index(scored, "blogger_id", "_s")
    return out.select("blogger_id", "n_posts", F.col("h").alias("meibi"))


MEIBI_RECOMPUTE_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.CURRENT_POSTS},
p AS (SELECT post_id, blogger_id,
             (epoch(TIMESTAMP '2024-01-01 00:00:00') - epoch({q.time_expr('date')}))
               / 86400.0 / 365.25 AS age
      FROM current_posts WHERE blogger_id IS NOT NULL AND {q.time_expr('date')} IS NOT NULL),
c AS (SELECT post_id, count(*) AS n FROM current_comments GROUP BY 1),
s AS (SELECT p.blogger_id, 4.0 * coalesce(c.n, 0) / (p.age + 1) AS s,
             row_number() OVER (PARTITION BY p.blogger_id
                                ORDER BY 4.0 * coalesce(c.n, 0) / (p.age + 1) DESC) AS i
      FROM p LEFT JOIN c ON c.post_id = p.post_id)
SELECT blogger_id, CAST(count(*) AS BIGINT) AS n_posts,
       CAST(coalesce(max(i) FILTER (WHERE s >= i), 0) AS INTEGER) AS meibi
FROM s GROUP BY blogger_id
"""


def meibx_recompute(spark: SparkSession, data_dir: str, gamma: float = GAMMA,
                    delta: float = DELTA, reference: dt.datetime = REFERENCE_DATE) -> DataFrame:
    """Each blogger's time-aware link index: links from other posts to theirs,
    discounted by the age of the linking post."""
    blog = Blog(spark, data_dir)
    posts = _aged_posts(blog, reference)
    ages = _post_ages(blog, reference).select(F.col("post_id").alias("linking"), "_age")
    links = blog.table("blog_post_links").select(
        F.col("post_id").alias("linking"), "target_post_id").where(
        F.col("linking") != F.col("target_post_id")).distinct()
    weights = links.join(ages, "linking").groupBy(F.col("target_post_id").alias("post_id")).agg(
        F.sum(F.lit(gamma) / F.pow(F.col("_age") + 1, delta)).alias("_s"))
    scored = posts.join(weights, "post_id", "left").fillna(0.0, ["_s"])
    out = h_index(scored, "blogger_id", "_s")
    return out.select("blogger_id", "n_posts", F.col("h").alias("meibx"))


MEIBX_RECOMPUTE_SQL = f"""
WITH {q.CURRENT_POSTS},
p AS (SELECT post_id, blogger_id,
             (epoch(TIMESTAMP '2024-01-01 00:00:00') - epoch({q.time_expr('date')}))
               / 86400.0 / 365.25 AS age
      FROM current_posts WHERE {q.time_expr('date')} IS NOT NULL),
l AS (SELECT DISTINCT post_id, target_post_id FROM blog_post_links WHERE post_id <> target_post_id),
t AS (SELECT l.target_post_id AS post_id, sum(4.0 / (p.age + 1)) AS s
      FROM l JOIN p ON p.post_id = l.post_id GROUP BY 1),
r AS (SELECT p.blogger_id, coalesce(t.s, 0) AS s,
             row_number() OVER (PARTITION BY p.blogger_id ORDER BY coalesce(t.s, 0) DESC) AS i
      FROM p LEFT JOIN t ON t.post_id = p.post_id WHERE p.blogger_id IS NOT NULL)
SELECT blogger_id, CAST(count(*) AS BIGINT) AS n_posts,
       CAST(coalesce(max(i) FILTER (WHERE s >= i), 0) AS INTEGER) AS meibx
FROM r GROUP BY blogger_id
"""


def top_bloggers_recomputed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k bloggers with the highest recomputed indices, and their rank by the exported ones."""
    indices = meibi_recompute(spark, data_dir).join(
        meibx_recompute(spark, data_dir).drop("n_posts"), "blogger_id")
    top = ranked(indices, [F.desc("meibi"), F.desc("meibx"), F.asc("blogger_id")], k)
    # Records in the order of their exported scores, highest first, missing ones last.
    scores = [numbers.score_value(F.col(c)) for c in ("meibi", "meibx")]
    place = F.struct(*[part for i, score in enumerate(scores) for part in (
        score.isNull().alias(f"missing{i}"), F.negative(score).alias(f"score{i}"))], "author_id")
    records = current_author_records(Blog(spark, data_dir).authors).select(
        "author_id", "author", place.alias("place"))
    named = top.join(records, F.col("blogger_id") == F.col("author_id"), "left")
    # A rank is one more than the number of records before it.  Counting them for
    # the k wanted records alone spares sorting all authors in one task.
    wanted = named.where(F.col("place").isNotNull()).select(
        F.col("blogger_id").alias("of"), F.col("place").alias("own"))
    ranks = records.join(F.broadcast(wanted), F.col("place") <= F.col("own")).groupBy("of").agg(
        F.count(F.lit(1)).alias("exported_rank"))
    return named.join(ranks, F.col("blogger_id") == F.col("of"), "left").select(
        "rank", "blogger_id", "author", "meibi", "meibx", "exported_rank")


TOP_BLOGGERS_RECOMPUTED_SQL = f"""
WITH meibi AS ({MEIBI_RECOMPUTE_SQL}), meibx AS ({MEIBX_RECOMPUTE_SQL}),
records AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY ingested_at DESC,
         author NULLS LAST, meibi NULLS LAST, meibx NULLS LAST,
         word_count_stopwords NULLS LAST, word_count_nostopwords NULLS LAST) AS rn
  FROM blog_authors) WHERE rn = 1),
ranked AS (SELECT author_id, author, row_number() OVER (
             ORDER BY TRY_CAST(trim(meibi) AS DECIMAL(38,10)) DESC NULLS LAST,
                      TRY_CAST(trim(meibx) AS DECIMAL(38,10)) DESC NULLS LAST, author_id) AS place
           FROM records)
SELECT CAST(row_number() OVER (ORDER BY i.meibi DESC, x.meibx DESC, i.blogger_id) AS INTEGER) AS rank,
       i.blogger_id, r.author, i.meibi, x.meibx, r.place AS exported_rank
FROM meibi i JOIN meibx x ON x.blogger_id = i.blogger_id
LEFT JOIN ranked r ON r.author_id = i.blogger_id
ORDER BY rank LIMIT 10
"""


def influence_graph(blog: Blog) -> tuple[DataFrame, DataFrame]:
    """Nodes (author ids and bloggers of current posts) and weighted comment edges."""
    posts = blog.current_posts("blogger_id").select("post_id", "blogger_id").where(
        F.col("blogger_id").isNotNull())
    nodes = (blog.authors.select(F.col("author_id").alias("id"))
             .unionByName(posts.select(F.col("blogger_id").alias("id"))).distinct())
    node_text = nodes.select(F.col("id").cast("string").alias("_text"), F.col("id").alias("src"))
    comments = blog.current_comments("post_id", "author").select("post_id", "author")
    edges = (comments.join(node_text, comments["author"] == F.col("_text"))
             .join(posts, "post_id")
             .where(F.col("src") != F.col("blogger_id"))
             .groupBy("src", F.col("blogger_id").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return nodes, edges


def blogger_influence_rank(spark: SparkSession, data_dir: str,
                           damping: float = 0.85) -> DataFrame:
    """Random-walk rank of authors over who comments on whose posts."""
    nodes, edges = influence_graph(Blog(spark, data_dir))
    ranks = page_rank(nodes, edges, damping=damping)
    return ranks.select(F.col("id").alias("author_id"), "rank")
