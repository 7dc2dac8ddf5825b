"""Analytical jobs over posts, comments and authors.

Each job takes a Spark session and the folder holding the exports and returns
a lazy DataFrame.  Each has a ``*_SQL`` constant stating the same result in
plain SQL over the exports, used by the tests as an independent check.

Scale notes.  Comments are the large table and one post may hold a third of
them, so per-post work uses aggregates that combine map-side (counts, sums,
min/max of structs) and top-k per post uses a ranking window with a row
limit, which Spark pre-filters per task before the shuffle.  Posts and author
lists join comments by broadcast or shuffle as adaptive execution finds their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.functions import dates, numbers
from blogmart.functions.text import commenter, name_key, strip_white
from blogmart.operators.quantiles import exact_medians
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog, ranked
from blogmart.session import shared_root


def top_bloggers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k author records with the highest numeric meibi, then meibx."""
    authors = Blog(spark, data_dir).authors
    keyed = authors.select("author_id", "author", "meibi", "meibx",
                           numbers.score_value(F.col("meibi")).alias("_mi"),
                           numbers.score_value(F.col("meibx")).alias("_mx"))
    order = [F.col("_mi").desc_nulls_last(), F.col("_mx").desc_nulls_last(),
             F.col("author_id").asc(), F.col("author").asc_nulls_last()]
    top = ranked(keyed, order, k)
    return top.select("rank", F.col("author_id").cast("string").alias("author_id"),
                      "author", "meibi", "meibx")


TOP_BLOGGERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mi DESC NULLS LAST, mx DESC NULLS LAST, author_id,
                               author NULLS LAST) AS INTEGER) AS rank,
       CAST(author_id AS VARCHAR) AS author_id, author, meibi, meibx
FROM (SELECT *, TRY_CAST(trim(meibi) AS DECIMAL(38,10)) AS mi,
             TRY_CAST(trim(meibx) AS DECIMAL(38,10)) AS mx FROM blog_authors)
ORDER BY rank LIMIT 10
"""


def most_discussed_posts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k posts with the most distinct comments, with their current title."""
    blog = Blog(spark, data_dir)
    per_post = (blog.comments.select("post_id", "comment_id").where(F.col("post_id").isNotNull())
                .dropDuplicates(["post_id", "comment_id"])
                .groupBy("post_id").agg(F.count(F.lit(1)).alias("n_comments")))
    posts = blog.current_posts("title").select("post_id", "title")
    joined = per_post.join(posts, "post_id")
    top = ranked(joined, [F.col("n_comments").desc(), F.col("post_id").asc()], k)
    return top.select("rank", "post_id", "title", "n_comments")


MOST_DISCUSSED_POSTS_SQL = f"""
WITH {q.CURRENT_POSTS},
n AS (SELECT post_id, count(DISTINCT comment_id) AS n FROM blog_comments GROUP BY post_id)
SELECT CAST(row_number() OVER (ORDER BY n.n DESC, p.post_id) AS INTEGER) AS rank,
       p.post_id, p.title, CAST(n.n AS BIGINT) AS n_comments
FROM current_posts p JOIN n ON n.post_id = p.post_id
ORDER BY rank LIMIT 20
"""


def top_commenters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k named commenters with the most comments."""
    cur = Blog(spark, data_dir).current_comments("post_id", "author")
    named = cur.withColumn("commenter", commenter(F.col("author"))).where(
        F.col("commenter").isNotNull())
    per = named.groupBy("commenter").agg(F.count(F.lit(1)).alias("n_comments"),
                                         F.count_distinct("post_id").alias("n_posts"))
    top = ranked(per, [F.col("n_comments").desc(), F.col("commenter").asc()], k)
    return top.select("rank", "commenter", "n_comments", "n_posts")


TOP_COMMENTERS_SQL = f"""
WITH {q.CURRENT_COMMENTS},
c AS (SELECT {q.commenter_expr('author')} AS commenter, comment_id, post_id FROM current_comments),
a AS (SELECT commenter, count(*) AS n_comments, count(DISTINCT post_id) AS n_posts
      FROM c WHERE commenter IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_comments DESC, commenter) AS INTEGER) AS rank,
       commenter, CAST(n_comments AS BIGINT) AS n_comments, CAST(n_posts AS BIGINT) AS n_posts
FROM a ORDER BY rank LIMIT 20
"""


def top_voted_comments_per_post(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each post's k highest-voted current comments."""
    cur = Blog(spark, data_dir).current_comments("post_id", "vote")
    voted = (cur.select("post_id", "comment_id", numbers.vote_value(F.col("vote")).alias("vote"))
             .where(F.col("post_id").isNotNull() & F.col("vote").isNotNull()))
    w = Window.partitionBy("post_id").orderBy(F.col("vote").desc(), F.col("comment_id").asc())
    top = voted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("post_id", F.col("rank").cast("int").alias("rank"), "comment_id", "vote")


TOP_VOTED_COMMENTS_PER_POST_SQL = f"""
WITH {q.CURRENT_COMMENTS},
v AS (SELECT post_id, comment_id,
             CASE WHEN regexp_full_match(vote, '[+-]?\\d+') THEN TRY_CAST(vote AS BIGINT) END AS vote
      FROM current_comments WHERE post_id IS NOT NULL)
SELECT post_id, CAST(rank AS INTEGER) AS rank, comment_id, vote FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY vote DESC, comment_id) AS rank
  FROM v WHERE vote IS NOT NULL) WHERE rank <= 3
"""


def first_comment_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's earliest current comment by the comment's own time."""
    cur = Blog(spark, data_dir).current_comments("post_id", "date", "author")
    timed = (cur.withColumn("comment_time", dates.blog_time(F.col("date")))
             .where(F.col("post_id").isNotNull() & F.col("comment_time").isNotNull()))
    first = timed.groupBy("post_id").agg(
        F.min(F.struct("comment_time", "comment_id", "author")).alias("f"))
    return first.select("post_id", "f.comment_id", "f.comment_time", "f.author")


FIRST_COMMENT_PER_POST_SQL = f"""
WITH {q.CURRENT_COMMENTS},
t AS (SELECT post_id, comment_id, {q.time_expr('date')} AS comment_time, author
      FROM current_comments WHERE post_id IS NOT NULL)
SELECT post_id, comment_id, comment_time, author FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY comment_time, comment_id) AS rn
  FROM t WHERE comment_time IS NOT NULL) WHERE rn = 1
"""


def comment_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared and retrieved comment counts of each post against comments present."""
    blog = Blog(spark, data_dir)
    posts = blog.current_posts("number_of_comments", "number_of_retrieved_comments").select(
        "post_id", numbers.declared_count(F.col("number_of_comments")).alias("declared"),
        numbers.plain_count(F.col("number_of_retrieved_comments")).alias("retrieved"))
    actual = (blog.comments.select("post_id", "comment_id").where(F.col("post_id").isNotNull())
              .dropDuplicates(["post_id", "comment_id"])
              .groupBy("post_id").agg(F.count(F.lit(1)).alias("actual")))
    out = posts.join(actual, "post_id", "left").withColumn(
        "actual", F.coalesce("actual", F.lit(0)).cast("bigint"))
    return out.select("post_id", "declared", "retrieved", "actual",
                      (F.col("retrieved") - F.col("actual")).alias("missing"))


COMMENT_COUNT_RECONCILIATION_SQL = f"""
WITH {q.CURRENT_POSTS},
a AS (SELECT post_id, count(DISTINCT comment_id) AS n FROM blog_comments GROUP BY 1)
SELECT p.post_id,
       CASE WHEN regexp_full_match(number_of_comments, '\\d+|\\d{{1,3}}(,\\d{{3}})+')
            THEN TRY_CAST(replace(number_of_comments, ',', '') AS BIGINT) END AS declared,
       CASE WHEN regexp_full_match(number_of_retrieved_comments, '\\d+')
            THEN TRY_CAST(number_of_retrieved_comments AS BIGINT) END AS retrieved,
       CAST(coalesce(a.n, 0) AS BIGINT) AS actual,
       CASE WHEN regexp_full_match(number_of_retrieved_comments, '\\d+')
            THEN TRY_CAST(number_of_retrieved_comments AS BIGINT) END - coalesce(a.n, 0) AS missing
FROM current_posts p LEFT JOIN a ON a.post_id = p.post_id
"""


def _post_ids(blog: Blog) -> DataFrame:
    return blog.posts.select(F.col("post_id").alias("_known_post")).distinct()


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current comments whose post is missing or unknown."""
    blog = Blog(spark, data_dir)
    cur = blog.current_comments("post_id").select("comment_id", "post_id")
    known = _post_ids(blog)
    joined = cur.join(known, cur["post_id"] == known["_known_post"], "left")
    reason = (F.when(F.col("post_id").isNull(), F.lit("null_post"))
              .when(F.col("_known_post").isNull(), F.lit("unknown_post")))
    return joined.select("comment_id", "post_id", reason.alias("reason")).where(
        F.col("reason").isNotNull())


ORPHAN_COMMENTS_SQL = f"""
WITH {q.CURRENT_COMMENTS}
SELECT comment_id, post_id,
       CASE WHEN post_id IS NULL THEN 'null_post' ELSE 'unknown_post' END AS reason
FROM current_comments
WHERE post_id IS NULL OR post_id NOT IN (SELECT post_id FROM blog_posts)
"""


def unmatched_comment_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment author fields that match no author id, grouped and explained."""
    blog = Blog(spark, data_dir)
    ids = blog.authors.select(F.col("author_id").cast("string").alias("_id")).distinct()
    names = blog.authors.select(F.lower(strip_white(F.col("author"))).alias("_name")).where(
        F.col("_name").isNotNull()).distinct()
    comments = blog.comments.select("author")
    unmatched = comments.join(ids, comments["author"] == F.col("_id"),
                              "left_anti")
    groups = unmatched.groupBy(F.col("author").alias("author_text")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    norm = F.lower(strip_white(F.col("author_text")))
    digits = F.col("author_text").rlike(r"^\d+\z")
    padded_value = F.when(digits & F.col("author_text").startswith("0"),
                          F.regexp_replace("author_text", "^0+(?=.)", ""))
    g = (groups.withColumn("_norm", norm).withColumn("_unpadded", padded_value)
         .join(ids.withColumnRenamed("_id", "_pid"),
               F.col("_unpadded") == F.col("_pid"), "left")
         .join(names, F.lower(strip_white(F.col("author_text"))) == F.col(
             "_name"), "left"))
    category = (F.when(F.col("author_text").isNull(), F.lit("null"))
                .when(F.col("_norm").isin("anonymous", "guest"), F.lit("anonymous"))
                .when(F.col("_pid").isNotNull(), F.lit("padded_id"))
                .when(F.col("_name").isNotNull(), F.lit("name"))
                .when(digits, F.lit("unknown_id"))
                .otherwise(F.lit("other")))
    return g.select("author_text", category.alias("category"), "n_rows")


UNMATCHED_COMMENT_AUTHORS_SQL = """
WITH ids AS (SELECT DISTINCT CAST(author_id AS VARCHAR) AS id FROM blog_authors),
names AS (SELECT DISTINCT lower(regexp_replace(author, '^\\s+|\\s+$', '', 'g')) AS name
          FROM blog_authors WHERE author IS NOT NULL),
g AS (SELECT author AS author_text, count(*) AS n FROM blog_comments
      WHERE author IS NULL OR author NOT IN (SELECT id FROM ids) GROUP BY 1)
SELECT author_text,
  CASE WHEN author_text IS NULL THEN 'null'
       WHEN lower(regexp_replace(author_text, '^\\s+|\\s+$', '', 'g')) IN ('anonymous', 'guest')
         THEN 'anonymous'
       WHEN regexp_full_match(author_text, '0\\d*')
            AND CAST(TRY_CAST(author_text AS HUGEINT) AS VARCHAR) IN (SELECT id FROM ids)
         THEN 'padded_id'
       WHEN lower(regexp_replace(author_text, '^\\s+|\\s+$', '', 'g')) IN (SELECT name FROM names)
         THEN 'name'
       WHEN regexp_full_match(author_text, '\\d+') THEN 'unknown_id'
       ELSE 'other' END AS category,
  CAST(n AS BIGINT) AS n_rows
FROM g
"""


def posts_without_blogger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts whose blogger is missing or unknown to the author export."""
    blog = Blog(spark, data_dir)
    posts = blog.current_posts("blogger_id", "blogger_name").select(
        "post_id", "blogger_id", "blogger_name")
    ids = blog.authors.select(F.col("author_id").alias("_aid")).distinct()
    joined = posts.join(ids, F.col("blogger_id") == F.col("_aid"), "left")
    reason = (F.when(F.col("blogger_id").isNull(), F.lit("null_blogger"))
              .when(F.col("_aid").isNull(), F.lit("unknown_blogger")))
    return joined.select("post_id", "blogger_id", "blogger_name", reason.alias("reason")).where(
        F.col("reason").isNotNull())


POSTS_WITHOUT_BLOGGER_SQL = f"""
WITH {q.CURRENT_POSTS}
SELECT post_id, blogger_id, blogger_name,
       CASE WHEN blogger_id IS NULL THEN 'null_blogger' ELSE 'unknown_blogger' END AS reason
FROM current_posts
WHERE blogger_id IS NULL OR blogger_id NOT IN (SELECT author_id FROM blog_authors)
"""


def blogger_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose shown blogger name matches none of the author names of that id."""
    blog = Blog(spark, data_dir)
    posts = (blog.current_posts("blogger_id", "blogger_name")
             .where(F.col("blogger_name").isNotNull() & F.col("blogger_id").isNotNull())
             .select("post_id", "blogger_id", "blogger_name"))
    names = blog.authors.select(F.col("author_id").alias("blogger_id"),
                                name_key(F.col("author")).alias("_name"))
    known_ids = names.select("blogger_id").distinct()
    matched = names.where(F.col("_name").isNotNull()).distinct()
    candidates = posts.join(known_ids, "blogger_id", "left_semi")
    conflicts = candidates.join(
        matched,
        (candidates["blogger_id"] == matched["blogger_id"])
        & (name_key(candidates["blogger_name"]) == matched["_name"]), "left_anti")
    return conflicts.groupBy("blogger_id", "blogger_name").agg(
        F.count(F.lit(1)).alias("n_posts"))


BLOGGER_NAME_CONFLICTS_SQL = f"""
WITH {q.CURRENT_POSTS},
names AS (SELECT author_id, lower(regexp_replace(regexp_replace(author, '^\\s+|\\s+$', '', 'g'),
                                                 '\\s+', ' ', 'g')) AS name FROM blog_authors)
SELECT blogger_id, blogger_name, CAST(count(*) AS BIGINT) AS n_posts
FROM current_posts p
WHERE blogger_name IS NOT NULL AND blogger_id IN (SELECT author_id FROM blog_authors)
  AND NOT EXISTS (SELECT 1 FROM names n WHERE n.author_id = p.blogger_id AND n.name =
      lower(regexp_replace(regexp_replace(p.blogger_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')))
GROUP BY 1, 2
"""


def duplicate_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment rows delivered more than once with every column equal."""
    comments = Blog(spark, data_dir).comments
    groups = comments.groupBy(*comments.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2).select("comment_id", "ingested_at", "n_copies")


DUPLICATE_COMMENT_ROWS_SQL = """
SELECT comment_id, ingested_at, CAST(count(*) AS BIGINT) AS n_copies
FROM blog_comments GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING count(*) >= 2
""".replace("ALL_COLUMNS_PLACEHOLDER",
            "comment_id, post_id, content, author, date, vote, ingested_at")


def conflicting_comment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments delivered in several versions and what changed from first to last."""
    comments = Blog(spark, data_dir).comments
    per = comments.groupBy("comment_id").agg(
        F.count_distinct("ingested_at").alias("n_versions"),
        F.min(F.struct("ingested_at", "content", "vote", "post_id")).alias("first"),
        F.max(F.struct("ingested_at", "content", "vote", "post_id")).alias("last"))
    multi = per.where(F.col("n_versions") >= 2)

    def changed(field: str):
        return ~F.col(f"first.{field}").eqNullSafe(F.col(f"last.{field}"))
    return multi.select("comment_id", "n_versions",
                        F.col("first.ingested_at").alias("first_ingested_at"),
                        F.col("last.ingested_at").alias("last_ingested_at"),
                        changed("content").alias("content_changed"),
                        changed("vote").alias("vote_changed"),
                        changed("post_id").alias("post_changed"))


CONFLICTING_COMMENT_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT comment_id, ingested_at, content, vote, post_id FROM blog_comments),
r AS (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at) AS a,
             row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) AS b,
             count(*) OVER (PARTITION BY comment_id) AS n FROM v)
SELECT f.comment_id, CAST(f.n AS BIGINT) AS n_versions, f.ingested_at AS first_ingested_at,
       l.ingested_at AS last_ingested_at,
       f.content IS DISTINCT FROM l.content AS content_changed,
       f.vote IS DISTINCT FROM l.vote AS vote_changed,
       f.post_id IS DISTINCT FROM l.post_id AS post_changed
FROM r f JOIN r l ON l.comment_id = f.comment_id AND l.b = 1
WHERE f.a = 1 AND f.n >= 2
"""


def comment_date_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current comment's date text as a UTC time, with the shape it was written in."""
    cur = Blog(spark, data_dir).current_comments("date")
    return cur.select("comment_id", F.col("date").alias("date_text"),
                      dates.blog_time(F.col("date")).alias("comment_time"),
                      dates.blog_time_format(F.col("date")).alias("date_format"))


COMMENT_DATE_NORMALIZATION_SQL = f"""
WITH {q.CURRENT_COMMENTS}
SELECT comment_id, date AS date_text, {q.time_expr('date')} AS comment_time,
  CASE WHEN {q.time_expr('date')} IS NULL THEN NULL
       WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} .*') THEN 'space'
       WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T.*') THEN 'iso'
       ELSE 'us' END AS date_format
FROM current_comments
"""


def _comment_delays(blog: Blog) -> DataFrame:
    posts = blog.current_posts("blogger_id", "date").select(
        "post_id", "blogger_id", dates.blog_time(F.col("date")).alias("post_time")).where(
        F.col("post_time").isNotNull())
    comments = blog.current_comments("post_id", "date").select(
        "comment_id", "post_id", dates.blog_time(F.col("date")).alias("comment_time")).where(
        F.col("comment_time").isNotNull())
    joined = comments.join(posts, "post_id")
    return joined.select("blogger_id", (dates.epoch_seconds(F.col("comment_time"))
                                        - dates.epoch_seconds(F.col("post_time")))
                         .cast("double").alias("delay_s"))


def comment_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blogger: fewest, median and most seconds from post to comment.

    The delays feed three aggregations (counts and extremes, then the two
    histogram passes of the exact median), so they are computed once and
    checkpointed into the shared folder (two numbers per comment).
    """
    shared_root(spark)
    delays = _comment_delays(Blog(spark, data_dir)).checkpoint()
    basic = delays.groupBy("blogger_id").agg(
        F.count(F.lit(1)).alias("n_comments"), F.min("delay_s").alias("min_delay_s"),
        F.max("delay_s").alias("max_delay_s"))
    medians = exact_medians(delays, "blogger_id", "delay_s", "median_delay_s")
    out = basic.join(medians, F.col("blogger_id").eqNullSafe(F.col("_group")), "left")
    return out.select("blogger_id", "n_comments", "min_delay_s", "median_delay_s", "max_delay_s")


COMMENT_DELAYS_SQL = f"""
{q.CURRENT_COMMENTS}, {q.CURRENT_POSTS},
delays AS (
  SELECT p.blogger_id,
         CAST(epoch({q.time_expr('c.date')}) - epoch({q.time_expr('p.date')}) AS DOUBLE) AS delay_s
  FROM current_comments c JOIN current_posts p ON p.post_id = c.post_id
  WHERE {q.time_expr('c.date')} IS NOT NULL AND {q.time_expr('p.date')} IS NOT NULL)"""

COMMENT_DELAY_STATS_SQL = f"""
WITH {COMMENT_DELAYS_SQL}
SELECT blogger_id, CAST(count(*) AS BIGINT) AS n_comments, min(delay_s) AS min_delay_s,
       median(delay_s) AS median_delay_s, max(delay_s) AS max_delay_s
FROM delays GROUP BY blogger_id
"""


def monthly_blogger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blogger and month of publication: posts, comments and commenters reached."""
    blog = Blog(spark, data_dir)
    posts = (blog.current_posts("blogger_id", "date")
             .select("post_id", "blogger_id",
                     dates.utc_month(dates.blog_wall_time(F.col("date"))).alias("month"))
             .where(F.col("month").isNotNull()))
    n_posts = posts.groupBy("blogger_id", "month").agg(F.count(F.lit(1)).alias("n_posts"))
    comments = blog.current_comments("post_id", "author").select(
        "comment_id", "post_id", commenter(F.col("author")).alias("commenter"))
    joined = comments.join(posts, "post_id")
    reach = joined.groupBy("blogger_id", "month").agg(
        F.count(F.lit(1)).alias("n_comments"), F.count_distinct("commenter").alias("n_commenters"))
    cond = n_posts["blogger_id"].eqNullSafe(reach["blogger_id"]) & (
        n_posts["month"] == reach["month"])
    out = n_posts.join(reach, cond, "left")
    return out.select(n_posts["blogger_id"], n_posts["month"], "n_posts",
                      F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
                      F.coalesce("n_commenters", F.lit(0)).cast("bigint").alias("n_commenters"))


MONTHLY_BLOGGER_ACTIVITY_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.CURRENT_POSTS},
p AS (SELECT post_id, blogger_id, strftime({q.time_expr('date')}, '%Y-%m') AS month
      FROM current_posts WHERE {q.time_expr('date')} IS NOT NULL),
np AS (SELECT blogger_id, month, count(*) AS n_posts FROM p GROUP BY 1, 2),
r AS (SELECT p.blogger_id, p.month, count(*) AS n_comments,
             count(DISTINCT {q.commenter_expr('c.author')}) AS n_commenters
      FROM current_comments c JOIN p ON p.post_id = c.post_id GROUP BY 1, 2)
SELECT np.blogger_id, np.month, CAST(np.n_posts AS BIGINT) AS n_posts,
       CAST(coalesce(r.n_comments, 0) AS BIGINT) AS n_comments,
       CAST(coalesce(r.n_commenters, 0) AS BIGINT) AS n_commenters
FROM np LEFT JOIN r ON r.blogger_id IS NOT DISTINCT FROM np.blogger_id AND r.month = np.month
"""


def vote_summary_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: comments, readable votes with their sum and mean, unreadable votes."""
    cur = Blog(spark, data_dir).current_comments("post_id", "vote").where(
        F.col("post_id").isNotNull())
    v = numbers.vote_value(F.col("vote"))
    out = cur.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_comments"), F.count(v).alias("n_voted"),
        F.sum(v).alias("vote_sum"), F.avg(v).alias("vote_avg"),
        F.count_if(F.col("vote").isNotNull() & v.isNull()).alias("n_unparseable"))
    return out


VOTE_SUMMARY_PER_POST_SQL = f"""
WITH {q.CURRENT_COMMENTS},
v AS (SELECT post_id, vote,
             CASE WHEN regexp_full_match(vote, '[+-]?\\d+') THEN TRY_CAST(vote AS BIGINT) END AS v
      FROM current_comments WHERE post_id IS NOT NULL)
SELECT post_id, CAST(count(*) AS BIGINT) AS n_comments, CAST(count(v) AS BIGINT) AS n_voted,
       CAST(sum(v) AS BIGINT) AS vote_sum, avg(v) AS vote_avg,
       CAST(count(*) FILTER (WHERE vote IS NOT NULL AND v IS NULL) AS BIGINT) AS n_unparseable
FROM v GROUP BY post_id
"""


def hourly_comment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment counts per UTC weekday (1 = Monday) and hour."""
    cur = Blog(spark, data_dir).current_comments("date")
    wall = dates.blog_wall_time(F.col("date"))
    timed = cur.select((F.weekday(wall) + 1).cast("int").alias("weekday"),
                       F.hour(wall).cast("int").alias("hour")).where(F.col("hour").isNotNull())
    return timed.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n_comments"))


HOURLY_COMMENT_ACTIVITY_SQL = f"""
WITH {q.CURRENT_COMMENTS},
t AS (SELECT {q.time_expr('date')} AS ts FROM current_comments)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_comments
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def new_commenters_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active commenters, first-time commenters and returning ones."""
    cur = Blog(spark, data_dir).current_comments("author", "date")
    active = (cur.select(commenter(F.col("author")).alias("commenter"),
                         dates.utc_month(dates.blog_wall_time(F.col("date"))).alias("month"))
              .where(F.col("commenter").isNotNull() & F.col("month").isNotNull())
              .distinct())
    first = active.groupBy("commenter").agg(F.min("month").alias("first_month"))
    marked = active.join(first, "commenter")
    out = marked.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count_if(F.col("month") == F.col("first_month")).alias("n_new"))
    return out.withColumn("n_returning", F.col("n_active") - F.col("n_new"))


NEW_COMMENTERS_PER_MONTH_SQL = f"""
WITH {q.CURRENT_COMMENTS},
a AS (SELECT DISTINCT {q.commenter_expr('author')} AS commenter,
             strftime({q.time_expr('date')}, '%Y-%m') AS month FROM current_comments),
b AS (SELECT * FROM a WHERE commenter IS NOT NULL AND month IS NOT NULL),
f AS (SELECT commenter, min(month) AS first_month FROM b GROUP BY 1)
SELECT month, CAST(count(*) AS BIGINT) AS n_active,
       CAST(count(*) FILTER (WHERE month = first_month) AS BIGINT) AS n_new,
       CAST(count(*) - count(*) FILTER (WHERE month = first_month) AS BIGINT) AS n_returning
FROM b JOIN f USING (commenter) GROUP BY month
"""


def commenter_blogger_affinity(spark: SparkSession, data_dir: str,
                               min_comments: int = 3) -> DataFrame:
    """Registered authors who comment at least three times on another blogger's posts."""
    blog = Blog(spark, data_dir)
    ids = blog.authors.select(F.col("author_id").cast("string").alias("_id"),
                              F.col("author_id").alias("commenter_id")).distinct()
    comments = blog.current_comments("post_id", "author").select("comment_id", "post_id", "author")
    posts = blog.current_posts("blogger_id").select("post_id", "blogger_id").where(
        F.col("blogger_id").isNotNull())
    joined = (comments.join(ids, comments["author"] == F.col("_id"))
              .join(posts, "post_id")
              .where(F.col("commenter_id") != F.col("blogger_id")))
    pairs = joined.groupBy("commenter_id", "blogger_id").agg(
        F.count_distinct("comment_id").alias("n_comments"))
    return pairs.where(F.col("n_comments") >= min_comments)


COMMENTER_BLOGGER_AFFINITY_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.CURRENT_POSTS}
SELECT a.author_id AS commenter_id, p.blogger_id, CAST(count(DISTINCT c.comment_id) AS BIGINT)
       AS n_comments
FROM current_comments c
JOIN (SELECT DISTINCT author_id FROM blog_authors) a ON CAST(a.author_id AS VARCHAR) = c.author
JOIN current_posts p ON p.post_id = c.post_id
WHERE p.blogger_id IS NOT NULL AND p.blogger_id <> a.author_id
GROUP BY 1, 2 HAVING count(DISTINCT c.comment_id) >= 3
"""


def post_url_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current post's link: well formed, its host, and whether its dated path matches."""
    posts = Blog(spark, data_dir).current_posts("url", "date")
    u = strip_white(F.col("url"))
    host_raw = F.regexp_extract(u, r"^https?://([^/]*)", 1)
    valid = (u.isNotNull() & u.rlike(r"^https?://") & (host_raw != "") & ~u.rlike(r"\s"))
    path_date = F.regexp_extract(u, r"^https?://[^/]*/(\d{4})/(\d{2})/(\d{2})/", 0)
    y = F.regexp_extract(u, r"^https?://[^/]*/(\d{4})/(\d{2})/(\d{2})/", 1)
    mo = F.regexp_extract(u, r"^https?://[^/]*/(\d{4})/(\d{2})/(\d{2})/", 2)
    d = F.regexp_extract(u, r"^https?://[^/]*/(\d{4})/(\d{2})/(\d{2})/", 3)
    url_date = F.when(path_date != "", F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date"))
    post_date = F.to_date(dates.blog_wall_time(F.col("date")))
    matches = F.when(valid & (path_date != "") & post_date.isNotNull(),
                     F.coalesce(url_date == post_date, F.lit(False)))
    return posts.select("post_id", valid.alias("is_valid"),
                        F.when(valid, F.lower(host_raw)).alias("host"),
                        matches.alias("date_matches"))


POST_URL_CHECK_SQL = f"""
WITH {q.CURRENT_POSTS},
u AS (SELECT post_id, regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS u,
             CAST({q.time_expr('date')} AS DATE) AS d FROM current_posts),
v AS (SELECT post_id, u, d, regexp_extract(u, '^https?://([^/]*)', 1) AS host,
             coalesce(u IS NOT NULL AND regexp_matches(u, '^https?://')
                      AND regexp_extract(u, '^https?://([^/]*)', 1) <> ''
                      AND NOT regexp_matches(u, '\\s'), FALSE) AS ok,
             regexp_extract(u, '^https?://[^/]*/(\\d{{4}}/\\d{{2}}/\\d{{2}})/', 1) AS pd FROM u)
SELECT post_id, ok AS is_valid, CASE WHEN ok THEN lower(host) END AS host,
       CASE WHEN ok AND pd <> '' AND d IS NOT NULL
            THEN coalesce(TRY_CAST(replace(pd, '/', '-') AS DATE) = d, FALSE) END AS date_matches
FROM v
"""
