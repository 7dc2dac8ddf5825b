"""Jobs about the sentiment of comments.

All of them label current comments (latest version per comment_id) with the
lexicon rules of ``blogmart.operators.sentiment``, which run as native column
expressions on the rows as read; only scores, labels and ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.functions import dates
from blogmart.functions.text import commenter, sentiment_tokens
from blogmart.operators import sentiment
from blogmart.operators.custom_scorer import apply_scorer
from blogmart.operators.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from blogmart.operators.versions import current_comments
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog
from blogmart.plans.star import comment_review_table

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def label_counts(label: str = "label") -> list:
    return [F.count_if(F.col(label) == POSITIVE).alias("n_positive"),
            F.count_if(F.col(label) == NEGATIVE).alias("n_negative"),
            F.count_if(F.col(label) == NEUTRAL).alias("n_neutral")]


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every comment in its latest version."""
    return Blog(spark, data_dir).labelled_comments().select("comment_id", "score", "label")


SENTIMENT_SCORE_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.sentiment_ctes('current_comments')}
SELECT c.comment_id, s.score, s.label
FROM current_comments c LEFT JOIN text_sentiment s ON s.t = lower(c.content)
"""


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts per label for every post with comment_review rows, with its title."""
    blog = Blog(spark, data_dir)
    review = comment_review_table(blog.comments, blog.authors, blog.model)
    per_post = review.groupBy("post_id").agg(
        *label_counts("sentiment"), F.count(F.lit(1)).alias("n_reviews"))
    titles = blog.current_posts("title").select(
        F.col("post_id").cast("string").alias("post_id"), "title")
    out = per_post.join(titles, "post_id", "left")
    return out.select("post_id", "title", "n_positive", "n_negative", "n_neutral", "n_reviews")


COMMENT_REVIEW_SQL = f"""
WITH {q.sentiment_ctes('blog_comments')}
SELECT CAST(a.author_id AS VARCHAR) AS author_id, a.author AS author,
       CAST(c.post_id AS VARCHAR) AS post_id, CAST(c.comment_id AS VARCHAR) AS comment_id,
       c.date AS date, lower(c.content) AS content, s.label AS sentiment
FROM blog_comments c
JOIN blog_authors a ON CAST(a.author_id AS VARCHAR) = c.author
JOIN text_sentiment s ON s.t = lower(c.content)
WHERE c.author IS NOT NULL AND c.content IS NOT NULL
"""

POST_SENTIMENT_SQL = f"""
WITH review AS ({COMMENT_REVIEW_SQL}), {q.CURRENT_POSTS}
SELECT r.post_id, p.title,
       CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS BIGINT) AS n_neutral,
       CAST(count(*) AS BIGINT) AS n_reviews
FROM review r LEFT JOIN current_posts p ON CAST(p.post_id AS VARCHAR) = r.post_id
GROUP BY r.post_id, p.title
"""


def _comments_on_current_posts(blog: Blog, *post_cols: str) -> DataFrame:
    posts = blog.current_posts(*post_cols).drop("ingested_at")
    scored = blog.scored_comments("post_id").drop("ingested_at")
    return scored.join(posts, "post_id")


def blogger_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blogger: posts commented on, comments and their labels."""
    joined = _comments_on_current_posts(Blog(spark, data_dir), "blogger_id")
    out = joined.groupBy("blogger_id").agg(
        F.count_distinct("post_id").alias("n_posts"), F.count(F.lit(1)).alias("n_comments"),
        *label_counts())
    return out.withColumn("positive_share", F.col("n_positive") / F.col("n_comments"))


BLOGGER_SENTIMENT_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.CURRENT_POSTS}, {q.sentiment_ctes('current_comments')},
j AS (SELECT c.comment_id, c.post_id, p.blogger_id, s.label
      FROM current_comments c JOIN current_posts p ON p.post_id = c.post_id
      JOIN text_sentiment s ON s.t = lower(c.content) WHERE c.content IS NOT NULL)
SELECT blogger_id, CAST(count(DISTINCT post_id) AS BIGINT) AS n_posts,
       CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(*) FILTER (WHERE label = 'POSITIVE') AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE label = 'NEGATIVE') AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE label = 'NEUTRAL') AS BIGINT) AS n_neutral,
       count(*) FILTER (WHERE label = 'POSITIVE') / count(*) AS positive_share
FROM j GROUP BY blogger_id
"""


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of comment time: label counts and mean score."""
    scored = Blog(spark, data_dir).scored_comments("date")
    day = F.to_date(dates.blog_wall_time(F.col("date")))
    out = (scored.withColumn("day", day).where(F.col("day").isNotNull())
           .groupBy("day").agg(F.count(F.lit(1)).alias("n_comments"), *label_counts(),
                               F.avg("score").alias("avg_score")))
    return out


DAILY_SENTIMENT_TREND_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.sentiment_ctes('current_comments')},
j AS (SELECT CAST({q.time_expr('c.date')} AS DATE) AS day, s.label, s.score
      FROM current_comments c JOIN text_sentiment s ON s.t = lower(c.content)
      WHERE c.content IS NOT NULL)
SELECT day, CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(*) FILTER (WHERE label = 'POSITIVE') AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE label = 'NEGATIVE') AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE label = 'NEUTRAL') AS BIGINT) AS n_neutral,
       avg(score) AS avg_score
FROM j WHERE day IS NOT NULL GROUP BY day
"""


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts per post, subtotals per blogger and a grand total."""
    joined = _comments_on_current_posts(Blog(spark, data_dir), "blogger_id")
    rolled = joined.rollup("blogger_id", "post_id").agg(
        F.grouping_id().alias("_gid"), *label_counts())
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("grouping_level"), "blogger_id", "post_id",
                         "n_positive", "n_negative", "n_neutral")


SENTIMENT_ROLLUP_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.CURRENT_POSTS}, {q.sentiment_ctes('current_comments')},
j AS (SELECT c.post_id, p.blogger_id, s.label
      FROM current_comments c JOIN current_posts p ON p.post_id = c.post_id
      JOIN text_sentiment s ON s.t = lower(c.content) WHERE c.content IS NOT NULL)
SELECT CAST(CASE grouping(blogger_id, post_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
         AS grouping_level, blogger_id, post_id,
       CAST(count(*) FILTER (WHERE label = 'POSITIVE') AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE label = 'NEGATIVE') AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE label = 'NEUTRAL') AS BIGINT) AS n_neutral
FROM j GROUP BY ROLLUP (blogger_id, post_id)
"""


def controversial_posts(spark: SparkSession, data_dir: str,
                        min_labelled: int = 20, min_share: float = 0.25) -> DataFrame:
    """Posts with many comments where both positive and negative hold a large share."""
    blog = Blog(spark, data_dir)
    counts = blog.scored_comments("post_id").groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("label") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("label") == NEGATIVE).alias("n_negative"))
    split = counts.where((F.col("n_labelled") >= min_labelled)
                         & (F.col("n_positive") >= min_share * F.col("n_labelled"))
                         & (F.col("n_negative") >= min_share * F.col("n_labelled")))
    posts = blog.current_posts("title").select("post_id", "title")
    out = split.join(posts, "post_id")
    return out.select("post_id", "title", "n_labelled", "n_positive", "n_negative",
                      (F.least("n_positive", "n_negative") / F.col("n_labelled"))
                      .alias("controversy"))


CONTROVERSIAL_POSTS_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.CURRENT_POSTS}, {q.sentiment_ctes('current_comments')},
c AS (SELECT c.post_id, count(*) AS n_labelled,
             count(*) FILTER (WHERE s.label = 'POSITIVE') AS n_positive,
             count(*) FILTER (WHERE s.label = 'NEGATIVE') AS n_negative
      FROM current_comments c JOIN text_sentiment s ON s.t = lower(c.content)
      WHERE c.content IS NOT NULL GROUP BY c.post_id)
SELECT p.post_id, p.title, CAST(n_labelled AS BIGINT) AS n_labelled,
       CAST(n_positive AS BIGINT) AS n_positive, CAST(n_negative AS BIGINT) AS n_negative,
       least(n_positive, n_negative) / n_labelled AS controversy
FROM c JOIN current_posts p ON p.post_id = c.post_id
WHERE n_labelled >= 20 AND n_positive >= 0.25 * n_labelled AND n_negative >= 0.25 * n_labelled
"""


def sampled_sentiment_shares(spark: SparkSession, data_dir: str,
                             fraction: float = SAMPLE_FRACTION,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Label shares estimated from an independent 1% sample of current comments.

    A seeded hash of the comment's id decides whether it is in the sample, so the
    sample is the same however the data is partitioned, and only sampled comments
    are scored and shuffled.
    """
    blog = Blog(spark, data_dir)
    draw = F.pmod(F.xxhash64("comment_id", F.lit(seed)), F.lit(1_000_000))
    sampled = blog.comments.where(draw < int(fraction * 1_000_000)).select(
        "comment_id", "ingested_at", "content")
    labelled = current_comments(
        sentiment.with_sentiment(sampled, "content", blog.model).drop("content"))
    counts = labelled.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_sampled"))
    total = F.sum("n_sampled").over(Window.partitionBy())
    return counts.select("label", "n_sampled", (F.col("n_sampled") / total).alias("share"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many comments hit the lexicon, and which lexicon entries never occur."""
    blog = Blog(spark, data_dir)
    in_lexicon = F.filter(sentiment_tokens(F.col("content")),
                          lambda t: blog.model.word(t)["valence"].isNotNull())
    hits = current_comments(blog.comments.select(
        "comment_id", "ingested_at", F.array_distinct(in_lexicon).alias("hits"))).where(
        F.col("hits").isNotNull())
    # One row per distinct hit, or one row with pos NULL for a comment without hits;
    # pos 0 or NULL marks each comment exactly once.
    rows = hits.select(F.posexplode_outer("hits").alias("pos", "token"))
    counts = rows.agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_comments"),
        F.count_if(F.col("pos") == 0).alias("n_with_hit"),
        F.count_distinct("token").alias("n_tokens_seen"))
    return counts.select(
        "n_comments", "n_with_hit", (F.col("n_with_hit") / F.col("n_comments")).alias("coverage"),
        "n_tokens_seen",
        (F.lit(len(blog.model.lexicon)) - F.col("n_tokens_seen")).cast("bigint").alias("n_tokens_unseen"))


LEXICON_COVERAGE_SQL = f"""
WITH {q.CURRENT_COMMENTS},
cc AS (SELECT comment_id, lower(content) AS t FROM current_comments WHERE content IS NOT NULL),
tok AS (SELECT comment_id, CASE WHEN length(core) < 2 THEN piece ELSE core END AS tok
        FROM (SELECT comment_id, piece,
                     regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core
              FROM (SELECT comment_id, unnest(list_filter(regexp_split_to_array(t, '\\s+'),
                                                          lambda x: x <> '')) AS piece FROM cc))),
hit AS (SELECT DISTINCT comment_id, tok FROM tok JOIN sentiment_lexicon l ON l.token = tok.tok)
SELECT CAST((SELECT count(*) FROM cc) AS BIGINT) AS n_comments,
       CAST((SELECT count(DISTINCT comment_id) FROM hit) AS BIGINT) AS n_with_hit,
       (SELECT count(DISTINCT comment_id) FROM hit) / (SELECT count(*) FROM cc) AS coverage,
       CAST((SELECT count(DISTINCT tok) FROM hit) AS BIGINT) AS n_tokens_seen,
       CAST((SELECT count(*) FROM sentiment_lexicon) - (SELECT count(DISTINCT tok) FROM hit)
            AS BIGINT) AS n_tokens_unseen
"""


def human_labels(labels: DataFrame) -> DataFrame:
    """Majority human label per comment; comments whose top labels tie are left out."""
    norm = labels.select("comment_id", F.upper(F.trim(F.col("label"))).alias("label"))
    votes = norm.groupBy("comment_id", "label").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("comment_id").agg(
        F.max(F.struct("n", "label")).alias("top"),
        F.max("n").alias("top_n"))
    ties = votes.join(best.select("comment_id", "top_n"), "comment_id").where(
        F.col("n") == F.col("top_n")).groupBy("comment_id").agg(F.count(F.lit(1)).alias("n_top"))
    return (best.join(ties, "comment_id").where(F.col("n_top") == 1)
            .select("comment_id", F.col("top.label").alias("human_label")))


HUMAN_LABELS_SQL = """human AS (
  SELECT comment_id, label AS human_label FROM (
    SELECT comment_id, label, n, max(n) OVER (PARTITION BY comment_id) AS top_n,
           count(*) FILTER (WHERE TRUE) OVER (PARTITION BY comment_id, n) AS n_same
    FROM (SELECT comment_id, upper(trim(label)) AS label, count(*) AS n
          FROM comment_labels GROUP BY 1, 2))
  WHERE n = top_n AND n_same = 1)"""


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of human majority labels against lexicon labels."""
    blog = Blog(spark, data_dir)
    computed = blog.scored_comments().select("comment_id", F.col("label").alias("computed_label"))
    joined = human_labels(blog.labels).join(computed, "comment_id")
    return joined.groupBy("human_label", "computed_label").agg(
        F.count(F.lit(1)).alias("n_comments"))


LEXICON_LABEL_AGREEMENT_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.sentiment_ctes('current_comments')}, {HUMAN_LABELS_SQL}
SELECT h.human_label, s.label AS computed_label, CAST(count(*) AS BIGINT) AS n_comments
FROM human h JOIN current_comments c ON c.comment_id = h.comment_id
JOIN text_sentiment s ON s.t = lower(c.content)
WHERE c.content IS NOT NULL
GROUP BY 1, 2
"""


def sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean comment score per blogger and month, with the change from the previous month."""
    blog = Blog(spark, data_dir)
    posts = blog.current_posts("blogger_id").where(F.col("blogger_id").isNotNull()).drop(
        "ingested_at")
    scored = blog.scored_comments("post_id", "date").drop("ingested_at")
    month = dates.utc_month(dates.blog_wall_time(F.col("date")))
    joined = (scored.withColumn("month", month).where(F.col("month").isNotNull())
              .join(posts, "post_id"))
    monthly = joined.groupBy("blogger_id", "month").agg(
        F.count(F.lit(1)).alias("n_comments"), F.avg("score").alias("avg_score"))
    # One row per blogger and month: the window holds a blogger's months only.
    prev = F.lag("avg_score").over(Window.partitionBy("blogger_id").orderBy("month"))
    return (monthly.withColumn("prev_avg_score", prev)
            .withColumn("change", F.col("avg_score") - F.col("prev_avg_score")))


SENTIMENT_DRIFT_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.CURRENT_POSTS}, {q.sentiment_ctes('current_comments')},
m AS (SELECT p.blogger_id, strftime({q.time_expr('c.date')}, '%Y-%m') AS month,
             CAST(count(*) AS BIGINT) AS n_comments, avg(s.score) AS avg_score
      FROM current_comments c JOIN current_posts p ON p.post_id = c.post_id
      JOIN text_sentiment s ON s.t = lower(c.content)
      WHERE c.content IS NOT NULL AND p.blogger_id IS NOT NULL
        AND {q.time_expr('c.date')} IS NOT NULL
      GROUP BY 1, 2)
SELECT blogger_id, month, n_comments, avg_score,
       lag(avg_score) OVER (PARTITION BY blogger_id ORDER BY month) AS prev_avg_score,
       avg_score - lag(avg_score) OVER (PARTITION BY blogger_id ORDER BY month) AS change
FROM m
"""


def blogger_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blogger: posts, comments drawn, distinct commenters, positive share."""
    blog = Blog(spark, data_dir)
    posts = blog.current_posts("blogger_id").where(F.col("blogger_id").isNotNull()).drop(
        "ingested_at")
    n_posts = posts.groupBy("blogger_id").agg(F.count(F.lit(1)).alias("n_posts"))
    labelled = blog.labelled_comments("post_id", "author").select(
        "post_id", "label", commenter(F.col("author")).alias("commenter"))
    joined = labelled.join(posts, "post_id")
    per = joined.groupBy("blogger_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("commenter").alias("n_commenters"),
        F.count_if(F.col("label") == POSITIVE).alias("_pos"),
        F.count("label").alias("_labelled"))
    out = n_posts.join(per, "blogger_id", "left")
    return out.select(
        "blogger_id", "n_posts",
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        (F.coalesce("n_comments", F.lit(0)) / F.col("n_posts")).alias("avg_comments_per_post"),
        F.coalesce("n_commenters", F.lit(0)).cast("bigint").alias("n_commenters"),
        F.when(F.col("_labelled") > 0, F.col("_pos") / F.col("_labelled")).alias("positive_share"))


BLOGGER_ENGAGEMENT_PROFILE_SQL = f"""
WITH {q.CURRENT_COMMENTS}, {q.CURRENT_POSTS}, {q.sentiment_ctes('current_comments')},
p AS (SELECT blogger_id, count(*) AS n_posts FROM current_posts WHERE blogger_id IS NOT NULL
      GROUP BY 1),
j AS (SELECT cp.blogger_id, c.comment_id, {q.commenter_expr('c.author')} AS commenter, s.label
      FROM current_comments c JOIN current_posts cp ON cp.post_id = c.post_id
      LEFT JOIN text_sentiment s ON s.t = lower(c.content)
      WHERE cp.blogger_id IS NOT NULL),
a AS (SELECT blogger_id, count(*) AS n_comments, count(DISTINCT commenter) AS n_commenters,
             count(*) FILTER (WHERE label = 'POSITIVE') AS pos, count(label) AS labelled
      FROM j GROUP BY 1)
SELECT p.blogger_id, CAST(p.n_posts AS BIGINT) AS n_posts,
       CAST(coalesce(a.n_comments, 0) AS BIGINT) AS n_comments,
       coalesce(a.n_comments, 0) / p.n_posts AS avg_comments_per_post,
       CAST(coalesce(a.n_commenters, 0) AS BIGINT) AS n_commenters,
       CASE WHEN a.labelled > 0 THEN a.pos / a.labelled END AS positive_share
FROM p LEFT JOIN a ON a.blogger_id = p.blogger_id
"""


def custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every comment text with a Python scorer built once per task.

    The scorer here is the plain-Python reading of the lexicon rules, built from
    the word lists on each executor; a second chained call labels it.
    """
    from blogmart.functions.plain_sentiment import LexiconScorer, label
    blog = Blog(spark, data_dir)
    lexicon, roles, rules = blog.model.lexicon, blog.model.roles, blog.model.rules
    scored = apply_scorer(blog.comments.select("comment_id", "content"), "content",
                          lambda: LexiconScorer(lexicon, roles, rules), "double", "score")
    return apply_scorer(scored, "score", lambda: (lambda v: label(v, rules)), "string", "label")
