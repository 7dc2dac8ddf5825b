"""Word statistics of comments and posts.

Tokens are the lower-cased text split on white space, with edge ASCII
punctuation stripped and empty pieces dropped.  Stop words come from the
``stop_words`` list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.functions import numbers
from blogmart.functions.text import word_tokens
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog, ranked

# Items that the frequent-item summary tracks; estimates exceed exact counts by at
# most 3.5 / TRACKED_TOKENS of all tokens.
TRACKED_TOKENS = 10_000
# A word is frequent from this share of all tokens on.
FREQUENT_SHARE = 0.0045


def _without_stop_words(blog: Blog, tokens: DataFrame) -> DataFrame:
    stops = blog.stop_words.select(F.col("word").alias("token"))
    return tokens.join(stops, "token", "left_anti")


def token_frequencies(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent non-stop-word tokens of current comments.

    Each comment gives a row per occurrence and a row per distinct token, so that
    one aggregation by token, combined before its shuffle, makes both counts.
    """
    blog = Blog(spark, data_dir)
    tokens = blog.current_comments("content").select(word_tokens(F.col("content")).alias("tokens"))

    def rows(array: Column, occurrences: int, comments: int) -> Column:
        return F.transform(array, lambda t: F.struct(
            t.alias("token"), F.lit(occurrences).alias("occurrences"), F.lit(comments).alias("comments")))
    counted = tokens.select(F.inline(F.concat(rows(F.col("tokens"), 1, 0),
                                              rows(F.array_distinct("tokens"), 0, 1))))
    per_token = _without_stop_words(blog, counted).groupBy("token").agg(
        F.sum("occurrences").alias("n_occurrences"), F.sum("comments").alias("n_comments"))
    top = ranked(per_token, [F.col("n_occurrences").desc(), F.col("token").asc()], k)
    return top.select("rank", "token", "n_occurrences", "n_comments")


TOKEN_FREQUENCIES_SQL = f"""
WITH {q.CURRENT_COMMENTS},
t AS (SELECT comment_id, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
      FROM (SELECT comment_id, unnest(list_filter(regexp_split_to_array(lower(content), '\\s+'),
                                                  lambda x: x <> '')) AS piece
            FROM current_comments WHERE content IS NOT NULL)),
f AS (SELECT token, count(*) AS n_occurrences, count(DISTINCT comment_id) AS n_comments
      FROM t WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words) GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, token) AS INTEGER) AS rank, token,
       CAST(n_occurrences AS BIGINT) AS n_occurrences, CAST(n_comments AS BIGINT) AS n_comments
FROM f ORDER BY rank LIMIT 100
"""


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of current comments that make up at least 0.45% of all tokens, with
    estimated counts, from one pass with a summary of fixed size."""
    blog = Blog(spark, data_dir)
    tokens = _without_stop_words(blog, blog.current_comments("content").select(
        F.explode(word_tokens(F.col("content"))).alias("token")))
    at_most = int(1 / FREQUENT_SHARE) + 1
    summary = tokens.agg(F.expr(f"approx_top_k(token, {at_most}, {TRACKED_TOKENS})").alias("top"),
                         F.count("token").alias("n_tokens"))
    return summary.select("n_tokens", F.inline("top")).where(
        F.col("count") >= FREQUENT_SHARE * F.col("n_tokens")).select(
        F.col("item").alias("token"), F.col("count").alias("est_occurrences"))


def post_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k words that set each post apart: frequent in the post, in few other posts.

    A word's score is its count in the post times ``ln(posts / posts with it)``.
    """
    blog = Blog(spark, data_dir)
    posts = blog.current_posts("content").where(F.col("content").isNotNull())
    plain = F.regexp_replace("content", "<[^>]*>", " ")
    words = _without_stop_words(blog, posts.select("post_id", F.explode(word_tokens(plain)).alias("token")))
    counts = words.groupBy("post_id", "token").agg(F.count(F.lit(1)).alias("n_occurrences"))
    posts_with = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    n_posts = posts.count()
    score = F.round(F.col("n_occurrences") * F.log(F.lit(n_posts) / F.col("df")), 6)
    scored = counts.join(posts_with, "token").withColumn("score", score).where(F.col("score") > 0)
    best = Window.partitionBy("post_id").orderBy(F.desc("score"), F.asc("token"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "post_id", "rank", "token", "n_occurrences", "score")


POST_KEYWORDS_SQL = f"""
WITH {q.CURRENT_POSTS},
p AS (SELECT post_id, lower(regexp_replace(content, '<[^>]*>', ' ', 'g')) AS t
      FROM current_posts WHERE content IS NOT NULL),
w AS (SELECT post_id, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
      FROM (SELECT post_id, unnest(regexp_split_to_array(t, '\\s+')) AS piece FROM p)),
c AS (SELECT post_id, token, count(*) AS n FROM w
      WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2),
s AS (SELECT post_id, token, n,
             round(n * ln((SELECT count(*) FROM p) / count(*) OVER (PARTITION BY token)), 6) AS score FROM c)
SELECT post_id, CAST(rank AS INTEGER) AS rank, token, n AS n_occurrences, score
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY score DESC, token) AS rank
      FROM s WHERE score > 0) WHERE rank <= 5
"""


def _post_word_counts(blog: Blog) -> DataFrame:
    posts = (blog.current_posts("blogger_id", "content")
             .where(F.col("blogger_id").isNotNull() & F.col("content").isNotNull())
             .select("post_id", "blogger_id", "content"))
    toks = posts.select("post_id", "blogger_id",
                                F.explode_outer(word_tokens(F.col("content"))).alias("token"))
    stops = blog.stop_words.select(F.col("word").alias("_stop"))
    marked = toks.join(stops, toks["token"] == stops["_stop"], "left")
    return marked.groupBy("post_id", "blogger_id").agg(
        F.count("token").alias("n_words"),
        F.count_if(F.col("token").isNotNull() & F.col("_stop").isNull()).alias("n_content_words"))


def word_count_from_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blogger: posts and mean words per post, with and without stop words."""
    counts = _post_word_counts(Blog(spark, data_dir))
    return counts.groupBy("blogger_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("n_words").alias("word_count_stopwords"),
        F.avg("n_content_words").alias("word_count_nostopwords"))


WORD_COUNT_FROM_POSTS_SQL = f"""
WITH {q.CURRENT_POSTS},
p AS (SELECT post_id, blogger_id, content FROM current_posts
      WHERE blogger_id IS NOT NULL AND content IS NOT NULL),
t AS (SELECT post_id, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
      FROM (SELECT post_id, unnest(list_filter(regexp_split_to_array(lower(content), '\\s+'),
                                               lambda x: x <> '')) AS piece FROM p)),
c AS (SELECT p.post_id, p.blogger_id,
             count(t.token) FILTER (WHERE t.token <> '') AS n_words,
             count(t.token) FILTER (WHERE t.token <> ''
                                    AND t.token NOT IN (SELECT word FROM stop_words)) AS n_content
      FROM p LEFT JOIN t ON t.post_id = p.post_id GROUP BY 1, 2)
SELECT blogger_id, CAST(count(*) AS BIGINT) AS n_posts, avg(n_words) AS word_count_stopwords,
       avg(n_content) AS word_count_nostopwords
FROM c GROUP BY blogger_id
"""


def current_author_records(authors: DataFrame, *keys: str) -> DataFrame:
    """One record per author_id (and ``keys``): the greatest ingested_at, ties broken by the
    record's text columns in code point order with NULLs last."""
    order = ["author", "meibi", "meibx", "word_count_stopwords", "word_count_nostopwords"]
    keys = ["author_id", *keys]
    # Negated epoch micros sort the latest first; each text column is preceded
    # by its NULL flag so NULLs sort last in the struct minimum.
    key = F.struct(F.negative(F.unix_micros("ingested_at")).alias("_t"),
                   *[item for c in order for item in (F.col(c).isNull().alias(f"_n_{c}"),
                                                      F.col(c).alias(f"_v_{c}"))])
    best = authors.groupBy(*keys).agg(
        F.min(F.struct(key.alias("k"), *[F.col(c) for c in authors.columns if c not in keys])).alias("r"))
    return best.select(*[F.col(c) if c in keys else F.col(f"r.{c}").alias(c) for c in authors.columns])


def word_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared word counts of each author against counts computed from their posts."""
    blog = Blog(spark, data_dir)
    authors = current_author_records(blog.authors).select(
        "author_id",
        numbers.decimal_text(F.col("word_count_stopwords")).alias("declared_stopwords"),
        numbers.decimal_text(F.col("word_count_nostopwords")).alias("declared_nostopwords"))
    computed = word_count_from_posts(spark, data_dir).select(
        F.col("blogger_id").alias("author_id"),
        F.col("word_count_stopwords").alias("computed_stopwords"),
        F.col("word_count_nostopwords").alias("computed_nostopwords"))
    out = authors.join(computed, "author_id", "left")
    return out.select("author_id", "declared_stopwords", "computed_stopwords",
                      "declared_nostopwords", "computed_nostopwords")


WORD_COUNT_COMPARISON_SQL = f"""
WITH wc AS ({WORD_COUNT_FROM_POSTS_SQL}),
a AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY ingested_at DESC,
               author NULLS LAST, meibi NULLS LAST, meibx NULLS LAST,
               word_count_stopwords NULLS LAST, word_count_nostopwords NULLS LAST) AS rn
        FROM blog_authors) WHERE rn = 1)
SELECT a.author_id,
  CASE WHEN regexp_full_match(trim(a.word_count_stopwords), '\\d+(\\.\\d+)?')
       THEN CAST(trim(a.word_count_stopwords) AS DOUBLE) END AS declared_stopwords,
  wc.word_count_stopwords AS computed_stopwords,
  CASE WHEN regexp_full_match(trim(a.word_count_nostopwords), '\\d+(\\.\\d+)?')
       THEN CAST(trim(a.word_count_nostopwords) AS DOUBLE) END AS declared_nostopwords,
  wc.word_count_nostopwords AS computed_nostopwords
FROM a LEFT JOIN wc ON wc.blogger_id = a.author_id
"""
