"""Full-text search over posts: an inverted index and BM25 ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.functions.text import word_tokens
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog
from blogmart.session import new_run_folder

SEARCHES = ("tablet battery patent", "Privacy of mobile users", "résumé")
#: How soon further occurrences of a word count less, and how much a post's length does.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def word_counts(posts: DataFrame) -> DataFrame:
    """``word``, ``post_id``, ``length`` and ``occurrences``: a row per word of each post, and
    one with the word null per post.  Words are counted within a post's row, without a shuffle."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("content", F.lit("")))
    words = posts.select("post_id", F.sort_array(word_tokens(text)).alias("words")).withColumn("length", F.size("words"))
    # Equal words stand together: each run's last position, and the one before it, give its length.
    runs = words.withColumn("runs", F.filter(F.transform("words", lambda word, i: F.when(
        ~word.eqNullSafe(F.get("words", i + 1)), F.struct(word.alias("word"), (i + 1).alias("end")))),
        lambda run: run.isNotNull()))
    counts = F.transform("runs", lambda run, i: F.struct(run["word"].alias("word"), (
        run["end"] - F.coalesce(F.get("runs", i - 1)["end"], F.lit(0))).cast("bigint").alias("occurrences")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("occurrences")))
    return runs.select("post_id", "length", F.inline(F.concat(whole, counts))) \
        .select("word", "post_id", "length", "occurrences")


def build_index(posts: DataFrame, folder: str) -> DataFrame:
    """Write one row per word and post, sorted by word, to a new folder; returns it as read back.

    ``posts`` has ``post_id``, ``title`` and ``content``, one row per post.  A search for a few words
    skips all row groups but theirs.  A word that is in very many posts is spread over several files.
    The word null has one row per post, for counting posts and their lengths.
    """
    index = word_counts(posts)
    index.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id").write.parquet(folder)
    return posts.sparkSession.read.schema(index.schema).parquet(folder)


def search(index: DataFrame, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best posts for each search text: ``search``, ``rank``, ``post_id``, ``score``."""
    spark = index.sparkSession
    wanted = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string") \
        .select("search", F.explode(F.array_distinct(word_tokens(F.col("search")))).alias("word"))
    words = [row["word"] for row in wanted.select("word").distinct().collect()]
    posts, mean = index.where("word is null").agg(F.count("*"), F.avg("length")).first()
    hits = index.where(F.col("word").isin(words))
    holding = hits.groupBy("word").agg(F.count("*").alias("holding"))
    rarity = F.log(1 + (posts - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weight = F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + SATURATION * (
        1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0)))
    scored = hits.join(holding, "word").join(F.broadcast(wanted), "word") \
        .groupBy("search", "post_id").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "post_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("search", "rank", "post_id", "score")


def post_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """The ten posts that match each search text best, with their titles."""
    posts = Blog(spark, data_dir).current_posts("title", "content")
    found = search(build_index(posts, f"{new_run_folder(spark, 'search')}/index"), searches)
    titles = Blog(spark, data_dir).current_posts("title").select("post_id", "title")
    return found.join(titles, "post_id").select("search", "rank", "post_id", "title", "score")


POST_SEARCH_SQL = f"""
WITH {q.CURRENT_POSTS},
split AS (SELECT 'p' AS kind, CAST(post_id AS VARCHAR) AS id, coalesce(title, '') || ' ' || coalesce(content, '') AS text FROM current_posts
          UNION ALL SELECT 's', s, s FROM (VALUES ('tablet battery patent'), ('Privacy of mobile users'), ('résumé')) v(s)),
t AS (SELECT kind, id, list_filter(list_transform(regexp_split_to_array(lower(text), '\\s+'),
        lambda x: regexp_replace(x, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')), lambda x: x <> '') AS words FROM split),
total AS (SELECT count(*) AS posts, avg(len(words)) AS mean FROM t WHERE kind = 'p'),
f AS (SELECT id, len(any_value(words)) AS length, word, count(*) AS f FROM (SELECT id, words, unnest(words) AS word FROM t WHERE kind = 'p')
      GROUP BY id, word),
w AS (SELECT DISTINCT id AS search, unnest(words) AS word FROM t WHERE kind = 's'),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
scored AS (SELECT search, CAST(f.id AS BIGINT) AS post_id, round(sum(ln(1 + (posts - n + 0.5) / (n + 0.5)) * f * 2.2
             / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
           FROM w JOIN f USING (word) JOIN n USING (word), total GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, post_id) AS INTEGER) AS rank FROM scored)
SELECT search, rank, post_id, title, score FROM r JOIN current_posts USING (post_id) WHERE rank <= 10
"""
