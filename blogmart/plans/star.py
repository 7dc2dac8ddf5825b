"""The star schema: three dimensions and two facts built from the raw exports.

Every staged table is all text, as the warehouse declares it.  Nothing is
deduplicated, trimmed or ordered here; repeated rows and repeated ids pass
through so that the checks can report them.

* ``author``: author_id, author, meibi, meibx (the second score is published as
  ``meibx``).
* ``word_count``: author_id, author and the two exported word counts, in the
  declared column order so that loads binding by position stay correct.
* ``posts`` and ``comments``: every delivered row, ids as decimal text.
* ``comment_review``: comments with an author and a text, paired with every
  author record whose id text equals the comment's author field exactly, the
  text lower-cased and labelled by the sentiment rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.operators import sentiment
from blogmart.operators.custom_scorer import apply_scorer
from blogmart.operators.merge import SnapshotTable
from blogmart.operators.sizing import spread_scan
from blogmart.plans import sql_fragments as q
from blogmart.session import new_run_folder
from blogmart.sources import files, tables

# Scores comment texts: the lexicon rules, or a function that builds the caller's own
# analyser (lower-case text to score), called once per task.
Scorer = sentiment.SentimentModel | Callable[[], Callable[[str], float]]

STAR_TABLES = ("author", "word_count", "posts", "comments", "comment_review")

# Columns of each star table, in declared order.
STAR_COLUMNS = {
    "author": ["author_id", "author", "meibi", "meibx"],
    "word_count": ["author_id", "author", "word_count_stopwords", "word_count_nostopwords"],
    "posts": ["post_id", "title", "blogger_name", "blogger_id", "number_of_comments", "content",
              "url", "date", "number_of_retrieved_comments"],
    "comments": ["comment_id", "post_id", "content", "author", "date", "vote"],
    "comment_review": ["author_id", "author", "post_id", "comment_id", "date", "content",
                       "sentiment"],
}


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def author_table(authors: DataFrame) -> DataFrame:
    return _as_text(authors, STAR_COLUMNS["author"])


def word_count_table(authors: DataFrame) -> DataFrame:
    return _as_text(authors, STAR_COLUMNS["word_count"])


def posts_table(posts: DataFrame) -> DataFrame:
    return _as_text(posts, STAR_COLUMNS["posts"])


def comments_table(comments: DataFrame) -> DataFrame:
    return _as_text(comments, STAR_COLUMNS["comments"])


def reviewable_comments(comments: DataFrame) -> DataFrame:
    """Comments that name an author and carry a text (a lone space passes)."""
    return comments.where(F.col("author").isNotNull() & F.col("content").isNotNull())


def match_comment_authors(comments: DataFrame, authors: DataFrame,
                          on: str = "author_id") -> DataFrame:
    """Pair comments with author records whose ``on`` text equals the author field.

    ``on='author_id'`` compares the id's decimal text; ``on='author'`` the
    display name.  Both compare exact text.  Spark picks the join by the size of
    the author side; when both sides shuffle, adaptive execution splits the
    partitions of prolific authors.
    """
    right = authors.select(F.col(on).cast("string").alias("_match"),
                           F.col("author_id").alias("_author_id"),
                           F.col("author").alias("_author_name"))
    right = right.where(F.col("_match").isNotNull())
    return comments.join(right, comments["author"] == right["_match"], "inner").drop("_match")


def review_rows(comments: DataFrame, authors: DataFrame, on: str = "author_id") -> DataFrame:
    """The reviews before labelling: the author's id and name from the author record, the
    rest from the comment, its text in lower case."""
    return match_comment_authors(reviewable_comments(comments), authors, on).select(
        F.col("_author_id").cast("string").alias("author_id"),
        F.col("_author_name").alias("author"),
        F.col("post_id").cast("string").alias("post_id"),
        F.col("comment_id").cast("string").alias("comment_id"),
        F.col("date"),
        F.lower(F.col("content")).alias("content"))


def comment_review_table(comments: DataFrame, authors: DataFrame,
                         scorer: Scorer, on: str = "author_id") -> DataFrame:
    rows = review_rows(comments, authors, on)
    if isinstance(scorer, sentiment.SentimentModel):
        labelled = sentiment.with_sentiment(rows, "content", scorer, "_score", "sentiment")
    else:
        labelled = apply_scorer(rows, "content", scorer, "double", "_score").withColumn(
            "sentiment", sentiment.label_column(F.col("_score")))
    return labelled.select(*STAR_COLUMNS["comment_review"])


@dataclass
class Exports:
    """Where the raw exports and word lists live, and their format."""
    authors: str
    posts: str
    comments: str
    lexicon: str
    modifiers: str
    fmt: str = "parquet"

    @classmethod
    def in_folder(cls, root: str, fmt: str = "parquet") -> Exports:
        path = (lambda n: tables.table_path(root, n)) if fmt == "parquet" else (
            lambda n: f"{root.rstrip('/')}/{n}.csv")
        return cls(path("blog_authors"), path("blog_posts"), path("blog_comments"),
                   tables.table_path(root, "sentiment_lexicon"),
                   tables.table_path(root, "sentiment_modifiers"), fmt)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        path = {"blog_authors": self.authors, "blog_posts": self.posts,
                "blog_comments": self.comments}[table]
        df = files.read_export(spark, path, table, self.fmt)
        return spread_scan(df) if table != "blog_authors" else df

    def model(self, spark: SparkSession) -> sentiment.SentimentModel:
        return sentiment.load_model(
            spark.read.schema(tables.SENTIMENT_LEXICON).parquet(self.lexicon),
            spark.read.schema(tables.SENTIMENT_MODIFIERS).parquet(self.modifiers))


def build_star_table(spark: SparkSession, exports: Exports, name: str,
                     scorer: Scorer | None = None) -> DataFrame:
    """The lazy plan of one star table from the exports."""
    if name == "author":
        return author_table(exports.read(spark, "blog_authors"))
    if name == "word_count":
        return word_count_table(exports.read(spark, "blog_authors"))
    if name == "posts":
        return posts_table(exports.read(spark, "blog_posts"))
    if name == "comments":
        return comments_table(exports.read(spark, "blog_comments"))
    if name == "comment_review":
        return comment_review_table(exports.read(spark, "blog_comments"),
                                    exports.read(spark, "blog_authors"),
                                    scorer or exports.model(spark))
    raise ValueError(f"unknown star table {name!r}")


def staging_table(spark: SparkSession, staging_root: str, name: str) -> SnapshotTable:
    """The staged table ``name``: snapshot folders under ``<staging_root>/<name>``."""
    return SnapshotTable(spark, f"{staging_root.rstrip('/')}/{name}")


def staged_path(spark: SparkSession, staging_root: str, name: str) -> str:
    """Folder of the current staged snapshot of ``name``."""
    path = staging_table(spark, staging_root, name).current_path()
    if path is None:
        raise FileNotFoundError(f"{name} has not been staged under {staging_root}")
    return path


def stage_star_table(spark: SparkSession, exports: Exports, staging_root: str, name: str,
                     scorer: Scorer | None = None) -> str:
    """Build one star table and make it the staged table, replacing the previous run's.

    The new snapshot is written next to the old one and becomes current when
    its commit record is appended; only this table's folder is touched.
    """
    return staging_table(spark, staging_root, name).write(
        build_star_table(spark, exports, name, scorer))


def read_staged(spark: SparkSession, staging_root: str, name: str) -> DataFrame:
    schema = ", ".join(f"{column} string" for column in STAR_COLUMNS[name])
    return spark.read.schema(schema).parquet(staged_path(spark, staging_root, name))


# Jobs over a folder of exports: each stages one table in a fresh run folder
# and returns the staged table as read back.

def _stage_and_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = new_run_folder(spark, "staging")
    stage_star_table(spark, Exports.in_folder(data_dir), root, name)
    return read_staged(spark, root, name)


def author_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the author dimension from the author export."""
    return _stage_and_read(spark, data_dir, "author")


def word_count_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the word_count fact (exported counts pass through) in declared order."""
    return _stage_and_read(spark, data_dir, "word_count")


def posts_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the posts dimension: every delivered post row, nine text columns."""
    return _stage_and_read(spark, data_dir, "posts")


def comments_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the comments dimension: every delivered comment row, six text columns."""
    return _stage_and_read(spark, data_dir, "comments")


def comment_review_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the comment_review fact: matched comments, lower-cased and labelled."""
    return _stage_and_read(spark, data_dir, "comment_review")


def comment_author_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (comment, author record) pair whose id text equals the author field."""
    pairs = match_comment_authors(tables.comments(spark, data_dir), tables.authors(spark, data_dir))
    return pairs.select("comment_id", F.col("author").alias("comment_author"),
                        F.col("_author_id").alias("author_id"),
                        F.col("_author_name").alias("author_name"))


def comment_author_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """comment_review rows matched on display name instead of id."""
    exports = Exports.in_folder(data_dir)
    return comment_review_table(tables.comments(spark, data_dir), tables.authors(spark, data_dir),
                                exports.model(spark), on="author")


def staging_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five tables twice into one root; report the rows left in each."""
    root = new_run_folder(spark, "staging")
    exports = Exports.in_folder(data_dir)
    model = exports.model(spark)
    for _ in range(2):
        for name in STAR_TABLES:
            stage_star_table(spark, exports, root, name, model)
    counts = [(name, read_staged(spark, root, name).count()) for name in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def reviewable_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment rows that can be reviewed: both author and text present."""
    comments = Exports.in_folder(data_dir).read(spark, "blog_comments")
    return comments_table(reviewable_comments(comments))


def review_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review rows before labelling, so that matching can be checked apart from scoring."""
    exports = Exports.in_folder(data_dir)
    rows = review_rows(exports.read(spark, "blog_comments"), exports.read(spark, "blog_authors"))
    return rows.select("author", "author_id", "post_id", "comment_id", "date", "content")


def lowercase_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row's text in Unicode lower case, as scored and stored."""
    comments = Exports.in_folder(data_dir).read(spark, "blog_comments")
    return comments.select(F.col("comment_id").cast("string").alias("comment_id"),
                           F.lower(F.col("content")).alias("content"))


REVIEWABLE_COMMENTS_SQL = """
SELECT CAST(comment_id AS VARCHAR) AS comment_id, CAST(post_id AS VARCHAR) AS post_id, content,
       author, date, vote
FROM blog_comments WHERE author IS NOT NULL AND content IS NOT NULL
"""

LOWERCASE_CONTENT_SQL = """
SELECT CAST(comment_id AS VARCHAR) AS comment_id, lower(content) AS content FROM blog_comments
"""

AUTHOR_DIMENSION_SQL = """
SELECT CAST(author_id AS VARCHAR) AS author_id, author, meibi, meibx FROM blog_authors
"""

WORD_COUNT_FACT_SQL = """
SELECT CAST(author_id AS VARCHAR) AS author_id, author, word_count_stopwords, word_count_nostopwords
FROM blog_authors
"""

POSTS_DIMENSION_SQL = """
SELECT CAST(post_id AS VARCHAR) AS post_id, title, blogger_name, CAST(blogger_id AS VARCHAR) AS blogger_id,
       number_of_comments, content, url, date, number_of_retrieved_comments
FROM blog_posts
"""

COMMENTS_DIMENSION_SQL = """
SELECT CAST(comment_id AS VARCHAR) AS comment_id, CAST(post_id AS VARCHAR) AS post_id, content, author,
       date, vote
FROM blog_comments
"""

COMMENT_AUTHOR_JOIN_SQL = """
SELECT c.comment_id, c.author AS comment_author, a.author_id, a.author AS author_name
FROM blog_comments c JOIN blog_authors a ON CAST(a.author_id AS VARCHAR) = c.author
"""

COMMENT_AUTHOR_NAME_MATCH_SQL = f"""
WITH {q.sentiment_ctes('blog_comments')}
SELECT CAST(a.author_id AS VARCHAR) AS author_id, a.author, CAST(c.post_id AS VARCHAR) AS post_id,
       CAST(c.comment_id AS VARCHAR) AS comment_id, c.date, lower(c.content) AS content,
       s.label AS sentiment
FROM blog_comments c JOIN blog_authors a ON a.author = c.author
JOIN text_sentiment s ON s.t = lower(c.content)
"""
