"""The comment_review fact kept in step with each day's deliveries.

A delivery brings comment versions and author records.  Either can add a review
(the author of an earlier comment becomes known), change it (edited text, a new
display name) or take it away (the new version has no text).  So the reviews that
a delivery can touch are those of its comments and those of its authors' comments;
only these are built again, and only those that really changed are added to the table.

Comments that are no reviews at present are kept in the stored table without an
author or a text and left out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blogmart.operators import sentiment
from blogmart.operators.upsert_table import UpsertTable, new_database
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog
from blogmart.plans.merges import deliveries, last_days
from blogmart.plans.star import STAR_COLUMNS
from blogmart.plans.text_jobs import current_author_records
from blogmart.sources.tables import BLOG_AUTHORS, BLOG_COMMENTS


class ReviewTable:
    """comment_review beside the current comments and authors it is built from."""

    def __init__(self, spark: SparkSession, database: str, model: sentiment.SentimentModel, buckets: int = 16):
        self.model = model
        self.comments = UpsertTable(spark, f"{database}.comments", BLOG_COMMENTS, "comment_id", buckets=buckets)
        self.authors = UpsertTable(spark, f"{database}.authors", BLOG_AUTHORS, "author_id", buckets=buckets,
                                   latest=current_author_records)
        schema = StructType()
        for name in STAR_COLUMNS["comment_review"]:
            schema = schema.add(name, "string")
        self.reviews = UpsertTable(spark, f"{database}.reviews", schema.add("changed_at", "timestamp"),
                                   "comment_id", "changed_at", buckets)

    def apply(self, comments: DataFrame, authors: DataFrame) -> None:
        """Apply one delivery.  Doing so again, also after a stop midway, is safe."""
        self.comments.merge(comments)
        self.authors.merge(authors)
        touched = self.comments.stored().join(self._touched(comments, authors), "comment_id", "left_semi")
        self.reviews.merge(self._build(self.comments.latest(touched)))

    def _touched(self, comments: DataFrame, authors: DataFrame) -> DataFrame:
        """Ids of the delivered comments and of the delivered authors' comments, found without reading texts."""
        names = authors.select(F.col("author_id").cast("string").alias("author")).distinct()
        written = self.comments.latest(self.comments.stored().select("comment_id", "author", "ingested_at"))
        return comments.select("comment_id").union(written.join(names, "author", "left_semi").select("comment_id"))

    def _build(self, comments: DataFrame) -> DataFrame:
        # A change comes with the newer of the two records behind a review.
        authors = self.authors.current().select(
            F.col("author_id").cast("string").alias("author_id"), F.col("author").alias("name"),
            F.col("ingested_at").alias("known_at"))
        matched = comments.join(authors, (F.col("author") == F.col("author_id"))
                                & F.col("content").isNotNull(), "left")
        # Without an author there is no review yet, so its text need not be scored or stored.
        rows = matched.select(
            "author_id", F.col("name").alias("author"), F.col("post_id").cast("string").alias("post_id"),
            F.col("comment_id").cast("string").alias("comment_id"), "date",
            F.when(F.col("author_id").isNotNull(), F.lower("content")).alias("content"),
            F.greatest("ingested_at", "known_at").alias("changed_at"))
        return sentiment.with_sentiment(rows, "content", self.model, "score", "sentiment")

    def current(self) -> DataFrame:
        return self.reviews.current().where("author_id is not null").drop("changed_at")


def comment_review_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per current comment of a registered author: the backlog applied as one
    delivery, then the latest days one at a time."""
    blog = Blog(spark, data_dir)
    table = ReviewTable(spark, new_database(spark, "reviews"), blog.model)
    days = last_days(blog.comments)
    for comments, authors in zip(deliveries(blog.comments, days), deliveries(blog.authors, days)):
        table.apply(comments, authors)
    return table.current()


COMMENT_REVIEW_DAILY_UPDATE_SQL = f"""
WITH {q.CURRENT_COMMENTS},
authors AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY ingested_at DESC,
         author NULLS LAST, meibi NULLS LAST, meibx NULLS LAST,
         word_count_stopwords NULLS LAST, word_count_nostopwords NULLS LAST) AS rn
  FROM blog_authors) WHERE rn = 1),
{q.sentiment_ctes('current_comments')}
SELECT CAST(a.author_id AS VARCHAR) AS author_id, a.author, CAST(c.post_id AS VARCHAR) AS post_id,
       CAST(c.comment_id AS VARCHAR) AS comment_id, c.date, lower(c.content) AS content,
       s.label AS sentiment
FROM current_comments c
JOIN authors a ON CAST(a.author_id AS VARCHAR) = c.author
JOIN text_sentiment s ON s.t = lower(c.content)
"""
