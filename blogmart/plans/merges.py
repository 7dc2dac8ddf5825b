"""Upserts and history of the exports.

A delivery is the rows received on one UTC day.  Because a merge keeps the
greatest ``ingested_at`` per key, several days merged together give the same
table as one after the other.  The jobs below therefore take the backlog as one
delivery and the latest days one at a time, as a daily run does.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.functions import dates
from blogmart.operators.merge import history_intervals
from blogmart.operators.upsert_table import UpsertTable, create_bucketed, new_database
from blogmart.plans.blog import Blog
from blogmart.plans.text_jobs import current_author_records


def last_days(source: DataFrame, count: int = 2) -> list:
    """The latest ``count`` UTC days on which rows were received, oldest first."""
    days = source.select(dates.utc_date(F.col("ingested_at")).alias("day")).distinct()
    return sorted(row["day"] for row in days.orderBy(F.desc("day")).limit(count).collect())


def deliveries(source: DataFrame, days: list) -> Iterator[DataFrame]:
    """The rows received before the first of ``days``, then those up to the day before
    the next one, and at the end all that came since the last."""
    day = dates.utc_date(F.col("ingested_at"))
    for start, end in zip([None, *days], [*days, None]):
        rows = source if start is None else source.where(day >= F.lit(start))
        yield rows if end is None else rows.where(day < F.lit(end))


def _upsert(spark: SparkSession, source: DataFrame, key: str, name: str, latest=None) -> DataFrame:
    table = UpsertTable(spark, f"{new_database(spark, name)}.{name}", source.schema, key, latest=latest)
    for delivery in deliveries(source, last_days(source)):
        table.merge(delivery)
    return table.current()


def comments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All comment deliveries merged by comment_id: each comment in its latest version."""
    return _upsert(spark, Blog(spark, data_dir).comments, "comment_id", "comments")


def posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All post deliveries merged by post_id: each post in its latest version."""
    return _upsert(spark, Blog(spark, data_dir).posts, "post_id", "posts")


COMMENTS_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) AS rn
  FROM blog_comments) WHERE rn = 1
"""

POSTS_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) AS rn
  FROM blog_posts) WHERE rn = 1
"""


def authors_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All author records merged by author_id; which of several records of one time stays
    depends on their content, not on the order of deliveries."""
    return _upsert(spark, Blog(spark, data_dir).authors, "author_id", "authors", current_author_records)


AUTHORS_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY ingested_at DESC,
         author NULLS LAST, meibi NULLS LAST, meibx NULLS LAST,
         word_count_stopwords NULLS LAST, word_count_nostopwords NULLS LAST) AS rn
  FROM blog_authors) WHERE rn = 1
"""


def merge_author_records(spark: SparkSession, name: str, records: DataFrame) -> None:
    """Add the records that the history table does not hold yet."""
    create_bucketed(spark, name, records.schema, "author_id", buckets=16)
    records.subtract(spark.table(name)).write.insertInto(name)


def author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every distinct author record, merged delivery by delivery."""
    authors = Blog(spark, data_dir).authors
    name = f"{new_database(spark, 'author_history')}.records"
    for delivery in deliveries(authors, last_days(authors)):
        merge_author_records(spark, name, delivery)
    return history_intervals(spark.table(name), "author_id")


AUTHOR_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM blog_authors),
t AS (SELECT author_id, ingested_at,
             lead(ingested_at) OVER (PARTITION BY author_id ORDER BY ingested_at) AS valid_to
      FROM (SELECT DISTINCT author_id, ingested_at FROM d))
SELECT d.author_id, d.author, d.meibi, d.meibx, d.word_count_stopwords, d.word_count_nostopwords,
       d.ingested_at AS valid_from, t.valid_to, t.valid_to IS NULL AS is_current
FROM d JOIN t USING (author_id, ingested_at)
"""
