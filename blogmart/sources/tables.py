"""Explicit schemas of the blog exports and word lists, and their readers.

Every reader passes its schema, so no job spends a pass discovering types, and
Parquet column pruning and filter pushdown apply from the first operator on.
Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BLOG_AUTHORS = T.StructType([
    T.StructField("author_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("meibi", T.StringType()),
    T.StructField("meibx", T.StringType()),
    T.StructField("word_count_stopwords", T.StringType()),
    T.StructField("word_count_nostopwords", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BLOG_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("blogger_name", T.StringType()),
    T.StructField("blogger_id", T.LongType()),
    T.StructField("number_of_comments", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("number_of_retrieved_comments", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BLOG_POST_LINKS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("target_post_id", T.LongType()),
    T.StructField("target_url", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BLOG_COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("vote", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

COMMENT_LABELS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

SENTIMENT_MODIFIERS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("role", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    "blog_authors": BLOG_AUTHORS,
    "blog_posts": BLOG_POSTS,
    "blog_post_links": BLOG_POST_LINKS,
    "blog_comments": BLOG_COMMENTS,
    "comment_labels": COMMENT_LABELS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "sentiment_modifiers": SENTIMENT_MODIFIERS,
    "stop_words": STOP_WORDS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one export or word list with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def authors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blog_authors")


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blog_posts")


def comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blog_comments")


def comment_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comment_labels")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_lexicon")


def modifiers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_modifiers")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")
