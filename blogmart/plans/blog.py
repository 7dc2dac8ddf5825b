"""Shared inputs of the analytical jobs over one folder of exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.operators import sentiment
from blogmart.operators.sizing import spread_scan
from blogmart.operators.versions import current_comments, current_posts
from blogmart.sources import tables


# The large exports, spread over all cores when a scan yields too few partitions.
SPREAD_TABLES = ("blog_comments", "blog_posts")


class Blog:
    """Lazily built frames: raw exports, current versions and labelled comments."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        df = tables.read_table(self.spark, self.data_dir, name)
        return spread_scan(df) if name in SPREAD_TABLES else df

    @property
    def authors(self) -> DataFrame:
        return self.table("blog_authors")

    @property
    def posts(self) -> DataFrame:
        return self.table("blog_posts")

    @property
    def comments(self) -> DataFrame:
        return self.table("blog_comments")

    @property
    def labels(self) -> DataFrame:
        return self.table("comment_labels")

    @property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @property
    def lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")

    @cached_property
    def model(self) -> sentiment.SentimentModel:
        return sentiment.load_model(self.lexicon, self.table("sentiment_modifiers"))

    def current_comments(self, *columns: str) -> DataFrame:
        """Latest version per comment_id, pruned to ``columns`` (all when empty)."""
        src = self.comments
        if columns:
            src = src.select(*dict.fromkeys(("comment_id", "ingested_at") + columns))
        return current_comments(src)

    def current_posts(self, *columns: str) -> DataFrame:
        src = self.posts
        if columns:
            src = src.select(*dict.fromkeys(("post_id", "ingested_at") + columns))
        return current_posts(src)

    def scored_comments(self, *columns: str) -> DataFrame:
        """Current comments with a text, with ``score`` and ``label``, without the text.

        Every delivered version is scored where it is read, so that choosing the
        latest one shuffles a score and a label instead of the text.
        """
        return self.labelled_comments(*columns).where(F.col("score").isNotNull())

    def labelled_comments(self, *columns: str) -> DataFrame:
        """As ``scored_comments``, with comments without a text (score and label NULL)."""
        src = self.comments.select(*dict.fromkeys(("comment_id", "ingested_at", "content") + columns))
        return current_comments(sentiment.with_sentiment(src, "content", self.model).drop("content"))


def ranked(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a top-k (each task keeps k rows), so only
    ``k`` rows per task are shuffled; the rank is then numbered over those k.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
