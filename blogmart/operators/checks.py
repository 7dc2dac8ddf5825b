"""Checks of the staged star tables against the warehouse declarations.

Plain Parquet enforces neither primary keys nor column widths, so both are
queries.  Nothing is truncated or dropped: the checks only report.

* Key check: one ``groupBy(key).count()`` per table (combined map-side), keeping
  NULL keys and keys held by more than one row.
* Width check: one global aggregate per table with a ``count_if`` per column on
  the UTF-8 byte length, then an unpivot; a single pass over each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Primary key of each star table.
STAR_KEYS = {
    "author": "author_id",
    "word_count": "author_id",
    "posts": "post_id",
    "comments": "comment_id",
    "comment_review": "comment_id",
}

# Declared widths in bytes (VARCHAR(n)); a declaration without width means 256.
STAR_WIDTHS = {
    "author": {"author_id": 256, "author": 256, "meibi": 256, "meibx": 256},
    "comments": {"comment_id": 256, "post_id": 65000, "content": 65535, "author": 65000,
                 "date": 65000, "vote": 65000},
    "posts": {"post_id": 256, "title": 65000, "blogger_name": 65000, "blogger_id": 65000,
              "number_of_comments": 256, "content": 65535, "url": 65000, "date": 65000,
              "number_of_retrieved_comments": 5000},
    "word_count": {"author_id": 256, "author": 1000, "word_count_stopwords": 256,
                   "word_count_nostopwords": 256},
    "comment_review": {"author_id": 256, "author": 1000, "post_id": 256, "comment_id": 256,
                       "date": 256, "content": 15000, "sentiment": 256},
}


def key_violations(tables: dict[str, DataFrame], keys: dict[str, str] = STAR_KEYS) -> DataFrame:
    """(table_name, key_value, n_rows) for NULL keys and keys held by several rows."""
    parts = []
    for name, df in tables.items():
        key = F.col(keys[name]).cast("string")
        counted = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counted.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
                     .select(F.lit(name).alias("table_name"), "key_value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def column_violations(tables: dict[str, DataFrame],
                      widths: dict[str, dict[str, int]] = STAR_WIDTHS) -> DataFrame:
    """(table_name, column_name, rule, n_rows) for columns with over-wide values."""
    parts = []
    for name, df in tables.items():
        cols = list(widths[name])
        counts = df.agg(*[F.count_if(F.octet_length(F.col(c)) > widths[name][c]).alias(c)
                          for c in cols])
        long = counts.unpivot([], cols, "column_name", "n_rows")
        parts.append(long.where(F.col("n_rows") > 0).select(
            F.lit(name).alias("table_name"), "column_name", F.lit("width").alias("rule"),
            F.col("n_rows").cast("bigint").alias("n_rows")))
    return reduce(DataFrame.unionByName, parts)
