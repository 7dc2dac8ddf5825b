"""Choosing one version per key from exports that deliver rows again.

Posts and comments arrive again later as new versions, and a few rows arrive
twice.  "Current" rows are the version with the greatest ``ingested_at`` per
key; "first arrivals" the least.  Both are a ``groupBy`` whose aggregate is
``max``/``min`` of a struct led by the ordering column.  Those aggregates are
combined map-side before the shuffle, so copies of a key collapse inside each
input partition and only one row per key and partition crosses the network.
Keys are ids, with a handful of versions each, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    order_cols = list(order_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + rest]).alias("_row")
    picked = df.groupBy(*keys).agg(agg(packed).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                           for c in df.columns])


def latest_by_key(df: DataFrame, keys: Sequence[str] | str,
                  order_col: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``."""
    keys = [keys] if isinstance(keys, str) else keys
    return _pick(df, keys, [order_col], F.max)


def earliest_by_key(df: DataFrame, keys: Sequence[str] | str,
                    order_col: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the least ``order_col``."""
    keys = [keys] if isinstance(keys, str) else keys
    return _pick(df, keys, [order_col], F.min)


def current_comments(comments: DataFrame) -> DataFrame:
    """Each comment in its latest delivered version."""
    return latest_by_key(comments, "comment_id")


def current_posts(posts: DataFrame) -> DataFrame:
    """Each post in its latest delivered version."""
    return latest_by_key(posts, "post_id")
