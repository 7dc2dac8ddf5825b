"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

BLOG_TABLES = ("blog_authors", "blog_posts", "blog_post_links", "blog_comments", "comment_labels",
               "sentiment_lexicon", "sentiment_modifiers", "stop_words")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BLOG_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str, places: int = 6) -> int:
    """Assert equal columns and equal rows as a bag; returns the row count."""
    names, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (
        spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, places), normalise(expected, places)
    if a != b and _close(got, expected):
        return len(got)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {only_spark}; "
                             f"only in DuckDB: {only_duck}")
    return len(got)


def _split(row):
    exact = tuple(repr(_norm(v, 0)) if not isinstance(v, (float, decimal.Decimal)) else ""
                  for v in row)
    approx = tuple(float(v) if isinstance(v, (float, decimal.Decimal)) else None for v in row)
    return exact, approx


def _close(got, expected, tol: float = 1e-9) -> bool:
    """Bags equal when floats may differ by summation order (relative 1e-9)."""
    if len(got) != len(expected):
        return False
    a = sorted((_split(r) for r in got), key=lambda x: (x[0], [v if v is not None and v == v
                                                              else 0 for v in x[1]]))
    b = sorted((_split(r) for r in expected), key=lambda x: (x[0], [v if v is not None and v == v
                                                                   else 0 for v in x[1]]))
    for (ea, fa), (eb, fb) in zip(a, b):
        if ea != eb:
            return False
        for x, y in zip(fa, fb):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False
            elif not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
    return True
