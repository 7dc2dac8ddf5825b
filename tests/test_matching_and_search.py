"""Author matching, post search and mood shifts on small made-up rows."""

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from blogmart.plans import post_search
from blogmart.plans.author_matching import nearest_authors, records_in_force, similar_names
from blogmart.sources.tables import BLOG_AUTHORS


def at(day):
    return dt.datetime(2023, 1, day)


def test_records_in_force_follow_each_other(spark):
    rows = [(7, "Ash", "1", None, None, None, at(1)), (7, "Ashe", "2", None, None, None, at(5)), (7, "Ashe", "2", None, None, None, at(5)),
            (7, "Zed", "2", None, None, None, at(5)), (8, "Blair", None, None, None, None, at(3))]
    spans = records_in_force(spark.createDataFrame(rows, BLOG_AUTHORS)).collect()
    found = sorted(((r["author_id"], r["author"], r["valid_from"] and r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                    for r in spans), key=str)
    assert found == sorted([(7, None, None, 1), (7, "Ash", 1, 5), (7, "Ashe", 5, None), (8, None, None, 3), (8, "Blair", 3, None)], key=str)


def edits_between(a, b):
    """Least number of letters to insert, delete or replace, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_no_similar_name_is_missed(spark):
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abé", k=draw.randrange(0, 9))) for _ in range(120)})
    names, forms = words[::2], words[1::2]
    found = similar_names(spark.createDataFrame([(n,) for n in names], "name string"),
                          spark.createDataFrame([(f,) for f in forms], "form string")).collect()
    assert sorted(map(tuple, found)) == sorted(
        (n, f, edits_between(n, f)) for n in names for f in forms if edits_between(n, f) <= 2)


def test_nearest_author_must_be_the_only_one(spark):
    authors = spark.createDataFrame([(1, "Ana  Bel"), (2, "ana bell"), (3, "Carl"), (4, "carl "), (5, None)], "author_id long, author string")
    names = spark.createDataFrame([("anna bell",), ("karl",), ("someone",)], "name string")
    assert sorted(map(tuple, nearest_authors(names, authors).collect())) == [
        ("anna bell", 2, 1, 1), ("karl", None, 1, 2), ("someone", None, None, 0)]


def test_search_reads_only_its_words(spark, scratch):
    posts = spark.createDataFrame([(1, "Red bikes", "red, red!"), (2, None, "A bike and a red car"), (3, "", None), (4, "RED", "bikes")],
                                  "post_id long, title string, content string")
    index = post_search.build_index(posts, os.path.join(scratch, "index"))
    found = post_search.search(index, ["red bikes", "nothing", "red bikes"], k=2).orderBy("search", "rank").collect()
    assert [(r["search"], r["rank"], r["post_id"]) for r in found] == [("red bikes", 1, 4), ("red bikes", 2, 1)]
    assert "PushedFilters: [In(word" in index.where(F.col("word").isin("red", "bikes"))._jdf.queryExecution().executedPlan().toString()
    assert post_search.search(post_search.build_index(posts.limit(0), os.path.join(scratch, "none")), ["red"]).count() == 0


def test_words_are_counted_without_a_shuffle(spark):
    posts = spark.createDataFrame([(1, "b A", "a, c b a"), (2, None, None), (3, "x", "X x")], "post_id long, title string, content string")
    counts = post_search.word_counts(posts)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted([
        (None, 1, 6, 0), ("a", 1, 6, 3), ("b", 1, 6, 2), ("c", 1, 6, 1), (None, 2, 0, 0), (None, 3, 3, 0), ("x", 3, 3, 3)], key=str)
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
