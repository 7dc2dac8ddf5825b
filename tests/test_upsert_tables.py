"""Upsert tables, incremental loads and review updates on small made-up deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blogmart.operators import sentiment
from blogmart.operators.incremental import IncrementalLoad
from blogmart.operators.upsert_table import UpsertTable, new_database
from blogmart.plans.review_updates import ReviewTable
from blogmart.sources.tables import BLOG_AUTHORS, BLOG_COMMENTS

UTC = dt.timezone.utc


def at(day, hour=0):
    return dt.datetime(2023, 1, day, hour, tzinfo=UTC)


def rows_of(spark, *rows):
    return spark.createDataFrame(rows, "k long, v string, ingested_at timestamp")


def values(table):
    return sorted((r["k"], r["v"]) for r in table.current().collect())


@pytest.fixture
def table(spark):
    return UpsertTable(spark, f"{new_database(spark, 'upsert_test')}.rows", rows_of(spark, (1, "", at(1))).schema, "k", buckets=4)


def test_merge_adds_only_newer_rows(spark, table):
    assert table.current().count() == 0
    table.merge(rows_of(spark, *[(k, "old", at(1)) for k in range(40)], (7, "older", dt.datetime(2022, 1, 1))))
    delivery = rows_of(spark, (3, "new", at(2)), (4, "late", dt.datetime(2022, 1, 1)), (99, "first", at(2)), (99, "first", at(2)))
    table.merge(delivery)
    assert values(table) == sorted([(k, "new" if k == 3 else "old") for k in range(40)] + [(99, "first")])
    stored = spark.table(table.name)
    assert stored.count() == 42
    table.merge(delivery)
    assert stored.count() == 42
    again = UpsertTable(spark, table.name, stored.schema, "k", buckets=99)
    assert again.buckets == 4 and values(again) == values(table)
    copy = table.compact(table.name + "_copy")
    assert values(copy) == values(table) and spark.table(copy.name).count() == 41


def test_reading_and_merging_do_not_shuffle_the_table(spark, table):
    table.merge(rows_of(spark, (1, "a", at(1))))
    assert "Exchange" not in table.current()._jdf.queryExecution().executedPlan().toString()


def test_tied_rows_are_settled_by_content_in_any_order(spark):
    schema = rows_of(spark, (1, "", at(1))).schema
    for first, second in ("ab", "ba"):
        table = UpsertTable(spark, f"{new_database(spark, 'tied_test')}.rows", schema, "k", buckets=2,
                            latest=lambda rows: rows.groupBy("k").agg(F.min("v").alias("v"), F.max("ingested_at").alias("ingested_at")))
        for v in (first, second, second):
            table.merge(rows_of(spark, (1, v, at(1))))
        assert values(table) == [(1, "a")] and spark.table(table.name).count() == 2


def test_incremental_load_survives_a_stopped_run(spark, table, scratch):
    source = rows_of(spark, (1, "a", at(1, 5)), (2, "b", at(1, 23)), (3, "c", at(2)), (1, "a2", at(3, 12)),
                     (5, "e", at(3, 13)), (4, "d", at(4, 1)))
    load = IncrementalLoad(spark, os.path.join(scratch, "load"), table)
    load.run(source, at(2))
    assert values(table) == [(1, "a"), (2, "b"), (3, "c")] and load.high_water_mark() == at(2)
    # The stopped run merges one of its two rows and commits no mark.
    table.merge(load.pending(source, at(4)).where(F.col("k") == 1))
    assert load.high_water_mark() == at(2)
    load.run(source, at(4))
    assert values(table) == [(1, "a2"), (2, "b"), (3, "c"), (5, "e")]
    load.run(source, at(5))
    assert values(table) == [(1, "a2"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


def test_reviews_follow_comments_and_authors(spark):
    model = sentiment.load_model(spark.createDataFrame([("good", 2.0)], "token string, valence double"),
                                 spark.createDataFrame([("not", "negator")], "token string, role string"))
    table = ReviewTable(spark, new_database(spark, "review_test"), model, buckets=4)

    def comments(*rows):
        return spark.createDataFrame([(i, 1, text, author, None, None, t) for i, text, author, t in rows], BLOG_COMMENTS)

    def authors(*rows):
        return spark.createDataFrame([(i, name, None, None, None, None, t) for i, name, t in rows], BLOG_AUTHORS)

    def reviews():
        return sorted((r["comment_id"], r["author"], r["content"], r["sentiment"]) for r in table.current().collect())

    first = (comments((1, "Good", "7", at(1)), (2, "Good", "8", at(1)), (3, "x", "07", at(1)), (4, None, "7", at(1))),
             authors((7, "Ash", at(1))))
    table.apply(*first)
    assert reviews() == [("1", "Ash", "good", "POSITIVE")]
    stored = {r["comment_id"]: (r["content"], r["sentiment"]) for r in spark.table(table.reviews.name).collect()}
    assert stored == {"1": ("good", "POSITIVE"), "2": (None, None), "3": (None, None), "4": (None, None)}
    # Author 8 turns up after their comment, and author 7 gets another name.
    table.apply(comments(), authors((8, "Blair", at(2)), (7, "Ashe", at(2))))
    assert reviews() == [("1", "Ashe", "good", "POSITIVE"), ("2", "Blair", "good", "POSITIVE")]
    # One comment is edited, one loses its text, one gains it.
    last = comments((1, "not good", "7", at(3)), (2, None, "8", at(3)), (4, "hm", "7", at(3))), authors()
    table.apply(*last)
    expected = [("1", "Ashe", "not good", "NEGATIVE"), ("4", "Ashe", "hm", "NEUTRAL")]
    assert reviews() == expected
    before = spark.table(table.reviews.name).count()
    table.apply(*first)
    table.apply(*last)
    assert reviews() == expected and spark.table(table.reviews.name).count() == before


def test_comments_touched_by_a_delivery_are_found_without_their_texts(spark):
    model = sentiment.load_model(spark.createDataFrame([("good", 2.0)], "token string, valence double"),
                                 spark.createDataFrame([("not", "negator")], "token string, role string"))
    table = ReviewTable(spark, new_database(spark, "touched_test"), model, buckets=2)
    # Comment 1 changes its author, comment 3 has none, and comment 4 comes twice.
    comments = spark.createDataFrame([(i, 1, "Good", author, None, None, at(day)) for i, author, day in [
        (1, "7", 1), (1, "8", 2), (2, "7", 1), (3, None, 1), (4, "8", 1), (4, "8", 1)]], BLOG_COMMENTS)
    table.comments.merge(comments.where(F.col("ingested_at") < F.lit(at(2))))
    table.comments.merge(comments)
    authors = spark.createDataFrame([(8, "Blair", None, None, None, None, at(3))] * 2, BLOG_AUTHORS)
    touched = table._touched(comments.where("comment_id = 3"), authors)
    assert {r["comment_id"] for r in touched.collect()} == {1, 3, 4}
    scans = [line for line in touched._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    assert scans and not any("content" in line for line in scans)
