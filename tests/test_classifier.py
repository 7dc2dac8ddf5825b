"""The trained classifier on the comment exports: quality, and one row per comment."""

import os

from pyspark.sql import functions as F

from blogmart.plans import classifier
from blogmart.plans.blog import Blog
from conftest import data_root


def test_held_out_quality(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    report = {r["label"]: r for r in classifier.sentiment_classifier_eval(spark, data_dir).collect()}
    assert set(report) == {*classifier.LABELS, "MACRO"}
    assert report["MACRO"]["f1"] > 0.6, report


def test_one_label_per_current_comment_with_text(spark, sf0001):
    out = classifier.sentiment_classifier(spark, sf0001)
    texts = Blog(spark, sf0001).comments.groupBy("comment_id").agg(
        F.max_by("content", "ingested_at").alias("content")).where("content is not null")
    assert out.count() == out.select("comment_id").distinct().count() == texts.count()
    assert out.where(~F.col("predicted_label").isin(*classifier.LABELS)).isEmpty()
