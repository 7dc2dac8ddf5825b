"""Properties of the physical plans that keep large jobs cheap."""

import re

from blogmart.plans import sentiment_jobs


def formatted_plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_daily_trend_shuffles_no_comment_text(spark, sf001):
    # Small splits give the scan enough partitions, as a large table has.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        plan = formatted_plan(sentiment_jobs.daily_sentiment_trend(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    exchanged = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)\n", plan)
    # The latest version travels as the buffer of an aggregate over a struct.
    aggregated = re.findall(r"Functions \[\d+\]: (.*partial_max.*)\n", plan)
    assert exchanged and aggregated
    assert not any("content#" in line for line in exchanged + aggregated)
