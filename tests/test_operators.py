"""Operators on small made-up inputs, checked against worked values or brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blogmart.functions import dates
from blogmart.operators import quantiles, sentiment
from blogmart.operators.graph_rank import page_rank
from blogmart.plans.influence import h_index

# A small invented lexicon and modifier list for the worked examples.
LEXICON = {"good": 2.0, "great": 3.0, "okay": 0.2, ":)": 2.0, "meh": -0.1, "bad": -2.0,
           "awful": -3.0}
ROLES = {"very": "booster", "really": "booster", "extremely": "booster", "slightly": "dampener",
         "barely": "dampener", "not": "negator", "never": "negator", "isn't": "negator",
         "don't": "negator", "but": "contrast"}

WORKED = [
    ("Good post", 0.4588, "POSITIVE"), ("very good post", 0.5095, "POSITIVE"),
    ("slightly good", 0.4033, "POSITIVE"), ("really a good post", 0.5070, "POSITIVE"),
    ("not good", -0.3570, "NEGATIVE"), ("good, but awful", -0.6705, "NEGATIVE"),
    ("GREAT!!", 0.6792, "POSITIVE"), ("not very bad", 0.4013, "POSITIVE"),
    ("Posted on Monday", 0.0, "NEUTRAL"), ("meh", -0.0258, "NEUTRAL"),
    ("okay", 0.0516, "POSITIVE"), (":)", 0.4588, "POSITIVE"), ("bad???", -0.5484, "NEGATIVE"),
]


@pytest.fixture(scope="module")
def model(spark):
    lex = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    mods = spark.createDataFrame(list(ROLES.items()), "token string, role string")
    return sentiment.load_model(lex, mods)


def test_worked_sentiment_examples(spark, model):
    rows = [(t,) for t, _, _ in WORKED] + [(None,), (" ",)]
    df = spark.createDataFrame(rows, "t string")
    got = {r["t"]: (r["score"], r["label"]) for r in sentiment.with_sentiment(df, "t", model).collect()}
    for text, score, label in WORKED:
        assert got[text] == (pytest.approx(score, abs=1e-9), label), text
    assert got[None] == (None, None)
    assert got[" "] == (0.0, "NEUTRAL")


def test_label_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (-0.0499,), (float("nan"),), (None,)],
                               "s double")
    labels = [r[0] for r in df.select(sentiment.label_column(F.col("s"))).collect()]
    assert labels == ["POSITIVE", "NEGATIVE", "NEUTRAL", "NEUTRAL", "NEUTRAL", None]


WORDS = list(LEXICON) + list(ROLES) + ["post", "the", "!", "?", "a,", "GOOD!", "(great)", "x"]


def test_scoring_plan_has_no_python_and_no_shuffle(spark, model):
    import contextlib
    import io
    df = spark.range(10).select(F.lit("good post").alias("t"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        sentiment.with_sentiment(df, "t", model).explain()
    plan = buf.getvalue()
    assert "Python" not in plan and "Exchange" not in plan


def test_scoring_time_hardly_depends_on_the_lexicon(spark):
    import time
    # Made-up words that no text holds, beside the small lexicon.
    long = list(LEXICON.items()) + [(f"unused{i}", 1.0) for i in range(20_000)]
    mods = spark.createDataFrame(list(ROLES.items()), "token string, role string")
    texts = spark.range(0, 20_000, 1, 4).select(
        F.concat(F.lit("not a very good post number "), F.col("id").cast("string")).alias("t"))
    took, sums = [], []
    for words in (list(LEXICON.items()), long):
        m = sentiment.load_model(spark.createDataFrame(words, "token string, valence double"), mods)
        total = sentiment.with_sentiment(texts, "t", m).agg(F.sum("score"))
        total.collect()
        start = time.monotonic()
        sums.append(total.collect()[0][0])
        took.append(time.monotonic() - start)
    assert sums[0] == pytest.approx(sums[1])
    assert took[1] < 3 * took[0] + 1


def test_date_shapes(spark):
    rows = [("2020-02-29 10:11:12",), ("2019-02-29 10:11:12",), ("2020-01-01T00:00:00Z",),
            ("12/31/2021 23:59",), ("2021-01-01 10:00:60",), ("2021-01-01 10:00:00\n",),
            (" 2021-01-01 10:00:00",), ("2021-1-01 10:00:00",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    out = df.select(F.date_format(dates.blog_wall_time(F.col("d")), "yyyy-MM-dd HH:mm:ss"),
                    dates.blog_time_format(F.col("d"))).collect()
    assert [tuple(r) for r in out] == [
        ("2020-02-29 10:11:12", "space"), (None, None), ("2020-01-01 00:00:00", "iso"),
        ("2021-12-31 23:59:00", "us"), (None, None), (None, None), (None, None), (None, None),
        (None, None)]


def test_exact_medians_against_numpy(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(-200000, 900000))) for _ in range(3001)]
    rows += [("even", float(v)) for v in (5, 1, 9, 7)]
    rows += [(None, 4.0), (None, 8.0), ("one", 42.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["_group"]: r["m"] for r in quantiles.exact_medians(df, "g", "v", "m").collect()}
    for g in ("hot", "even", None, "one"):
        assert got[g] == pytest.approx(float(np.median([v for k, v in rows if k == g])))


def test_page_rank_against_power_iteration(spark):
    edges = [(1, 2, 1.0), (1, 3, 3.0), (2, 3, 1.0), (3, 1, 2.0), (4, 3, 1.0)]
    nodes = [1, 2, 3, 4, 5]
    d, n = 0.85, len(nodes)
    ranks = page_rank(spark.createDataFrame([(v,) for v in nodes], "id long"),
                      spark.createDataFrame(edges, "src long, dst long, weight double"))
    got = {r["id"]: r["rank"] for r in ranks.collect()}
    idx = {v: i for i, v in enumerate(nodes)}
    out_w = {}
    for u, _, w in edges:
        out_w[u] = out_w.get(u, 0.0) + w
    x = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = sum(x[idx[v]] for v in nodes if v not in out_w)
        y = np.full(n, (1 - d) / n + d * dangling / n)
        for u, v, w in edges:
            y[idx[v]] += d * x[idx[u]] * w / out_w[u]
        x = y
    for v in nodes:
        assert got[v] == pytest.approx(x[idx[v]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_unsettled_ranks_are_an_error(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="after 2 steps"):
        page_rank(nodes, edges, max_iterations=2, block=2)


def test_h_index_against_brute_force(spark):
    rng = random.Random(9)
    rows = [(g, rng.random() * 30) for g in range(6) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "g long, s double")
    got = {r["g"]: r["h"] for r in h_index(df, "g", "s").collect()}
    for g in range(6):
        scores = sorted((s for k, s in rows if k == g), reverse=True)
        expected = max([m for m in range(1, len(scores) + 1) if scores[m - 1] >= m], default=0)
        assert got[g] == expected
