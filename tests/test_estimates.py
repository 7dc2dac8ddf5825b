"""Approximate jobs against exact answers, within their stated error bounds."""

import math
import os

import pytest

from blogmart.plans import estimates, influence, sentiment_jobs, text_jobs
from blogmart.plans import sql_fragments as q
from blogmart.plans.insights import COMMENT_DELAYS_SQL
from duckdb_check import duckdb_rows


@pytest.fixture(scope="module")
def sf(request):
    from conftest import data_root
    return os.path.join(data_root(), "sf0.01")


def test_distinct_commenters_within_five_percent(spark, sf):
    _, exact = duckdb_rows(f"""
        WITH {q.CURRENT_COMMENTS}
        SELECT post_id, count(DISTINCT {q.commenter_expr('author')}) FROM current_comments
        WHERE post_id IS NOT NULL GROUP BY 1""", sf)
    got = dict(estimates.approx_distinct_commenters_per_post(spark, sf).collect())
    assert set(got) == {p for p, _ in exact}
    for post, n in exact:
        assert abs(got[post] - n) <= max(1, 0.05 * n)


def test_quiet_posts_take_little_memory(spark, scratch):
    rows = spark.range(20_000).selectExpr(
        "id AS comment_id", "id AS post_id", "'x' AS content", "if(id % 2 = 0, concat('reader ', id), 'guest') AS author",
        "'2023-01-01' AS date", "'1' AS vote", "timestamp'2023-01-01' AS ingested_at")
    rows.write.parquet(os.path.join(scratch, "blog_comments.parquet"))
    estimated = estimates.approx_distinct_commenters_per_post(spark, scratch)
    assert estimated.where("est_commenters = if(post_id % 2 = 0, 1, 0)").count() == 20_000
    # Registers of a fixed size would be columns of a hash map with a row per post.
    assert "ObjectHashAggregate" in estimated._jdf.queryExecution().executedPlan().toString()


def test_delay_quantiles_rank_error(spark, sf):
    _, rows = duckdb_rows(f"WITH {COMMENT_DELAYS_SQL} SELECT blogger_id, list(delay_s) FROM delays "
                          "GROUP BY 1", sf)
    exact = {b: sorted(v) for b, v in rows}
    for r in estimates.approx_comment_delay_quantiles(spark, sf).collect():
        values = exact[r["blogger_id"]]
        n = len(values)
        assert r["n_comments"] == n
        for qv, got in ((0.5, r["p50_delay_s"]), (0.9, r["p90_delay_s"]), (0.99, r["p99_delay_s"])):
            target = math.ceil(qv * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            near = any(abs(k - target) <= slack for k in ranks)
            assert near or abs(got - values[target - 1]) <= 0.1 * abs(values[target - 1])


def test_heavy_tokens_bounds(spark, sf):
    _, rows = duckdb_rows(f"""
        WITH {q.CURRENT_COMMENTS},
        t AS (SELECT regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS token
              FROM (SELECT unnest(list_filter(regexp_split_to_array(lower(content), '\\s+'),
                                              lambda x: x <> '')) AS piece
                    FROM current_comments WHERE content IS NOT NULL))
        SELECT token, count(*) FROM t WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words)
        GROUP BY 1""", sf)
    exact = dict(rows)
    total = sum(exact.values())
    got = dict(text_jobs.approx_top_tokens(spark, sf).collect())
    for token, n in exact.items():
        if n >= 0.005 * total:
            assert token in got
        if n < 0.004 * total:
            assert token not in got
    for token, est in got.items():
        assert abs(est - exact[token]) <= 0.001 * total


def test_sampled_shares_within_bound(spark, sf):
    out = sentiment_jobs.sampled_sentiment_shares(spark, sf).collect()
    _, rows = duckdb_rows(f"""
        WITH {q.CURRENT_COMMENTS}, {q.sentiment_ctes('current_comments')}
        SELECT s.label, count(*) FROM current_comments c JOIN text_sentiment s
        ON s.t = lower(c.content) WHERE c.content IS NOT NULL GROUP BY 1""", sf)
    total = sum(n for _, n in rows)
    exact = {label: n / total for label, n in rows}
    m = 0.01 * total
    assert abs(sum(r["share"] for r in out) - 1.0) < 1e-9
    for r in out:
        p = exact[r["label"]]
        assert abs(r["share"] - p) <= 4 * math.sqrt(p * (1 - p) / m) + 0.01


def test_influence_rank_sums_to_one_and_matches_nodes(spark, sf):
    ranks = dict(influence.blogger_influence_rank(spark, sf).collect())
    _, nodes = duckdb_rows(f"""
        WITH {q.CURRENT_POSTS}
        SELECT author_id FROM blog_authors UNION
        SELECT blogger_id FROM current_posts WHERE blogger_id IS NOT NULL""", sf)
    assert set(ranks) == {n for (n,) in nodes}
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)
    assert min(ranks.values()) >= (1 - 0.85) / len(ranks) - 1e-12
