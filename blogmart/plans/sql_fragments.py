"""DuckDB fragments used to write the independent SQL of the jobs.

Each job module keeps a top-level ``*_SQL`` constant: an independent statement
of what the job returns, written in plain SQL over the exports registered as
views under their table names.  The tests run it in DuckDB and compare it with
the Spark job.  These helpers hold the parts several statements share.
"""

from __future__ import annotations


def time_expr(col: str) -> str:
    """UTC time of a date text in one of the three accepted shapes, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"
        f" THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S')"
        f" WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')"
        f" THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ')"
        f" WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')"
        f" THEN try_strptime({col}, '%m/%d/%Y %H:%M') END)")


def commenter_expr(col: str) -> str:
    norm = f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    return f"(CASE WHEN {norm} NOT IN ('', 'anonymous', 'guest') THEN {norm} END)"


CURRENT_COMMENTS = """current_comments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) AS rn
    FROM blog_comments) WHERE rn = 1)"""

CURRENT_POSTS = """current_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) AS rn
    FROM blog_posts) WHERE rn = 1)"""


def sentiment_ctes(source: str) -> str:
    """CTEs ending in ``text_sentiment(t, score, label)`` for every distinct
    lower-cased non-NULL ``content`` of ``source``, by the lexicon rules."""
    return f"""sent_in AS (SELECT DISTINCT lower(content) AS t FROM {source} WHERE content IS NOT NULL),
sent_pieces AS (
  SELECT t, unnest(p) AS piece, generate_subscripts(p, 1) - 1 AS i
  FROM (SELECT t, list_filter(regexp_split_to_array(t, '\\s+'), lambda x: x <> '') AS p FROM sent_in)),
sent_tok AS (
  SELECT t, i, CASE WHEN length(core) < 2 THEN piece ELSE core END AS tok
  FROM (SELECT t, i, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core
        FROM sent_pieces)),
sent_role AS (SELECT s.t, s.i, m.role FROM sent_tok s JOIN sentiment_modifiers m ON m.token = s.tok),
sent_contrast AS (SELECT t, min(i) AS c FROM sent_role WHERE role = 'contrast' GROUP BY t),
sent_hit AS (SELECT s.t, s.i, l.valence AS v FROM sent_tok s JOIN sentiment_lexicon l ON l.token = s.tok),
sent_mod AS (
  SELECT h.t, h.i, h.v,
    coalesce(sum(CASE WHEN r.role = 'booster' THEN w WHEN r.role = 'dampener' THEN -w END), 0) AS boost,
    coalesce(sum(CASE WHEN r.role = 'negator' THEN 1 ELSE 0 END), 0) AS negs
  FROM sent_hit h LEFT JOIN (
    SELECT r.t, r.i AS ri, r.role, h2.i AS hi,
           CASE h2.i - r.i WHEN 1 THEN 1.0 WHEN 2 THEN 0.95 WHEN 3 THEN 0.9 END AS w
    FROM sent_role r JOIN sent_hit h2 ON h2.t = r.t AND r.i BETWEEN h2.i - 3 AND h2.i - 1
  ) r ON r.t = h.t AND r.hi = h.i
  GROUP BY h.t, h.i, h.v),
sent_sum AS (
  SELECT m.t, sum((m.v + sign(m.v) * 0.293 * m.boost) * pow(-0.74, m.negs)
                  * CASE WHEN c.c IS NULL THEN 1.0 WHEN m.i < c.c THEN 0.5
                         WHEN m.i > c.c THEN 1.5 ELSE 1.0 END) AS s
  FROM sent_mod m LEFT JOIN sent_contrast c ON c.t = m.t GROUP BY m.t),
sent_push AS (
  SELECT i.t, coalesce(s.s, 0.0) AS s,
         least(length(i.t) - length(replace(i.t, '!', '')), 4) AS bangs,
         length(i.t) - length(replace(i.t, '?', '')) AS q
  FROM sent_in i LEFT JOIN sent_sum s ON s.t = i.t),
sent_final AS (
  SELECT t, CASE WHEN s <> 0 THEN s + sign(s) * (0.292 * bangs
              + CASE WHEN q BETWEEN 2 AND 3 THEN 0.18 * q WHEN q > 3 THEN 0.96 ELSE 0 END)
            ELSE s END AS s2
  FROM sent_push),
text_sentiment AS (
  SELECT t, round(s2 / sqrt(s2 * s2 + 15), 4) AS score,
         CASE WHEN round(s2 / sqrt(s2 * s2 + 15), 4) >= 0.05 THEN 'POSITIVE'
              WHEN round(s2 / sqrt(s2 * s2 + 15), 4) <= -0.05 THEN 'NEGATIVE'
              ELSE 'NEUTRAL' END AS label
  FROM sent_final)"""
