"""Validation of the raw exports: clean rows go on, failing rows to a quarantine.

Every job writes the validated table and the quarantine (one pass, see
``blogmart.operators.validation``) under a fresh run folder and returns the
quarantine summarised as one row per key and broken rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.functions import dates, numbers
from blogmart.functions.text import strip_white
from blogmart.operators import validation
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog
from blogmart.session import new_run_folder

URL_PATTERN = r"^https?://"


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_white(c) == "")


def comment_rules() -> dict[str, Column]:
    """Rules a raw comment row can break."""
    date, vote = F.col("date"), F.col("vote")
    return {
        "null_post_id": F.col("post_id").isNull(),
        "null_author": _blank(F.col("author")),
        "null_content": _blank(F.col("content")),
        "bad_date": date.isNotNull() & dates.blog_time(date).isNull(),
        "bad_vote": vote.isNotNull() & ~numbers.is_valid_vote(vote),
    }


def post_rules(known_blogger: Column) -> dict[str, Column]:
    """Rules a raw post row can break; ``known_blogger`` flags ids of the author export."""
    declared = numbers.declared_count(F.col("number_of_comments"))
    retrieved = numbers.plain_count(F.col("number_of_retrieved_comments"))
    url = F.col("url")
    return {
        "null_blogger": F.col("blogger_id").isNull(),
        "unknown_blogger": F.col("blogger_id").isNotNull() & ~known_blogger,
        "bad_date": F.col("date").isNotNull() & dates.blog_time(F.col("date")).isNull(),
        "bad_declared": F.col("number_of_comments").isNotNull() & declared.isNull(),
        "bad_retrieved": F.col("number_of_retrieved_comments").isNotNull() & retrieved.isNull(),
        "retrieved_exceeds_declared": retrieved > declared,
        "bad_url": url.isNull() | ~url.rlike(URL_PATTERN) | url.rlike(r"\s"),
    }


def author_rules(conflicting: Column) -> dict[str, Column]:
    """Rules a raw author record can break; ``conflicting`` flags ids with differing rows."""
    rules = {f"bad_{c}": ~numbers.is_decimal_text(F.col(c))
             for c in ("meibi", "meibx", "word_count_stopwords", "word_count_nostopwords")}
    rules["nostop_exceeds_stop"] = (numbers.decimal_text(F.col("word_count_nostopwords"))
                                    > numbers.decimal_text(F.col("word_count_stopwords")))
    rules["conflicting_id"] = conflicting
    return rules


def _validate(spark: SparkSession, annotated: DataFrame, keys: list[str]) -> DataFrame:
    path = new_run_folder(spark, "validated") + "/rows"
    validation.write_validated(annotated, path)
    return validation.rule_counts(validation.read_quarantine(spark, path), keys)


def raw_comment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw comment row; summary of the quarantine."""
    comments = Blog(spark, data_dir).comments
    return _validate(spark, validation.with_broken_rules(comments, comment_rules()),
                     ["comment_id", "ingested_at"])


def raw_post_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw post row; summary of the quarantine."""
    blog = Blog(spark, data_dir)
    ids = blog.authors.select(F.col("author_id").alias("_known")).distinct()
    posts = blog.posts.join(ids, F.col("blogger_id") == F.col("_known"), "left")
    annotated = validation.with_broken_rules(posts, post_rules(F.col("_known").isNotNull()))
    return _validate(spark, annotated.drop("_known"), ["post_id", "ingested_at"])


def raw_author_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw author records; summary of the quarantine per author and rule."""
    authors = Blog(spark, data_dir).authors
    distinct_rows = authors.groupBy(F.col("author_id").alias("_aid")).agg(
        F.count_distinct(F.struct(*authors.columns)).alias("_versions"))
    joined = authors.join(distinct_rows, F.col("author_id") == F.col("_aid"))
    annotated = validation.with_broken_rules(joined, author_rules(F.col("_versions") >= 2))
    return _validate(spark, annotated.drop("_aid", "_versions"), ["author_id"])


_VOTE_OK = "regexp_full_match(vote, '[+-]?\\d{1,9}')"

RAW_COMMENT_VALIDATION_SQL = f"""
WITH r AS (
  SELECT comment_id, ingested_at, unnest([
    CASE WHEN post_id IS NULL THEN 'null_post_id' END,
    CASE WHEN author IS NULL OR regexp_full_match(author, '\\s*') THEN 'null_author' END,
    CASE WHEN content IS NULL OR regexp_full_match(content, '\\s*') THEN 'null_content' END,
    CASE WHEN date IS NOT NULL AND {q.time_expr('date')} IS NULL THEN 'bad_date' END,
    CASE WHEN vote IS NOT NULL AND NOT {_VOTE_OK} THEN 'bad_vote' END]) AS rule
  FROM blog_comments)
SELECT comment_id, ingested_at, rule, CAST(count(*) AS BIGINT) AS n_rows
FROM r WHERE rule IS NOT NULL GROUP BY 1, 2, 3
"""

RAW_POST_VALIDATION_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(number_of_comments, '\\d+|\\d{{1,3}}(,\\d{{3}})+')
                 THEN TRY_CAST(replace(number_of_comments, ',', '') AS BIGINT) END AS dec,
            CASE WHEN regexp_full_match(number_of_retrieved_comments, '\\d+')
                 THEN TRY_CAST(number_of_retrieved_comments AS BIGINT) END AS ret
  FROM blog_posts),
r AS (
  SELECT post_id, ingested_at, unnest([
    CASE WHEN blogger_id IS NULL THEN 'null_blogger' END,
    CASE WHEN blogger_id IS NOT NULL AND blogger_id NOT IN (SELECT author_id FROM blog_authors)
         THEN 'unknown_blogger' END,
    CASE WHEN date IS NOT NULL AND {q.time_expr('date')} IS NULL THEN 'bad_date' END,
    CASE WHEN number_of_comments IS NOT NULL AND dec IS NULL THEN 'bad_declared' END,
    CASE WHEN number_of_retrieved_comments IS NOT NULL AND ret IS NULL THEN 'bad_retrieved' END,
    CASE WHEN ret > dec THEN 'retrieved_exceeds_declared' END,
    CASE WHEN url IS NULL OR NOT regexp_matches(url, '^https?://') OR regexp_matches(url, '\\s')
         THEN 'bad_url' END]) AS rule
  FROM p)
SELECT post_id, ingested_at, rule, CAST(count(*) AS BIGINT) AS n_rows
FROM r WHERE rule IS NOT NULL GROUP BY 1, 2, 3
"""

_NUM = "regexp_full_match(trim({c}), '\\d+(\\.\\d+)?')"

RAW_AUTHOR_VALIDATION_SQL = f"""
WITH v AS (SELECT author_id, count(*) AS n FROM (SELECT DISTINCT * FROM blog_authors) GROUP BY 1),
r AS (
  SELECT a.author_id, unnest([
    CASE WHEN NOT coalesce({_NUM.format(c='meibi')}, FALSE) THEN 'bad_meibi' END,
    CASE WHEN NOT coalesce({_NUM.format(c='meibx')}, FALSE) THEN 'bad_meibx' END,
    CASE WHEN NOT coalesce({_NUM.format(c='word_count_stopwords')}, FALSE)
         THEN 'bad_word_count_stopwords' END,
    CASE WHEN NOT coalesce({_NUM.format(c='word_count_nostopwords')}, FALSE)
         THEN 'bad_word_count_nostopwords' END,
    CASE WHEN {_NUM.format(c='word_count_stopwords')} AND {_NUM.format(c='word_count_nostopwords')}
          AND CAST(trim(word_count_nostopwords) AS DOUBLE) > CAST(trim(word_count_stopwords) AS DOUBLE)
         THEN 'nostop_exceeds_stop' END,
    CASE WHEN v.n >= 2 THEN 'conflicting_id' END]) AS rule
  FROM blog_authors a JOIN v ON v.author_id = a.author_id)
SELECT author_id, rule, CAST(count(*) AS BIGINT) AS n_rows
FROM r WHERE rule IS NOT NULL GROUP BY 1, 2
"""
