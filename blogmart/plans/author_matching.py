"""Finding the author record behind a comment: the one of its time, or the one meant by a misspelt name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.functions import dates
from blogmart.functions.text import id_text, name_key
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog
from blogmart.plans.text_jobs import current_author_records

MAX_EDITS = 2


def records_in_force(authors: DataFrame) -> DataFrame:
    """Author records with the time span in which each was the latest.

    One more row per author, without names and scores, covers the time before the first record.
    """
    records = current_author_records(authors, "ingested_at").select(
        "author_id", F.col("ingested_at").alias("valid_from"), "author", "meibi", "meibx")
    before = records.select("author_id").distinct()
    for field in records.schema[1:]:
        before = before.withColumn(field.name, F.lit(None).cast(field.dataType))
    until = F.lead("valid_from").over(Window.partitionBy("author_id").orderBy(F.col("valid_from").asc_nulls_first()))
    return records.unionByName(before).withColumn("valid_to", until)


def comment_author_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment that names an author id, with the author record in force when it was written.

    Spans of one author don't overlap, so each comment meets one record.  The join is on the
    author's id alone, and adaptive execution splits the comments of prolific authors.
    """
    blog = Blog(spark, data_dir)
    records = records_in_force(blog.authors).withColumn("id", id_text(F.col("author_id")))
    comments = blog.current_comments("author", "date").select(
        "comment_id", F.col("author").alias("by"), dates.blog_time(F.col("date")).alias("comment_time"))
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("comment_time"))
    lasting = F.col("valid_to").isNull() | (F.col("comment_time") < F.col("valid_to"))
    in_force = F.when(F.col("comment_time").isNull(), F.col("valid_from").isNull()).otherwise(begun & lasting)
    return comments.join(records, (F.col("by") == F.col("id")) & in_force).select(
        "comment_id", "author_id", "comment_time", "author", "meibi", "meibx", "valid_from")


COMMENT_AUTHOR_AS_OF_SQL = f"""
WITH {q.CURRENT_COMMENTS},
records AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id, ingested_at ORDER BY author NULLS LAST, meibi NULLS LAST,
         meibx NULLS LAST, word_count_stopwords NULLS LAST, word_count_nostopwords NULLS LAST) AS rn
  FROM blog_authors) WHERE rn = 1),
named AS (SELECT c.comment_id, i.author_id, {q.time_expr('c.date')} AS comment_time
          FROM current_comments c JOIN (SELECT DISTINCT author_id FROM blog_authors) i
            ON CAST(i.author_id AS VARCHAR) = c.author)
SELECT n.comment_id, n.author_id, n.comment_time, r.author, r.meibi, r.meibx, r.ingested_at AS valid_from
FROM named n ASOF LEFT JOIN records r ON r.author_id = n.author_id AND n.comment_time >= r.ingested_at
"""


def _segment(length: Column, part: Column, parts: int) -> tuple[Column, Column]:
    """Start and size of one of ``parts`` nearly equal segments of a text."""
    start = F.floor(part * length / parts).cast("int")
    return start, F.floor((part + 1) * length / parts).cast("int") - start


def similar_names(names: DataFrame, known: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """(``name``, ``form``, ``edits``) for all names and known forms at most ``most`` edits apart.

    A known form is cut into ``most + 1`` segments.  So few edits leave one of them whole, moved
    by no more than ``most`` places.  Names therefore join on the segments that they may share,
    and only those pairs are compared.
    """
    parts = most + 1
    form_length = F.length("form")
    start, size = _segment(form_length, F.col("part"), parts)
    filed = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most)))) \
        .select("form", "part", form_length.alias("length"), F.substring("form", start + 1, size).alias("segment"))
    lengths = F.sequence(F.greatest(F.length("name") - most, F.lit(0)), F.length("name") + most)
    start, size = _segment(F.col("length"), F.col("part"), parts)
    sought = names.withColumn("length", F.explode(lengths)) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most)))) \
        .withColumn("at", F.explode(F.sequence(start - most, start + most))) \
        .where((F.col("at") >= 0) & (F.col("at") + size <= F.length("name"))) \
        .select("name", "part", "length", F.substring("name", F.col("at") + 1, size).alias("segment")).distinct()
    edits = F.levenshtein("name", "form", most)
    return sought.join(filed, ["length", "part", "segment"]).select("name", "form").distinct() \
        .withColumn("edits", edits).where("edits >= 0")


def nearest_authors(names: DataFrame, authors: DataFrame) -> DataFrame:
    """The registered author whose display name is closest to each ``name`` (in normal form).

    ``edits`` is null and ``n_authors`` 0 if all are more than two edits away; ``author_id`` is
    null unless a single author is closest.
    """
    registered = authors.select("author_id", name_key(F.col("author")).alias("form")).where("form is not null").distinct()
    found = similar_names(names, registered.select("form").distinct()).join(registered, "form") \
        .groupBy("name", "edits").agg(F.count_distinct("author_id").alias("n_authors"), F.min("author_id").alias("author_id"))
    nearest = found.groupBy("name").agg(F.min(F.struct("edits", "n_authors", "author_id")).alias("nearest"))
    return names.join(nearest, "name", "left").select(
        "name", F.when(F.col("nearest.n_authors") == 1, F.col("nearest.author_id")).alias("author_id"),
        F.col("nearest.edits").alias("edits"), F.coalesce("nearest.n_authors", F.lit(0)).alias("n_authors"))
