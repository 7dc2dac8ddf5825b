"""What the daily deliveries of the exports brought, and who wrote the comments in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.functions import dates
from blogmart.functions.text import name_key, strip_white
from blogmart.plans import sql_fragments as q
from blogmart.plans.blog import Blog

# The exports that arrive daily, with the key of their records.
DELIVERED = {"blog_authors": "author_id", "blog_posts": "post_id", "blog_comments": "comment_id"}

_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def daily_arrivals(rows: DataFrame, key: str) -> DataFrame:
    """Per UTC day from the first to the last ``ingested_at``: rows received, keys seen
    for the first time, keys seen before, and rows that repeat another of that day."""
    received = rows.select(F.col(key).alias("key"), dates.utc_date(F.col("ingested_at")).alias("day"),
                           F.sha2(F.to_json(F.struct(*rows.columns), _EXACT_TIMES), 256).alias("row"))
    distinct = received.groupBy("key", "day", "row").agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct.groupBy("key", "day").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("key"))
    per_day = per_key.withColumn("is_new", is_new).groupBy("day").agg(
        F.sum("n_rows").alias("n_rows"), F.count_if("is_new").alias("n_new"),
        F.count_if(~F.col("is_new")).alias("n_updated"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeated"))
    days = received.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return days.join(per_day, "day", "left").fillna(0)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals of all three exports."""
    blog = Blog(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        daily_arrivals(blog.table(name), key).select(F.lit(name).alias("table_name"), "*")
        for name, key in DELIVERED.items()])


DELIVERY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, d.day, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(n_new, 0) AS BIGINT) AS n_new,
       CAST(coalesce(n_keys, 0) - coalesce(n_new, 0) AS BIGINT) AS n_updated,
       CAST(coalesce(n_rows - n_distinct, 0) AS BIGINT) AS n_repeated
FROM (SELECT CAST(unnest(generate_series(min(ingested_at)::DATE, max(ingested_at)::DATE,
                                         INTERVAL 1 DAY)) AS DATE) AS day FROM {name}) d
LEFT JOIN (SELECT ingested_at::DATE AS day, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys
           FROM {name} GROUP BY 1) r ON r.day = d.day
LEFT JOIN (SELECT day, count(*) AS n_distinct
           FROM (SELECT DISTINCT *, ingested_at::DATE AS day FROM {name}) GROUP BY 1) u ON u.day = d.day
LEFT JOIN (SELECT day, count(*) AS n_new
           FROM (SELECT {key}, min(ingested_at)::DATE AS day FROM {name} GROUP BY 1)
           GROUP BY 1) f ON f.day = d.day""" for name, key in DELIVERED.items())


def comment_author_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered author of each current comment, and how its author text names them."""
    blog = Blog(spark, data_dir)
    ids = blog.authors.select("author_id", F.col("author_id").cast("string").alias("id_text")).distinct()
    names = blog.authors.groupBy(name_key(F.col("author")).alias("name")).agg(
        F.min("author_id").alias("named_id"), F.count_distinct("author_id").alias("n_named")).where(
        F.col("name") != "")
    text = F.col("text")
    comments = blog.current_comments("author").select("comment_id", strip_white(F.col("author")).alias("text"))
    unpadded = F.when(text.rlike("^[0-9]+$"), F.regexp_replace(text, "^0+(?=.)", "")).otherwise(text)
    matched = (comments.withColumn("unpadded", unpadded).withColumn("name_text", name_key(text))
               .join(ids, F.col("unpadded") == F.col("id_text"), "left")
               .join(names, F.col("name_text") == F.col("name"), "left"))
    matched_by = (F.when(F.col("id_text") == text, "id").when(F.col("id_text").isNotNull(), "padded_id")
                  .when(F.col("n_named") == 1, "name").when(F.col("n_named") > 1, "shared_name")
                  .otherwise("none"))
    author = F.coalesce("author_id", F.when(F.col("n_named") == 1, F.col("named_id")))
    return matched.select("comment_id", author.alias("author_id"), matched_by.alias("matched_by"))


COMMENT_AUTHOR_RESOLUTION_SQL = f"""
WITH {q.CURRENT_COMMENTS},
ids AS (SELECT DISTINCT author_id, CAST(author_id AS VARCHAR) AS id FROM blog_authors),
names AS (SELECT lower(regexp_replace(trim(author, ' ' || chr(9) || chr(10) || chr(13)), '\\s+', ' ', 'g')) AS name,
                 min(author_id) AS author_id, count(DISTINCT author_id) AS n
          FROM blog_authors GROUP BY 1),
c AS (SELECT comment_id, trim(author, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM current_comments)
SELECT c.comment_id,
       coalesce(i.author_id, p.author_id, CASE WHEN n.n = 1 THEN n.author_id END) AS author_id,
       CASE WHEN i.id IS NOT NULL THEN 'id' WHEN p.id IS NOT NULL THEN 'padded_id'
            WHEN n.n = 1 THEN 'name' WHEN n.n > 1 THEN 'shared_name' ELSE 'none' END AS matched_by
FROM c LEFT JOIN ids i ON i.id = c.t
LEFT JOIN ids p ON regexp_full_match(c.t, '[0-9]+') AND p.id = ltrim(c.t, '0')
LEFT JOIN names n ON n.name <> '' AND n.name = lower(regexp_replace(c.t, '\\s+', ' ', 'g'))
"""
