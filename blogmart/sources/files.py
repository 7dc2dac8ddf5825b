"""File sources and sinks: headerless CSV exports and write-once Parquet folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blogmart.sources import tables

# Field order of the headerless CSV exports, by position.
CSV_FIELDS = {
    "blog_authors": ["author_id", "author", "meibi", "meibx",
                     "word_count_stopwords", "word_count_nostopwords"],
    "blog_posts": ["post_id", "title", "blogger_name", "blogger_id", "number_of_comments",
                   "content", "url", "date", "number_of_retrieved_comments"],
    "blog_comments": ["comment_id", "post_id", "content", "author", "date", "vote"],
}


def positional_schema(n_fields: int) -> T.StructType:
    """``_c0`` … ``_c{n-1}``, all nullable strings."""
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n_fields)])


def read_headerless_csv(spark: SparkSession, path: str, n_fields: int,
                        rfc4180: bool = False) -> DataFrame:
    """Read a headerless CSV export with an all-string positional schema.

    By default the reader's own defaults apply (backslash escapes, one record
    per line, empty fields read as NULL, white space kept).  ``rfc4180=True``
    reads standard quoting instead: doubled quotes inside quoted fields and
    line breaks inside quoted fields, one record per logical row.
    """
    reader = spark.read.schema(positional_schema(n_fields))
    if rfc4180:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)


def read_export(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw export in Parquet (typed) or headerless CSV (named strings)."""
    if fmt == "parquet":
        return spark.read.schema(tables.SCHEMAS[table]).parquet(path)
    if fmt in ("csv", "csv_rfc4180"):
        names = CSV_FIELDS[table]
        raw = read_headerless_csv(spark, path, len(names), rfc4180=fmt == "csv_rfc4180")
        return raw.toDF(*names)
    raise ValueError(f"unknown export format {fmt!r}")


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet folder; fail, writing nothing, if it exists."""
    df.write.mode("errorifexists").parquet(path)


class LogMissing(RuntimeError):
    """Raised when data folders exist whose commit log is gone."""


def commit_log(spark: SparkSession, root: str, log: str, schema: str) -> DataFrame:
    """The commit log ``<root>/<log>``, started empty when ``root`` holds no data yet.

    Data without its log means that the log was lost.  That is an error: going on
    as if there were no table would drop every row committed so far.
    """
    path = f"{root}/{log}"
    if not _exists(spark, path):
        if _exists(spark, root) and _parquet_files(spark, root).limit(1).count():
            raise LogMissing(f"{root} holds data, but its commit log {path} is missing")
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _parquet_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).option(
        "pathGlobFilter", "*.parquet").load(root).select("path")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        _parquet_files(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
