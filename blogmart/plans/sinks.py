"""Sink jobs: Parquet folders that refuse to overwrite."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from blogmart.session import new_run_folder
from blogmart.sources import files, tables


class TargetExists(RuntimeError):
    """Raised when a write-once folder already exists."""


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as an unpartitioned Parquet folder that must not exist yet.

    The existence check is Spark's own (``errorifexists``): nothing is written
    and the existing files stay as they are when the folder is there.
    """
    try:
        files.write_new_parquet(df, path)
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
            raise TargetExists(path) from err
        raise


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every comment row to a new Parquet folder and read it back.

    A second write to the same folder is refused, which the job checks before
    returning the rows read back.
    """
    path = new_run_folder(spark, "sink") + "/comments"
    comments = tables.comments(spark, data_dir)
    write_once(comments, path)
    try:
        write_once(comments, path)
    except TargetExists:
        pass
    else:
        raise RuntimeError(f"writing over {path} was not refused")
    return spark.read.schema(tables.BLOG_COMMENTS).parquet(path)
