"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.session import new_run_folder


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(frame: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write a frame as Parquet below the cluster's shared folder and read it back.

    This cuts the lineage: later steps reread files that survive the loss of an
    executor instead of recomputing the frame.  The write's own shuffle files are
    removed as soon as it is done.
    """
    spark = frame.sparkSession
    path = f"{new_run_folder(spark, purpose)}/rows"
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def nested(docs: DataFrame, **columns: Column) -> DataFrame:
    """All columns of ``docs`` inside one struct ``document``, beside new columns.

    Results never clash with columns that the documents already carry.
    """
    document = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    return docs.select(document, *[column.alias(name) for name, column in columns.items()])
