"""Incremental loads driven by a high-water mark of received rows.

A run takes the source rows received after the last committed mark and at or
before its cut-off, merges them into an upsert table, and only then commits the
cut-off as the new mark.  A run that stops anywhere before that is simply run
again: it takes the same rows, and those merged already change nothing, so no row
is lost or counted twice.  A cut-off may lie any number of days after the mark,
so a backlog needs one run, not one a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.operators.upsert_table import UpsertTable
from blogmart.sources.files import commit_log

MARK_SCHEMA = "cutoff timestamp"


class IncrementalLoad:
    """Loads a source into ``table``, with its marks kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, table: UpsertTable, time_col: str = "ingested_at"):
        self.spark, self.root = spark, root.rstrip("/")
        self.table, self.time_col = table, time_col

    def high_water_mark(self) -> dt.datetime | None:
        """The last committed cut-off, as an aware UTC datetime (None before any run)."""
        marks = commit_log(self.spark, self.root, "marks", MARK_SCHEMA)
        mark = marks.agg(F.max("cutoff")).collect()[0][0]
        if mark is not None and mark.tzinfo is None:
            mark = mark.astimezone(dt.timezone.utc)
        return mark

    def pending(self, source: DataFrame, cutoff: dt.datetime) -> DataFrame:
        """The rows that a run with this cut-off takes."""
        rows = source.where(F.col(self.time_col) <= F.lit(cutoff))
        mark = self.high_water_mark()
        return rows if mark is None else rows.where(F.col(self.time_col) > F.lit(mark))

    def run(self, source: DataFrame, cutoff: dt.datetime) -> None:
        self.table.merge(self.pending(source, cutoff))
        self.spark.createDataFrame([(cutoff,)], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/marks")
