"""Tables with one row per key that take deliveries of new and changed rows.

The rows lie in a catalog table that Spark buckets by their key.  A merge appends
the delivery's rows that are newer than what the table has, so it writes as much as
the delivery brings, whatever the table's size, and a delivery that is merged again
writes nothing.  Reading picks the newest row of each key.  Neither shuffles the
table, because each bucket holds all versions of its keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blogmart.operators.versions import latest_by_key
from blogmart.session import new_run_folder


def new_database(spark: SparkSession, purpose: str) -> str:
    """A new database for one run of a job, in a folder of its own."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_folder(spark, purpose)}/tables'")
    return name


def create_bucketed(spark: SparkSession, name: str, schema: StructType, key: str, buckets: int) -> None:
    """Create a table whose rows are dealt to ``buckets`` by their key, unless it exists."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
              f" CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS")


class UpsertTable:
    """``schema`` rows, one per ``key``, in the version with the greatest ``order_col``.

    ``name`` is a catalog table, made if it is missing; ``buckets`` counts only then.  A
    bucket is read by one task, so a large table needs many.  Where different rows may share a
    key and a time, ``latest`` picks one row per key.  One merge runs at a time.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType, key: str,
                 order_col: str = "ingested_at", buckets: int = 16,
                 latest: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.name, self.key, self.order_col = spark, name, key, order_col
        self.ties, self.latest = latest is not None, latest or (lambda rows: latest_by_key(rows, key, order_col))
        create_bucketed(spark, name, schema, key, buckets)
        described = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
        self.buckets = int(described["data_type"])

    def stored(self) -> DataFrame:
        """All versions, also those that another session has just added."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def current(self) -> DataFrame:
        return self.latest(self.stored())

    def merge(self, delivery: DataFrame) -> None:
        """Add the delivery's rows that are newer than the stored ones.

        A merge that stops midway can be repeated: rows that it has added are not added again.
        """
        table = self.stored()
        names = table.columns
        stored = table.groupBy(F.col(self.key).alias("_key")).agg(F.max(self.order_col).alias("_stored"))
        rows = self.latest(delivery.select(*names).repartition(self.buckets, self.key))
        time = F.col(self.order_col)
        newer = time >= F.col("_stored") if self.ties else time > F.col("_stored")
        added = rows.join(stored, F.col(self.key) == F.col("_key"), "left") \
            .where(F.col("_stored").isNull() | newer).select(*names)
        (added.subtract(table) if self.ties else added).write.insertInto(self.name)

    def compact(self, name: str) -> UpsertTable:
        """Copy the current rows to a new table, once old versions take up too much room."""
        schema = self.spark.table(self.name).schema
        copy = UpsertTable(self.spark, name, schema, self.key, self.order_col, self.buckets,
                           self.latest if self.ties else None)
        copy.merge(self.current())
        return copy
