"""The warehouse: catalog tables for the star schema, bulk loads and JDBC delivery.

Tables are catalog tables ``USING parquet`` in a database whose location the
caller chooses.  Every column is text, as declared; keys and widths are
checked by queries (``blogmart.operators.checks``), not by the table format.
Loads bind staged columns to table columns by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.plans.star import STAR_COLUMNS

SCRIPT_LOG_COLUMNS = [("script_name", "string"), ("processed_file", "smallint")]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{loc}")


def create_warehouse_tables(spark: SparkSession, database: str, reset: bool = False) -> None:
    """Create the five star tables and ``script_log`` if missing.

    ``reset=True`` drops existing tables first, so they start empty.
    """
    specs = {name: [(c, "string") for c in cols] for name, cols in STAR_COLUMNS.items()}
    specs["script_log"] = SCRIPT_LOG_COLUMNS
    for name, cols in specs.items():
        full = f"{_quote(database)}.{_quote(name)}"
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
        body = ", ".join(f"{_quote(c)} {t}" for c, t in cols)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({body}) USING parquet")


def bulk_load(spark: SparkSession, staged: DataFrame | str, table: str,
              mode: str = "overwrite") -> None:
    """Load a staged table into an existing warehouse table, columns bound by name.

    ``mode='overwrite'`` replaces the table's rows, ``'append'`` adds to them.
    A staged table missing one of the target's columns is an error.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    df = spark.read.parquet(staged) if isinstance(staged, str) else staged
    target = spark.table(table)
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in target.columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"staged data lacks columns {missing} of {table}")
    aligned = df.select(*[F.col(by_lower[c.lower()]).cast(t).alias(c)
                          for c, t in target.dtypes])
    aligned.write.insertInto(table, overwrite=(mode == "overwrite"))


def publish_jdbc(df: DataFrame, url: str, table: str, user: str | None = None,
                 password: str | None = None, mode: str = "overwrite",
                 max_connections: int = 8, driver: str | None = None) -> None:
    """Deliver a table to an external SQL database from the executors.

    At most ``max_connections`` tasks write at once (the frame is coalesced to
    that many partitions).  ``overwrite`` truncates the remote table and keeps
    its declared column types, so a value the remote column cannot hold fails
    the delivery rather than being cut.
    """
    props = {"truncate": "true"} if mode == "overwrite" else {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    out = df.coalesce(max_connections)
    (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
     .option("numPartitions", max_connections).options(**props).save())
