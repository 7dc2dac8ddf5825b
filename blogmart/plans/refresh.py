"""The daily warehouse refresh, as one Spark application.

1. Stage the five star tables; each becomes the current snapshot of its own
   staging folder, replacing the previous run's (nothing else under the
   staging root is touched and nothing is deleted).
2. After each transform (authors, posts, comments) append an audit row to
   ``script_log``: the transform's name and how many input files it read.
3. Check keys and widths of the staged tables and store the violations below
   the staging root; with ``strict=True`` any violation stops the run before loading.
4. Only when all five tables are staged, load each into the warehouse table of
   the same name, binding columns by name.  ``overwrite`` (the default)
   replaces each table's rows; ``append`` adds every run's full load.

A run stopped anywhere is repaired by running again in overwrite mode: every
load replaces its whole table, so no table keeps rows from two runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.operators import checks
from blogmart.plans.star import STAR_TABLES, Exports, Scorer, read_staged, stage_star_table
from blogmart.session import new_run_folder
from blogmart.sources import warehouse

# Transforms of the daily run: audit name, export it is counted by, tables it stages.
TRANSFORMS = (
    ("authors", "blog_authors", ("author", "word_count")),
    ("posts", "blog_posts", ("posts",)),
    ("comments", "blog_comments", ("comments", "comment_review")),
)

SMALLINT_MAX = 32767


class ViolationsFound(RuntimeError):
    """Raised by a strict refresh when staged tables break keys or widths."""


@dataclass
class RefreshResult:
    counts: DataFrame
    key_violations: DataFrame
    column_violations: DataFrame


def stage_all(spark: SparkSession, exports: Exports, staging_root: str,
              database: str | None = None, scorer: Scorer | None = None) -> None:
    """Stage the five star tables; with a database, audit each transform."""
    scorer = scorer or exports.model(spark)
    for script, export, tables_made in TRANSFORMS:
        for name in tables_made:
            stage_star_table(spark, exports, staging_root, name, scorer)
        if database is not None:
            n_files = len(exports.read(spark, export).inputFiles())
            if n_files > SMALLINT_MAX:
                raise ValueError(f"{script} read {n_files} files, more than script_log can hold")
            audit = spark.createDataFrame([(script, n_files)],
                                          "script_name string, processed_file smallint")
            audit.write.insertInto(f"`{database}`.`script_log`")


def staged_tables(spark: SparkSession, staging_root: str) -> dict[str, DataFrame]:
    return {name: read_staged(spark, staging_root, name) for name in STAR_TABLES}


def load_all(spark: SparkSession, staged: dict[str, DataFrame], database: str, mode: str) -> None:
    for name, table in staged.items():
        warehouse.bulk_load(spark, table, f"`{database}`.`{name}`", mode)


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    rows = [(name, spark.table(f"`{database}`.`{name}`").count()) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def _stored(report: DataFrame, path: str) -> DataFrame:
    report.write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def refresh_warehouse(spark: SparkSession, exports: Exports, staging_root: str, database: str,
                      mode: str = "overwrite", strict: bool = False,
                      database_location: str | None = None,
                      scorer: Scorer | None = None) -> RefreshResult:
    """Run the whole daily refresh; returns row counts and the violation reports.

    ``scorer`` replaces the lexicon rules by the caller's own sentiment analyser.
    """
    warehouse.create_database(spark, database, database_location)
    warehouse.create_warehouse_tables(spark, database)
    stage_all(spark, exports, staging_root, database, scorer)
    staged = staged_tables(spark, staging_root)
    reports = f"{staging_root.rstrip('/')}/_violations/{uuid.uuid4().hex}"
    keys = _stored(checks.key_violations(staged), f"{reports}/keys")
    widths = _stored(checks.column_violations(staged), f"{reports}/widths")
    if strict and not (keys.isEmpty() and widths.isEmpty()):
        raise ViolationsFound("staged tables break declared keys or widths; nothing was loaded")
    load_all(spark, staged, database, mode)
    return RefreshResult(table_counts(spark, database), keys, widths)


def table_profile(spark: SparkSession, database: str) -> DataFrame:
    """Per warehouse table: rows, distinct rows and NULL fields."""
    parts = []
    for name in STAR_TABLES:
        table = spark.table(f"`{database}`.`{name}`")
        nulls = sum((F.col(c).isNull().cast("int") for c in table.columns), F.lit(0))
        distinct = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(distinct.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.coalesce(F.sum(nulls * F.col("n")), F.lit(0)).alias("n_null_cells")))
    return reduce(DataFrame.unionByName, parts)


def fresh_warehouse(spark: SparkSession) -> tuple[str, str, str]:
    """A new staging root, database name and database folder for one run."""
    run = new_run_folder(spark, "refresh")
    return f"{run}/staging", f"blogmart_{uuid.uuid4().hex[:12]}", f"{run}/warehouse"


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily refresh in overwrite mode into a new warehouse; rows per table."""
    staging, db, location = fresh_warehouse(spark)
    return refresh_warehouse(spark, Exports.in_folder(data_dir), staging, db,
                             database_location=location).counts


def warehouse_refresh_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two refreshes in append mode into a new warehouse; rows per table after both."""
    staging, db, location = fresh_warehouse(spark)
    exports = Exports.in_folder(data_dir)
    refresh_warehouse(spark, exports, staging, db, mode="append", database_location=location)
    return refresh_warehouse(spark, exports, staging, db, mode="append",
                             database_location=location).counts


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The script_log rows one refresh writes into an empty log."""
    staging, db, location = fresh_warehouse(spark)
    refresh_warehouse(spark, Exports.in_folder(data_dir), staging, db, database_location=location)
    return spark.table(f"`{db}`.`script_log`")


def _staged_checks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    staging = new_run_folder(spark, "staging")
    stage_all(spark, Exports.in_folder(data_dir), staging)
    return staged_tables(spark, staging)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the five staged tables."""
    return checks.key_violations(_staged_checks(spark, data_dir))


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-wide values, in UTF-8 bytes, in the five staged tables."""
    return checks.column_violations(_staged_checks(spark, data_dir))
