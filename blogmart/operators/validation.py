"""Row validation with a quarantine, in one pass over the input.

A rule set maps rule names to boolean column expressions that are true when a
row breaks the rule.  Each row gets the array of rules it breaks; rows with
none are clean.  ``write_validated`` writes clean and failing rows in a
single job, as the two partitions ``status=clean`` and ``status=quarantine``
of one new folder, so the input is read once however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLEAN, QUARANTINE = "clean", "quarantine"


def with_broken_rules(df: DataFrame, rules: dict[str, Column], out: str = "rules") -> DataFrame:
    """Add ``out``: names of the rules a row breaks (empty for a clean row)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(out, F.filter(F.array(*flags), lambda r: r.isNotNull()))


def write_validated(annotated: DataFrame, path: str, rules_col: str = "rules") -> None:
    status = F.when(F.size(rules_col) == 0, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    annotated.withColumn("status", status).write.partitionBy("status").parquet(path)


def read_clean(spark: SparkSession, path: str, rules_col: str = "rules") -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == CLEAN).drop("status", rules_col)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == QUARANTINE).drop("status")


def rule_counts(quarantine: DataFrame, keys: list[str], rules_col: str = "rules") -> DataFrame:
    """One row per (keys, rule) broken, with the number of rows breaking it."""
    return (quarantine.select(*keys, F.explode(rules_col).alias("rule"))
            .groupBy(*keys, "rule").agg(F.count(F.lit(1)).alias("n_rows")))
