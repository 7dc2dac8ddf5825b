"""Spreading scans of a few large row groups over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a freshly read file scan over at least the cluster's parallelism.

    Only for a plain scan: its partition count comes from the file listing,
    without running anything.  A large input already arrives in many scan
    partitions and passes through unchanged; an input with fewer partitions
    than cores (one big row group, a single small file) is redistributed
    round-robin so the per-row work that follows uses every core.  After a
    shuffle, adaptive execution sizes the partitions instead.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
