"""Stationary random-walk rank (PageRank) over a weighted directed graph.

    rank(v) = (1 - d) / N + d * (sum over edges u->v of rank(u) * w / W(u) + D / N)

with ``W(u)`` the out-weight of ``u`` and ``D`` the rank held by nodes without
out-edges.  With a uniform jump, the same ranks are the normalised solution of
``x = (1 - d) / N + d * P^T x`` where dangling nodes simply pass nothing on, so
no per-step scalar is needed: steps are chained as DataFrame joins (edge list
joined to the current vector, contributions summed per target, combined
map-side), ``block`` steps per Spark job.  Each block ends in a checkpoint in
the shared checkpoint folder, so plans and lineage stay short and a lost
executor recomputes at most one block.  The edge list is hash-partitioned by
source once, sized by its row count, and each step's vector comes out of an
aggregate on the node id, so the per-step join moves only the vector.  The
driver receives one L1 change per block and the final sum used to normalise.
Ranks that have not settled within the allowed steps are an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogmart.session import shared_root


ROWS_PER_PARTITION = 2_000_000


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-10, max_iterations: int = 1000,
              block: int = 10) -> DataFrame:
    """Ranks of ``nodes(id)`` over ``edges(src, dst, weight)``; returns (id, rank)."""
    spark = nodes.sparkSession
    shared_root(spark)
    nodes = nodes.select("id").distinct().checkpoint()
    # The edge list feeds both the out-weights and the links: build it once.
    edges = edges.select("src", "dst", "weight").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    # Each node also gets a zero-weight edge to itself: every node then appears
    # as a target of every step, and the same aggregate carries its old rank.
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"), F.lit(0.0).alias("s"))
             .unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"),
                                       F.lit(0.0).alias("p"), F.lit(1.0).alias("s")))
             ).checkpoint()
    parts = max(1, -(-links.count() // ROWS_PER_PARTITION))
    links = links.repartition(parts, "src").checkpoint()
    jump = (1 - damping) / n

    def step(vec: DataFrame) -> DataFrame:
        sources = vec.select(F.col("id").alias("src"), F.col("rank").alias("_r"))
        return (links.join(sources, "src").groupBy(F.col("dst").alias("id"))
                .agg((F.lit(jump) + damping * F.sum(F.col("_r") * F.col("p"))).alias("rank"),
                     F.sum(F.col("_r") * F.col("s")).alias("_old")))

    vec = nodes.select("id", F.lit(1.0 / n).alias("rank")).repartition(parts, "id").checkpoint()
    for _ in range(0, max_iterations, block):
        for _ in range(block):
            vec = step(vec.select("id", "rank"))
        vec = vec.checkpoint()
        change = vec.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).collect()[0][0]
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iterations} steps")
    total = vec.agg(F.sum("rank")).collect()[0][0]
    return vec.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
