"""Communities of a weighted graph, found by maximising modularity (the Louvain method).

In each turn about half of the nodes, another half each time, move to the neighbouring
community that gains most; if all moved at once, neighbours would swap places forever.
Once few still move, every community becomes one node and the same starts again on the
smaller graph.  A turn is joins and sums over the links; the driver sees counts alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogmart.session import new_run_folder


def _kept(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written below ``folder`` and read back.

    A checkpoint would carry what Spark has derived about the columns from turn to turn,
    and planning would take longer each time.
    """
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _turn(links: DataFrame, places: DataFrame, total: float, turn: int) -> DataFrame:
    """``places`` (id, degree, community) after one turn, with the former community as ``old``."""
    own = places.select(F.col("id").alias("src"), "degree", F.col("community").alias("old"))
    sizes = places.groupBy("community").agg(F.sum("degree").alias("size"))
    near = links.join(places.select(F.col("id").alias("dst"), "community"), "dst") \
        .groupBy("src", "community").agg(F.sum("weight").alias("near"))
    stays = F.col("community") == F.col("old")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0.0)
    choice = F.struct((F.col("near") - F.col("degree") * others / F.lit(total)).alias("gain"),
                      stays.alias("stays"), F.negative("community").alias("least"))
    best = near.join(own, "src").join(sizes, "community").groupBy("src", "degree", "old").agg(F.max(choice).alias("best"))
    moves = F.pmod(F.xxhash64("src", F.lit(turn)), F.lit(2)) == 0
    return best.select(F.col("src").alias("id"), "degree", "old",
                       F.when(moves, F.negative("best.least")).otherwise(F.col("old")).alias("community"))


def _settled(links: DataFrame, places: DataFrame, total: float, turns: int, folder: str) -> DataFrame:
    """``places`` once two turns in a row have moved fewer than one node in a thousand."""
    linked = links.select("src", "dst", "weight").unionByName(
        places.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("weight")))
    quiet, few = 0, places.count() / 1000
    for turn in range(turns):
        places = _kept(_turn(linked, places, total, turn), folder)
        quiet = quiet + 1 if places.where("community != old").count() <= few else 0
        if quiet == 2:
            break
    return places.select("id", "degree", "community")


def _merged(links: DataFrame, places: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The graph whose nodes are the communities."""
    ends = places.select("id", "community")
    between = links.join(ends.toDF("src", "a"), "src").join(ends.toDF("dst", "b"), "dst").where("a != b") \
        .groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight"))
    return _kept(between, folder), _kept(places.groupBy(F.col("community").alias("id")).agg(
        F.sum("degree").alias("degree")), folder)


def _modularity(links: DataFrame, nodes: DataFrame, total: float) -> float:
    """Of the communities that the nodes stand for."""
    across = links.agg(F.sum("weight")).first()[0] or 0.0
    return 1 - across / total - nodes.agg(F.sum((F.col("degree") / F.lit(total)) ** 2)).first()[0]


def find_communities(nodes: DataFrame, edges: DataFrame, turns: int = 20, least_gain: float = 1e-4) -> DataFrame:
    """(id, community) for every one of ``nodes`` (id); a community is named by its least id.

    ``edges`` (a, b, weight) holds each linked pair once, with ids of ``nodes``.  A node without
    edges is a community of its own.
    """
    folder = new_run_folder(nodes.sparkSession, "communities")
    weight = F.col("weight").cast("double").alias("weight")
    pairs = edges.where("a != b and weight > 0")
    pairs = _kept(pairs.select("a", "b", weight), folder)
    links = pairs.toDF("src", "dst", "weight").unionByName(pairs.toDF("dst", "src", "weight"))
    graph = _kept(links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree")), folder)
    members = nodes.select("id", F.col("id").alias("community")).distinct()
    total = links.agg(F.sum("weight")).first()[0]
    best = _modularity(links, graph, total) if total else None
    while best is not None:
        places = _settled(links, graph.withColumn("community", F.col("id")), total, turns, folder)
        links, graph = _merged(links, places, folder)
        quality = _modularity(links, graph, total)
        if quality < best + least_gain:
            break
        best = quality
        merged = places.select(F.col("id").alias("community"), F.col("community").alias("next"))
        members = _kept(members.join(merged, "community", "left").select(
            "id", F.coalesce("next", "community").alias("community")), folder)
    names = members.groupBy("community").agg(F.min("id").alias("name"))
    return members.join(names, "community").select("id", F.col("name").alias("community"))
