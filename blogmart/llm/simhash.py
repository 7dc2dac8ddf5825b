"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits.

Fingerprints are cut into eight blocks of eight bits.  Two that differ in at
most three bits agree on at least five blocks, so each distinct fingerprint is
filed once under every choice of five blocks and only meets those that share
such a 40-bit key.  A key leaves 24 free bits, which bounds how many distinct
fingerprints can ever meet; exact copies have one fingerprint and meet once.
Within a key, fingerprints within reach are joined to a tree, never to all
pairs, and connected components of these links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from blogmart.llm.components import connected_components
from blogmart.llm.tables import nested, read_table, stored
from blogmart.llm.word_arrays import utf8_texts

BLOCKS = 8
_LOW_BITS = np.uint64(0x0101010101010101)
_PIECE = 1 << 16


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text as a signed 64-bit number.

    Words are split at ASCII white space and A-Z lower-cased; every run of
    ``shingle`` words is hashed, repeats included.  A text with fewer words is one
    shingle; one without words (null, empty) has fingerprint 0.
    """
    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_texts(texts)
        values = np.zeros(len(texts), np.uint64)
        for i in range(len(texts)):
            words = data[offsets[i]:offsets[i + 1]].tobytes().lower().split()
            if words:
                values[i] = _simhash(words, shingle)
        return pa.array(values.view(np.int64))
    return fingerprints(text)


def _simhash(words: list[bytes], shingle: int) -> np.uint64:
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, count, _PIECE):
        hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(
            starts[at:at + _PIECE], ends[at:at + _PIECE])]), ">u8").astype(np.uint64)
        ones += _bit_counts(hashes)
    return np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0]


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit: eight counters of one byte per number,
    summed over at most 255 hashes at a time."""
    counts = np.empty((8, 8), np.int64)
    groups = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, groups)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return counts.ravel()


def _links(distance: int):
    """Reads fingerprints sorted by key; yields links that connect, within each key,
    what is at most ``distance`` bits apart."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, waiting = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            choice, key, value = (np.asarray(column) for column in batch.columns)
            edges = np.flatnonzero((np.diff(key) != 0) | (np.diff(choice) != 0)) + 1
            edges = np.concatenate([[0], edges, [len(key)]])
            found = []
            if open_key != (choice[0], key[0]):
                found.append(_tree(np.concatenate(waiting), distance) if waiting else [])
                waiting = []
            sizes = np.diff(edges)
            for i in np.flatnonzero((sizes > 1) | (np.arange(len(sizes)) == 0)):
                if i < len(sizes) - 1:
                    group = value[edges[i]:edges[i + 1]]
                    if i == 0 and waiting:
                        group, waiting = np.concatenate([*waiting, group]), []
                    found.append(_tree(group, distance))
            waiting.append(value[edges[-2]:])
            open_key = (choice[-1], key[-1])
            yield _batch(found)
        if waiting:
            yield _batch([_tree(np.concatenate(waiting), distance)])
    return links


def _tree(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of a spanning tree for each connected set of fingerprints."""
    links, left = [], values.view(np.uint64)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= distance
            if near.any():
                links += [(int(value), int(other)) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def _batch(found: list[list[tuple[int, int]]]) -> pa.RecordBatch:
    links = np.array([link for tree in found for link in tree], np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _block_keys(distance: int) -> Column:
    masks = []
    for blocks in combinations(range(BLOCKS), BLOCKS - distance):
        mask = sum(0xFF << 8 * block for block in blocks)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    return F.array(*[F.struct(F.lit(i).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                     for i, mask in enumerate(masks)])


def fingerprint_groups(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Groups the distinct values of ``fingerprint`` that are connected by steps of
    at most ``distance`` bits.

    ``fingerprints`` has ``doc_id`` and ``fingerprint``.  Returns one row per
    distinct fingerprint: ``fingerprint``, ``component_id`` (the smallest doc_id of
    its group, null only if all are null) and ``kept_fingerprint`` (the fingerprint
    of that document).
    """
    if not 0 < distance < BLOCKS:
        raise ValueError(f"distance must be from 1 to {BLOCKS - 1}")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint"))
    distinct = stored(fingerprints.groupBy("fingerprint").agg(first.alias("first")), "fingerprints")
    filed = distinct.select(F.explode(_block_keys(distance)).alias("block"), "fingerprint") \
        .select("block.choice", "block.key", "fingerprint")
    links = filed.repartition("choice", "key").sortWithinPartitions("choice", "key") \
        .mapInArrow(_links(distance), "a bigint, b bigint")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    return rooted.join(firsts, "root").select(
        "fingerprint", F.col("kept.doc_id").alias("component_id"),
        F.col("kept.fingerprint").alias("kept_fingerprint"))


def remove_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, with its own columns.

    The document with the smallest ``doc_id`` stays.  Of repeated rows with that id
    and fingerprint, one stays.  Documents without words (null or empty text) share
    fingerprint 0 and so form one group.  Extra columns pass through unchanged.
    """
    marked = stored(nested(docs, fingerprint=fingerprint(F.col("text"), shingle)), "fingerprinted")
    groups = fingerprint_groups(
        marked.select(F.col("document.doc_id").alias("doc_id"), "fingerprint"), distance)
    kept = groups.where("fingerprint = kept_fingerprint") \
        .select("component_id", "kept_fingerprint")
    return marked.join(kept, F.col("document.doc_id").eqNullSafe(F.col("component_id"))
                       & (F.col("fingerprint") == F.col("kept_fingerprint")), "left_semi") \
        .withColumn("doc_id", F.col("document.doc_id")) \
        .dropDuplicates(["doc_id", "fingerprint"]).select("document.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint as 16 hex digits and the smallest doc_id that is
    reachable over fingerprints at most three bits apart."""
    docs = read_table(spark, data_dir, "documents")
    marked = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")),
                    "fingerprinted")
    groups = fingerprint_groups(marked)
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
