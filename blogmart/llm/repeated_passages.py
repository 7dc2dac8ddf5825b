"""Removal of passages that an earlier document already has.

A window is a run of consecutive words.  For every window the smallest doc_id
that holds it is found, and each other document loses the words of that window,
so a passage stays only where it occurs first.  Windows are compared by a
64-bit hash and shuffled once.  Each megabyte of text sends a window once, with
the documents that have it there, so a passage that many documents share brings
few rows to the task that compares them.

There are as many windows as words.  They are worked through in blocks of the
hash, one after the other, and each block's shuffle files go before the next
begins: more blocks need less disk and read the documents more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.llm.tables import nested, read_table, stored
from blogmart.llm.word_arrays import WHITE_SPACE, Words, split_words, window_hashes

REST = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of every window that lies in one text."""
    hashes = window_hashes(words.hashes, length)
    text_of = words.text_of_word()
    at = np.flatnonzero(text_of[:len(hashes)] == text_of[length - 1:])
    return hashes[at], text_of[at], at


def window_documents(docs: DataFrame, length: int, block: int, blocks: int) -> DataFrame:
    """(window, first, doc_ids) for the windows whose hash belongs to a block.

    About a megabyte of text at a time gives one row per window: the smallest
    document that has it there and, when it occurs more than once there, all of them.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, words in split_words(batch.column(1), WHITE_SPACE):
                hashes, text_of, _ = _windows(words, length)
                chosen = np.flatnonzero(hashes % np.uint64(blocks) == block)
                chosen = chosen[np.argsort(hashes[chosen])]
                windows, owners = hashes[chosen].view(np.int64), ids[row + text_of[chosen]]
                starts = np.flatnonzero(np.diff(windows, prepend=~windows[:1]))
                sizes = np.diff(starts, append=len(windows))
                several = sizes > 1
                ends = np.cumsum(np.where(several, sizes, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[starts]), pa.array(np.minimum.reduceat(owners, starts) if len(starts) else owners),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                              pa.array(owners[np.repeat(several, sizes)]), mask=pa.array(~several))],
                    ["window", "first", "doc_ids"])
    return docs.where("doc_id is not null and text is not null") \
        .select(F.col("doc_id").cast("bigint"), "text") \
        .mapInArrow(rows, "window bigint, first bigint, doc_ids array<bigint>")


def repeated_windows(docs: DataFrame, length: int, blocks: int) -> DataFrame:
    """(doc_id, window) for the windows of a document that a smaller doc_id has too."""
    found = []
    for block in range(blocks):
        windows = window_documents(docs, length, block, blocks) \
            .withColumn("smallest", F.min("first").over(Window.partitionBy("window"))) \
            .where("first > smallest or doc_ids is not null")
        found.append(stored(windows.select(F.explode(F.coalesce("doc_ids", F.array("first"))).alias("doc_id"), "window", "smallest")
                            .where("doc_id > smallest").select("doc_id", "window"), "repeated-windows"))
    return reduce(DataFrame.union, found)


def _rest(length: int):
    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, text: string>")
    def rest(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for row, words in split_words(texts, WHITE_SPACE):
            hashes, text_of, at = _windows(words, length)
            edges = np.searchsorted(text_of, np.arange(len(words.first)))
            for i in range(len(words.first) - 1):
                low, high = int(words.first[i]), int(words.first[i + 1])
                gone = np.zeros(high - low + 1, np.int64)
                known = repeated[row + i]
                if known.is_valid:
                    here = slice(edges[i], edges[i + 1])
                    hit = at[here][np.isin(hashes[here].view(np.int64), np.asarray(known.values))] - low
                    np.add.at(gone, hit, 1)
                    np.add.at(gone, hit + length, -1)
                stays = np.flatnonzero(np.cumsum(gone)[:-1] == 0) + low
                counts.append(high - low)
                removed.append(high - low - len(stays))
                data = words.data[words.start[low]:words.end[high - 1]].tobytes() if high > low else b""
                parts = data.split()
                kept.append(b" ".join(parts if len(stays) == len(parts) else [parts[j - low] for j in stays]))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            fields=list(REST))
    return rest


def remove_repeated_passages(docs: DataFrame, length: int = 13, blocks: int = 4) -> DataFrame:
    """Every document as ``document``, and what stays of it as ``rest``.

    ``rest`` holds the number of words, how many were removed, and the kept words
    joined by single spaces.  Texts with fewer than ``length`` words, null and empty
    ones stay whole (a null text becomes empty).  Documents without an id neither
    lose words nor cost others any; rows that repeat an id count as one document, so
    an exact repeat keeps its words.  Windows are judged on the texts as given.
    """
    repeated = repeated_windows(docs, length, blocks).groupBy(F.col("doc_id").alias("of")) \
        .agg(F.collect_set("window").alias("windows"))
    return nested(docs).join(repeated, F.col("document.doc_id") == F.col("of"), "left") \
        .select("document", _rest(length)("document.text", "windows").alias("rest"))


def first_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier document's passages
    of at least 13 words, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "document.doc_id", "rest.n_words", "rest.n_removed", F.sha2("rest.text", 256).alias("kept_sha256"))
