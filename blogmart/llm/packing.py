"""Packing: all documents as one stream of tokens, cut into training sequences.

Two passes place every document in the stream without moving it.  The first
tokenizes each partition and numbers its tokens from 0; one total per partition
is left.  Prefix sums over these totals give each partition its global offset.
The second pass cuts the stream every 1024 tokens: a document becomes one piece
for each sequence it touches, and pieces at a partition's edge complete the
sequence that the partition before began.  Only the last sequence can be short.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.llm.tables import read_table, stored

#: How the vocabulary's own tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Splits alike wherever no two white-space characters meet, and needs no look-ahead.
SPLIT_SINGLE = SPLIT.replace(r"|\s+(?!\S)", "")
#: Both patterns always split between a letter and a space that a letter follows.
_CUT = re.compile(r"(?<=[a-z]) (?=[a-z])")
_LONG = 1 << 20


class Tokens:
    """Token ids of a byte-level BPE given as a file of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.plain, self.single = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                                     special_tokens={}) for pattern in (SPLIT, SPLIT_SINGLE))

    def encode(self, text: str) -> np.ndarray:
        encoding = self.plain if re.search(r"\s\s", text) else self.single
        return np.concatenate([np.asarray(encoding.encode_ordinary(part), "<u4")
                               for part in text_parts(text)])


def text_parts(text: str) -> Iterator[str]:
    """The text in parts of about a megabyte that can be tokenized on their own."""
    at = 0
    while len(text) - at > _LONG and (cut := _CUT.search(text, at + _LONG)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenize(docs: DataFrame, ranks: dict[bytes, int], end: int = 0) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit, ``end`` last), ``tokens``, the
    partition and the number of its tokens before the document.  A null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, partition = Tokens(shared.value), 0, TaskContext.get().partitionId()
        last = np.array([end], "<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.concatenate([encoder.encode(text or ""), last])
                       for text in part.column(1).to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(sizes),
                    pa.array(np.full(len(ids), partition, np.int32)),
                    pa.array(before + np.cumsum(sizes) - sizes)],
                    ["doc_id", "ids", "tokens", "partition", "before"])
                before += int(sizes.sum())
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, ids binary, tokens bigint, partition int, before bigint")


def pack(docs: DataFrame, ranks: dict[bytes, int], length: int = 1024) -> DataFrame:
    """Pieces of documents, placed in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (its tokens, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every document, null and empty
    ones included, ends with token 0 and so has a piece; repeated rows are packed
    each.  Extra columns are ignored.  An empty table gives no pieces.
    """
    placed = stored(tokenize(docs, ranks), "tokens")
    totals = placed.groupBy("partition").agg(F.sum("tokens").alias("total"))
    ahead = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("partition", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("base"))
    begin, sequence = F.col("begin"), F.col("sequence_id")
    start = F.greatest(sequence * length - begin, F.lit(0))
    stop = F.least((sequence + 1) * length - begin, F.col("tokens"))
    return placed.join(F.broadcast(bases), "partition") \
        .withColumn("begin", F.col("base") + F.col("before")) \
        .withColumn("sequence_id", F.explode(F.sequence(
            F.floor(begin / length), F.floor((begin + F.col("tokens") - 1) / length)))) \
        .select("doc_id", start.alias("start"), (stop - start).alias("length"),
                F.substring("ids", (4 * start + 1).cast("int"), (4 * (stop - start)).cast("int")).alias("ids"),
                F.col("tokens").alias("doc_tokens"), "sequence_id",
                (begin + start - sequence * length).alias("offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: ``sequence_id`` and its ``ids``, the pieces joined in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b"").cast("binary"),
                                   lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))


def default_ranks() -> dict[bytes, int]:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum per piece."""
    pieces = pack(read_table(spark, data_dir, "documents"), default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
