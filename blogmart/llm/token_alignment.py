"""How two tokenizers cut the same text: groups of tokens that cover the same bytes.

Both tokenizers' tokens are byte ranges that tile the text.  Every token points to
the token furthest to the right that overlaps it, and each step replaces every
pointer by its pointer's pointer.  After a few steps, one more than the logarithm of
the longest chain, all tokens of a group point to the one it ends with.  The texts
of a batch lie one after the other, so each step is one array operation for all.

An overlap of two tokens is a link.  Which ids correspond shows in how often their
link occurs in the whole corpus.  The most frequent links, a bounded number, are
looked up from a broadcast list.  The others join with their counts; being rare,
none of them makes a hot key.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.llm.packing import Tokens, default_ranks, text_parts
from blogmart.llm.tables import read_table, stored

BATCH_DOCUMENTS = 256
#: Distinct links that a task counts before it hands them on.
COUNTED_LINKS = 1 << 21


@dataclass(frozen=True)
class Vocabularies:
    """The byte-level ranks of the first tokenizer and the second one's model file."""

    ranks: dict[bytes, int]
    pieces: bytes


class Pieces:
    """Token ids of a sentence-piece model, and the bytes that each id stands for."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes = [self._bytes(i) for i in ids]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and the text; none if they don't stand for exactly these bytes.

        The model puts the space in front itself, also where a long text is cut before one.
        """
        found = [self.model.encode(part if i == 0 else part[1:]) for i, part in enumerate(text_parts(text))]
        ids = found[0] if len(found) == 1 else [i for part in found for i in part]
        same = b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids if same else [], "<u4")


def encode_twice(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``row``, ``doc_id`` and both tokenizers' ids (little-endian unsigned 32-bit).

    Each text is read with a space in front.  Null and empty texts have no ids, nor have
    texts that the second tokenizer changes.  ``row`` tells repeated rows apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = Tokens(shared.value.ranks), Pieces(shared.value.pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(at, BATCH_DOCUMENTS)
                a, b = [], []
                for text in part.column(1).to_pylist():
                    b.append(second.encode(text).tobytes() if text else b"")
                    a.append(first.encode(" " + text).tobytes() if b[-1] else b"")
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                                                 ["doc_id", "a", "b"])
    encoded = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(rows, "doc_id bigint, a binary, b binary")
    return stored(encoded.select(F.monotonically_increasing_id().alias("row"), "*"), "encoded-twice")


@dataclass
class Alignment:
    """Tokens of several texts in order; ``edges`` are the texts' first tokens."""

    a: np.ndarray
    b: np.ndarray
    a_edges: np.ndarray
    b_edges: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    #: For every token of ``a`` its first and last overlapping token of ``b``.
    low: np.ndarray
    high: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The links as ``a << 32 | b``, and each text's first one."""
        sizes = self.high - self.low + 1
        before = np.concatenate([[0], np.cumsum(sizes)])
        other = np.arange(before[-1]) - np.repeat(before[:-1] - self.low, sizes)
        return np.repeat(self.a.astype(np.int64) << 32, sizes) | self.b[other], before[self.a_edges]


def align(a: np.ndarray, b: np.ndarray, a_edges: np.ndarray, b_edges: np.ndarray,
          a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Groups of tokens whose byte ranges overlap, directly or through others.

    ``a_sizes`` and ``b_sizes`` hold the bytes of each id.
    """
    a_size, b_size = a_sizes[a], b_sizes[b]
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    a_at, b_at = np.repeat(np.arange(len(a)), a_size), np.repeat(np.arange(len(b)), b_size)
    low, high, back = b_at[a_end - a_size], b_at[a_end - 1], a_at[b_end - 1]
    own = np.arange(len(b)) + len(a)
    ends = a_end[back] == b_end if len(b) else np.zeros(0, bool)
    pointer = np.concatenate([high + len(a), np.where(ends, own, back)])
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    group = np.cumsum(ends)[pointer - len(a)] - 1
    return Alignment(a, b, a_edges, b_edges, group[:len(a)], group[len(a):], low, high)


class Writer:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int):
        marked = np.array([f"{i}{mark}".encode() for mark in (",", "|", ";", "") for i in range(ids)])
        self.ids, self.sizes = ids, np.char.str_len(marked)
        self.text = marked.view(np.uint8).reshape(len(marked), -1)

    def write(self, found: Alignment) -> pa.Array:
        n = int(found.b_group[-1]) + 1 if len(found.b) else 0
        a_until = np.searchsorted(found.a_group, np.arange(n), side="right")
        b_until = np.searchsorted(found.b_group, np.arange(n), side="right")
        b_before = np.concatenate([[0], b_until])[:n]
        codes = np.empty(len(found.a) + len(found.b), np.int64)
        codes[np.arange(len(found.a)) + b_before[found.a_group]] = found.a
        codes[np.arange(len(found.b)) + a_until[found.b_group]] = found.b
        codes[a_until + b_before - 1] += self.ids
        codes[a_until + b_until - 1] += 2 * self.ids
        edges = found.a_edges + found.b_edges
        codes[edges[1:][np.diff(edges) > 0] - 1] += self.ids
        letters = self.text[codes]
        offsets = np.concatenate([[0], np.cumsum(self.sizes[codes])])[edges]
        return pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(offsets), pa.py_buffer(letters[letters != 0])) \
            .cast(pa.string())


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch of texts and each text's first one."""
    parts = [np.frombuffer(part, "<u4") for part in column.to_pylist()]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _aligned(batches: Iterator[pa.RecordBatch], vocabularies: Vocabularies) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """The alignments of batches with the columns ``a`` and ``b``, a few documents at a time."""
    a_sizes = np.zeros(max(vocabularies.ranks.values()) + 1, np.int64)
    a_sizes[list(vocabularies.ranks.values())] = [len(token) for token in vocabularies.ranks]
    b_sizes = Pieces(vocabularies.pieces).sizes
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
            part = batch.slice(at, BATCH_DOCUMENTS)
            (a, a_edges), (b, b_edges) = _ids(part.column("a")), _ids(part.column("b"))
            yield part, align(a, b, a_edges, b_edges, a_sizes, b_sizes)


def token_groups(encoded: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Per row of ``encode_twice``: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``,
    the ids of both tokenizers group by group, as ``a1,a2|b1;a3|b2,b3``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabularies)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for part, found in _aligned(batches, shared.value):
            writer = writer or Writer(1 + max(*shared.value.ranks.values(), len(Pieces(shared.value.pieces).bytes)))
            groups = np.concatenate([[0], found.b_group + 1])[found.b_edges]
            links = np.concatenate([[0], np.cumsum(found.high - found.low + 1)])[found.a_edges]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"),
                 *(pa.array(np.diff(edges).astype(np.int64)) for edges in (found.a_edges, found.b_edges, groups, links)),
                 writer.write(found)],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    return encoded.mapInArrow(rows, "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint,"
                                    "n_links bigint, groups string")


def link_counts(encoded: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``link`` (``a << 32 | b``), ``count`` in all documents, and whether no other id of the
    first tokenizer is linked with ``b`` more often (``best``)."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabularies)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, found in _aligned(batches, shared.value):
            more = np.unique(found.links()[0], return_counts=True)
            links, counts = _summed(np.concatenate([links, more[0]]), np.concatenate([counts, more[1]]))
            if len(links) > COUNTED_LINKS:
                yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])
                links, counts = links[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])
    counts = stored(encoded.select("a", "b").mapInArrow(rows, "link bigint, count bigint")
                    .groupBy("link").agg(F.sum("count").alias("count")), "link-counts")
    b = F.col("link").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(most), b == F.col("b")) \
        .select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def _summed(links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(links, kind="stable")
    links = links[order]
    first = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]])) if len(links) else order
    return links[first], np.add.reduceat(counts[order], first) if len(links) else counts


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest count such that no more than ``most`` links reach it, to within an eighth of a doubling."""
    step = F.floor(8 * F.log2("count"))
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("links"), F.min("count").alias("least")).collect()
    least, links = 1 << 62, 0
    for size in sorted(sizes, key=lambda size: -size["step"]):
        links += size["links"]
        if links > most:
            break
        least = size["least"]
    return least


class Lookup:
    """Finds numbers in a sorted list: nearly all at once from a table of hashes, the rest by bisection."""

    _MIX, _BITS = np.int64(0x1E3779B97F4A7C15), 20

    def __init__(self, known: np.ndarray):
        self.known = np.append(known, -1)
        self.table = np.full(1 << self._BITS, len(known), np.int32)
        self.table[self._slots(known)] = np.arange(len(known))

    def _slots(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers * self._MIX).view(np.uint64) >> np.uint64(64 - self._BITS)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each number, and whether it is in the list at all."""
        at = self.table[self._slots(numbers)]
        missed = np.flatnonzero(self.known[at] != numbers)
        at[missed] = np.searchsorted(self.known[:-1], numbers[missed])
        return at, self.known[at] == numbers


def link_scores(encoded: DataFrame, vocabularies: Vocabularies, frequent: int = 1 << 18) -> DataFrame:
    """Per row of ``encode_twice``: ``n_best``, its links that are the most frequent of their second
    id, and ``count_sum``, the sum of its links' counts in the corpus.

    At most ``frequent`` links are broadcast, 17 bytes each.  The number changes how a link's count
    is found, not the result.
    """
    spark = encoded.sparkSession
    counts = stored(link_counts(encoded, vocabularies), "link-counts")
    least = _frequent_from(counts, frequent)
    known = counts.where(F.col("count") >= least).orderBy("link").toArrow()
    shared = spark.sparkContext.broadcast(
        (vocabularies, *(np.asarray(known.column(name).combine_chunks().to_numpy(zero_copy_only=False))
                         for name in ("link", "count", "best"))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, known, count, best = shared.value
        lookup = Lookup(known)
        for part, found in _aligned(batches, vocabularies):
            links, edges = found.links()
            of = np.repeat(np.arange(part.num_rows), np.diff(edges))
            at, hit = lookup.find(links)
            at, hit_of = at[hit], of[hit]
            total = np.diff(np.concatenate([[0], np.cumsum(count[at])])[np.searchsorted(hit_of, np.arange(part.num_rows + 1))])
            row = np.asarray(part.column("row"))
            yield _scores(row, None, np.bincount(hit_of[best[at]], minlength=part.num_rows), total)
            if not hit.all():
                rare, times = np.unique(np.stack([of[~hit], links[~hit]]), axis=1, return_counts=True)
                yield _scores(row[rare[0]], rare[1], times, times)
    scored = stored(encoded.mapInArrow(rows, "row bigint, link bigint, n_best bigint, count_sum bigint"), "link-scores")
    rare = scored.where("link is not null").join(counts.where(F.col("count") < least), "link") \
        .select("row", F.when(F.col("best"), F.col("n_best")).otherwise(0).alias("n_best"),
                (F.col("count_sum") * F.col("count")).alias("count_sum"))
    return scored.where("link is null").drop("link").union(rare) \
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _scores(row: np.ndarray, link: np.ndarray | None, n_best: np.ndarray, count_sum: np.ndarray) -> pa.RecordBatch:
    link = pa.nulls(len(row), pa.int64()) if link is None else pa.array(link)
    return pa.RecordBatch.from_arrays([pa.array(row), link, pa.array(n_best.astype(np.int64)), pa.array(count_sum)],
                                      ["row", "link", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Per document its groups (see ``token_groups``) and how usual its links are (see ``link_scores``).

    A text without tokens (null, empty, or changed by the second tokenizer) gives zeros and an empty
    ``groups``.  Repeated rows, also with the same or no ``doc_id``, are aligned each and count each.
    Extra columns are ignored.  An empty table gives an empty result.
    """
    encoded = encode_twice(docs, vocabularies)
    return token_groups(encoded, vocabularies).join(link_scores(encoded, vocabularies), "row").drop("row")


def default_vocabularies() -> Vocabularies:
    """The 50k byte-level vocabulary and the 32k sentence pieces in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return Vocabularies(default_ranks(), model.read())


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents aligned between the two default tokenizers, with a digest of their groups."""
    vocabularies = default_vocabularies()
    encoded = encode_twice(read_table(spark, data_dir, "documents"), vocabularies)
    groups = token_groups(encoded, vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return groups.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256")) \
        .join(link_scores(encoded, vocabularies), "row") \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
