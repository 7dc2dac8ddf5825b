"""Benchmark decontamination: find and remove benchmark passages in training text.

The benchmark's windows of ten consecutive normalised words become a hash set
that every task holds; documents are scanned window by window where they lie,
without a shuffle, and every hash hit is verified word by word.  An item with
fewer than ten words counts as one window of its own length.

The benchmark is broadcast in blocks of bounded size: each block is one more
scan of the documents, and the spans and items found so far are carried along.
Any benchmark, however large, thus gives the same result in bounded memory.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blogmart.llm.tables import nested, read_table, stored
from blogmart.llm.word_arrays import ALPHANUMERIC, Words, split_words, window_hashes

OVERLAP = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.int64())),
])
OVERLAP_TYPE = "n_words bigint, spans array<struct<first: bigint, last: bigint>>, items array<bigint>"


class WindowIndex:
    """Windows of benchmark items by length and hash, with the words to verify hits."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        self.items = [item for item, _ in items]
        self.texts: list[list[bytes]] = []
        found = defaultdict(list)
        for row, words in split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
            for i in range(len(words.first) - 1):
                low, high = words.first[i], words.first[i + 1]
                self.texts.append([words.word(j).lower() for j in range(low, high)])
                if high > low:
                    length = min(window, int(high - low))
                    for at, value in enumerate(window_hashes(words.hashes[low:high], length)):
                        found[length].append((value, row + i, at))
        self.by_length = {}
        for length, rows in found.items():
            rows.sort()
            self.by_length[length] = (np.array([r[0] for r in rows], np.uint64),
                                      np.array([r[1:] for r in rows], np.int64))

    def hits(self, words: Words):
        """(text, first word, length, item) of every verified occurrence of a window."""
        text_of = words.text_of_word()
        for length, (hashes, places) in self.by_length.items():
            seen = window_hashes(words.hashes, length)
            at = np.searchsorted(hashes, seen)
            at[at == len(hashes)] = 0
            same_text = text_of[:len(seen)] == text_of[length - 1:]
            for i in np.flatnonzero((hashes[at] == seen) & same_text):
                window = [words.word(j).lower() for j in range(i, i + length)]
                k = at[i]
                while k < len(hashes) and hashes[k] == seen[i]:
                    item, begin = places[k]
                    if self.texts[item][begin:begin + length] == window:
                        yield text_of[i], i, length, self.items[item]
                    k += 1


def _merged(spans: set[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(merged[-1]["last"], last)
        else:
            merged.append({"first": first, "last": last})
    return merged


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      block_bytes: int = 16 << 20) -> DataFrame:
    """Every document as ``document``, with its benchmark passages as ``overlap``.

    ``overlap`` holds the number of words, the hit words as merged spans of word
    numbers (from 0, both ends included) and the distinct ids of the items found.
    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.

    A null or empty document has no words and no spans.  Benchmark rows with a
    null or wordless text are ignored; an item with a null id marks words as hit
    but adds no id.  Repeated rows on either side change nothing.  Extra columns
    stay inside ``document`` and never clash.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")) \
        .where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // block_bytes) or 1
    found = nested(docs, overlap=F.lit(None).cast(f"struct<{OVERLAP_TYPE}>"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = WindowIndex([tuple(row) for row in part.distinct().collect()], window)
        found = found.withColumn("overlap", _scan(spark, index)("document.text", "overlap"))
        if block + 1 < blocks:
            found = stored(found, "benchmark-overlap")
    return found


def _scan(spark: SparkSession, index: WindowIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(f"struct<{OVERLAP_TYPE}>")
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        spans, items = defaultdict(set), defaultdict(set)
        for row, words in split_words(texts, ALPHANUMERIC):
            counts[row:row + len(words.first) - 1] = np.diff(words.first)
            for text, at, length, item in shared.value.hits(words):
                low = int(at - words.first[text])
                spans[row + int(text)].add((low, low + length - 1))
                items[row + int(text)].update([] if item is None else [item])
        if before.null_count < len(before):
            for i, earlier in enumerate(before.to_pylist()):
                if earlier:
                    spans[i].update((s["first"], s["last"]) for s in earlier["spans"])
                    items[i].update(earlier["items"])
        return pa.StructArray.from_arrays([
            pa.array(counts),
            pa.array([_merged(spans[i]) if i in spans else [] for i in range(len(texts))],
                     OVERLAP.field("spans").type),
            pa.array([sorted(items[i]) if i in items else [] for i in range(len(texts))],
                     OVERLAP.field("items").type),
        ], fields=list(OVERLAP))
    return scan


@F.arrow_udf(StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words in the spans and the separators that follow them."""
    cleaned = texts.to_pylist()
    spans = spans.to_pylist()
    for row, words in split_words(texts, ALPHANUMERIC):
        for text in range(len(words.first) - 1):
            if spans[row + text]:
                origin = words.first[text]
                ends = np.append(words.start[origin + 1:words.first[text + 1]], -1)
                whole = cleaned[row + text].encode()
                base = words.start[origin] - _first_word_at(whole)
                kept, at = [], 0
                for span in spans[row + text]:
                    kept.append(whole[at:words.start[origin + span["first"]] - base])
                    at = ends[span["last"]] - base if ends[span["last"]] >= 0 else len(whole)
                cleaned[row + text] = b"".join([*kept, whole[at:]]).decode()
    return pa.array(cleaned, pa.string())


def _first_word_at(text: bytes) -> int:
    return next(i for i, byte in enumerate(text) if byte not in ALPHANUMERIC.separators)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  window: int = 10) -> DataFrame:
    """The documents, with their own columns, free of benchmark passages.

    ``remove="documents"`` drops every document with a hit; ``remove="spans"``
    keeps all documents and cuts the hit words out of their text.  Documents
    without a hit, null and empty ones included, stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = benchmark_overlap(docs, benchmark, window)
    if remove == "documents":
        return found.where(F.size("overlap.spans") == 0).select("document.*")
    text = F.when(F.size("overlap.spans") > 0, _without_spans("document.text", "overlap.spans")) \
        .otherwise(F.col("document.text"))
    return found.select(*[text.alias(name) if name == "text" else F.col(f"document.`{name}`")
                          for name in docs.columns])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and a digest of
    the items they come from."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                              read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("bigint"),
                        lambda total, span: total + span["last"] - span["first"] + 1)
    names = F.array_sort(F.transform("overlap.items", lambda item: item.cast("string")))
    return found.select(
        "document.doc_id", "overlap.n_words", n_hit.alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), F.col("overlap.items").alias("item_ids"))
