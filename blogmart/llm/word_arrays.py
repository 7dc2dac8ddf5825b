"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Splitting and hashing take a fixed number of array passes per megabyte, so a
corpus with many distinct words costs no more than one with few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class WordRule:
    """Which bytes separate words, and whether A-Z count as a-z."""

    separators: bytes
    fold_case: bool = False

    def byte_values(self) -> np.ndarray:
        """A random 64-bit value per byte; separators are 0."""
        values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
        if self.fold_case:
            values[65:91] = values[97:123]
        values[list(self.separators)] = 0
        return values


WHITE_SPACE = WordRule(b" \t\n\v\f\r")
#: Letters, digits and everything beyond ASCII make words; A-Z are lower-cased.
ALPHANUMERIC = WordRule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


@dataclass
class Words:
    """Words of ``len(first) - 1`` texts: byte ranges in ``data``, hashes, and the
    index of each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def utf8_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes, or one longer text."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def split_words(texts: pa.Array, rule: WordRule) -> Iterator[tuple[int, Words]]:
    """The words of all texts, about a megabyte of text at a time, each with the
    number of its first text."""
    values = rule.byte_values()
    data, offsets = utf8_texts(texts)
    for row, stop in chunks(offsets):
        low = offsets[row]
        part = data[low:offsets[stop]]
        edges = offsets[row:stop + 1] - low
        start, end = _word_ranges(values[part] != 0 if len(part) <= CHUNK_BYTES
                                  else (values != 0)[part], edges)
        first = np.searchsorted(start, edges)
        yield row, Words(part, start, end, _hashes(part, start, end, values), first)


def _word_ranges(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    breaks = edges[(edges > 0) & (edges < len(inside))]
    begins[breaks] = inside[breaks]
    ends[breaks - 1] = inside[breaks - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from prefix sums over at most a megabyte
    (or one longer word) at a time."""
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + CHUNK_BYTES, side="right")))
        low, high = start[i], end[j - 1]
        power, inverse = _powers(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power, out=sums[1:])
        hashes[i:j] = (sums[end[i:j] - low] - sums[start[i:j] - low]) * inverse[start[i:j] - low]
        i = j
    return _mixed(hashes)


_TABLES: list[tuple[np.ndarray, np.ndarray]] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if not _TABLES:
        _TABLES.append(_power_tables(CHUNK_BYTES))
    power, inverse = _TABLES[0] if n <= CHUNK_BYTES else _power_tables(n)
    return power[:n], inverse[:n]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return table(_BASE), table(pow(_BASE, -1, 2**64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    combined, covered = np.zeros(count, np.uint64), 0
    run, size = hashes, 1  # a hash of every run of ``size`` words, doubled step by step
    while covered < length:
        power = np.uint64(pow(_BASE, size, 2**64))
        if length & size:
            combined = combined * power + run[covered:covered + count]
            covered += size
        if covered < length:
            run = run[:-size] * power + run[size:]
            size *= 2
    return _mixed(combined)
