"""Toxicity by subword-bag embeddings and a linear softmax.

A word is the bag of its character n-grams, word edges included, so a
misspelling or an unseen compound shares most vectors with words seen in
training.  N-gram embeddings are averaged over a window of words and feed a
linear softmax; embeddings and softmax are trained together in numpy.  A
document is as toxic as its most toxic window, so a few words in a long text
still count.  Training starts from evenly spaced windows and then goes on with
the window of each document that scores highest.

Because averaging and the softmax are both linear, scoring folds them into one
weight per n-gram: a small table that every task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from blogmart.llm.labelled import (Calibration, LabelledTexts, fold, labelled_texts,
                                    with_verdicts)
from blogmart.llm.tables import read_table
from blogmart.llm.word_arrays import chunks, utf8_texts

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (3, 4, 5, 6)
#: Words that are averaged together: about the length of an insult.
WINDOW = 3
#: Text that is cut into n-grams at a time.
PIECE_BYTES = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes are lower-cased as Latin-1; every ASCII character but letters and digits is a word edge.
_FOLDED = np.array([ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(256)],
                   np.uint64)


@dataclass
class Subwords:
    """N-gram buckets of words, sorted by word, and the first word of each text."""

    buckets: np.ndarray
    first_bucket: np.ndarray
    first_word: np.ndarray

    def means(self, values: np.ndarray) -> np.ndarray:
        """Per word, the mean of its n-grams' values."""
        if len(self.first_bucket) == 1:
            return np.zeros(0)
        return np.add.reduceat(values[self.buckets], self.first_bucket[:-1]) / np.diff(self.first_bucket)


def subwords(texts: list[bytes]) -> Subwords:
    joined = np.frombuffer(b" " + b"".join(text + b" " for text in texts), np.uint8)
    letters = _FOLDED[joined]
    inside = letters != 32
    begins = inside[1:] & ~inside[:-1]
    word = np.concatenate([[0], np.cumsum(begins)]) - 1
    filled = np.concatenate([[0], np.cumsum(inside)])
    owners, buckets = [], []
    for size in NGRAMS:
        count = max(0, len(letters) - size + 1)
        code = np.zeros(count, np.uint64)
        for shift in range(size):
            code = code * np.uint64(257) + letters[shift:shift + count]
        whole = np.flatnonzero(filled[size - 1:size - 1 + count] - filled[1:1 + count] == size - 2)
        code = (code[whole] + np.uint64(size)) * _MIX
        buckets.append((code >> np.uint64(47)).astype(np.int32))
        owners.append(word[whole + 1])
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    ends = np.cumsum([0] + [len(text) + 1 for text in texts])
    words_before = np.concatenate([[0], np.cumsum(begins)])
    n_words = int(begins.sum())
    return Subwords(buckets[order], np.searchsorted(owners[order], np.arange(n_words + 1)),
                    words_before[ends])


def _window_means(scores: np.ndarray, first_word: np.ndarray) -> Iterator[np.ndarray]:
    """Per text, the mean score of every window of words, or of all if there are fewer."""
    sums = np.concatenate([[0], np.cumsum(scores)])
    for low, high in zip(first_word[:-1], first_word[1:]):
        width = min(WINDOW, high - low)
        yield (sums[low + width:high + 1] - sums[low:high + 1 - width]) / max(width, 1)


class ToxicityModel:
    """One weight per n-gram bucket and a calibration of the highest window mean."""

    def __init__(self, weights: np.ndarray, calibration: Calibration):
        self.weights, self.calibration = weights, calibration

    def raw(self, texts: list[bytes]) -> np.ndarray:
        bags = subwords(texts)
        return np.array([means.max() for means in _window_means(bags.means(self.weights), bags.first_word)])

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self.calibration(self.raw(texts))


class _Trainer:
    """Embeddings and softmax weights under Adagrad."""

    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)
        self.embeddings = self.random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
        self.softmax = self.random.normal(0, 0.1, (2, DIMENSIONS))
        self.bias = np.zeros(2)
        self.seen = [np.full_like(x, 1e-8) for x in (self.embeddings, self.softmax, self.bias)]

    def weights(self) -> np.ndarray:
        return self.embeddings @ (self.softmax[1] - self.softmax[0]) + self.bias[1] - self.bias[0]

    def train(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int,
              rate: float = 0.3, batch: int = 512) -> None:
        for _ in range(epochs):
            order = self.random.permutation(len(bags))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                self._step([bags[i] for i in rows], labels[rows], rate)

    def _step(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rate: float) -> None:
        buckets = np.concatenate([bag for bag, _ in bags])
        share = np.concatenate([part for _, part in bags])[:, None]
        sizes = np.array([len(bag) for bag, _ in bags])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        averaged = np.add.reduceat(self.embeddings[buckets] * share, starts)
        logits = averaged @ self.softmax.T + self.bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        back = np.repeat(error @ self.softmax, sizes, axis=0) * share
        slopes = np.stack([np.bincount(buckets, back[:, d], BUCKETS) for d in range(DIMENSIONS)], 1)
        for value, slope, seen in zip((self.embeddings, self.softmax, self.bias),
                                      (slopes, error.T @ averaged, error.sum(0)), self.seen):
            seen += slope**2
            value -= rate * slope / np.sqrt(seen)


def _bag(part: Subwords, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of words ``low`` to ``high`` and their shares of the average, apart
    from the arrays they were cut from."""
    ends = part.first_bucket[low:high + 1]
    counts = np.diff(ends)
    shares = np.repeat(1 / (counts * (high - low)), counts).astype(np.float32)
    return part.buckets[ends[0]:ends[-1]].copy(), shares


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    return chunks(np.cumsum([0] + [len(text) for text in texts]), PIECE_BYTES)


def train_toxicity(sample: LabelledTexts, rounds: int = 4, spread: int = 8, seed: int = 7) -> ToxicityModel:
    """Train on four fifths of the sample and calibrate on the rest.

    Without labelled texts of both classes there is nothing to learn, and every
    text gets the share of label 1 as its score.
    """
    part = np.arange(len(sample.labels)) % 5 != 0
    if len(set(sample.labels[part])) < 2 or len(set(sample.labels[~part])) < 2:
        share = np.clip(sample.share(), 1e-9, 1 - 1e-9)
        return ToxicityModel(np.zeros(BUCKETS), Calibration(0.0, float(np.log(share / (1 - share)))))
    texts, labels = [t for t, used in zip(sample.texts, part) if used], sample.labels[part]
    trainer = _Trainer(seed)
    for turn in range(rounds):
        bags, marks = [], []
        weights = trainer.weights()
        for row, stop in _pieces(texts):
            found = subwords(texts[row:stop])
            for i, means in enumerate(_window_means(found.means(weights), found.first_word)):
                low, high = found.first_word[i], found.first_word[i + 1]
                if low == high:
                    continue
                places = {int(means.argmax())} if turn else set()
                if not turn or not labels[row + i]:
                    places |= set(np.linspace(0, len(means) - 1, spread).astype(int).tolist())
                for at in places:
                    bags.append(_bag(found, low + at, min(low + at + WINDOW, high)))
                    marks.append(labels[row + i])
        trainer.train(bags, np.array(marks), epochs=4)
    model = ToxicityModel(trainer.weights().astype(np.float32), Calibration(1.0, 0.0))
    held = [t for t, used in zip(sample.texts, part) if not used]
    raw = np.concatenate([model.raw(held[row:stop]) for row, stop in _pieces(held)])
    model.calibration = Calibration.fit(raw, sample.labels[~part], sample.totals)
    return model


def toxicity_scorer(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                    per_class: int = 4000, max_bytes: int = 64 << 20):
    """Learn from ``labels.toxic`` and return a function from a text column to its score.

    Learns only from documents outside fold ``held_out`` (the id's CRC-32 modulo
    ``folds``), and from at most ``per_class`` documents of each class and
    ``max_bytes`` of text.  The score, from 0 to 1, depends on the text alone; null,
    empty and wordless texts get that of words that speak neither for nor against toxicity,
    which is low where few of the labelled documents are toxic.
    """
    learnable = docs.where(fold(F.col("doc_id"), folds) != held_out)
    sample = labelled_texts(learnable, labels, "toxic", per_class, max_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(train_toxicity(sample))

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_texts(texts)
        found = np.empty(len(texts))
        for row, stop in chunks(offsets, PIECE_BYTES):
            part = [data[offsets[i]:offsets[i + 1]].tobytes() for i in range(row, stop)]
            found[row:stop] = shared.value.score(part)
        return pa.array(found)
    return scores


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return docs.where(toxicity_scorer(docs, labels)(F.col("text")) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its toxicity and the verdict at 0.5."""
    docs = read_table(spark, data_dir, "documents")
    scorer = toxicity_scorer(docs, read_table(spark, data_dir, "labels"))
    return with_verdicts(docs, scorer(F.col("text")), fold(F.col("doc_id"), 5) == 0, 0.5)
