"""Text quality by compression: which of two dictionaries makes a text shorter?

One zstandard dictionary is built from labelled good texts and one from bad
ones.  A text is compressed with each, in pieces of a kilobyte so that the
dictionary and not the text's own past decides, also in long texts.  The
difference of both sizes per byte of text becomes a calibrated score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from blogmart.llm.labelled import (Calibration, LabelledTexts, fold, labelled_texts,
                                    with_verdicts)
from blogmart.llm.tables import read_table
from blogmart.llm.word_arrays import utf8_texts

PIECE = 1024
LEVEL = 3
DICTIONARY_BYTES = 500_000


@dataclass
class QualityModel:
    """The dictionaries of good and of bad text and the calibration of their difference."""

    good: bytes
    bad: bytes
    calibration: Calibration

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.good), _compressor(self.bad)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(level=LEVEL)
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary)


def size_difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """How many bytes per byte of text the good dictionary saves over the bad one;
    0 for an empty text."""
    saved = 0
    for at in range(0, len(text), PIECE):
        piece = text[at:at + PIECE]
        saved += len(bad.compress(piece)) - len(good.compress(piece))
    return saved / max(1, len(text))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:size]


def train_quality(sample: LabelledTexts) -> QualityModel:
    """Dictionaries from four fifths of the sample, calibration on the rest.

    Both dictionaries have the same size, an eighth of the smaller class's text at
    most.  Without labelled texts of both classes every text gets the share of
    label 1 as its score.
    """
    part = np.arange(len(sample.labels)) % 5 != 0
    if len(set(sample.labels[part])) < 2 or len(set(sample.labels[~part])) < 2:
        share = np.clip(sample.share(), 1e-9, 1 - 1e-9)
        return QualityModel(b"", b"", Calibration(0.0, float(np.log(share / (1 - share)))))
    classes = [[t for t, label, used in zip(sample.texts, sample.labels, part) if used and label == value]
               for value in (0, 1)]
    size = max(1024, min(DICTIONARY_BYTES, *(sum(map(len, texts)) // 8 for texts in classes)))
    bad, good = (_dictionary(texts, size) for texts in classes)
    model = QualityModel(good, bad, Calibration(1.0, 0.0))
    pair = model.compressors()
    raw = np.array([size_difference(t, *pair) for t, used in zip(sample.texts, part) if not used])
    model.calibration = Calibration.fit(raw, sample.labels[~part], sample.totals)
    return model


def quality_scorer(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                   per_class: int = 3000, max_bytes: int = 32 << 20):
    """Learn from ``labels.quality`` and return a function from a text column to its score.

    Learns only from documents outside fold ``held_out`` (the id's CRC-32 modulo
    ``folds``), and from at most ``per_class`` documents of each class and
    ``max_bytes`` of text.  The score, from 0 to 1, depends on the text alone; null
    and empty texts get the score of a text that both dictionaries fit equally.
    """
    learnable = docs.where(fold(F.col("doc_id"), folds) != held_out)
    sample = labelled_texts(learnable, labels, "quality", per_class, max_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(train_quality(sample))

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_texts(texts)
        pair = shared.value.compressors()
        raw = [size_difference(data[a:b].tobytes(), *pair) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(shared.value.calibration(np.array(raw, np.float64)))
    return scores


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its quality and the verdict at 0.7."""
    docs = read_table(spark, data_dir, "documents")
    scorer = quality_scorer(docs, read_table(spark, data_dir, "labels"))
    return with_verdicts(docs, scorer(F.col("text")), fold(F.col("doc_id"), 4) == 2, 0.7)
