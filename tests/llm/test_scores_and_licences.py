"""Quality, toxicity and licences of random made-up texts, against plain readings of their rules."""

import math
import random
import re

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from blogmart.llm import labelled, licenses, quality_classifier, toxicity

DOCS = "doc_id bigint, text string, score string, label string"
LABELS = "doc_id bigint, quality int, toxic int"


def made_texts(count, words, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choice(words) for _ in range(draw.randrange(20, 80))) for _ in range(count)]


@pytest.fixture(scope="module")
def labelled_docs(spark):
    good = made_texts(150, "rivers carry fine silt towards wide and quiet deltas every spring".split(), 1)
    bad = made_texts(150, "CLICK buy!!! now $$$ win free casino bonus v1agra deal".split(), 2)
    odd = [None, "", " \n", "é", good[0] * 60, good[0], bad[0]]
    docs = spark.createDataFrame([(i, text, "s", None) for i, text in enumerate(good + bad + odd)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 150), int(i >= 150)) for i in range(300)], LABELS)
    return docs, labels


def test_quality_is_the_calibrated_difference_of_compressed_sizes(labelled_docs):
    docs, labels = labelled_docs
    learnable = docs.where(labelled.fold(F.col("doc_id"), 4) != 2)
    model = quality_classifier.train_quality(labelled.labelled_texts(learnable, labels, "quality", 3000, 32 << 20))

    def size(piece, dictionary):
        return len(zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress(piece))

    def plain(text):
        data = (text or "").encode()
        pieces = [data[i:i + 1024] for i in range(0, len(data), 1024)]
        saved = sum(size(piece, model.bad) - size(piece, model.good) for piece in pieces) / max(1, len(data))
        return 1 / (1 + math.exp(-max(-40, min(40, model.calibration.slope * saved + model.calibration.offset))))
    scorer = quality_classifier.quality_scorer(docs, labels)
    found = docs.select("doc_id", "text", scorer(F.col("text")).alias("found")).collect()
    assert len(found) == 307
    for row in found:
        assert row["found"] == pytest.approx(plain(row["text"]), abs=1e-9)
        if row["doc_id"] < 300:
            assert (row["found"] > 0.5) == (row["doc_id"] < 150)


def test_quality_without_labels_or_documents(spark, labelled_docs):
    docs, labels = labelled_docs
    scorer = quality_classifier.quality_scorer(docs, spark.createDataFrame([], LABELS))
    scores = {row["found"] for row in docs.select(scorer(F.col("text")).alias("found")).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1
    none = docs.limit(0)
    assert none.select(quality_classifier.quality_scorer(none, labels)(F.col("text"))).count() == 0


def test_toxicity_is_that_of_the_worst_window():
    weights = np.random.default_rng(5).normal(size=toxicity.BUCKETS)
    model = toxicity.ToxicityModel(weights, labelled.Calibration(1.0, 0.0))

    def weight(gram):
        code = 0
        for byte in gram:
            code = (code * 257 + byte) % 2**64
        return weights[(code + len(gram)) * 0x9E3779B97F4A7C15 % 2**64 >> 47]

    def plain(text):
        means = []
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.decode("latin-1").lower().encode("latin-1")):
            edged = b" " + word + b" "
            means.append(np.mean([weight(edged[i:i + n]) for n in (3, 4, 5, 6) for i in range(len(edged) - n + 1)]))
        windows = [means[i:i + 3] for i in range(max(1, len(means) - 2))]
        return max(np.mean(window) if window else 0.0 for window in windows)
    texts = made_texts(40, ["You", "ABSOLUTE", "fool", "a", "Été,", "x1!", "--", "kind"], 6) + ["", " ", "a", "one two", "w" * 5000]
    texts = [text.encode() for text in texts]
    assert model.raw(texts) == pytest.approx([plain(text) for text in texts], abs=1e-9)


def test_null_and_empty_texts_stay_where_few_are_toxic(labelled_docs):
    docs, labels = labelled_docs
    labels = labels.where("doc_id < 165")
    kept = {row["doc_id"] for row in toxicity.remove_toxic(docs, labels).select("doc_id").collect()}
    assert kept == set(range(150)) | {300, 301, 302, 303, 304, 305}


def test_licences_of_random_sentence_sequences(spark):
    draw, names = random.Random(8), list(licenses.SENTENCES)
    sequences = [list(sentences) for sentences, _ in licenses.RULES if set(sentences) <= set(names)]

    def plain(ids):
        found, left = set(), list(ids)
        for sentences, licence in licenses.RULES:
            size, at = len(sentences), 0
            while at + size <= len(left):
                if tuple(left[at:at + size]) == sentences:
                    left[at:at + size] = [None]
                    found.add(licence)
                at += 1
        return sorted(found)
    expected = {}
    for _ in range(150):
        ids = [name for _ in range(draw.randrange(5)) for name in draw.choice([*sequences, [draw.choice(names)]])]
        parts = [part for name in ids for part in (licenses.SENTENCES[name], *draw.choice([[], ["Rivers carry silt."]]))]
        expected["\n\n".join(parts)] = plain(ids)
    filler = "Rivers carry silt.\n" * 20_000
    expected[filler + "\n" + licenses.SENTENCES["mit-licensed"] + "\n\n" + filler] = ["MIT"]
    frame = spark.createDataFrame([(text,) for text in expected], "text string")
    found = {row["text"]: row["found"] for row in frame.select("text", licenses.licences(F.col("text")).alias("found")).collect()}
    assert found == expected and len({str(licences) for licences in expected.values()}) > 20
