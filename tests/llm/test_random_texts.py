"""Benchmark passages and quality measures on random made-up texts, against plain readings of their rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from blogmart.llm import decontamination, quality_rules, repeated_passages, word_arrays


def random_texts(seed, count, longest):
    draw = random.Random(seed)
    words = ["one", "TWO", "three", "Été", "four4", "five", "#", "six*", "&", "seven"]
    joints = [" ", " ", " ", "  ", "\n", "\t", ", ", "-"]
    made = ["".join(draw.choice(words) + draw.choice(joints) for _ in range(draw.randrange(longest))) for _ in range(count)]
    return [*made, None, "", " \n\n ", made[0], made[0] + "\n" + made[0]]


def fold(text):
    """Words of letters, digits and all that lies beyond ASCII; only A-Z are lower-cased."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("window", [3, 10])
def test_every_benchmark_passage_is_found(spark, window):
    documents, items = random_texts(1, 80, 60), random_texts(2, 12, 14)
    documents += [f"{documents[3]} {item} {documents[4]}" for item in items[:4]]
    expected = {}
    for i, text in enumerate(documents):
        words, hit, found = fold(text), set(), set()
        for j, item in enumerate(items):
            sought = fold(item)
            size = min(window, len(sought))
            windows = {tuple(sought[k:k + size]) for k in range(len(sought) - size + 1)} if sought else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(j)
        expected[i] = len(words), sorted(hit), sorted(found)
    overlap = decontamination.benchmark_overlap(
        spark.createDataFrame(list(enumerate(documents)), "doc_id bigint, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"), window)
    assert {row["doc_id"]: (row["n_words"], [k for first, last in row["spans"] for k in range(first, last + 1)], sorted(row["items"]))
            for row in overlap.select("document.doc_id", "overlap.*").collect()} == expected
    assert any(hit for _, hit, _ in expected.values()) and not all(hit for _, hit, _ in expected.values())


def test_measures_and_base_rules(spark):
    texts = random_texts(3, 60, 90) + [" ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(49)), "same line\n" * 40]
    docs = spark.createDataFrame([(i, text, "en", "x") for i, text in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, kept string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    found = {row["doc_id"]: row for row in quality_rules.rule_verdicts(docs, labels).collect()}
    assert set(found) == set(range(len(texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)
        # Without labels no further rule can be set, so the base rules decide.
        assert row["kept"] == (not failed)
    assert quality_rules.rule_verdicts(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3, 8, 13])
def test_window_hashes_equal_plain_polynomials(length):
    words = np.random.default_rng(5).integers(0, 2**63, 20, dtype=np.uint64)
    plain = [sum(int(word) * pow(word_arrays._BASE, length - 1 - k, 2**64) for k, word in enumerate(words[i:i + length])) % 2**64
             for i in range(len(words) - length + 1)]
    assert word_arrays.window_hashes(words, length).tolist() == word_arrays._mixed(np.array(plain, np.uint64)).tolist()
    assert len(word_arrays.window_hashes(words[:length - 1], length)) == 0


def test_a_shared_window_is_sent_once(spark):
    passage = [f"w{i}" for i in range(20)]
    docs = spark.createDataFrame([(i, " ".join(passage)) for i in range(50, 0, -1)], "doc_id bigint, text string").coalesce(1)
    rows = [row for block in range(2) for row in repeated_passages.window_documents(docs, 13, block, 2).collect()]
    assert len(rows) == len({row["window"] for row in rows}) == len(passage) - 12
    assert all(row["first"] == 1 and sorted(row["doc_ids"]) == list(range(1, 51)) for row in rows)


def test_repeated_windows_of_documents_in_any_order(spark):
    texts = random_texts(7, 120, 40)
    ids = random.Random(8).sample(range(1000), len(texts))
    holders = {}
    for i, text in zip(ids, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for k in range(len(words) - 2):
            holders.setdefault(tuple(words[k:k + 3]), set()).add(i)
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string").repartition(5)
    found = repeated_passages.repeated_windows(docs, 3, 2).distinct().groupBy("doc_id").count().collect()
    expected = Counter(i for documents in holders.values() for i in documents if i > min(documents))
    assert {row["doc_id"]: row["count"] for row in found} == expected
