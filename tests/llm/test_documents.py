"""Document operators against plain-Python readings of their rules, on small made-up rows."""

import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blogmart.llm import (decontamination, licenses, packing, pii, quality_classifier, quality_rules,
                          repeated_passages, simhash, toxicity)

DOCS = "doc_id bigint, text string, score string, document string"
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split()
LONG = " ".join(f"w{i}" for i in range(40_000))
#: Texts made up for these tests: null, empty, blank, repeated, very long.
TEXTS = [None, "", " \n ", "One, TWO three", " ".join(WORDS), " ".join(WORDS) + " more", "x " + " ".join(WORDS[:13]),
         "a b a b a b a b", LONG, LONG + " tail", "émile Été ünder"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s", None) for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "s", None), (None, TEXTS[4], None, "d")]
    return spark.createDataFrame(rows, DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_benchmark_windows_and_blocks(spark, docs):
    items = spark.createDataFrame([(7, " ".join(WORDS[1:12]).upper()), (8, "two three"), (9, None), (9, ""), (8, "two three")],
                                  "item_id bigint, text string")
    whole = decontamination.benchmark_overlap(docs, items).select("document.doc_id", "overlap.*")
    found = {row["doc_id"]: row for row in whole.collect() if row["doc_id"] is not None}
    assert [tuple(s) for s in found[4]["spans"]] == [(1, 11)] and found[4]["items"] == [7, 8]
    assert found[3]["items"] == [8] and found[0]["n_words"] == 0 and found[0]["spans"] == []
    blocks = decontamination.benchmark_overlap(docs, items, block_bytes=20).select("document.doc_id", "overlap.*")
    assert sorted(map(str, blocks.collect())) == sorted(map(str, whole.collect()))
    clean = decontamination.decontaminate(docs, items)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {0, 1, 2, 7, 8, 9, 10}
    cut = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(docs, items, "spans").collect()}
    assert cut[3] == "One, " and cut[4] == "one thirteen fourteen" and cut[8] == LONG


def test_repeated_passages(docs):
    first = {}
    rows = [(r["doc_id"], words(r["text"])) for r in docs.collect()]
    for i, w in rows:
        for j in range(len(w) - 12 if i is not None else 0):
            first[tuple(w[j:j + 13])] = min(first.get(tuple(w[j:j + 13]), i), i)
    expected = []
    for i, w in rows:
        gone = {k for j in range(len(w) - 12 if i is not None else 0) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = repeated_passages.remove_repeated_passages(docs, blocks=2).select("document.doc_id", "rest.*")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_fingerprints_and_groups(spark, docs):
    def plain(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 1000)
    for row in short.select("text", simhash.fingerprint(F.col("text")).alias("f")).collect():
        assert row["f"] % 2**64 == plain(row["text"])
    random = np.random.default_rng(3)
    values = [int(v) for v in random.integers(-2**63, 2**63, 30)]
    values += [v ^ 7 for v in values[:10]] + [v ^ 0x1F for v in values[:5]] + [v ^ (15 << 40) for v in values[20:]]
    frame = spark.createDataFrame(list(enumerate(values)), "doc_id bigint, fingerprint bigint")
    label = list(range(len(values)))
    for _ in values:
        label = [min(label[j] for j, b in enumerate(values) if ((a ^ b) % 2**64).bit_count() <= 3) for a in values]
    found = {r["fingerprint"]: r["component_id"] for r in simhash.fingerprint_groups(frame).collect()}
    assert [found[v] for v in values] == label
    kept = simhash.remove_near_duplicates(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(4) == 1 and 0 in ids and 1 not in ids and 2 not in ids


def test_packing_round_trip(docs):
    ranks = packing.default_ranks()
    pieces = packing.pack(docs, ranks, 64).collect()
    encoder = packing.Tokens(ranks)
    whole = {i: [*encoder.encode(text or "").tolist(), 0] for i, text in enumerate(TEXTS)}
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert piece["offset"] == filled.get(piece["sequence_id"], 0) and len(ids) == piece["length"]
        filled[piece["sequence_id"]] = piece["offset"] + len(ids)
        if piece["doc_id"] is not None:
            assert whole[piece["doc_id"]][piece["start"]:piece["start"] + len(ids)] == ids
    assert set(list(filled.values())[:-1]) == {64}
    assert sum(filled.values()) == sum(map(len, whole.values())) + 2 * len(whole[4])


def test_fast_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.Tokens(packing.default_ranks())
    for text in ["", "a  b\n\n c\t", "I'm 42, né  x", " lead", "word " * 300_000]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_surrogates(spark):
    # All persons, addresses and numbers are made up for this test.
    rows = [(1, "Ask Ann.Lee@foo.org or ann.lee@foo.org, +1 (578) 555-6437 or 1.578.555.6437"), (2, "Mr John Smith met Mrs SMITH"),
            (3, None), (4, ""), (5, "card 4111 1111 1111 1111 and 4111111111111111, host 10.2.3.4."), (6, "plain 3.14"), (1, "ann.lee@foo.org")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, kind string")
    found = pii.replace_personal_data(docs, "key")
    texts = {(r["doc_id"], len(r["text"] or "")): r["text"] for r in found.collect()}
    assert found.columns == docs.columns and len(texts) == len(rows)
    everything = " ".join(t or "" for t in texts.values())
    for value in ("lee", "555-6437", "Smith", "SMITH", "4111", "10.2.3.4"):
        assert value not in everything
    mail = re.findall(r"\S+\.example", everything)
    assert len(mail) == 3 and len(set(mail)) == 1
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) and (\d{16}),", everything)
    assert card[1].replace(" ", "") == card[2] and "plain 3.14" in everything
    assert re.search(r"Mr [A-Z][a-z]+o [A-Z][a-z]+er met Mrs [A-Z]+", everything)


def test_whole_secrets_and_compact_phone_numbers(spark):
    # All secrets and numbers are made up for this test.
    part = "Zq7" * 100
    secrets = [f'TOKEN = "{part}"', f"token: {part}.{part}-x.{part}_y", f"Password={part}", "PASSWORD: p@Zq7Zq7", "token=Zq7/Zq7+Zq7Zq7Zq7Zq7==",
               'password = "Zq7Zq7 Zq7Zq7"', '"password":"Zq7Zq7"', "token: " + "Zq7" * 20_000]
    phones = ["+12025550123", "(202)555-0123", "(202)5550123", "+1(202)5550123"]
    texts = [f"See {value}, then go. Tokens: 12 of 2025" for value in secrets + phones]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in pii.replace_personal_data(docs, "key").collect()}
    for i, text in enumerate(texts):
        assert "Zq7Zq7" not in found[i] and "555" not in found[i]
        assert re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", found[i])) == re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", text))
        assert found[i].startswith(re.match(r"See (\W*(?i:token|password)\W+)?", text)[0]) and found[i].endswith(", then go. Tokens: 12 of 2025")


def test_numbers_that_only_look_personal_stay(spark):
    # All numbers and addresses are made up for this test.
    decoys = ["order 4111111111111112 of 1234567890123456", "3.14159265358979", "2023-01-02 10:20:30", "v1.2.3 and 12 34 56", "a@b or 5 @ 3",
              "12345678901234567", "01 02 03 are days"]
    personal = ["josé@foo.org", "élan.vital@foo.org", "ann@münchen.example.org", "+33 1 42 68 53 00", "01 42 68 53 00", "+33.1.42.68.53.00",
                "+33 (0)1 42 68 53 00", "4111111111111111", "4111-1111-1111-1112"]
    docs = spark.createDataFrame([(i, f"See {text}, please") for i, text in enumerate(decoys + personal)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in pii.replace_personal_data(docs, "key").collect()}
    for i, text in enumerate(decoys):
        assert found[i] == f"See {text}, please"
    for i, text in enumerate(personal, len(decoys)):
        new = found[i].removeprefix("See ").removesuffix(", please")
        assert new != text and not set(re.findall(r"\w{3,}", text)) & set(re.findall(r"\w{3,}", new)) - {"example"}
    assert len({re.sub(r"\D", "", found[len(decoys) + i])[-9:] for i in (3, 4, 5)}) <= 2


def test_surrogates_stay_distinct_when_short_numbers_run_out(spark):
    values = spark.createDataFrame([("secret", f"password={i}") for i in range(10)], "kind string, identity string")
    found = {r["identity"]: r["surrogate"] for r in pii.distinct_surrogates(values, "key").collect()}
    assert len(found) == len(set(found.values())) == 10 and not set(found) & set(found.values())
    assert all(re.fullmatch("password=[a-z]", surrogate) for surrogate in found.values())


def test_every_mention_of_an_addressed_name(spark):
    # All persons and the secret are made up for this test.
    texts = ["Mr John Smith came. Smith left, SMITH's dog and John stayed; Smithson and Ann too.",
             "Pierre said: Madame Jean-Pierre O'Brien, Jean-Pierre and the Brien-Lee deal.", "Smith and John are not addressed here.",
             "Госпожа Иванова пришла. Иванова ушла.", "Herr Braun Frau Keller AccessToken = Zq7Zq7Zq7Zq7Zq7Zq7 Keller"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in pii.replace_personal_data(docs, "key").collect()}
    john, smith = re.match(r"Mr (\w+) (\w+) came", found[0]).groups()
    assert not {john, smith} & {"John", "Smith"}
    assert found[0] == f"Mr {john} {smith} came. {smith} left, {smith.upper()}'s dog and {john} stayed; Smithson and Ann too."
    jean, pierre, brien = re.search(r"Madame (\w+)-(\w+) O'(\w+),", found[1]).groups()
    assert not {jean, pierre, brien} & {"Jean", "Pierre", "Brien"}
    assert found[1] == f"{pierre} said: Madame {jean}-{pierre} O'{brien}, {jean}-{pierre} and the {brien}-Lee deal."
    assert found[2] == texts[2] and re.fullmatch(r"Госпожа (?!Иванова)(\w+) пришла\. \1 ушла\.", found[3])
    assert re.fullmatch(r"Herr (?!Braun)\w+ Frau (?!Keller)(\w+) AccessToken = (?!Zq7)\w{18} \1", found[4])


def test_text_measures_and_cutoffs(spark, docs):
    for row in quality_rules.text_measures(docs, "text").collect():
        w = words(row["text"])
        seen = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        twice = {s for s in set(seen) if len(w) < 1000 and seen.count(s) > 1}
        assert row["n_words"] == len(w) and row["word_chars"] == sum(map(len, w))
        assert row["n_repeat_words"] == len({i + k for i, s in enumerate(seen) if s in twice for k in range(3)})
    level = [("en", i < 2000, [("symbols", 0 if i < 1999 else 50), ("repeated_lines", 0), ("repeated_words", 0)]) for i in range(1999)]
    level += [("en", False, [("symbols", 80), ("repeated_lines", 0), ("repeated_words", 0)])] * 50 + [("few", True, level[0][2])] * 20
    frame = spark.createDataFrame(level, "stratum string, good boolean, levels array<struct<rule: string, level: int>>")
    cutoffs = {(r["stratum"], r["rule"]): r["cutoff"] for r in quality_rules.controlled_cutoffs(frame).collect()}
    assert cutoffs["en", "symbols"] == 79 and not any(stratum == "few" for stratum, _ in cutoffs)


def test_licences(spark):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the " \
          "following conditions are met:\n# 1. " + licenses.SENTENCES["bsd-source"] + "\n# 2. " + licenses.SENTENCES["bsd-binary"]
    cases = {bsd: ["BSD-2-Clause"], bsd + "\n# 3. " + licenses.SENTENCES["bsd-endorse"]: ["BSD-3-Clause"], "": [], "a licence": [],
             "no stop\nReleased under the MIT License.\nmore": ["MIT"], None: []}
    frame = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r["text"]: r["found"] for r in frame.select("text", licenses.licences(F.col("text")).alias("found")).collect()} == cases


def test_common_licences_and_named_holders(spark):
    header = "This {} is free software{} you can redistribute it and/or\nmodify it under the terms of the GNU {} License as published by\n" \
             "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n"
    bsd = "\n".join(licenses.SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary"))
    end = "may be used to endorse or promote products derived from this software without specific prior written permission."
    gpl2 = header.format("program", ";", "General Public", ";", "2")
    cases = {
        gpl2: ["GPL-2.0-or-later"], header.format("program", ":", "General Public", ",", "3"): ["GPL-3.0-or-later"],
        header.format("library", ";", "Lesser General Public", ";", "2.1"): ["LGPL-2.1-or-later"],
        header.format("program", ":", "Affero General Public", ",", "3"): ["AGPL-3.0-or-later"],
        "  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nPreamble\n\n" + gpl2: ["GPL-2.0-only"],
        "Licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0-only"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        f"{bsd}\nNeither the name of Example Inc. nor the names of its contributors {end}": ["BSD-3-Clause"],
        f"{bsd}\nNeither the name of Example nor the names of its contributors {end}": ["BSD-3-Clause"],
        "Nobody licensed this version under anything.": []}
    frame = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r["text"]: r["found"] for r in frame.select("text", licenses.licences(F.col("text")).alias("found")).collect()} == cases


@pytest.mark.parametrize("job, label, least", [(quality_classifier.quality_scores, "quality", 0.95),
                                               (toxicity.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.decontaminate(none, items).count() == 0
    assert simhash.remove_near_duplicates(none).count() == 0
    assert pii.replace_personal_data(none, "key").count() == 0
    assert packing.pack(none, packing.default_ranks()).count() == 0
    assert toxicity.remove_toxic(docs, labels).count() == docs.count()
    assert repeated_passages.remove_repeated_passages(none).count() == 0
