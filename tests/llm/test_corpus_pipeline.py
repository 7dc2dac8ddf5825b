"""The whole corpus pipeline on documents that are made up for this test."""

import os
import random

import pytest

import corpus_pipeline

WORDS = "river stone garden window paper copper silver market winter summer music letter yellow basket candle mirror".split()


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(2)

    def text(words, size=60):
        return " ".join(draw.choices(words, k=size)) + "."
    rude = ["grumblefoot", "snotwaffle", "muckbrain", "dungwit"]
    docs = [(i, text(WORDS)) for i in range(200)] + [(i, text(WORDS + 4 * rude)) for i in range(200, 300)]
    item = text(WORDS, 12)
    docs += [(300, docs[0][1]), (301, text(WORDS) + " " + item + " " + text(WORDS)), (302, None), (303, ""), (304, "Write to ann.lee@foo.org now.")]
    labels = [(i, 1, int(i >= 200)) for i in range(300)]
    return docs, labels, [(1, item)]


def tables(spark, folder, docs, labels, items):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, length string"
    for name, rows, schema in (("documents", [(i, text, "en", "web", 0, "x") for i, text in docs], columns),
                               ("labels", labels, "doc_id bigint, quality int, toxic int"), ("benchmark", items, "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_each_stage_acts_on_what_the_one_before_kept(spark, scratch, corpus):
    folder = tables(spark, scratch, *corpus)
    docs, texts = spark.read.parquet(f"{folder}/documents.parquet"), dict(corpus[0])
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "personal_data", "packing"]
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        kept.append({row["doc_id"]: row["text"] for row in docs.collect()})
    toxicity, near_duplicates, decontamination, personal_data = kept
    assert len(set(range(200)) & set(toxicity)) >= 195 and len(set(range(200, 300)) & set(toxicity)) <= 5
    assert {302, 303} <= set(toxicity) and all(texts[i] == text for i, text in decontamination.items())
    assert set(toxicity) - set(near_duplicates) == {300, 303} and set(near_duplicates) - set(decontamination) == {301}
    assert set(personal_data) == set(decontamination) and "ann.lee" not in personal_data[304]
    assert {i for i in personal_data if personal_data[i] != texts[i]} == {304}
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {row["doc_id"] for row in pieces} == set(personal_data)


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [], [], [])).count() == 0
