"""From raw documents to packed training sequences.

Toxic documents go first, then all but one of each group of near-duplicates,
then documents that hold benchmark passages.  Personal data in the rest is
replaced by surrogates, and the result is packed into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blogmart.llm.decontamination import decontaminate
from blogmart.llm.packing import default_ranks, pack
from blogmart.llm.pii import replace_personal_data
from blogmart.llm.simhash import remove_near_duplicates
from blogmart.llm.tables import read_table, stored
from blogmart.llm.toxicity import remove_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labels, is below one half."""
    return remove_toxic(docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints at most three bits apart."""
    return remove_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no window of ten words with the benchmark."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def with_surrogates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return replace_personal_data(docs, key="corpus")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents, placed in sequences of 1024 tokens."""
    return pack(docs, default_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("personal_data", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
