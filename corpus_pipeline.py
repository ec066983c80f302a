"""From raw documents to training tokens: junk, near-duplicates, repeated
passages and benchmark leaks go, and what is left is encoded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripcast.llm import decontamination, neardup, quality, repeats, tokens
from tripcast.llm.texts import read_table
from tripcast.sources.staging import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    fitted = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    # Stored first: a filter on it would otherwise work out every measure again.
    judged = materialize(quality.measure(docs, *fitted, name="__quality"))
    return judged.filter("__quality.kept").drop("__quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of every group of near-duplicates."""
    return neardup.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages of over 50 words that occur more than once out of the texts."""
    return repeats.drop_repeats(docs, repeats.WORDS, by_word=True)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the round trip."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.encode_texts(docs, ranks)


#: Each stage works on all that the one before it kept.
STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
