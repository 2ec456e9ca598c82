"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and works on all that the one before it
kept. ``run`` writes every stage's result as Parquet in the session's shared folder, from
where the next one reads it, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import language_id, packing, quality_rules, repeated_passages, simhash
from tenderlens.llm.word_table import shared_file
from tenderlens.operators.skew import materialize
from tenderlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    return language_id.keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, folder, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that occur elsewhere too out of the texts."""
    cut = repeated_passages.remove_repeated_passages(docs).select("own.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences. Executors still hold the memory that the
    stages before it took, so its workers keep fewer words."""
    tokenizer = shared_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packing.pack(docs, tokenizer, word_bytes=4_000_000)


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("substring dedup", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
