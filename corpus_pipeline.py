"""From raw documents to a tokenised training corpus.

Each stage takes (spark, docs, source folder) and returns what it keeps. The
next stage works on that table as stored, so a run can resume at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.llm import bpe, exact_dedup, mixing, near_dedup, quality_rules
from carestack.llm.queries import MAX_EPOCHS, SOURCE_WEIGHTS, WORD_VOCABULARY
from carestack.llm.tables import saved, tokenizer_json


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops what fails the quality rules of its language and source."""
    return quality_rules.good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every text."""
    return exact_dedup.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every class of near duplicates."""
    return near_dedup.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents so that sources have their target sizes."""
    return mixing.mixed(docs, SOURCE_WEIGHTS, MAX_EPOCHS)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    rows = docs.select("doc_id", "lang", "source", bpe.token_ids("text", tokenizer_json(WORD_VOCABULARY)).alias("ids"))
    return rows.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), F.col("ids").alias("input_ids"))


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("bpe", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
