"""From raw documents to training tokens: five stages, each written as Parquet and read again by the next.

``run(spark, root)`` applies them to ``documents.parquet`` under a folder. Every
stage but the last returns the columns of the documents it was given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import bpe, host_rules, mixing, simhash, toxicity
from turnstile.llm.staging import written


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not resemble the labelled toxic ones."""
    index = toxicity.fit_corpus(spark, root, docs)
    return docs.where(toxicity.toxicity(F.col("text"), index)["score"] < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the text rules and come from hosts that mostly do."""
    return host_rules.judge_documents(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_key"), simhash.fingerprint(F.col("text")).alias("fingerprint"))
    return simhash.group_near_duplicates(rows, "_key").where("kept").select("_row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out at random so that small sources gain weight, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packed token ids and byte offsets of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(docs, path).select("doc_id", "source", "tokens.ids", "tokens.offsets")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
