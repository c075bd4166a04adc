"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on everything the stage
before it kept. All but the last return the columns of `documents`; the last
returns the token pieces with their place in sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.llm import language, secret_scan
from paystream.llm.packing import pack_documents
from paystream.llm.quality import keep_good_documents
from paystream.llm.similarity import keep_one_per_group
from paystream.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a length, repetition, symbol, stop-word or line rule."""
    return keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is unknown or ambiguous, judged by the languages labelled here."""
    return language.keep_clear_languages(docs, language.train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of copies and near copies."""
    return keep_one_per_group(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return secret_scan.mask_secrets(docs, secret_scan.train(docs))


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them best-fit into sequences, token ids included."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near duplicates", near_duplicates),
    ("secret masking", secret_masking),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
