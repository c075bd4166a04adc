"""One query per corpus operator: each takes (spark, data_dir) and judges the whole table.

`data_dir` holds the Parquet tables `documents` (doc_id, text, lang, source,
n_chars), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import personal_data, secret_scan
from paystream.llm.codebooks import compressed_vectors
from paystream.llm.language import fold, predict_languages, train
from paystream.llm.packing import pack_documents
from paystream.llm.quality import quality_verdicts
from paystream.llm.scoring import score_documents
from paystream.llm.similarity import similar_documents
from paystream.llm.simhash import near_duplicates
from paystream.llm.spans import count_of, listed
from paystream.llm.unigram import decode_documents, encode_documents
from paystream.llm.urls import judge_urls


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and verdict of the rule-based quality filter for every document."""
    return quality_verdicts(documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 1024 tokens."""
    return pack_documents(documents(spark, data_dir))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out from training."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", 3) == 1
    predicted = predict_languages(docs, train(docs.filter(~held_out)))
    return predicted.withColumn("held_out", held_out)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))


def similar_groups_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of similar documents: at least 85% of four-word shingles in common."""
    return similar_documents(documents(spark, data_dir), words=4, percent=85)


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans with a checksum of the patterns' own."""
    docs = documents(spark, data_dir)
    return secret_scan.find_secrets(docs, secret_scan.train(docs)).select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]),
        F.sha2(listed(by_rule_only=True), 256).alias("base_sha256"),
        listed().alias("spans"),
    )


def pieces_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, and the checksum of the text decoded from them."""
    return decode_documents(encode_documents(documents(spark, data_dir))).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out from training."""
    held_out = fold("doc_id", 5) == 1
    return score_documents(documents(spark, data_dir), ~held_out).withColumn("held_out", held_out)


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, and all spans with a checksum of the patterns' own."""
    docs = documents(spark, data_dir)
    return personal_data.find_personal_data(docs, personal_data.train(docs)).select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(by_rule_only=True), 256).alias("base_sha256"),
        listed().alias("spans"),
    )


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of documents with nearly the same one."""
    return near_duplicates(documents(spark, data_dir))


def codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as the indexes of its nearest codebook entries, with what this loses."""
    return compressed_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
