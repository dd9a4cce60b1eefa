"""Corpus jobs: each reads the tables of a folder and returns the full result of one operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from . import (
    decontamination, divergence, embeddings, jaccard, licenses, mixing, repeats, secrets, sharding, token_counts,
    toxicity, urls,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rate at which every document is taken to reach the quality targets."""
    return mixing.quality_mix(table(spark, folder, "documents"), table(spark, folder, "labels"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of the benchmark."""
    return decontamination.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credential-like spans of every document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_report(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return urls.judge_urls(table(spark, folder, "pages"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License of every document, its own or inherited."""
    return licenses.license_report(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeats.repeat_report(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return embeddings.link_embeddings(table(spark, folder, "embeddings"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabularies of the sources of each language differ."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """Token count of every document, by a vocabulary file of the folder that TOKENIZER_DIR names."""
    definition = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(encoding="utf-8")
    return token_counts.count_tokens(table(spark, folder, "documents"), definition)
