"""Corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.llm.decontaminate import find_leaks
from featurewatch.llm.hyper_min_hash import near_duplicate_sets
from featurewatch.llm.language_id import identify_languages
from featurewatch.llm.passages import repeated_passages
from featurewatch.llm.quality_rules import quality_verdicts
from featurewatch.llm.rule_ensemble import score_quality
from featurewatch.llm.secret_scan import find_secrets
from featurewatch.llm.simhash import near_duplicates
from featurewatch.llm.source_divergence import compare_sources
from featurewatch.llm.source_mix import mix_sources
from featurewatch.llm.substring_dedup import remove_repeats
from featurewatch.sources.tables import table_path

# Near duplicates: words per shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_BITS = 2


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, as pairs of ids."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings of earlier ones."""
    return remove_repeats(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    groups = near_duplicates(read(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return find_secrets(read(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share, also where some words differ."""
    return repeated_passages(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality score of every document."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with fixed source weights takes from every document."""
    return mix_sources(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count limits and classifier verdict for every document."""
    return quality_verdicts(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabulary of each source is from the others of its language, and by which terms."""
    return compare_sources(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose shingle sets are nearly equal, and which document of each stays."""
    groups = near_duplicate_sets(read(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
