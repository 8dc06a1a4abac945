"""Turn raw documents into a training mix, stage by stage.

Each stage takes ``(spark, documents, folder)`` and works on what the stage before it
kept. All but the last return documents with their columns; the last returns how many
words the mix takes from each. ``folder`` holds the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.llm.decontaminate import drop_leaks
from featurewatch.llm.jobs import MAX_BITS, SHINGLE_WORDS, read
from featurewatch.llm.quality_rules import keep_good
from featurewatch.llm.secret_scan import redact_secrets
from featurewatch.llm.simhash import keep_one_of_each
from featurewatch.llm.source_mix import mix_sources
from featurewatch.workspace import stored


def keep_good_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(documents, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return keep_one_of_each(documents, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(documents, read(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts, and count the characters again."""
    masked = redact_secrets(documents)
    return masked.withColumn("n_chars", F.length("text").cast(masked.schema["n_chars"].dataType)) if "n_chars" in masked.columns else masked


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Choose how often each document is taken, so that sources meet their weights."""
    return mix_sources(documents)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing each one's result for the next."""
    documents = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return documents
