"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns the packed pieces. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor costs
no finished stage. What a stage saved on the way is removed once its result is
written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import jobs
from tidemark.llm.common import settled
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.language import drop_unidentified
from tidemark.llm.secret_scan import find_secrets, redact
from tidemark.llm.simhash import drop_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose words lean to no known language."""
    return drop_unidentified(docs, jobs.language_model(docs), least=0.4)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return redact(docs, find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(partial(stage, spark, docs, sf_dir), f"corpus-{name}")
    return docs
