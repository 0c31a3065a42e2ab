"""The text operators applied to the tables of a folder.

Each job takes a SparkSession and a folder of ``<name>.parquet`` tables, reads
whole tables and returns one row for each thing it judges.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, packing, quality_model, secret_scan
from tidemark.llm.common import running_start, saved
from tidemark.llm.decontamination import find_items
from tidemark.llm.divergence import audit_sources
from tidemark.llm.quality import judge_by_host
from tidemark.llm.sharding import balanced_tree, grown, placed
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.substring_dedup import drop_repeated_words
from tidemark.llm.suffix_array_dedup import drop_repeated_bytes
from tidemark.llm.url_filter import filter_urls

SHARDS = 8
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document once sequences of 20 words seen earlier are gone."""
    return drop_repeated_words(_table(spark, folder, "documents"), window=20, with_text=False)


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold 0.8 or more of a benchmark item's shingles of five words."""
    return find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), length=5, share=0.8)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in documents: place, length, score and a digest, but not the secret itself."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "start", F.length("value").alias("length"), "score", F.sha2("value", 256).alias("value_sha256"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left of each document once 200-byte strings found anywhere else are gone."""
    out = drop_repeated_bytes(_table(spark, folder, "documents"), window=200, with_text=False)
    return out.selectExpr("doc_id", "n_bytes", "n_removed", "cast(size(spans) as long) as n_spans", "kept_sha256")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of eight, its slot there, and its shard if there were nine."""
    text = F.coalesce("text", F.lit(""))
    tree = balanced_tree(SHARDS)
    now, later = placed(F.col("doc_id"), tree), placed(F.col("doc_id"), grown(tree, SHARDS))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        now["shard"].alias("shard"),
        now["rack"].alias("rack"),
        now["region"].alias("region"),
        later["shard"].alias("grown_shard"),
    )
    return running_start(saved(docs, "shards"), {"slot": (["shard"], F.lit(1))}, ["doc_id", "text_crc32", "size"])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's verdict; labels are those of the document that a URL's path numbers: bad quality or toxic is blocked."""
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    number = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)', 1) as bigint)")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", bad.alias("blocked"))
    return filter_urls(pages, labelled, URL_RULES)


def language_model(docs: DataFrame) -> language.LanguageModel | None:
    """A model learned from four fifths of the documents, chosen by their id."""
    return language.fit(docs.where(~held_out()))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, and whether it was held out from the model."""
    docs = _table(spark, folder, "documents")
    return language.identify(docs, language_model(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and verdict, with the failure rates of its source taken into account."""
    return judge_by_host(_table(spark, folder, "documents"), host="source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=2048, with_ids=False)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and the least id among the documents linked to it."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2).select("doc_id", "fingerprint", "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, from a model that saw neither texts nor labels of a third of them."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    described = quality_model.described_once(_table(spark, folder, "documents"))
    model = quality_model.fit(described.where(~held), _table(spark, folder, "labels").where(~held))
    scores = quality_model.score(described, model)
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each apart."""
    return audit_sources(_table(spark, folder, "documents"), least=10, top=10)
