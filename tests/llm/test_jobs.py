"""The text jobs on tables with NULLs, repeated rows and repeated ids: columns, types and one row for each document."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest

from tidemark.llm import jobs

COLUMNS = {
    "substring_dedup": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "suffix_array_dedup": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "host_quality": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def types(df) -> set[str]:
    return {f"{name} {kind}" for name, kind in df.dtypes}


@pytest.mark.parametrize("name", COLUMNS)
def test_each_document_gets_one_row(spark, folder, name):
    found = getattr(jobs, name)(spark, folder)
    assert set(COLUMNS[name].split(", ")) <= types(found)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert Counter(r.doc_id for r in found.select("doc_id").collect()) == Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_shards_hold_each_document_with_its_size_and_checksum(spark, folder):
    found = jobs.shards(spark, folder)
    assert types(found) >= {"doc_id bigint", "size bigint", "text_crc32 bigint", "law string", "shard int", "slot bigint", "grown_shard int"}
    found, docs = found.collect(), spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    bodies = [(d.doc_id, (d.text or "").encode()) for d in docs]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len(b) + 1, zlib.crc32(b)) for i, b in bodies)
    assert all(r.law == "key" and r.grown_shard in (r.shard, 8) for r in found)
    for shard in range(8):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))


def test_pages_benchmark_items_secrets_and_sources(spark, folder):
    verdicts = jobs.url_verdicts(spark, folder)
    assert types(verdicts) >= {"page_id bigint", "host string", "path string", "rule string", "verdict string"}
    assert verdicts.count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert {r.verdict for r in verdicts.select("verdict").distinct().collect()} <= {"allow", "block"}
    assert types(jobs.benchmark_items(spark, folder)) >= {"doc_id bigint", "item_id bigint"}
    secrets = jobs.secrets(spark, folder)
    assert "value" not in secrets.columns and secrets.where("length < 1 or score <= 0.5").count() == 0
    audit = jobs.source_audit(spark, folder)
    assert types(audit) >= {"lang string", "source string", "part string", "item string", "value bigint", "rank int"}
    assert audit.count() == audit.select("lang", "source", "part", "rank").distinct().count()
