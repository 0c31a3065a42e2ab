"""Decontamination, secrets, quality, URLs, shards, packing and the whole pipeline, on rows made up here."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import jobs
from tidemark.llm.common import running_start, saved, settled
from tidemark.llm.decontamination import drop_contaminated, find_items
from tidemark.llm.packing import pack
from tidemark.llm.quality import host_verdicts, judge_by_host, text_counts
from tidemark.llm.secret_scan import common_words, find_secrets, redact
from tidemark.llm.sharding import assign_shards, balanced_tree, grown, write_shards
from tidemark.llm.training import sample_classes
from tidemark.llm.url_filter import filter_urls

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_items_match_brute_force(spark):
    r = random.Random(1)

    def word():
        return r.choice("abcdefgh") + str(r.randrange(300))

    items = [(i, " ".join(word() for _ in range(r.randrange(3, 70)))) for i in range(40)] + [(40, None), (41, " ")]
    docs = []
    for i in range(200):
        body = [word() for _ in range(r.choice([0, 3, 50, 4000]))]
        if i % 2:
            part = (items[r.randrange(40)][1]).upper().split()
            cut = r.randrange(1 + len(part) // 4)
            body[len(body) // 3 : len(body) // 3] = part[cut:]
        docs.append((i, " ".join(body)))
    docs += [docs[1], (None, items[5][1]), (300, None)]

    def sets(t):
        return {tuple(w[i : i + 5]) for w in [(t or "").lower().split()] for i in range(max(1, len(w) - 4))} - {()}

    want = Counter()
    for doc, text in docs:
        own = sets(text)
        for item, body in items:
            if (s := sets(body)) and len(s & own) >= 0.8 * len(s):
                want[(doc, item)] += 1
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, item_id string, Key string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert Counter((x.doc_id, x.item_id) for x in find_items(frame, benchmark).collect()) == want
    leaked = {d for d, _ in want}
    assert sorted(x.doc_id for x in drop_contaminated(frame, benchmark).collect()) == sorted(d for d, _ in docs if d not in leaked)
    assert find_items(frame, benchmark.limit(0)).count() == find_items(frame.limit(0), benchmark).count() == 0


def test_secrets_are_told_from_numbers_and_redacted(spark):
    # Credentials here are random strings made up for the test.
    r = random.Random(2)

    def hexes(n):
        return "a" + "".join(r.choice("0123456789abcdef") for _ in range(n - 1))

    docs, real = [], {}
    for i in range(300):
        value = hexes(24) if i % 2 else str(r.randrange(10**17, 10**18))
        docs.append((i, f"the words before password={value} and after" if i % 2 else f"the order number {value} and after", "src/a"))
        if i % 2:
            real[i] = value
    docs += [(None, None, None), (900, "", "x"), docs[1]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    found = find_secrets(frame)
    assert {x.doc_id: x.value for x in found.collect()} == real
    clean = redact(frame, found)
    assert clean.columns == frame.columns and clean.count() == len(docs)
    assert clean.where("text like '%[secret]%'").count() == len(real) + 1
    assert find_secrets(frame.limit(0)).count() == 0


def test_secrets_are_cut_out_where_they_stand(spark):
    # The credentials are made up for the test.
    text = "é password=abc123xyz and abc123xyz4 then token: q1w2e3r4 end"
    docs = spark.createDataFrame([(1, text, "x", 5), (1, text, "x", 5), (None, None, "y", 6), (2, "clean", None, None)], "doc_id long, text string, key string, spans int")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key")).where("doc_id = 1")
    spots = spark.createDataFrame([(text.index(v), v) for v in ("abc123xyz", "q1w2e3r4")], "start long, value string")
    clean = sorted(map(repr, redact(docs, keyed.crossJoin(spots)).collect()))
    want = "é password=[secret] and abc123xyz4 then token: [secret] end"
    assert clean == sorted(map(repr, docs.withColumn("text", F.when(F.col("doc_id") == 1, want).otherwise(F.col("text"))).collect()))


def test_dictionary_counts_words_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.secret_scan.DICTIONARY_WORDS", 3)
    texts = ["one Copied text"] * 1_500 + ["Zebra, zebra " * 2_000] + [None, "", "ab 12 rare"]
    assert common_words(spark.createDataFrame([(t,) for t in texts], "text string")) == {"zebra", "copied", "one"}


def test_secrets_without_labels_of_both_kinds(spark):
    # Numbers and credentials here are random strings made up for the test.
    r = random.Random(3)
    numbers = [(i, f"the order number {r.randrange(10**17, 10**18)} and after", "src/a") for i in range(50)]
    schema = "doc_id long, text string, source string"
    assert find_secrets(spark.createDataFrame(numbers, schema)).count() == 0
    # A password whose format settles nothing is found among numbers all the same.
    mixed = spark.createDataFrame([*numbers, (50, "log in with password=xK9vQ2mZr7Lw and go on", "src/a")], schema)
    assert [x.doc_id for x in find_secrets(mixed).collect()] == [50]
    real = [(i, f"the words before password=a{r.getrandbits(92):023x} and after", "src/a") for i in range(50)]
    assert find_secrets(spark.createDataFrame(real, schema)).count() == 50


def test_training_samples_hold_each_class_once(spark):
    rows = [("hot", 0, 1.0)] * 5_000 + [(f"v{i}", 0, 1.0) for i in range(2_000)] + [(f"rare{i}", 1, 2.0) for i in range(5)] + [("none", None, 0.0)]
    labelled = spark.createDataFrame(rows, "value string, secret int, size double")
    sample = sample_classes(labelled, "secret", "value", 100).collect()
    assert len(sample) == len({x.value for x in sample}) == 100
    assert {x.value for x in sample if x.secret} == {f"rare{i}" for i in range(5)}
    assert {(x.secret, x.class_size) for x in sample} == {(0, 2_001), (1, 5)}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_hosts(spark):
    r = random.Random(4)
    texts = [None, "", "é #1", "a b c d e f g h", "a " * 30, "line\nline\n\n \nline \n"]
    texts += [" ".join(r.choice("abc") for _ in range(r.randrange(60))) + "\n" + " ".join(str(r.random()) for _ in range(30)) for _ in range(40)]
    for t in texts:
        assert text_counts((t or "").encode()) == plain_counts(t)
    good, bad = " ".join(f"w{i}" for i in range(50)), "few words"
    docs = [(i, good, "fine") for i in range(50)] + [(i, bad if i % 10 else good, "poor") for i in range(50, 150)] + [(200, good, None), (None, good, "new"), (201, bad, "new")]
    got = {x.doc_id: x for x in judge_by_host(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert got[1].kept and got[200].kept
    assert not got[60].base_failed and got[60].host_failed and not got[60].kept
    assert judge_by_host(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    rates = host_verdicts(spark.createDataFrame([("a", 1), ("b", 0), ("b", 0)], "host string, bad int"), {"bad": "bad = 1"}, 0.5).collect()
    assert all(0 < x.bad_rate < 1 for x in rates)


def test_url_rules_and_model(spark):
    rules = jobs.URL_RULES
    urls = {
        "https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://b.com": ("b.com", "", None, None),
        "http://b.com/#a": ("b.com", "/", "com/", "allow"),
        "x://n.net/es/?http://c": ("n.net", "/es/", "net/es/", "block"),
        "http://notnet/es/": ("notnet", "/es/", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labels = [(f"http://good{i}.org/a/{i}", 0) for i in range(60)] + [(f"http://b{i}-{i}-{i}.org/{i * 7919}?a=1&b={i}&c=2", 1) for i in range(60)]
    labelled = spark.createDataFrame([*labels, (None, 1)], "url string, blocked int")
    got = {x.page_id: x for x in filter_urls(pages, labelled, rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None
    own = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(labels)], "page_id long, url string")
    right = [(x.verdict == "block") == bool(labels[x.page_id][1]) for x in filter_urls(own, labelled, {}).collect()]
    assert np.mean(right) > 0.95
    assert {x.verdict for x in filter_urls(own, labelled.limit(0), {}).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), labelled, rules).count() == 0


def test_shards_move_rows_only_to_the_new_one(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = balanced_tree(8)
    old, new = (assign_shards(docs, t).select("doc_id", F.col("shard").alias(s)) for t, s in ((tree, "s8"), (grown(tree, 8), "s9")))
    both = old.join(new, "doc_id")
    assert both.where("s8 != s9 and s9 != 8").count() == 0
    counts = [x["count"] for x in both.groupBy("s9").count().collect()]
    assert len(counts) == 9 and max(counts) < 1.15 * min(counts)
    heavy = assign_shards(docs, {"r": {"k": {0: 1.0, 1: 3.0, 2: 0.0}}}).where("shard = 1").count()
    assert abs(heavy - 15_000) < 400


def test_weight_changes_move_rows_only_within_and_into_their_branches(spark):
    docs, tree = spark.range(20_000).withColumnRenamed("id", "doc_id"), balanced_tree(8)
    rack = tree["region0"]["rack0"]
    heavier = tree | {"region0": tree["region0"] | {"rack0": rack | {0: 3.0}}}
    a, b = (assign_shards(docs, t).select("doc_id", F.struct("region", "rack", "shard").alias(n)) for t, n in ((tree, "a"), (heavier, "b")))
    moved = {(tuple(x.a), tuple(x.b)) for x in a.join(b, "doc_id").where("a != b").collect()}
    assert moved
    for old, new in moved:
        # At the first level where they part, the row went to the branch that grew.
        level = next(i for i in range(3) if old[i] != new[i])
        assert new[level] == ("region0", "rack0", 0)[level]


def test_shards_are_written_in_folders(spark, tmp_path):
    docs = spark.createDataFrame([(i, None if i % 3 else "a text") for i in range(50)] + [(None, ""), (7, "again")], "doc_id long, text string")
    write_shards(docs, balanced_tree(3), str(tmp_path / "full"), files=2)
    back = spark.read.parquet(str(tmp_path / "full"))
    assert sorted(map(repr, back.select("doc_id", "text").collect())) == sorted(map(repr, docs.collect()))
    assert {x.shard for x in back.select("shard").distinct().collect()} == {0, 1, 2}
    write_shards(docs.limit(0), balanced_tree(3), str(tmp_path / "empty"))
    assert not [p for p in (tmp_path / "empty").iterdir() if p.is_dir()]


def test_tables_saved_on_the_way_are_removed(spark):
    passing = []

    def make():
        passing.append(saved(spark.range(5), "passing"))
        return passing[0].where("id > 1")

    assert settled(make, "kept").count() == 3
    assert not os.path.exists(os.path.dirname(passing[0].inputFiles()[0].removeprefix("file://")))


def test_running_start_leaves_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.common.ROWS_PER_BUCKET", 7)
    rows = [(i % 3, i // 5, i % 4) for i in range(200)]
    got = running_start(spark.createDataFrame(rows, "g int, o int, w int"), {"n": (["g"], F.lit(1)), "s": ([], F.col("w"))}, ["o", "g", "w"]).collect()
    for g in range(3):
        assert sorted(x.n for x in got if x.g == g) == list(range(sum(r[0] == g for r in rows)))
    total = 0
    for x in sorted(got, key=lambda x: (x.s, x.w)):
        assert x.s == total
        total += x.w


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_packing_round_trip(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text").collect()
    docs = [(x.doc_id, x.text) for x in docs] + [(1000, None), (1001, ""), (1002, "don't STOP!!! <|endoftext|> x's é\u0301 ΑΣ ½ 'tis" + " ok" * 2047), (1003, "a\x1cb\u00a0c \u2003 d."), (1004, "we're,ok")]
    for window in (64, 2048):
        pieces = pack(spark.createDataFrame(docs, "doc_id long, text string"), TOKENIZER, window).collect()
        tokenizer, by_doc, by_sequence = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
        for p in pieces:
            assert p.length * 4 == len(p.ids) and zlib.crc32(bytes(p.ids)) == p.ids_crc32
            by_doc[p.doc_id].append(p)
            by_sequence[p.sequence_id].append((p.offset, p.length))
        for doc, text in docs:
            own = sorted(by_doc[doc], key=lambda p: p.start)
            ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        room = 0
        for parts in by_sequence.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= window
            room += window - at
        assert room < window
        assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_pipeline_stages_on_odd_and_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), folder)
        assert empty.columns == docs.columns and empty.count() == 0
