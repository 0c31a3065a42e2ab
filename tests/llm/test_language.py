"""Language identification: exact marginals, held-out accuracy and odd texts."""

import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.language import GRAMS, LanguageModel, Words, drop_unidentified, fit, identify


def test_words_and_marginals_match_enumeration():
    r = np.random.default_rng(1)
    model = LanguageModel(["a", "b", "c"], r.normal(size=(len(GRAMS) + 1, 1 << 16, 3)).astype(np.float32), r.normal(size=(3, 3)))
    words = Words.of([b"One two\n x ", b"", b"two"])
    assert words.text.tolist() == [0, 0, 0, 2]
    scores = words.scores(model.weights)
    assert np.allclose(scores[1], scores[3])
    paths = list(product(range(3), repeat=3))
    weight = np.exp([sum(scores[i, k] for i, k in enumerate(p)) + model.moves[p[0], p[1]] + model.moves[p[1], p[2]] for p in paths])
    want = [[sum(w for w, p in zip(weight, paths, strict=True) if p[i] == k) / weight.sum() for k in range(3)] for i in range(3)]
    found, moves = model.marginals(words)
    assert np.allclose(found[:3], want)
    assert np.isclose(moves.sum(), 2)


def test_held_out_accuracy_and_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.where(~held), rounds=4)
    got = identify(docs.where(held), model).join(docs, "doc_id").where("lang is not null")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "the and of with"), (4, "the and of with"), (5, "x" * 3_000_000), (6, "the and of " * 200_000), (None, "der die und das")]
    table = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id long, text string, key string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(table, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert found[4][0] == found[6][0] == "en" and found[None][0] == "de"
    assert all(0 <= s <= 1 for _, s in found.values())
    assert sorted(r.doc_id or 0 for r in drop_unidentified(table, model).collect()) == [0, 4, 4, 5, 6]
    assert fit(docs.limit(0)) is None and identify(table.limit(0), None).count() == 0


def test_copies_and_common_languages_leave_room_for_rare_ones(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.language.TRAINING_DOCS", 60)
    texts = [(f"the cat and the dog of house {i}", "en") for i in range(3_000)] + [(f"der hund und die katze {i}", "de") for i in range(4)]
    for copied in ("the same text again and again", "one more text of many copies", "a third that all sites hold"):
        texts += [(copied, "en")] * 500
    model = fit(spark.createDataFrame(texts, "text string, lang string"), rounds=6)
    assert model.languages == ["de", "en"]
    found = identify(spark.createDataFrame([(1, "die katze und der hund"), (2, "the dog and the cat")], "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "de", 2: "en"}


def test_no_text_is_dropped_for_want_of_a_model(spark):
    docs = spark.createDataFrame([(i, f"some text {i}", "x") for i in range(50)] + [(60, None, "x"), (61, "12 !", "x")], "doc_id long, text string, key string")
    model = fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert model is None and sorted(r.doc_id for r in drop_unidentified(docs, model, least=0.4).collect()) == list(range(50))


def test_languages_are_learned_from_long_texts(spark):
    texts = [("the cat and the dog of the house " * 2_000, "en"), ("der hund und die katze des hauses " * 2_000, "de")]
    model = fit(spark.createDataFrame(texts, "text string, lang string"), rounds=6)
    assert model.languages == ["de", "en"]
    docs = spark.createDataFrame([(1, "die katze und der hund"), (2, "the dog and the cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify(docs, model).collect()} == {1: "de", 2: "en"}
