"""Positive-unlabelled quality scores on made-up good and bad texts."""

from __future__ import annotations

import random

from tidemark.llm import quality_model as qm


def _texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    draw = random.Random(seed)
    words = ["river", "stone", "light", "under", "the", "of", "and", "morning", "walks", "slowly"]

    def good() -> str:
        return " ".join(draw.choices(words, k=draw.randint(20, 90))).capitalize() + "."

    def bad() -> str:
        return " | ".join(w.upper() + draw.choice(["!!", "##", ""]) for w in draw.choices(words, k=draw.randint(20, 90)))

    quality = [int(draw.random() < 0.8) for _ in range(n)]
    return [(i, good() if q else bad(), q) for i, q in enumerate(quality)]


def test_held_out_texts_are_told_apart_without_any_known_bad_text(spark):
    rows = _texts(1_500, 4)
    docs = spark.createDataFrame([(i, t, "x", 0.0) for i, t, _ in rows], "doc_id long, text string, features string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3 == 0], "doc_id long, quality int")
    described = qm.described_once(docs)
    model = qm.fit(described.where("doc_id % 3 < 2"), labels)
    got = {r.doc_id: r.score for r in qm.score(described, model).collect()}
    held = [(got[i] >= 0.5) == (q == 1) for i, _, q in rows if i % 3 == 2]
    assert sum(held) / len(held) > 0.97


def test_odd_texts_and_missing_labels_have_defined_scores(spark):
    long_text = "the river and the stone. " * 200_000
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "the river"), (4, "the river"), (5, long_text), (5, long_text)], "doc_id long, text string")
    described = qm.described_once(docs)
    assert qm.fit(described, spark.createDataFrame([(1, None), (2, 0)], "doc_id long, quality int")) is None
    assert {r.score for r in qm.score(described, None).collect()} == {0.5}
    model = qm.fit(described, spark.createDataFrame([(4, 1), (2, 0)], "doc_id long, quality int"))
    got = {}
    for r in qm.score(described, model).collect():
        got.setdefault(r.doc_id, set()).add(r.score)
    assert got[1] == got[2] and got[None] == got[4] and len(got[5]) == 1
    assert all(0 <= s <= 1 for scores in got.values() for s in scores)
    assert qm.score(qm.features(docs.limit(0)), model).count() == 0
