"""The source audit and its transducers, compared with plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import divergence
from tidemark.llm.transducer import Vocabulary, build


def test_transducer_numbers_terms_and_spells_them(spark):
    draw = random.Random(1)
    terms = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(1, 6))).encode() for _ in range(400)})
    half = len(terms) // 2
    words = Vocabulary([(terms[0], 0, build(terms[:half])), (terms[half], half, build(terms[half:]))])
    assert [words.ordinal(t) for t in terms] == list(range(len(terms)))
    assert [words.term(i) for i in range(len(terms))] == terms
    known = set(terms)
    others = {t + b"x" for t in terms} | {t[:-1] for t in terms} - known
    assert {words.ordinal(t) for t in others} == {-1} and words.term(len(terms)) is None


def test_transducer_shares_endings():
    endings = [b"ation", b"er", b"ing"]
    terms = sorted(bytes([first]) + e for first in range(97, 123) for e in endings)
    assert len(build(terms)) == len(build([b"a" + e for e in endings])) + 25


def expected(docs, least, top):
    docs = [[x or "" for x in d] for d in docs]
    split = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))) for lang, source, text in docs]
    for lang in {d[0] for d in docs}:
        in_docs = Counter(t for own, _, terms in split if own == lang for t in set(terms))
        kept = [t for t, n in in_docs.items() if n >= least]
        counts = {s: Counter() for own, s, _ in split if own == lang}
        for own, source, terms in split:
            if own == lang:
                counts[source].update(t for t in terms if in_docs[t] >= least)

        def share(c):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in counts if o != s]
            own = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_plain_counting(spark, monkeypatch, small):
    if small:  # several transducers and passes, pieces of text and blocks
        for name, value in {"RANGE_BYTES": 20, "PASS_EDGES": 12, "PIECE": 7}.items():
            monkeypatch.setattr(divergence, name, value)
    draw = random.Random(3)
    words = ["The", "the", "été", "ÉTÉ", "don't", "x_y", "A1b", "naïve", "zeta", "Zeta", "語", "of"]
    docs = [(draw.choice(["en", "fr", None]), draw.choice("abc"), " ".join(draw.choices(words, k=draw.randint(0, 30)))) for _ in range(90)]
    docs += [("en", None, "the " * 500), ("xx", "a", None), ("xx", "b", "rare"), ("xx", "b", "rare"), ("fr", "quiet", " 12 !")]
    table = spark.createDataFrame([(*d, "other", 1) for d in docs], "lang string, source string, text string, term string, n int")
    got = sorted(tuple(r) for r in divergence.audit_sources(table, least=3, top=4).collect())
    assert got == sorted(expected(docs, 3, 4))
    assert divergence.audit_sources(table.limit(0)).count() == 0


def test_frequencies_of_huge_counts_stay_exact():
    counts, totals = np.array([[3 * 10**13], [1]]), np.array([3 * 10**13 + 1])
    assert divergence.frequencies(counts, totals, 2)[:, 0].tolist() == [1 + 10**9 * (c + 2) // (3 * 10**13 + 5) for c in (3 * 10**13, 1)]


def test_long_texts_are_read_in_pieces_that_cut_no_term(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 7)
    text = "one two, threefourfive été  x".encode() * 5
    assert [t for terms in divergence._terms(text) for t in terms] == text.translate(divergence._LETTERS).split()
