"""Repeated words and bytes against brute force, on small texts built here."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import repeats
from tidemark.llm.substring_dedup import drop_repeated_words
from tidemark.llm.suffix_array_dedup import drop_repeated_bytes

SCHEMA = "doc_id long, text string, runs string, body string"


def corpus(seed: int) -> list[tuple]:
    """Made-up texts with shared passages, near copies, exact copies and odd rows."""
    r = random.Random(seed)

    def words(n):
        return [r.choice("a b cc dd é fff ggg hhhh".split()) + str(r.randrange(40)) for _ in range(n)]

    passage = words(60)
    out = [(0, None), (1, ""), (2, "x"), (3, "one two " * 40), (4, "a" * 700), (5, " \n\t ")]
    for i in range(6, 60):
        body = words(r.randrange(1, 200))
        if i % 3 == 0:
            cut = r.randrange(30)
            body[len(body) // 2 : len(body) // 2] = passage[cut : cut + r.randrange(10, 40)]
        if i % 7 == 0:
            body = out[-1][1].split()
            body[r.randrange(len(body))] = "edit"
        out.append((i, " ".join(body) + "\n"))
    out.append((60, out[20][1]))
    out.append((61, " ".join(words(2000))))
    return [(i, t, "clash", "clash") for i, t in out]


def brute_words(rows, n):
    seen, out = set(), {}
    for i, text, *_ in sorted(rows, key=lambda x: x[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - n + 1):
            key = tuple(words[k : k + n])
            if key in seen:
                gone.update(range(k, k + n))
            seen.add(key)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def brute_bytes(rows, n):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    count = Counter(t[k : k + n] for _, t in texts for k in range(len(t) - n + 1))
    out = {}
    for i, t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for k in range(len(t) - n + 1):
            if count[t[k : k + n]] > 1:
                gone[k + 1 : k + n + 1] = True
        kept = bytes(b for b, g in zip(t, gone[1:], strict=False) if not g)
        out[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize(("seed", "crowd"), [(1, 2_000), (2, 3)])
def test_words_match_brute_force(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = corpus(seed)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in drop_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_words(rows, 20)


@pytest.mark.parametrize(("seed", "crowd"), [(3, 2_000), (4, 3)])
def test_bytes_match_brute_force(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = corpus(seed)
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_bytes(rows, 200)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_words(empty).count() == 0
    assert drop_repeated_bytes(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(None, text, "", ""), (7, text, "", ""), (7, text, "", ""), (7, "other " + text, "", "")]
    removed = sorted(r.n_removed for r in drop_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect())
    assert removed == [0, 90, 90, 90]
    assert {r.n_bytes - r.n_removed for r in drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()} == {0, 6}


def test_long_texts_are_scanned_in_pieces():
    """A repeat is found wherever the pieces of a long text are cut."""
    unit = repeats.Unit(length=20, gram=8, width=4)
    symbols = np.random.default_rng(5).integers(0, 2**63, repeats.CHUNK + 5_000, dtype=np.uint64)
    assert sum(int(x[4].sum()) for x in repeats.stretches(unit, symbols)) == len(symbols) - 19


def test_texts_without_ids_stay_apart(spark):
    rows = corpus(6)
    got = drop_repeated_bytes(spark.createDataFrame([(None, *r[1:]) for r in rows], SCHEMA)).collect()
    assert sorted((r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in got) == sorted(brute_bytes(rows, 200).values())


def test_windows_may_be_long():
    """Equal stretches of 3,000 symbols have equal hashes wherever they lie in a long text."""
    values = np.random.default_rng(7).integers(0, 2**63, repeats.CHUNK + 5_000, dtype=np.uint64)
    values[-3_000:] = values[:3_000]
    hashes = repeats.Hashed(values).grams(3_000)
    assert hashes[0] == hashes[-1] and len(np.unique(hashes)) == len(hashes) - 1
