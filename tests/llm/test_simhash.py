"""Fingerprints, links and groups against brute force, on texts and numbers made up here."""

import random
import re

import pytest
import xxhash

from tidemark.llm import simhash
from tidemark.llm.components import components
from tidemark.llm.simhash import drop_near_duplicates, fingerprint, links, near_duplicates
from tidemark.session import new_workspace


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], distance: int) -> dict[int, int]:
    """The least reachable number of each, by comparing all."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if label[b] < label[a] and (a ^ b).bit_count() <= distance:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("text", ["", " \n", "One", "one Two", "É a b c É", "x " * 900, " ".join(map(str, range(700)))])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize(("distance", "crowd"), [(1, 64), (2, 64), (2, 1), (3, 1)])
def test_links_join_all_near_fingerprints(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    r, prints = random.Random(distance), {0}
    for _ in range(12):
        p = r.getrandbits(63)
        for _ in range(12):
            prints.add(p)
            for _ in range(r.randrange(1, 5)):
                p ^= 1 << r.randrange(63)
    found = components(links(spark.createDataFrame([(p,) for p in prints], "print long"), distance))
    got = {p: p for p in prints} | {r.node: r.component for r in found.collect()}
    assert got == groups(sorted(prints), distance)


def test_anchors_are_not_broadcast(spark):
    r = random.Random(5)
    prints = [r.getrandbits(63) for _ in range(4_000)]
    near = [(p, p ^ 1 << 62) for p in prints[:3]]
    df = spark.createDataFrame([(p,) for p in {*prints, *(b for _, b in near)}], "print long").repartition(2)
    df.write.parquet(path := new_workspace(spark, "test_prints"))
    # Small tables take 1 MB when broadcast, the anchors of these fingerprints over 4 MB.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "3m")
    try:
        found = links(spark.read.parquet(path), 2).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {(min(x), max(x)) for x in found} == {(min(x), max(x)) for x in near}


def test_groups_and_survivors(spark):
    r = random.Random(3)
    base = [r.choice("abcdefgh") * r.randrange(1, 9) for _ in range(900)]
    near = " ".join([*base[:450], "edit", *base[451:]])
    texts = [(4, " ".join(base)), (3, near), (9, " ".join(base).upper()), (9, "other words here"), (9, "other words here"), (5, None), (6, ""), (None, "lonely text of nobody"), (None, " ".join(base[:50]))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, body string, head string")
    got = near_duplicates(docs).collect()
    want = groups(sorted({plain_fingerprint(t) for _, t in texts}), 2)
    assert sorted(x.fingerprint for x in got) == sorted(f"{plain_fingerprint(t):016x}" for _, t in texts)
    least = {}
    for i, t in texts:
        if i is not None:
            least[want[plain_fingerprint(t)]] = min(i, least.get(want[plain_fingerprint(t)], i))
    assert sorted((x.doc_id or -1, x.component_id or -1) for x in got) == sorted((i or -1, least.get(want[plain_fingerprint(t)], -1)) for i, t in texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(want.values()))
    assert drop_near_duplicates(docs.limit(0)).count() == 0
