"""Near-duplicate groups from SimHash fingerprints, compared at the anchor points of a covering code.

The first 46 bits of a fingerprint are two words of the binary Golay code's
length. Every 23-bit word lies within 3 bits of exactly one codeword, so each
fingerprint has one home anchor. It is also sent to each anchor that a
fingerprint within the threshold could call home: those within the covering
radius plus the threshold, with the threshold shared out over the two words.
Fingerprints are then compared with the ones at home at each anchor.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import NO_ID, identified, rows, saved, texts
from tidemark.llm.components import components

U64 = np.uint64
SEED = 42
LENGTH, RADIUS = 23, 3
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
# Fingerprints at home at one anchor that are still compared one by one.
CROWD = 64


def fingerprint(text: bytes, length: int = 3) -> int:
    """The bits set in more than half of the hashes of a text's shingles of ``length`` words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - length + 1)
    shingles = [joined[a:b] for a, b in zip(starts[:n].tolist(), (ends[-n:] - 1).tolist(), strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), U64, n)
    # Eight byte-wide counters a word: each holds up to 255 hashes.
    cuts, counts = np.arange(0, n, 255), np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> U64(bit) & U64(0x0101010101010101), cuts)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(counts.ravel() * 2 > n, bitorder="little").view(U64)[0])


def _remainder(x: np.ndarray) -> np.ndarray:
    for bit in range(LENGTH - 1, 10, -1):
        x = np.where(x >> bit & 1, x ^ GENERATOR << (bit - 11), x)
    return x


class Golay:
    """Codewords around 23-bit words, by how far they lie beyond the covering radius."""

    def __init__(self, reach: int) -> None:
        self.low, self.high = _remainder(np.arange(1 << 12)), _remainder(np.arange(1 << 11) << 12)
        self.errors = []
        for excess in range(reach + 1):
            weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
            errors = np.array([sum(1 << i for i in bits) for w in weights for bits in combinations(range(LENGTH), w)])
            coset = _remainder(errors)
            order = np.argsort(coset, kind="stable")
            size = np.bincount(coset, minlength=1 << 11)
            self.errors.append((errors[order], size, np.cumsum(size) - size))

    def codewords(self, words: np.ndarray, excess: int) -> tuple[np.ndarray, np.ndarray]:
        """Codewords at ``RADIUS + excess`` bits (0: within the radius), each with the row of its word."""
        errors, size, start = self.errors[excess]
        coset = self.low[words & 0xFFF] ^ self.high[words >> 12]
        n = size[coset]
        row = np.repeat(np.arange(len(words)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        return row, words[row] ^ errors[start[coset[row]] + nth]


@cache
def golay(reach: int) -> Golay:
    """This process's tables for a reach."""
    return Golay(reach)


def anchors(code: Golay, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within the radius plus ``reach`` of each fingerprint, with the fingerprint's row; reach 0: its home."""
    first, second = ((prints >> U64(s)).astype(np.int64) & 0x7FFFFF for s in (0, LENGTH))
    row, anchor = [], []
    for i in range(reach + 1):
        one, left = code.codewords(first, i)
        for j in range(reach + 1 - i):
            two, right = code.codewords(second[one], j)
            row.append(one[two])
            anchor.append(left[two] << LENGTH | right)
    return np.concatenate(row), np.concatenate(anchor)


_PLACED = pa.schema([("anchor", pa.int64()), ("print", pa.int64())])


def _placed(prints: DataFrame, reach: int) -> DataFrame:
    def run(batches):
        code = golay(reach)
        for batch in batches:
            for lo in range(0, batch.num_rows, 2_000):
                own = batch.column("print").slice(lo, 2_000).to_numpy(zero_copy_only=False)
                row, anchor = anchors(code, own.view(U64), reach)
                yield rows(_PLACED, anchor, own[row])

    return prints.select("print").mapInArrow(run, "anchor long, print long")


def _balls(prints: DataFrame, distance: int) -> DataFrame:
    """Links of crowded fingerprints, without comparing pairs.

    Two fingerprints differ in at most ``distance`` bits if a point lies within
    half of it (rounded down) of one and half (rounded up) of the other. All
    that share such a point are linked to one of them.
    """
    near, far = distance // 2, distance - distance // 2

    def run(batches):
        flips = [(sum(1 << i for i in bits), n <= near) for n in range(far + 1) for bits in combinations(range(64), n)]
        schema = pa.schema([("point", pa.int64()), ("print", pa.int64()), ("inner", pa.int64())])
        flip, inner = np.array([x for x, _ in flips], U64), np.array([x for _, x in flips])
        for batch in batches:
            own = batch.column("print").to_numpy(zero_copy_only=False)
            for lo in range(0, len(own), 2_000):
                part = np.repeat(own[lo : lo + 2_000], len(flip))
                mine = np.tile(inner, len(part) // len(flip))
                point = part.view(U64) ^ np.tile(flip, len(part) // len(flip))
                yield rows(schema, point.view(np.int64), part, pa.array(part, pa.int64(), mask=~mine))

    points = prints.mapInArrow(run, "point long, print long, inner long")
    heads = saved(points.groupBy("point").agg(F.min("inner").alias("head"), F.count("*").alias("n")).where("n > 1 and head is not null"), "simhash-points")
    # Merged, as Spark takes the points for as few as the fingerprints and would broadcast them.
    return points.join(heads.hint("merge"), "point").where("print != head").select(F.col("print").alias("a"), F.col("head").alias("b"))


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints (distinct, column ``print``) within ``distance`` bits of each other."""
    homes = saved(_placed(prints, 0), "simhash-homes")
    crowds = saved(homes.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "simhash-crowds")
    sent = _placed(prints, distance)
    quiet = homes.join(crowds, "anchor", "left_anti").withColumnRenamed("print", "home")
    # Spark takes ``sent`` for as small as ``prints``: merging and a semi-join keep it from being broadcast.
    compared = sent.join(quiet.hint("merge"), "anchor").where((F.col("print") != F.col("home")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("home"))) <= distance))
    crowded = saved(sent.join(crowds, "anchor", "left_semi").select("print").distinct(), "simhash-crowded")
    return compared.select(F.col("print").alias("a"), F.col("home").alias("b")).union(_balls(crowded, distance))


_PRINT = pa.schema([("doc_id", pa.int64()), ("doc", pa.int64()), ("body", pa.int64()), ("print", pa.int64())])


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``body`` (a hash of the text), ``fingerprint`` (16 hex
    digits), ``component_id`` (the least id in the group) and ``head`` (true
    for one document of each group) for each row of ``docs``. Shingles are
    taken from texts with A-Z lower-cased, repeats included; a shorter text is
    one shingle, and NULL or a text without words has fingerprint 0 and is
    linked like any other. A NULL id counts as the least for ``head`` but never
    is a ``component_id``, unless the group has no other. Rows repeated with
    the same id and text are heads together. Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in texts(batch)], U64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "doc", "body")), pa.array(prints)], schema=_PRINT)

    hashed = identified(docs).select(F.col("doc_id").cast("long"), "doc", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("body"), "text")
    printed = saved(hashed.mapInArrow(run, "doc_id long, doc long, body long, print long"), "simhash-prints")
    prints = saved(printed.groupBy("print").agg(F.min("doc_id").alias("least"), F.min(F.struct("doc", "body")).alias("first")), "simhash-distinct")
    groups = components(links(prints, distance))
    named = prints.join(groups, prints["print"] == groups["node"], "left").select("print", "least", "first", F.coalesce("component", "print").alias("component"))
    named = saved(named, "simhash-named")
    heads = saved(named.groupBy("component").agg(F.min("least").alias("component_id"), F.min("first").alias("first")), "simhash-heads")
    named = saved(named.select("print", "component").join(heads, "component").drop("component"), "simhash-groups")
    out = printed.join(named, "print")
    is_head = (F.col("doc") == F.col("first.doc")) & (F.col("body") == F.col("first.body"))
    return out.select("doc_id", "body", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", is_head.alias("head"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document left of each group that ``near_duplicates`` finds; columns stay as they are."""
    place = [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("body")]
    heads = near_duplicates(docs, shingle, distance).where("head").select(place[0], "body").distinct()
    # Repeated rows are dropped first: Spark does so before the one shuffle of the texts, which the join then shares.
    copy = F.row_number().over(Window.partitionBy("doc", "body").orderBy("body"))
    unique = docs.select(F.struct("*").alias("row"), *place).withColumn("copy", copy).where("copy = 1")
    return unique.join(heads, ["doc", "body"], "left_semi").select("row.*")
