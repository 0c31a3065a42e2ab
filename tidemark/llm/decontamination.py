"""Search for benchmark items inside documents by MinHash containment, checked by exact shingle containment.

Items are grouped by size, in powers of two. A long document shares little with
a short item as a whole, so for each size it is read in windows twice as long
as the items, of which one holds any passage of an item's length. The least
hashes of a window under many permutations are looked up among those of the
items of that size; a match names a candidate, for which the share of the
item's shingles found in the whole document is then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import rows, texts, without
from tidemark.llm.repeats import gram_hashes

U64 = np.uint64
# Permutations. A window that holds 0.8 of an item has a similarity of 0.19 or more to it, so it is missed in 4 of 100,000 cases at most.
PERMUTATIONS = 48
# Benchmark items, and bytes of their text, that are searched for in one pass over the documents.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 16_000_000

_FACTORS = np.array([xxhash.xxh64_intdigest(b"%d" % i) | 1 for i in range(PERMUTATIONS)], U64)


def shingles(text: bytes, length: int) -> np.ndarray:
    """Hashes of each ``length`` words, A-Z lower-cased; a shorter text is one shingle."""
    words = text.lower().split()
    values = np.fromiter(map(xxhash.xxh64_intdigest, words), U64, len(words))
    return gram_hashes(values, min(length, len(words))) if words else values


def _by_size(sets: list[np.ndarray]) -> dict[int, list[int]]:
    """Items by the power of two that their number of distinct shingles does not exceed."""
    out: dict[int, list[int]] = {}
    for i, s in enumerate(sets):
        if len(s):
            out.setdefault(1 << (len(s) - 1).bit_length(), []).append(i)
    return out


class ItemIndex:
    """A block of benchmark items, indexed for containment search."""

    def __init__(self, items: list[tuple[int, bytes]], length: int) -> None:
        self.ids = [i for i, _ in items]
        self.sets = [np.unique(shingles(t, length)) for _, t in items]
        self.sizes = []
        for size, members in _by_size(self.sets).items():
            least = np.array([[(self.sets[i] * f).min() for f in _FACTORS] for i in members])
            order = np.argsort(least, axis=0, kind="stable")
            self.sizes.append((np.take_along_axis(least, order, axis=0), np.array(members)[order], size))

    def candidates(self, found: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs for shingles ``found`` of texts that start at ``first``."""
        ends, out, windows = np.append(first[1:], len(found)), set(), []
        for least, members, size in self.sizes:
            blocks = -(-(ends - first) // size)
            doc = np.repeat(np.arange(len(first)), blocks)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            windows.append((least, members, doc, first[doc] + nth * size, doc[1:] == doc[:-1]))
        for p, factor in enumerate(_FACTORS):
            hashed = found * factor
            for least, members, doc, start, same in windows:
                low = np.minimum.reduceat(hashed, start)
                low[:-1] = np.where(same, np.minimum(low[:-1], low[1:]), low[:-1])
                keys = least[:, p]
                at, to = np.searchsorted(keys, low), np.searchsorted(keys, low, "right")
                for w in np.flatnonzero(at < to):
                    out.update((int(doc[w]), int(m)) for m in members[at[w] : to[w], p])
        return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        body = text.encode()
        if block and (len(block) >= BLOCK_ITEMS or size + len(body) > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append((item, body))
        size += len(body)
    if block:
        yield block


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())])


def find_items(docs: DataFrame, benchmark: DataFrame, length: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for documents that hold ``share`` or more of an item's shingles.

    Shingles are ``length`` words with A-Z lower-cased. Benchmark items are the
    queries: they are searched for in blocks of bounded size, each in one pass
    over all documents. An item or text that is NULL or has no words matches
    nothing, and an item of fewer words is found only in a text that equals
    it. Repeated rows are reported each. Other columns are ignored.
    """
    spark, source, out = docs.sparkSession, docs.select(F.col("doc_id").cast("long"), "text"), None
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(ItemIndex(block, length))
        part = source.mapInArrow(_search(shared, length, share), "doc_id long, item_id long, containment double")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "doc_id long, item_id long, containment double")


def _search(shared, length: int, share: float):
    def run(batches):
        index = shared.value
        for batch in batches:
            out = []
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids, found = part.column("doc_id").to_pylist(), [shingles(t, length) for t in texts(part)]
                ids = [i for i, f in zip(ids, found, strict=True) if len(f)]
                found = [f for f in found if len(f)]
                if not found:
                    continue
                first = np.cumsum([0, *map(len, found[:-1])])
                for doc, item in sorted(index.candidates(np.concatenate(found), first)):
                    inside = float(np.isin(index.sets[item], found[doc]).mean())
                    if inside >= share:
                        out.append((ids[doc], index.ids[item], inside))
            if out:
                yield rows(_FOUND, *zip(*out, strict=True))

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 5, share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that ``find_items`` reports; rows without an id are judged by their text alone.

    Other columns are kept, whatever their names.
    """
    marked = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    found = find_items(marked, benchmark, length, share).select(F.col("doc_id").alias("key"))
    return without(docs, found, "decontamination-found")
