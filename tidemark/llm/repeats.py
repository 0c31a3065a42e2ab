"""Exact search for strings of a fixed length that occur more than once in a corpus.

Comparing every string of ``length`` symbols (words or bytes) would shuffle a
record for each position of the corpus. Instead, every such window picks the
least of its ``gram``-symbol hashes as its trigger, so equal windows share the
trigger and their place around it. Neighbouring windows with one trigger form
a *stretch*, and the search narrows down in steps that each lose nothing:

1. Stretches whose trigger occurs once in the corpus hold no repeat.
2. Stretches equal in their whole context repeat in all their windows.
3. What is left is one context for each variant around a shared trigger. These
   are sorted both to the right and to the left of the trigger. Longest common
   prefixes of neighbours give the nodes of the two trees, and two windows are
   equal where they hang below the same pair of nodes.
4. A trigger with very many variants is not gathered: its windows become keys
   of their own, which Spark counts with a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import NO_ID, identified, rows, saved, texts

U64 = np.uint64
# Symbols hashed at once; bounds memory for very long texts.
CHUNK = 1 << 18
# Variants around one trigger that are still compared in one task.
CROWD = 2_000
# Contexts compared at once.
COMPARED = 20_000
# Positions hold a few bits of the text's hash above this bit, so that rows that share an id stay apart.
PLACE_BITS = 40

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b]), 7) for b in range(256)], U64)


@dataclass(frozen=True)
class Unit:
    """What a window is made of: its length and the trigger's, in symbols, and bytes to compare a symbol by."""

    length: int
    gram: int
    width: int

    @property
    def offsets(self) -> int:
        """Places that a trigger can take in a window."""
        return self.length - self.gram + 1

    def symbols(self, text: bytes) -> np.ndarray:
        if self.width == 1:
            return np.frombuffer(text, np.uint8)
        words = text.split()
        return np.fromiter(map(xxhash.xxh64_intdigest, words), U64, len(words))

    def values(self, symbols: np.ndarray) -> np.ndarray:
        return _BYTE_VALUES[symbols] if self.width == 1 else symbols

    def compared(self, symbols: np.ndarray) -> bytes:
        """Symbols as bytes, ``width`` each."""
        return symbols.tobytes() if self.width == 1 else symbols.astype(np.uint32).tobytes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


@lru_cache(maxsize=2)
def _factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base, and their inverses."""
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def _least(x: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` neighbours."""
    step = 1
    while 2 * step <= n:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[: len(x) - n + step], x[n - step :]) if step < n else x


class Hashed:
    """Hashes of spans of a symbol sequence, from its prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        # One table serves all texts, and a larger one the chunks of very long windows.
        usual = CHUNK + 1024
        powers, self.inverse = _factors(usual if len(values) < usual else 1 << len(values).bit_length())
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(U64))

    def grams(self, n: int) -> np.ndarray:
        return _mixed((self.sums[n:] - self.sums[:-n]) * self.inverse[: len(self.sums) - n])


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` neighbouring values, for sequences of any length."""
    last = len(values) - n + 1
    parts = [Hashed(values[lo : min(lo + CHUNK, last) + n - 1]).grams(n) for lo in range(0, max(last, 0), CHUNK)]
    return np.concatenate(parts) if parts else np.zeros(0, U64)


def stretches(unit: Unit, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Triggers, context hashes, first windows, places of the trigger after them, and numbers of windows."""
    last = len(symbols) - unit.length + 1
    for lo in range(0, max(last, 0), CHUNK):
        part = unit.values(symbols[lo : min(lo + CHUNK, last) + unit.length - 1])
        hashed = Hashed(part)
        grams = hashed.grams(unit.gram)
        place = np.arange(len(grams), dtype=U64)
        trigger = (_least(grams & U64(0xFFFFFFFF00000000) | place, unit.offsets) & U64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        end = np.append(first[1:], len(trigger))
        yield grams[trigger[first]], hashed.spans(first, end - 1 + unit.length), first + lo, trigger[first] - first, end - first


def _place(text: bytes) -> int:
    return (xxhash.xxh64_intdigest(text) & 0x7FFFFF) << PLACE_BITS


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(U64, copy=False).view(np.int64)


_STRETCH = pa.schema([("gram", pa.int64()), ("context", pa.int64()), ("doc", pa.int64()), ("at", pa.int64()), ("lead", pa.int32()), ("windows", pa.int32())])


def _scan(unit: Unit) -> Callable:
    def run(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc").to_pylist(), texts(batch), strict=True):
                for gram, context, first, lead, windows in stretches(unit, unit.symbols(text)):
                    out.append((_signed(gram), _signed(context), np.full(len(gram), doc), first + _place(text), lead, windows))
                if sum(len(x[0]) for x in out[-64:]) > CHUNK or len(out) > 2_000:
                    yield rows(_STRETCH, *map(np.concatenate, zip(*out, strict=True)))
                    out = []
            if out:
                yield rows(_STRETCH, *map(np.concatenate, zip(*out, strict=True)))

    return run


def _packed(batches):
    """Texts compressed for the shuffle."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc"), pa.array(map(pack, texts(batch)), pa.binary())], names=["doc_id", "doc", "body"])


def unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, batch.column("body").to_pylist())


def _apart(docs: DataFrame) -> DataFrame:
    """``identified`` documents; those without an id get one from their text, below all others."""
    own = F.lit(NO_ID) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    return identified(docs).withColumn("doc", F.when(F.col("doc_id").isNull(), own).otherwise(F.col("doc")))


def packed(docs: DataFrame) -> DataFrame:
    return _apart(docs).mapInArrow(_packed, "doc_id long, doc long, body binary")


_CELL = pa.schema([("gram", pa.int64()), ("doc", pa.int64()), ("at", pa.int64()), ("lead", pa.int32()), ("windows", pa.int32()), ("symbols", pa.binary())])


def _contexts(unit: Unit) -> Callable:
    """Read the contexts of listed stretches from their texts; crowded ones as one hashed key a window."""

    def run(batches):
        for batch in batches:
            out = []
            for doc, text, asked in zip(batch.column("doc").to_pylist(), unpacked(batch), batch.column("asked").to_pylist(), strict=True):
                symbols, place = unit.symbols(text), _place(text)
                for x in asked:
                    at = x["at"] - place
                    if not 0 <= at < 1 << PLACE_BITS:  # another text under the same id
                        continue
                    part = symbols[at : at + x["windows"] - 1 + unit.length]
                    if x["crowded"]:
                        keys = _signed(Hashed(unit.values(part)).grams(unit.length)).tolist()
                        out += [(key, doc, x["at"] + i, 0, 1, None) for i, key in enumerate(keys)]
                    else:
                        out.append((x["gram"], doc, x["at"], x["lead"], x["windows"], unit.compared(part)))
                if len(out) > COMPARED:
                    yield rows(_CELL, *zip(*out, strict=True))
                    out = []
            if out:
                yield rows(_CELL, *zip(*out, strict=True))

    return run


def _tree(unit: Unit, group: np.ndarray, sides: list[bytes], length: int) -> Callable[[int], np.ndarray]:
    """Sort ``sides`` within their groups; return a function from a depth to each row's node there."""
    size = length * unit.width
    cells = np.frombuffer(b"".join(x.ljust(size, b"\0") for x in sides), np.uint8).reshape(len(sides), size)
    keyed = np.concatenate([group.astype(">u4").view(np.uint8).reshape(-1, 4), cells], axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"S{size + 4}").ravel(), kind="stable")
    differs = cells[order[1:]] != cells[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1) // unit.width, length)
    common[group[order[1:]] != group[order[:-1]]] = -1

    def node(depth: int) -> np.ndarray:
        out = np.zeros(len(order), np.int64)
        out[order[1:]] = np.cumsum(common < depth)
        return out

    return node


def repeated_windows(unit: Unit, keep_first: bool, gram, doc, at, lead, windows, contexts) -> tuple[np.ndarray, ...]:
    """Runs of repeated windows (doc, at, windows) among contexts; ``keep_first`` spares each window's earliest place."""
    trigger = at + lead
    order = np.lexsort((trigger, doc))
    gram, doc, at, lead, windows = (x[order] for x in (gram, doc, at, lead, windows))
    group = np.unique(gram, return_inverse=True)[1]
    cut = [x * unit.width for x in lead.tolist()]
    own = [contexts[i] for i in order]
    right = _tree(unit, group, [x[c : c + unit.length * unit.width] for x, c in zip(own, cut, strict=True)], unit.length)

    def flip(x):
        """Whole symbols in reverse, so that the one next to the trigger comes first."""
        return np.frombuffer(x, f"V{unit.width}")[::-1].tobytes()

    left = _tree(unit, group, [flip(x[:c]) for x, c in zip(own, cut, strict=True)], unit.offsets)
    found = np.zeros((len(own), unit.offsets + 1), np.int8)
    for offset in range(unit.offsets):
        has = np.flatnonzero((offset <= lead) & (offset > lead - windows))
        if len(has) < 2:
            continue
        key = right(unit.length - offset)[has] * len(own) + left(offset)[has]
        _, first, which, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        again = first[which] != np.arange(len(has)) if keep_first else n[which] > 1
        found[has[again], lead[has[again]] - offset] = 1
    edges = np.diff(found, axis=1, prepend=0)
    row, start = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    return doc[row], at[row] + start, end - start


_RUN = pa.schema([("doc", pa.int64()), ("at", pa.int64()), ("windows", pa.int32())])


def _compare(unit: Unit, keep_first: bool) -> Callable:
    """Compare whole trigger groups of a partition that is sorted by trigger."""

    def found(table: pa.Table) -> pa.RecordBatch:
        numbers = [table.column(c).to_numpy() for c in ("gram", "doc", "at", "lead", "windows")]
        return rows(_RUN, *repeated_windows(unit, keep_first, *numbers, table.column("symbols").to_pylist()))

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < COMPARED:
                continue
            table = pa.Table.from_batches(held)
            gram = table.column("gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield found(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield found(pa.Table.from_batches(held))

    return run


def find_repeats(docs: DataFrame, bodies: DataFrame, unit: Unit, keep_first: bool) -> DataFrame:
    """Runs of windows of ``docs`` (doc, at, windows) that occur elsewhere, or earlier with ``keep_first``.

    ``bodies`` is ``packed(docs)``. Earlier means a smaller id, then a smaller
    hash of the text where rows share an id, then an earlier place.
    """
    seen = _apart(docs).select("doc", "text").mapInArrow(_scan(unit), "gram long, context long, doc long, at long, lead int, windows int")
    seen = saved(seen, "repeats-seen")  # read twice, and scanning texts costs most
    # Counts are saved before they are joined, so that Spark can split the join of a very common trigger.
    shared = saved(seen.groupBy("gram").count().where("count > 1").select("gram"), "repeats-shared")
    near = saved(seen.join(shared, "gram", "left_semi"), "repeats-near")
    first = F.min(F.struct("doc", "at", "lead", "windows")).alias("first")
    contexts = saved(near.groupBy("gram", "context").agg(F.count("*").alias("n"), first), "repeats-contexts")

    whole = near.join(contexts.where("n > 1").select("gram", "context", "first"), ["gram", "context"])
    if keep_first:
        whole = whole.where("doc != first.doc or at != first.at")
    whole = whole.select("doc", "at", "windows")

    variants = saved(contexts.groupBy("gram").agg(F.count("*").alias("variants")).where("variants > 1"), "repeats-variants")
    asked = contexts.join(variants, "gram").select("gram", "first.*", (F.col("variants") > CROWD).alias("crowded"))
    asked = asked.groupBy("doc").agg(F.collect_list(F.struct("gram", "at", "lead", "windows", "crowded")).alias("asked"))
    cells = bodies.join(asked, "doc").select("doc", "body", "asked")
    cells = saved(cells.mapInArrow(_contexts(unit), "gram long, doc long, at long, lead int, windows int, symbols binary"), "repeats-cells")

    grouped = cells.where("symbols is not null").repartition("gram").sortWithinPartitions("gram")
    partly = grouped.mapInArrow(_compare(unit, keep_first), "doc long, at long, windows int")
    crowd = cells.where("symbols is null").select("gram", "doc", "at", "windows")
    firsts = crowd.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first")).where("n > 1")
    crowded = crowd.join(saved(firsts, "repeats-firsts"), "gram")
    if keep_first:
        crowded = crowded.where("doc != first.doc or at != first.at")
    return whole.unionByName(partly).unionByName(crowded.select("doc", "at", "windows"))


def covered(unit: Unit, n: int, text: bytes, runs: list[dict] | None) -> np.ndarray:
    """Which of a text's ``n`` symbols lie in a run of repeated windows."""
    edges, place = np.zeros(n + 1, np.int64), _place(text)
    for x in runs or ():
        start = x["at"] - place
        if 0 <= start < 1 << PLACE_BITS:
            edges[start] += 1
            edges[start + x["windows"] - 1 + unit.length] -= 1
    return np.cumsum(edges[:-1]) > 0


def with_runs(bodies: DataFrame, runs: DataFrame) -> DataFrame:
    """Each document's packed text with the list of its runs."""
    # A set, as each copy of a row with the same id and text brings the same runs.
    listed = runs.groupBy("doc").agg(F.collect_set(F.struct("at", "windows")).alias("runs"))
    return bodies.join(listed, "doc", "left").select("doc_id", "body", "runs")
