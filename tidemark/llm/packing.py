"""Packing of tokenized documents into training sequences, planned by non-negative least squares.

Whole windows are cut off long documents. What is left of each document is
shorter than a window, so the corpus is described by a histogram of at most
``window`` lengths. The plan lists pairs and triples of lengths that fill a
window exactly, finds by non-negative least squares how often to use each, and
rounds. Documents beyond the plan are laid end to end and cut where a window is
full. The driver sees the histogram only; each document finds its place from
its number among the documents of its length.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import rows, running_start, saved, texts

END = 1
# Words whose ids a worker remembers.
REMEMBERED = 1_000_000
# Most frequent lengths that triples are built from.
FREQUENT = 64

# Words of ASCII characters and Latin letters, which are cut into parts and tokenized without the tokenizer's own preparation.
_SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# The characters that stand for bytes in the vocabulary: printable ones for themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class WordEncoder:
    """Token ids of texts, for a lower-casing byte-level tokenizer that never joins words across white space.

    Each distinct word is tokenized once while it is remembered. Words with
    ``<|`` may hold the tokenizer's special tokens, which depend on case, and are
    left to it unchanged; so are words in other scripts.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pack = "H" if self.kind.itemsize == 2 else "I"
        self.known: dict[bytes, bytes] = {}

    def _ids(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.pack}", *ids)

    def _part(self, part: str) -> bytes:
        """The ids of one run of letters or marks, or of one digit. As a word of its own it has the same ones."""
        key = part.encode()
        if key not in self.known:
            read = part if part.isascii() else "".join(map(_BYTE_CHARACTERS.__getitem__, key))
            self.known[key] = self._ids([t.id for t in self.tokenizer.model.tokenize(read)])
        return self.known[key]

    def _learn(self, words: set[bytes]) -> None:
        known, other = self.known, []
        for w in words:
            word = w.decode()
            if w.isalpha():
                self._part(word)
            elif "<|" not in word and _SIMPLE.fullmatch(word):
                known[w] = b"".join(map(self._part, _PARTS.findall(word.lower())))
            else:
                other.append(w)
        if other:
            for w, e in zip(other, self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False), strict=True):
                known[w] = self._ids(e.ids)

    def encode(self, batch: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as bytes of ``kind``, closed by ``END``."""
        end = self._ids([END])
        for text in batch:
            words = _words(text)
            found = list(map(self.known.get, words))
            if None in found:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                    self._learn(set(words))
                else:
                    self._learn({w for w, ids in zip(words, found) if ids is None})
                found = map(self.known.__getitem__, words)
            yield b"".join(found) + end


def _words(text: bytes) -> list[bytes]:
    if b"<|" not in text:
        return text.lower().split()
    return [w if b"<|" in w else w.lower() for w in text.split()]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def least_squares(parts: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeats x >= 0 of each combination so that the lengths used come close to ``counts``.

    ``parts`` holds the lengths of each combination, 0 for none. Solved by
    projected gradient steps with momentum.
    """
    used = parts > 0
    degree = np.bincount(parts[used], minlength=len(counts))
    rate = 1.0 / max(1.0, float((degree[parts] * used).sum(axis=1).max(initial=1)))
    x = ahead = np.zeros(len(parts))
    for step in range(steps):
        gap = np.bincount(parts.ravel(), weights=(ahead[:, None] * used).ravel(), minlength=len(counts)) - counts
        new = np.maximum(0, ahead - rate * (gap[parts] * used).sum(axis=1))
        x, ahead = new, new + step / (step + 3) * (new - x)
    return x


@dataclass
class Plan:
    """Where the documents of each length go."""

    window: int
    sequences: int = 0
    # For each length: first numbers, first sequences and offsets of the runs of documents that a combination takes.
    slots: dict[int, tuple[list[int], list[int], list[int]]] = field(default_factory=dict)
    # For each length: documents that combinations take, and the token at which the others start.
    taken: dict[int, int] = field(default_factory=dict)
    rest: dict[int, int] = field(default_factory=dict)
    rest_sequence: int = 0

    @classmethod
    def of(cls, window: int, counts: np.ndarray, whole: int) -> Plan:
        """``counts``: documents by what is left of their length, from 0 to ``window`` - 1; ``whole``: windows cut off before."""
        half = np.arange(1, window // 2 + 1)
        pairs = np.stack([half, window - half, np.zeros_like(half)], axis=1)
        common = np.argsort(-counts[1:], kind="stable")[:FREQUENT] + 1
        a, b = (x.ravel() for x in np.meshgrid(common, common))
        triples = np.stack([a, b, window - a - b], axis=1)[(a <= b) & (a + b < window)]
        parts = np.concatenate([pairs, np.unique(np.sort(triples, axis=1), axis=0)])
        parts = parts[(counts[parts] > 0).astype(bool).__or__(parts == 0).all(axis=1)]
        plan, left = cls(window, whole), counts.copy()
        taken = np.zeros_like(counts)
        for lengths, n in zip(parts.tolist(), np.rint(least_squares(parts, counts)).astype(int).tolist(), strict=True):
            lengths = [x for x in lengths if x]
            n = min([n, *(int(left[x]) // lengths.count(x) for x in lengths)])
            if n <= 0:
                continue
            offset = 0
            for x in lengths:
                for kept, value in zip(plan.slots.setdefault(x, ([], [], [])), (int(taken[x]), plan.sequences, offset), strict=True):
                    kept.append(value)
                taken[x] += n
                left[x] -= n
                offset += x
            plan.sequences += n
        plan.rest_sequence, token = plan.sequences, 0
        for x in range(window - 1, 0, -1):
            plan.taken[x], plan.rest[x] = int(taken[x]), token
            token += int(left[x]) * x
        plan.sequences += -(-token // window)
        return plan

    def pieces(self, tokens: int, number: int, before: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) for a document: ``number`` among those of its rest, ``before``: windows cut off earlier ones."""
        whole, rest = divmod(tokens, self.window)
        for i in range(whole):
            yield i * self.window, self.window, before + i, 0
        start = whole * self.window
        if rest and number < self.taken[rest]:
            numbers, sequences, offsets = self.slots[rest]
            i = bisect_right(numbers, number) - 1
            yield start, rest, sequences[i] + number - numbers[i], offsets[i]
        elif rest:
            token = self.rest[rest] + (number - self.taken[rest]) * rest
            first = min(rest, self.window - token % self.window)
            yield start, first, self.rest_sequence + token // self.window, token % self.window
            if first < rest:
                yield start + first, rest - first, self.rest_sequence + token // self.window + 1, 0


_TOKENS = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, with_ids: bool = True) -> DataFrame:
    """Pack all ``docs`` into sequences of ``window`` tokens, of which only the last can have room left.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Returns a row for each piece of a document: ``doc_id``, ``start``,
    ``length``, ``ids`` (little-endian unsigned 32-bit; only ``with_ids``),
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``. Each text is
    closed by one end token, so a NULL or empty text is that token alone.
    Repeated rows are packed each by itself. Other columns are ignored, and an
    empty table gives no sequences.
    """

    def tokenize(batches):
        own = encoder(tokenizer)
        for batch in batches:
            for lo in range(0, batch.num_rows, 1_000):
                part = batch.slice(lo, 1_000)
                ids = list(own.encode(texts(part)))
                yield rows(_TOKENS, part.column("doc_id"), [len(x) // own.kind.itemsize for x in ids], ids)

    source = docs.select(F.col("doc_id").cast("long"), "text")
    # The row number is made once and saved, so it holds however often later stages run.
    tokens = saved(source.mapInArrow(tokenize, "doc_id long, doc_tokens long, ids binary").withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    lengths = tokens.select("row", F.expr(f"doc_tokens div {window}").alias("whole"), (F.col("doc_tokens") % window).alias("rest"))
    counts, whole = np.zeros(window, np.int64), 0
    for rest, n, cut in lengths.groupBy("rest").agg(F.count("*"), F.sum("whole")).collect():
        counts[rest], whole = n, whole + cut
    plan = Plan.of(window, counts, whole)

    def cut(batches):
        kind = encoder(tokenizer).kind
        for batch in batches:
            out = []
            for doc, n, ids, number, before in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "ids", "number", "before")), strict=True):
                all_ids = np.frombuffer(ids, kind).astype("<u4")
                for start, length, sequence, offset in plan.pieces(n, number, before):
                    piece = all_ids[start : start + length].tobytes()
                    out.append((doc, start, length, piece if with_ids else None, zlib.crc32(piece), n, sequence, offset))
                if len(out) > 2_000:
                    yield rows(_PIECES, *zip(*out, strict=True))
                    out = []
            if out:
                yield rows(_PIECES, *zip(*out, strict=True))

    numbered = running_start(lengths, {"number": (["rest"], F.lit(1)), "before": ([], F.col("whole"))}, ["row"])
    ready = tokens.join(numbered.select("row", "number", "before"), "row")
    out = ready.mapInArrow(cut, "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return out if with_ids else out.drop("ids")
