"""Language identification by a linear-chain conditional random field over words.

Each word is scored for each language from its byte n-grams, where an n-gram
with a space is a prefix or suffix, and from a lexicon of whole words. Learned
transitions tie neighbouring words together, so a text that switches language
is labelled in runs. Forward-backward gives each word's probabilities, and a
document's language is the one with the greatest mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import rows, texts, without
from tidemark.llm.training import sample_classes

# Documents that a model is fitted on at most, and the characters that it reads of each.
TRAINING_DOCS, TRAINING_CHARS = 1_200, 20_000
GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
# A chain has so many words at most; a longer text is several chains.
CHAIN = 128
# Text scored at once.
PART_BYTES = 1 << 20

LETTER = r"\p{L}"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """Words of several texts, with the table rows of their features."""

    text: np.ndarray  # the text that each word is from
    start: np.ndarray
    end: np.ndarray
    grams: list[np.ndarray]
    lexicon: np.ndarray

    @classmethod
    def of(cls, bodies: list[bytes]) -> Words:
        joined = np.frombuffer(b" " + b" ".join(bodies).lower() + b"     ", np.uint8)
        codes = np.where(_SPACE[joined], np.uint8(32), joined).astype(np.uint32)
        inside = codes != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        start, end = edges[::2], edges[1::2]
        text = np.searchsorted(np.cumsum([len(b) + 1 for b in bodies]), start - 1, "right")
        grams = []
        for n in GRAMS:
            value = codes[: len(codes) - n + 1].copy()
            for i in range(1, n):
                value = value << np.uint32(8) | codes[i : len(codes) - n + 1 + i]
            grams.append((value * np.uint32(2654435761)) >> np.uint32(16))
        # A word's identity: a sum over its bytes, each weighted by its place from the start.
        place = np.arange(len(codes)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(codes)]])))
        mixed = np.cumsum((codes + np.uint32(1)) * ((place.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1) ^ np.uint32(0x85EBCA6B)), dtype=np.uint32)
        return cls(text, start, end, grams, ((mixed[end - 1] - mixed[start - 1]) * np.uint32(2654435761)) >> np.uint32(16))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each word's score for each language; an average over n-grams, and the lexicon's."""
        out = weights[len(GRAMS)][self.lexicon].astype(np.float64)
        for n, grams, table in zip(GRAMS, self.grams, weights, strict=False):
            sums = np.zeros((len(grams) + 1, table.shape[1]))
            np.cumsum(table[grams], axis=0, out=sums[1:], dtype=np.float64)
            out += sums[np.maximum(self.end + 2 - n, self.start)] - sums[self.start - 1]
        return out

    def add_back(self, gradient: np.ndarray, error: np.ndarray) -> None:
        """Add each word's error to the features it was scored by."""
        for k in range(error.shape[1]):
            gradient[len(GRAMS), :, k] += np.bincount(self.lexicon, error[:, k], BUCKETS)
            for i, (n, grams) in enumerate(zip(GRAMS, self.grams, strict=True)):
                edges = np.bincount(self.start - 1, error[:, k], len(grams) + 1)
                edges -= np.bincount(np.maximum(self.end + 2 - n, self.start), error[:, k], len(grams) + 1)
                gradient[i, :, k] += np.bincount(grams, np.cumsum(edges)[:-1], BUCKETS)


@dataclass
class LanguageModel:
    """Languages, feature weights (n-gram tables, then the lexicon) and transition scores."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def chains(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each word's chain and place in it, and the number of chains."""
        first = np.flatnonzero(np.diff(text, prepend=-1))
        nth = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
        place = nth % CHAIN
        chain = np.cumsum(place == 0) - 1
        return chain, place, int(chain[-1]) + 1 if len(chain) else 0

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's language, and expected moves between neighbours, by forward-backward."""
        scores = words.scores(self.weights)
        chain, place, n = self.chains(words.text)
        likely, real = np.ones((CHAIN, n, len(self.languages))), np.zeros((CHAIN, n, 1), bool)
        likely[place, chain] = np.exp(scores - scores.max(axis=1, keepdims=True))
        real[place, chain] = True
        move = np.exp(self.moves)
        forward, back = likely.copy(), np.ones_like(likely)
        forward[0] /= forward[0].sum(axis=1, keepdims=True)
        for t in range(1, CHAIN):
            forward[t] *= forward[t - 1] @ move
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        for t in range(CHAIN - 2, -1, -1):
            behind = (likely[t + 1] * back[t + 1]) @ move.T
            back[t] = np.where(real[t + 1], behind / behind.sum(axis=1, keepdims=True), 1.0)
        both = forward * back
        both /= both.sum(axis=2, keepdims=True)
        pair = np.einsum("tni,ij,tnj->tnij", forward[:-1], move, likely[1:] * back[1:])
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        return both[place, chain], (pair * real[1:, :, :, None]).sum(axis=(0, 1))

    def label(self, bodies: list[bytes]) -> np.ndarray:
        """Mean probability of each language over the words of each text; 0 without words."""
        out = np.zeros((len(bodies), len(self.languages)))
        lo = 0
        while lo < len(bodies):
            hi, size = lo + 1, len(bodies[lo])
            while hi < len(bodies) and size + len(bodies[hi]) <= PART_BYTES:
                size += len(bodies[hi])
                hi += 1
            sums, n = np.zeros((hi - lo, len(self.languages))), np.zeros(hi - lo)
            for piece in _pieces(bodies[lo:hi]):
                words = Words.of(piece)
                if len(words.text):
                    found = self.marginals(words)[0]
                    which = words.text if hi - lo > 1 else np.zeros(len(found), int)
                    n += np.bincount(which, minlength=hi - lo)
                    for k in range(found.shape[1]):
                        sums[:, k] += np.bincount(which, found[:, k], hi - lo)
            out[lo:hi] = sums / np.maximum(n, 1)[:, None]
            lo = hi
        return out


def _pieces(bodies: list[bytes]) -> list[list[bytes]]:
    """A single long text in pieces that end at white space where there is some; else all texts at once."""
    if len(bodies) > 1 or len(bodies[0]) <= PART_BYTES:
        return [bodies]
    text, out, lo = bodies[0], [], 0
    while lo < len(text):
        hi = lo + PART_BYTES
        if hi < len(text):
            hi = max(text.rfind(b" ", lo + 1, hi), text.rfind(b"\n", lo + 1, hi), lo) + 1 if b" " in text[lo + 1 : hi] or b"\n" in text[lo + 1 : hi] else hi
        out.append([text[lo:hi]])
        lo = hi
    return out


def fit(labelled: DataFrame, rounds: int = 12, seed: int = 3) -> LanguageModel | None:
    """Fit on ``text`` and ``lang`` of up to ``TRAINING_DOCS`` documents; None without any.

    Takes each text once, and about as many of each language, or all of a rare
    one; of a long text only the first ``TRAINING_CHARS`` characters. Their words
    carry their document's language. To learn how languages
    follow each other, runs of words from different documents are spliced into
    mixed texts.
    """
    usable = labelled.where("lang is not null and text != ''").select(F.substring("text", 1, TRAINING_CHARS).alias("text"), "lang")
    sample = sorted(sample_classes(usable, "lang", "text", TRAINING_DOCS).collect(), key=lambda r: (r.text, r.lang))
    if not sample:
        return None
    languages = sorted({r.lang for r in sample})
    draw, runs = np.random.default_rng(seed), []
    for row in sample:
        words, at = row.text.encode().split(), 0
        while at < len(words):
            n = int(draw.integers(5, 60))
            runs.append((words[at : at + n], languages.index(row.lang)))
            at += n
    tables = np.zeros((len(GRAMS) + 1, BUCKETS, len(languages)), np.float32)
    model = LanguageModel(languages, tables, np.zeros((len(languages),) * 2))
    size, move_size = np.full(tables.shape, 1e-6), 1e-6
    for _ in range(rounds):
        order = draw.permutation(len(runs))
        for lo in range(0, len(order), 2_000):
            part = [runs[i] for i in order[lo : lo + 2_000]]
            words = Words.of([b" ".join(w for run, _ in part for w in run)])
            truth = np.repeat([k for _, k in part], [len(run) for run, _ in part])
            found, expected = model.marginals(words)
            error = np.eye(len(languages))[truth] - found
            gradient = np.zeros(tables.shape)
            words.add_back(gradient, error)
            place = model.chains(words.text)[1]
            seen = np.zeros_like(expected)
            np.add.at(seen, (truth[:-1][place[1:] > 0], truth[1:][place[1:] > 0]), 1)
            size += gradient**2
            model.weights = (model.weights + 0.1 * gradient / np.sqrt(size)).astype(np.float32)
            step = (seen - expected) / len(truth)
            move_size += float((step**2).sum())
            model.moves = model.moves + 0.3 * step / np.sqrt(move_size)
    return model


_OUT = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``key`` (a hash of id and text), ``lang_pred`` and ``score`` (0 to 1) for each row of ``docs``.

    Only the text is read. A text that is NULL or has no letter, and every text
    without a model, is ``und`` with score 0. Equal texts get equal results.
    Other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), "text", F.coalesce(F.col("text").rlike(LETTER), F.lit(False)).alias("letters"))

    def run(batches):
        own = shared.value
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            if own is None or not letters:
                names, best = ["und"] * len(letters), [0.0] * len(letters)
            else:
                found = own.label([t if has else b"" for t, has in zip(texts(batch), letters, strict=True)])
                names = [own.languages[k] if has else "und" for k, has in zip(found.argmax(axis=1), letters, strict=True)]
                best = np.where(letters, np.minimum(found.max(axis=1), 1.0), 0.0)
            yield rows(_OUT, batch.column("doc_id"), batch.column("key"), names, best)

    return source.mapInArrow(run, "doc_id long, key long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel | None, least: float = 0.0) -> DataFrame:
    """``docs`` without texts that have no letter, and without those whose best language scores under ``least``.

    Without a model no score is known, so only texts without a letter are
    dropped. NULL texts are too. Other columns are kept, whatever their names.
    """
    if model is None:
        return docs.where(F.col("text").rlike(LETTER))
    return without(docs, identify(docs, model).where((F.col("lang_pred") == "und") | (F.col("score") < least)), "language-rejected")
