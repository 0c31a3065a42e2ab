"""Text quality, learned from trusted good texts and unlabelled ones.

Of web text nobody knows which is bad, only that some share of it is good. The
classifier therefore minimises the non-negative unbiased risk of positive-unlabelled
learning: with p the share of good texts, the risk of calling texts bad is that over
all unlabelled texts, less p times that over good ones. An estimate of
it that falls below zero means that the model fits its sample too closely, and the
step is taken back.

Texts are described by how often each byte occurs, and by the lengths and
repeats of their words and lines, all relative to the text's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import rows, saved, texts

# Different texts of each kind that a model is fitted on at most.
SAMPLE = 20_000
STEPS, RATE, DECAY = 600, 0.05, 1e-4
# Bytes of letters beyond ASCII count together.
BYTES, SHAPES = 129, 6
PIECE = 1 << 24

_FEATURES = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("features", pa.binary())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def describe(text: bytes) -> np.ndarray:
    """The features of one text."""
    out, codes = np.zeros(BYTES + SHAPES, np.float32), np.frombuffer(text, np.uint8)
    if not len(codes):
        return out
    counts = sum(np.bincount(codes[lo : lo + PIECE], minlength=256) for lo in range(0, len(codes), PIECE))
    out[:128], out[128] = counts[:128], counts[128:].sum()
    out[:BYTES] = np.sqrt(out[:BYTES] / len(text))
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    capitals = counts[65:91].sum()
    out[BYTES:] = (
        1.0,
        np.log1p(len(words)) / 10,
        min(len(text) / n, 100.0) / 10,
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        capitals / max(capitals + counts[97:123].sum(), 1),
    )
    return out


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``features`` of every row; NULL texts are empty."""
    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows(_FEATURES, batch.column("doc_id"), batch.column("text_hash"), [describe(t).tobytes() for t in texts(batch)])

    return source.mapInArrow(run, "doc_id long, text_hash long, features binary")


def _sample(described: DataFrame, limit: int) -> np.ndarray:
    """Features of up to ``limit`` different texts, chosen by a hash, a row each."""
    # Hashes are spread evenly, so a bound on them leaves about twice as many texts as are wanted before any are sorted.
    different = described.agg(F.approx_count_distinct("text_hash")).first()[0]
    bound = min(2 * limit / max(different, 1), 1.0) * 2**64 - 2**63
    few = described.where(F.col("text_hash") <= int(min(bound, 2**63 - 1)))
    chosen = few.groupBy("text_hash").agg(F.min("features").alias("features")).orderBy("text_hash").limit(limit)
    found = [np.frombuffer(r.features, np.float32) for r in chosen.select("features").collect()]
    return np.array(found, np.float64).reshape(-1, BYTES + SHAPES)


@dataclass
class QualityModel:
    """Means and spreads that features are scaled by, and their weights; the last one stands alone."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        z = np.clip((x - self.center) / self.spread, -8, 8) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def minimise(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """The model of least non-negative unbiased risk, for a share ``prior`` of good texts among the unlabelled."""
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, np.zeros(unlabelled.shape[1] + 1))
    scaled = [np.append(np.clip((x - model.center) / model.spread, -8, 8), np.ones((len(x), 1)), axis=1) for x in (good, unlabelled)]
    speed, size = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, STEPS + 1):
        p_good, p_any = (1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))) for x in scaled)
        as_good = prior * ((p_good - 1) @ scaled[0]) / len(good)
        as_bad = p_any @ scaled[1] / len(unlabelled) - prior * (p_good @ scaled[0]) / len(good)
        risk = -np.log1p(-np.minimum(p_any, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        gradient = as_good + as_bad if risk >= 0 else -as_bad
        gradient[:-1] += DECAY * model.weights[:-1]
        speed, size = 0.9 * speed + 0.1 * gradient, 0.999 * size + 0.001 * gradient**2
        model.weights -= RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return model


def fit(described: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> QualityModel | None:
    """Fit on :func:`features` and on ``labels`` (``doc_id``, ``quality``); None without any good text.

    Texts labelled 1 are the trusted ones, and every text counts as
    unlabelled. The labels' mean estimates the share of good texts; labels of 0
    are used for nothing else. Up to ``limit`` different texts of each kind are used.
    """
    known = described.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    share = known.agg(F.avg("quality")).first()[0]
    if not share:
        return None
    return minimise(_sample(known.where("quality = 1"), limit), _sample(described, limit), min(float(share), 0.99))


def score(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of :func:`features`; 0.5 without a model.

    Only the text decides: equal texts, empty ones included, get equal scores.
    """
    shared = described.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.float32).reshape(-1, BYTES + SHAPES)
            scores = np.full(len(found), 0.5) if shared.value is None else shared.value.scores(found)
            yield rows(_SCORES, batch.column("doc_id"), scores)

    return described.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")


def described_once(docs: DataFrame) -> DataFrame:
    """:func:`features` as a saved table, so that fitting and scoring read no text."""
    return saved(features(docs), "quality-features")
