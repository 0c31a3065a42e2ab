"""Quality rules judged by host: failures are counted for each host, and a host's verdict reaches its documents.

A host with few documents says little about itself. Its failure rate is drawn
towards the rate of all hosts by a beta prior, whose strength is estimated from
how much the hosts differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import rows, saved, texts
from tidemark.llm.repeats import Unit, gram_hashes

SYMBOLS = b"#*$%&|<>"
WORDS = Unit(length=8, gram=8, width=4)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# A document fails a rule where its expression is true.
BASE_RULES = {"short": "n_words < 20", "repeated": "100 * n_repeat_words > 30 * n_words"}
RULES = BASE_RULES | {"symbols": "10 * n_symbols > n_words", "lines": "n_dup_lines > 20", "word_length": "word_chars > 20 * n_words"}


def text_counts(text: bytes) -> tuple[int, ...]:
    """``COUNTS`` of a text: words, their characters, symbols, repeated lines, and words in repeated 8-word windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    covered = 0
    if len(words) > WORDS.length:
        found = gram_hashes(WORDS.symbols(text), WORDS.length)
        _, which, n = np.unique(found, return_inverse=True, return_counts=True)
        again = np.concatenate([n[which] > 1, np.zeros(WORDS.length, bool)]).astype(np.int64)
        edges = again.copy()
        edges[WORDS.length :] -= again[: -WORDS.length]
        covered = int((np.cumsum(edges)[: len(words)] > 0).sum())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(b"".join(words).decode()), symbols, len(lines) - len(set(lines)), covered


_COUNTED = pa.schema([("doc_id", pa.int64()), ("host", pa.string()), *((c, pa.int64()) for c in COUNTS)])


def host_verdicts(judged: DataFrame, rules: dict[str, str], limit: float) -> DataFrame:
    """Shrunk failure rates of each ``host`` for each rule, and ``host_failed`` where one exceeds ``limit``."""
    counts = judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(F.expr(e)).alias(r) for r, e in rules.items()))
    counts = saved(counts, "quality-hosts")
    mean = {r: F.sum(r) / F.sum("n") for r in rules}
    means = counts.agg(*(m.alias(r) for r, m in mean.items())).first()
    rates = {}
    if means[0] is not None:
        spread = counts.agg(
            F.sum("n").alias("_n"), F.count("*").alias("_hosts"), *(F.sum(F.col("n") * (F.col(r) / F.col("n") - means[r]) ** 2).alias(r) for r in rules)
        ).first()
        for r in rules:
            noise = means[r] * (1 - means[r])
            # Moments: hosts differ by chance (noise / n) and in themselves (the rest).
            own = max(0.0, spread[r] - noise * (spread["_hosts"] - 1)) / spread["_n"]
            strength = min(1e6, max(1.0, noise / own - 1)) if own else 1e6
            rates[r] = (F.col(r) + means[r] * strength) / (F.col("n") + strength)
    else:
        rates = {r: F.lit(0.0) for r in rules}
    out = counts.select("host", *(x.alias(f"{r}_rate") for r, x in rates.items()))
    return out.withColumn("host_failed", F.greatest(*(F.col(f"{r}_rate") for r in rules), F.lit(0.0)) > limit)


def judge_by_host(docs: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``base_failed``, ``host_failed`` and ``kept`` for each row of ``docs``.

    A document is dropped if it fails a base rule, or if more than ``limit`` of
    its host's documents are expected to fail one of ``RULES``. Documents
    without a host are judged by themselves. NULL is a text without words,
    which is too short. Repeated rows each count. Other columns are ignored,
    and an empty table gives an empty result.
    """

    def run(batches):
        for batch in batches:
            found = [text_counts(t) for t in texts(batch)]
            if found:
                yield rows(_COUNTED, batch.column("doc_id"), batch.column("host"), *zip(*found, strict=True))

    source = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text")
    schema = "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)
    judged = saved(source.mapInArrow(run, schema), "quality-counts")
    verdicts = saved(host_verdicts(judged, RULES, limit), "quality-verdicts").select("host", "host_failed")
    base = F.expr(" or ".join(f"({e})" for e in BASE_RULES.values()))
    out = judged.join(verdicts, "host", "left").withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
    return out.select("doc_id", *COUNTS, base.alias("base_failed"), "host_failed", (~base & ~F.col("host_failed")).alias("kept"))
