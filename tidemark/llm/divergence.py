"""Which sources of a language use words differently, and which words set a source apart.

Two passes over the texts. The first finds each language's terms that enough
documents have; they become a vocabulary of minimal acyclic transducers with the
terms' lexicographic ordinals. The second runs the texts through it and counts by
ordinal, so that only numbers are shuffled. Sources are then compared term by term,
in blocks of ordinals.

Frequencies are whole numbers, thousand-millionths smoothed by two occurrences of
each term, and all arithmetic on them is exact.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import rows, saved, texts
from tidemark.llm.transducer import Vocabulary, build

# Bytes of terms in a transducer, and edges of all transducers that the tasks of one pass hold in memory.
RANGE_BYTES, PASS_EDGES = 1 << 20, 1_500_000
# Terms that a task counts before it passes counts on, and terms compared at once.
TERMS_HELD, BLOCK = 300_000, 256
PIECE = 1 << 22
SCALE = 1_000_000_000

# A-Z become small; bytes that belong to no term become spaces. All of a non-ASCII character's bytes are kept.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size unless one term is longer."""
    lo = 0
    while lo < len(text):
        piece = text[lo : lo + PIECE].translate(_LETTERS)
        hi = lo + PIECE
        while hi < len(text) and not piece.endswith(b" "):
            cut = piece.rfind(b" ") + 1
            if cut:
                piece, hi = piece[:cut], hi - len(piece) + cut
            else:
                piece, hi = piece + text[hi : hi + PIECE].translate(_LETTERS), hi + PIECE
        yield piece.split()
        lo = hi


def _read(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def _kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang`` and ``term`` of terms in at least ``least`` documents of the language."""
    schema = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("docs", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                yield rows(schema, [lang] * len(counts), list(counts), list(counts.values()))
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
                held[lang].update(set().union(*_terms(text)))
                if len(held[lang]) > TERMS_HELD:
                    yield from flush()
        yield from flush()

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, term binary, docs long")
    return counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term")


def _transducers(kept: DataFrame) -> DataFrame:
    """A row for each range of a language's sorted terms: its first term, number of terms and edges."""
    schema = pa.schema([("lang", pa.string()), ("first", pa.binary()), ("terms", pa.int64()), ("edges", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, terms, size = None, [], 0
        for batch in batches:
            for own, term in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist(), strict=True):
                if terms and (own != lang or size > RANGE_BYTES):
                    yield rows(schema, [lang], [terms[0]], [len(terms)], [build(terms).tobytes()])
                    terms, size = [], 0
                lang, size = own, size + len(term)
                terms.append(term)
        if terms:
            yield rows(schema, [lang], [terms[0]], [len(terms)], [build(terms).tobytes()])

    # Saved, as finding the ranges reads the terms once more.
    ordered = saved(kept, "divergence-kept").repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    return saved(ordered.mapInArrow(run, "lang string, first binary, terms long, edges binary"), "divergence-terms")


def _passes(transducers: DataFrame) -> tuple[dict[str, int], Iterator[dict[str, list[tuple[bytes, int, np.ndarray]]]]]:
    """Terms of each language, and their transducers in groups that tasks can hold in memory."""
    about = transducers.select("lang", "first", "terms", (F.octet_length("edges") / 32).cast("long").alias("size"))
    sizes, groups, held = Counter(), [{}], 0
    for lang, first, terms, size in sorted(tuple(r) for r in about.collect()):
        if held and held + size > PASS_EDGES:
            groups.append({})
            held = 0
        groups[-1][(lang, bytes(first))] = sizes[lang]
        sizes[lang] += terms
        held += size

    def load() -> Iterator[dict[str, list[tuple[bytes, int, np.ndarray]]]]:
        for starts in groups:
            if not starts:
                continue
            least, most = min(starts), max(starts)
            key = F.struct("lang", "first")
            own = transducers.where((key >= F.struct(F.lit(least[0]), F.lit(least[1]))) & (key <= F.struct(F.lit(most[0]), F.lit(most[1]))))
            found = defaultdict(list)
            for lang, first, edges in sorted(tuple(r) for r in own.select("lang", "first", "edges").collect()):
                found[lang].append((bytes(first), starts[(lang, bytes(first))], np.frombuffer(edges, np.int64).reshape(-1, 4)))
            yield dict(found)

    return dict(sizes), load()


_OPENED: dict[str, dict[str, Vocabulary]] = {}


def _opened(shared) -> dict[str, Vocabulary]:
    """This process's vocabularies of one pass."""
    if shared.value["id"] not in _OPENED:
        _OPENED.clear()
        _OPENED[shared.value["id"]] = {lang: Vocabulary(ranges) for lang, ranges in shared.value["ranges"].items()}
    return _OPENED[shared.value["id"]]


def _recount(docs: DataFrame, shared) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and ``n``: occurrences of one pass's terms, in part sums."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("ordinal", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, bytes], int] = {}
        held: dict[tuple[str, str], Counter] = defaultdict(Counter)
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in held.items():
                vocabulary, ordinals = _opened(shared)[lang], []
                for term in counts:
                    if (place := known.get((lang, term))) is None:
                        place = known[(lang, term)] = vocabulary.ordinal(term)
                    ordinals.append(place)
                found = [(o, n) for o, n in zip(ordinals, counts.values(), strict=True) if o >= 0]
                if found:
                    yield rows(schema, [lang] * len(found), [source] * len(found), *zip(*found, strict=True))
            held.clear()
            if len(known) > 2 * TERMS_HELD:
                known.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts(batch), strict=True):
                if lang not in shared.value["ranges"]:
                    continue
                counts = held[(lang, source)]
                size -= len(counts)
                for terms in _terms(text):
                    counts.update(terms)
                size += len(counts)
                if size > TERMS_HELD:
                    yield from flush()
                    size = 0
        yield from flush()

    return docs.mapInArrow(run, "lang string, source string, ordinal long, n long")


_COMPARED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("other", pa.string()), ("ordinal", pa.int64()), ("value", pa.int64())])


def frequencies(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed frequencies in thousand-millionths; ``counts`` has a row for each term and a column for each group."""
    if counts.size and int(counts.max()) >= (1 << 63) // SCALE - 2:
        counts, totals = counts.astype(object), totals.astype(object)  # exact, but slow
    return (1 + SCALE * (counts + 2) // np.maximum(totals + 2 * terms, 1)).astype(np.int64)


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top: int):
    """Compare the sources of a language over one block of terms: sums for pairs, and the ``top`` terms of each source."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                sources, start, out = [s["source"] for s in r["sources"]], (r["block"] or 0) * BLOCK, []
                column = {s: i for i, s in enumerate(sources)}
                counts = np.zeros((max(0, min(BLOCK, r["terms"] - start)), len(sources)), np.int64)
                for c in r["counts"] or ():
                    counts[c["ordinal"] - start, column[c["source"]]] = c["n"]
                totals = np.array([s["total"] for s in r["sources"]], np.int64)
                p = frequencies(counts, totals, r["terms"])
                q = frequencies(counts.sum(axis=1), totals.sum(), r["terms"])
                for i, s in enumerate(sources):
                    out += [(s, other, None, x) for other, x in zip(sources, _divergence(p, p[:, i : i + 1]).sum(axis=0).tolist(), strict=True)]
                    own = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                    value = _divergence(p[own, i], q[own])
                    best = np.lexsort((own, -value))[:top]
                    out += [(s, None, o, x) for o, x in zip((own[best] + start).tolist(), value[best].tolist(), strict=True)]
                yield rows(_COMPARED, [r["lang"]] * len(out), *zip(*out, strict=True))

    return run


def audit_sources(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Compare how the sources of each language use its terms.

    Reads ``lang``, ``source`` and ``text`` of ``docs``, NULL as an empty string; other
    columns are ignored. A term is a run of letters and non-ASCII characters,
    with A-Z lower-cased; those in at least ``least`` documents of a language
    count. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    has every other source of the language by how far apart the two are, part
    ``term`` the ``top`` terms that the source uses more than the language does.
    Equal values rank by item, in UTF-8 order. Repeated rows count each; an empty
    table gives no rows.
    """
    spark, docs = docs.sparkSession, _read(docs)
    transducers = _transducers(_kept_terms(docs, least))
    sizes, groups = _passes(transducers)
    shared = [spark.sparkContext.broadcast({"id": uuid.uuid4().hex, "ranges": ranges}) for ranges in groups]
    counts = spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    counts = reduce(DataFrame.unionByName, [_recount(docs, s) for s in shared], counts)
    counts = saved(counts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "divergence-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    occurring = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    terms = spark.createDataFrame(list(sizes.items()), "lang string, terms long")
    langs = occurring.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    langs = langs.join(terms, "lang", "left").fillna(0, ["terms"])
    block = F.floor(F.col("ordinal") / BLOCK).alias("block")
    blocks = counts.groupBy("lang", block).agg(F.collect_list(F.struct("source", "ordinal", "n")).alias("counts"))
    compared = saved(
        langs.join(blocks, "lang", "left").mapInArrow(_compare(top), "lang string, source string, other string, ordinal long, value long"),
        "divergence-compared",
    )

    pairs = compared.where("other <> source").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    by_item = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_item).alias("rank"))
    by_ordinal = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    own = compared.where("ordinal is not null").withColumn("rank", F.row_number().over(by_ordinal)).where(F.col("rank") <= top)
    return reduce(DataFrame.unionByName, [_spelled(own, s) for s in shared], pairs)


def _spelled(ranked: DataFrame, shared) -> DataFrame:
    """Rows whose ordinal is one of this pass's terms, with the term as ``item``."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64()), ("rank", pa.int32())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                vocabulary = _opened(shared).get(r["lang"])
                if vocabulary and (term := vocabulary.term(r["ordinal"])) is not None:
                    out.append((r["lang"], r["source"], "term", term.decode(), r["value"], r["rank"]))
            if out:
                yield rows(schema, *zip(*out, strict=True))

    return ranked.mapInArrow(run, "lang string, source string, part string, item string, value long, rank int")
