"""Secret scan: patterns find candidates, and a random forest removes false positives.

A candidate is an opaque string, or what is assigned to a name such as
``password``. The forest judges its length, the changes between kinds of
characters, how much of it dictionary words cover, the document's path and the
words beside it. It is fitted on labelled findings.
"""

from __future__ import annotations

import random
import re
import string
import uuid

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import rows, saved, unused
from tidemark.llm.training import fit_two_classes

CANDIDATE = re.compile(
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?(?P<given>[^\s\"']{6,})"
    r"|(?<![A-Za-z0-9+/_-])(?P<opaque>(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,})"
)
NAMES = re.compile(r"(?i)password|passwd|secret|token|key|credential|auth")
# Names in a path that suggest examples rather than secrets in use.
EXAMPLES = re.compile(r"(?i)test|example|sample|doc|fixture|mock")
BESIDE = 24
FEATURES = ("length", "changes", "digits", "dictionary", "path_depth", "path_example", "named_before", "assigned", "word_after")
# Labelled findings that a scanner is fitted on at most.
TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 5_000

_KIND = str.maketrans({c: k for k, cs in {"a": "abcdefghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789"}.items() for c in cs})


def features(value: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """``FEATURES`` of a candidate with the text beside it."""
    kinds = value.translate(_KIND)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    known = sum(len(w) for w in re.findall(r"[a-z]{3,}", value.lower()) if w in dictionary)
    after_word = re.match(r"[\"'.,;]*\s+(\w+)", after)
    return [
        float(len(value)),
        changes / max(1, len(value) - 1),
        sum(c.isdigit() for c in value) / len(value),
        known / len(value),
        float(path.count("/")),
        float(bool(EXAMPLES.search(path))),
        float(bool(NAMES.search(before))),
        float(bool(re.search(r"[:=]\s*[\"']?$", before))),
        float(bool(after_word and after_word[1].lower() in dictionary)),
    ]


def common_words(docs: DataFrame) -> frozenset[str]:
    """The ``DICTIONARY_WORDS`` most frequent words of three letters or more in all of ``docs``; part of the model."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return frozenset(r.word for r in counts.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect())


_FOUND = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("value", pa.string()), *((f, pa.float64()) for f in FEATURES)])


def candidates(docs: DataFrame, dictionary: frozenset[str], path: str | None = "source") -> DataFrame:
    """Every candidate in ``docs`` with ``doc_id``, ``key`` (a hash of id and text), ``start`` in characters, ``value`` and ``FEATURES``."""

    def run(batches):
        for batch in batches:
            out = []
            for doc, key, text, where in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for m in CANDIDATE.finditer(text or ""):
                    start, end = m.span("given" if m["given"] else "opaque")
                    before, after = text[max(0, start - BESIDE) : start], text[end : end + BESIDE]
                    out.append((doc, key, start, text[start:end], *features(text[start:end], before, after, where or "", dictionary)))
            if out:
                yield rows(_FOUND, *zip(*out, strict=True))

    where = F.col(path).cast("string") if path else F.lit("")
    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), "text", where.alias("path"))
    return source.mapInArrow(run, "doc_id long, key long, start long, value string, " + ", ".join(f"{f} double" for f in FEATURES))


def fit(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 5) -> RandomForestClassificationModel | None:
    """A forest from findings with ``FEATURES`` and ``secret`` (0 or 1); None unless both kinds occur.

    Fits on up to ``TRAINING_ROWS`` different values, as many of each kind where there are enough.
    """
    return fit_two_classes(RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed), labelled, "secret", "value", FEATURES, TRAINING_ROWS)


def settled_by_format() -> Column:
    """1 for a finding whose format alone shows a secret, 0 where it shows none, else NULL.

    Access-key ids and assigned random strings are secrets. Numbers, ids in
    groups and strings made of words are not.
    """
    value = F.col("value")
    real = value.rlike("^(AKIA|ASIA)[0-9A-Z]{16}$") | value.rlike("^gh[pousr]_[0-9A-Za-z]{30,}$") | ((F.col("assigned") == 1) & value.rlike("^[0-9a-f]{16,}$") & value.rlike("[a-f]"))
    false = value.rlike("^[0-9+/_-]+$") | value.rlike("^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$") | (F.col("dictionary") > 0.5)
    return F.when(real, 1).when(false, 0)


def labelled_by_format(found: DataFrame) -> DataFrame:
    """Findings that their format settles, as labels where nobody has reviewed any."""
    return found.withColumn("secret", settled_by_format()).where("secret is not null")


def examples(words: frozenset[str], each: int = 300, seed: int = 11) -> list[tuple[int, str]]:
    """Numbered texts with one generated finding each: secrets under odd numbers, false positives under even ones.

    Numbers and strings made of ``words`` are false also where they are assigned
    to a name such as ``token``.
    """
    draw, known = random.Random(seed), sorted(words)

    def chars(kinds: str, least: int, most: int) -> str:
        return "".join(draw.choices(kinds, k=draw.randint(least, most)))

    out = []
    for i in range(each):
        key = draw.choice(["AKIA" + chars(string.ascii_uppercase + string.digits, 16, 16), "ghp_" + chars(string.ascii_letters + string.digits, 36, 36)])
        password = chars(draw.choice(["0123456789abcdef", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "!#$%&*+-_"]), 8, 48)
        number = chars(string.digits, 16, 40)
        plain = [number, *(["-".join([*draw.choices(known, k=4), "20"])] if known else [])]
        ids = ["-".join(chars(string.digits, 4, 6) for _ in range(4)), str(uuid.UUID(int=draw.getrandbits(128)))]
        name, sign = draw.choice(["password", "secret", "token", "api_key"]), draw.choice(["=", ": ", ' = "'])
        beside = f"{' '.join(draw.choices(known or ['the'], k=3))} "
        out.append((2 * i + 1, f"{beside}{key} {beside}" if i % 4 == 0 else f"{beside}{name}{sign}{password} {beside}"))
        out.append((2 * i, f"{beside}{name}{sign}{draw.choice(plain)} {beside}" if i % 4 == 0 else f"{beside}{draw.choice(plain + ids)} {beside}"))
    return out


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, limit: float = 0.5, path: str | None = "source") -> DataFrame:
    """``doc_id``, ``key``, ``start``, ``value`` and ``score`` of the secrets in ``docs``.

    ``labelled`` holds reviewed findings as ``candidates`` returns them, with
    ``secret`` (0 or 1). Without it, findings in ``docs`` are labelled by their
    format. Labels that are all of one kind cannot tell secrets from the rest:
    the format then decides where it can, and a forest fitted on ``examples``
    elsewhere. Whole texts are searched, however long. NULL and empty texts hold
    none, and repeated rows report theirs each. Equal findings get equal scores.
    Other columns are ignored, and an empty table gives an empty result.
    """
    words = common_words(docs)
    found = saved(candidates(docs, words, path), "secrets-candidates")
    model, settled = fit(labelled if labelled is not None else labelled_by_format(found)), F.lit(None)
    if model is None:
        settled = settled_by_format()
        shown = docs.sparkSession.createDataFrame(examples(words), "doc_id long, text string")
        model = fit(candidates(shown, words, None).withColumn("secret", F.col("doc_id") % 2))
    scored = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found))
    score = F.coalesce(settled.cast("double"), vector_to_array("probability")[1])
    return scored.select("doc_id", "key", "start", "value", score.alias("score")).where(F.col("score") > limit)


def redact(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret of ``found``, at the place where it was found.

    ``found`` is what ``find_secrets`` returns for ``docs``. Rows that repeat an id
    and text are redacted alike. Other columns are kept, whatever their names.
    """
    key, spans = unused(docs, "key"), unused(docs, "spans")
    # Counted from 0, in characters. Between the secrets lie the pieces of text that stay.
    span = F.struct(F.col("start").alias("lo"), (F.col("start") + F.length("value")).alias("hi"))
    places = found.groupBy(F.col("key").alias(key)).agg(F.sort_array(F.collect_set(span)).alias(spans))
    joined = docs.join(places, F.xxhash64("doc_id", "text") == F.col(key), "left")
    starts, ends = F.concat(F.array(F.lit(0).cast("long")), F.col(spans)["hi"]), F.concat(F.col(spans)["lo"], F.array(F.length("text").cast("long")))
    pieces = F.zip_with(starts, ends, lambda lo, hi: F.substring(F.col("text"), (lo + 1).cast("int"), (hi - lo).cast("int")))
    clean = F.when(F.col(spans).isNotNull(), F.array_join(pieces, mark)).otherwise(F.col("text"))
    return joined.withColumn("text", clean).select(*docs.columns)
