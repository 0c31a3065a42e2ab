"""Find and repair broken turns in chat conversations.

A turn is blank, repeats an earlier one, or is cut off in mid-sentence. A
conversation should read: a system turn or none, then user and assistant in turn.
:func:`repair` makes it so by the cheapest edits (see
:mod:`tidemark.llm.alignment`): blank and repeated turns go, others are kept, get
the other role, or are deleted, and empty turns fill gaps.

A conversation may hold a large share of all turns. Its texts are never gathered:
edits are worked out from a byte for each turn, and applied while the turns
stream by in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import alignment as al
from tidemark.llm.common import rows

SPACE = "'\\u0020\\u0009\\u000A\\u000B\\u000C\\u000D'"
_ROLES = {"s": al.SYSTEM, "u": al.USER, "a": al.ASSISTANT}
_INITIALS = {v: k for k, v in _ROLES.items()}
_LEGAL = {"su", "ua", "au"}

_AUDIT = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())]
)
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_AUDIT_DDL = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _identified(turns: DataFrame) -> DataFrame:
    """The columns used, with NULL texts and roles as a space, and two hashes that tell turns apart."""
    read = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    return read.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", F.lit(1), "role")})


def _in_order(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Whole conversations in one partition each, sorted, for tasks that stream through them."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *keys)


def _faults() -> Column:
    """A turn's initial, and its first fault: b(lank), d(uplicate), t(runcated) or none."""
    earlier = F.row_number().over(Window.partitionBy("conv_id", "h1", "h2").orderBy("turn")) > 1
    return F.concat(
        F.when(F.length("role") > 0, F.substring("role", 1, 1)).otherwise(F.lit(" ")),
        F.when(F.col("last") == "", "b").when(earlier, "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"),
    )


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, int | None, int | None, str]]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "marks")), strict=True)


class _Reader:
    """What is known of a conversation while its turns pass by."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.before, self.counts = conv_id, bytearray(), "", dict.fromkeys("bdt-", 0)
        self.illegal, self.first, self.last, self.distinct = 0, None, None, 0

    def add(self, turn: int | None, marks: str) -> None:
        initial, fault = marks
        self.counts[fault] += 1
        self.illegal += bool(self.turns) and self.before + initial not in _LEGAL
        self.before = initial
        self.turns.append(al.DELETE if fault in "bd" else _ROLES.get(initial, al.OTHER) | (al.CUT_OFF if fault == "t" else 0))
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn

    def audit(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        faults = (self.counts[f] for f in "bdt")
        return (self.conv_id, gaps, *faults, self.illegal, *al.align(bytes(self.turns)))


def audit(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that repair it cheapest.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. Turns
    are taken in order of ``turn``, NULL first; ties by a hash of role and text. A
    NULL text or role counts as a space, rows with a NULL ``conv_id`` as one conversation.
    Returns ``conv_id``, ``gaps`` (numbers missing in ``turn``), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles can't follow each
    other), ``cost`` and ``audit``: K(eep), R(ename), D(elete) and I(nsert) in
    order. An empty table gives no rows.
    """
    last = F.substring(F.expr(f"rtrim({SPACE}, text)"), -1, 1)
    narrow = _identified(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "h1", "h2", last.alias("last"))
    marked = narrow.select("conv_id", "turn", "h1", "h2", _faults().alias("marks"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, found = None, []
        for conv_id, turn, marks in _by_conversation(batches):
            if reader is None or conv_id != reader.conv_id:
                if reader:
                    found.append(reader.audit())
                reader = _Reader(conv_id)
            reader.add(turn, marks)
            if len(found) == 5_000:
                yield rows(_AUDIT, *zip(*found, strict=True))
                found = []
        if reader:
            found.append(reader.audit())
            yield rows(_AUDIT, *zip(*found, strict=True))

    return _in_order(marked, "turn", "h1", "h2").mapInArrow(run, _AUDIT_DDL)


class _Editor:
    """Applies a conversation's edits to its turns as they pass by."""

    def __init__(self, edits: str) -> None:
        self.edits, self.at, self.expected = edits, 0, "u"

    def _say(self, edit: str, text: str, role: str | None = None) -> tuple[str, str, str]:
        role = role or ("user" if self.expected == "u" else "assistant")
        self.expected = "a" if role[0] == "u" else "u"
        return edit, role, text

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._say("I", "")

    def edited(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            yield self._say(edit, text, role if edit == "K" else None)


def _edit_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """For each conversation its audit, and its repaired turns as (edit, role, text)."""
    stream = (r for b in batches for part in range(0, b.num_rows, 500) for r in b.slice(part, 500).to_pylist())
    row = next(stream, None)
    while row is not None:
        about, following = row, []

        def turns() -> Iterator[tuple[str, str, str]]:
            editor = _Editor(about["audit"])
            for r in stream:
                if r["audit"] is not None:
                    following.append(r)
                    break
                yield from editor.edited(r["role"], r["text"])
            yield from editor.inserted()

        said = turns()
        yield about, said
        for _ in said:  # whatever the caller left
            pass
        row = following[0] if following else None


def _with_audits(turns: DataFrame) -> DataFrame:
    """All turns in order, each conversation led by a row with its audit."""
    return _in_order(audit(turns).unionByName(_identified(turns), allowMissingColumns=True), F.col("audit").isNull(), "turn", "h1", "h2")


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text`` of each turn.

    Reads ``turns`` as :func:`audit` does. A conversation without a usable turn
    has none left.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for about, said in _edit_streams(batches):
            for position, turn in enumerate(said):
                out.append((about["conv_id"], position, *turn))
                if len(out) == 1_000:
                    yield rows(_TURNS, *zip(*out, strict=True))
                    out = []
        if out:
            yield rows(_TURNS, *zip(*out, strict=True))

    return _with_audits(turns).mapInArrow(run, "conv_id long, position long, edit string, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """:func:`audit`, with ``repaired_sha256``: of each repaired turn's ``role:text``, joined by newlines."""
    schema = _AUDIT.append(pa.field("repaired_sha256", pa.string()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for about, said in _edit_streams(batches):
            digest = hashlib.sha256()
            for position, (_, role, text) in enumerate(said):
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            out.append((*(about[c] for c in _AUDIT.names), digest.hexdigest()))
            if len(out) == 5_000:
                yield rows(schema, *zip(*out, strict=True))
                out = []
        if out:
            yield rows(schema, *zip(*out, strict=True))

    return _with_audits(turns).mapInArrow(run, f"{_AUDIT_DDL}, repaired_sha256 string")
