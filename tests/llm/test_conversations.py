"""Repaired conversations, compared with a plain search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tidemark.llm import alignment, conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, h1 int"


def cheapest(turns: bytes) -> tuple[int, str]:
    """The least (cost, edits), by looking at repairs in order of cost and then of letters."""
    heap, seen = [(0, "", 0, "start")], set()
    following = {"start": "user", "system": "user", "pair": "user", "user": "pair"}
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(turns) and state in ("start", "pair"):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        then = following[state]
        heapq.heappush(heap, (cost + 3, edits + "I", i, then))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
        if turns[i] & alignment.DELETE:
            continue
        cut, role = 3 * bool(turns[i] & alignment.CUT_OFF), turns[i] & 3
        heapq.heappush(heap, (cost + 3 + cut, edits + "R", i + 1, then))
        if role == (alignment.USER if then == "user" else alignment.ASSISTANT):
            heapq.heappush(heap, (cost + cut, edits + "K", i + 1, then))
        if role == alignment.SYSTEM and state == "start":
            heapq.heappush(heap, (cost + cut, edits + "K", i + 1, "system"))


@pytest.mark.parametrize("stretch", [1, 3, 1_024])
def test_alignment_equals_a_plain_search(monkeypatch, stretch):
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    draw = random.Random(stretch)
    for _ in range(300):
        turns = bytes(draw.choice([0, 1, 2, 1, 2, 3, 4, 8, 9, 10, 11]) for _ in range(draw.randint(0, 8)))
        assert alignment._align(turns) == cheapest(turns), list(turns)


def _digest(*turns: str) -> str:
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_repairs_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Well"),  # a repeat, a gap and an answer cut off
        (3, None, None, None), (3, 5, "user", " \t\n"),  # nothing usable
        (4, None, "assistant", "First."), (4, 1, "user", "Second?\n"),
        (None, 7, "user", "Whose?"),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in conversations.digests(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", _digest("system:Be kind.", "user:Hi.", "assistant:Hello.")),
        2: (2, 0, 1, 1, 1, 7, "KDK", _digest("user:Hi.", "assistant:Well")),
        3: (0, 2, 0, 0, 1, 8, "DD", _digest()),
        4: (0, 0, 0, 0, 0, 6, "IKKI", _digest("user:", "assistant:First.", "user:Second?\n", "assistant:")),
        None: (0, 0, 0, 0, 0, 3, "KI", _digest("user:Whose?", "assistant:")),
    }
    said = sorted(tuple(r) for r in conversations.repair(turns.where("conv_id in (2, 3, 4)")).collect())
    assert said == [
        (2, 0, "K", "user", "Hi."), (2, 1, "K", "assistant", "Well"),
        (4, 0, "I", "user", ""), (4, 1, "K", "assistant", "First."), (4, 2, "K", "user", "Second?\n"), (4, 3, "I", "assistant", ""),
    ]
    assert conversations.digests(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_while_it_streams_by(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{'word ' * 50}{i}.", "x", 1) for i in range(5_000) if i != 2_500]
    got = conversations.digests(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got.gaps, got.illegal, got.cost, got.audit.count("I"), len(got.audit)) == (1, 1, 3, 1, 5_000)
