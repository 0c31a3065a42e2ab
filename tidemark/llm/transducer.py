"""Minimal acyclic transducers that map sorted terms to their ordinals.

The automaton shares the beginnings and the endings of terms, so it is small. Each
edge says how many terms sort before those that go through it; the sum along a
term's path is the term's place in the sorted list.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

LAST = 256  # an edge's label at the end of a term


class _State:
    __slots__ = ("edges", "terms", "number")

    def __init__(self) -> None:
        self.edges: list[tuple[int, _State]] = []
        self.terms, self.number = 0, -1


def build(terms: Iterable[bytes]) -> np.ndarray:
    """The transducer of ``terms``, which are sorted and differ, as rows of (state, label, next state, terms before).

    A state that can't change any more, since later terms sort behind it,
    gives way to an equal one made before.
    """
    end, root, known, order = _State(), _State(), {}, []
    end.terms, end.number = 1, 0
    path, last = [root], b""

    def settle(depth: int) -> None:
        while len(path) > depth:
            state = path.pop()
            key = tuple((label, to.number) for label, to in state.edges)
            if key not in known:
                state.terms, state.number = sum(to.terms for _, to in state.edges), len(order) + 1
                order.append(state)
                known[key] = state
            if path:
                path[-1].edges[-1] = (path[-1].edges[-1][0], known[key])

    for term in terms:
        same = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        settle(same + 1)
        for byte in term[same:]:
            path[-1].edges.append((byte, _State()))
            path.append(path[-1].edges[-1][1])
        path[-1].edges.append((-1, end))  # before all longer terms
        last = term
    settle(0)
    rows = []
    for state in order:
        before = 0
        for label, to in state.edges:
            rows.append((state.number, LAST if label < 0 else label, to.number, before))
            before += to.terms
    return np.array(rows, np.int64).reshape(-1, 4)


class Vocabulary:
    """Terms in ranges, each with a transducer and the ordinal of its first term."""

    def __init__(self, ranges: list[tuple[bytes, int, np.ndarray]]) -> None:
        self.firsts = [first for first, _, _ in ranges]
        self.starts = [start for _, start, _ in ranges]
        self.roots = [int(edges[-1, 0]) for _, _, edges in ranges]
        self.edges = [{s * 512 + label: to << 32 | before for s, label, to, before in e.tolist()} for _, _, e in ranges]

    def ordinal(self, term: bytes) -> int:
        """The term's ordinal, or -1 if it isn't here."""
        lo, hi = 0, len(self.firsts)
        while lo < hi:
            mid = (lo + hi) // 2
            lo, hi = (mid + 1, hi) if self.firsts[mid] <= term else (lo, mid)
        if lo == 0:
            return -1
        edges, state, found = self.edges[lo - 1], self.roots[lo - 1], self.starts[lo - 1]
        for label in (*term, LAST):
            step = edges.get(state * 512 + label)
            if step is None:
                return -1
            state, found = step >> 32, found + (step & 0xFFFFFFFF)
        return found

    def term(self, ordinal: int) -> bytes | None:
        """The term at an ordinal of one of the ranges."""
        i = sum(start <= ordinal for start in self.starts) - 1
        if i < 0:
            return None
        state, left, out = self.roots[i], ordinal - self.starts[i], bytearray()
        while True:
            steps = [(s & 0xFFFFFFFF, label, s >> 32) for label in range(LAST + 1) if (s := self.edges[i].get(state * 512 + label)) is not None]
            before, label, state = max(s for s in steps if s[0] <= left)
            if label == LAST:
                return bytes(out) if before == left else None
            out.append(label)
            left -= before
