"""Cheapest repair of a sequence of chat roles, by Wagner-Fischer alignment.

A well-formed conversation reads ``(s?(ua)+)?``: a system turn, if any, then user
and assistant in turn, or nothing. The turns are aligned to that string at every
length that can pay off: an alternating string of one length is the end of all
longer ones, so one table, filled from the last turn to the first, has the costs
of all lengths. Only a band of it is filled (Ukkonen): more insertions or deletions
than the cost of a known repair pays for can't be part of a cheaper one.

Walking forward through the table then gives each best length's edits. Repairs of
equal cost are compared letter by letter, and the least in ASCII order stays.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# What a turn is to the aligner: its role, plus whether it must go or would stay cut off.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
DELETE, CUT_OFF = 4, 8
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 0, 3, 4, 3, 3
# Longer conversations are aligned in stretches of so many turns.
STRETCH = 1_024
NEVER = 1 << 40

# Where a repaired conversation can stand after some of its turns.
EMPTY, AFTER_SYSTEM, AFTER_PAIR, AFTER_USER = range(4)


class _Table:
    """Costs of repairing one stretch of turns, given the costs of all that follows it.

    ``costs[i, e, c]`` is the cost from turn ``i`` on if the repair then has
    ``r`` more turns and ends in state ``AFTER_PAIR`` (``e`` = 0) or
    ``AFTER_USER`` (1), where ``c`` = r - (turns left) + ``back`` is a diagonal of the band.
    """

    def __init__(self, turns: bytes, after: tuple[int, int, int, int], last: bool) -> None:
        self.turns, self.n = turns, len(turns)
        known = self._known_cost()
        self.back = known // DELETE_COST + 1
        width = self.back + known // INSERT_COST + 2
        self.steps = np.arange(width) * INSERT_COST
        self.costs = np.full((self.n + 1, 2, width), NEVER, np.int64)
        self.costs[self.n, :, self.back] = after[AFTER_PAIR], after[AFTER_USER]
        if last:  # insertions between stretches belong to the later one
            self._insert(self.n)
        # Nothing said so far, and nothing but the system turn; or the system turn is still to come.
        self.empty, self.system, self.waiting = (np.full(self.n + 1, NEVER, np.int64) for _ in range(3))
        self.empty[self.n], self.system[self.n] = after[EMPTY], after[AFTER_SYSTEM]
        for i in range(self.n - 1, -1, -1):
            self._fill(i)

    def _known_cost(self) -> int:
        """Cost of one simple repair: keep or rename what may stay, and complete the last pair."""
        cost, expected = 4 * INSERT_COST, USER
        for t in self.turns:
            if t & DELETE:
                cost += DELETE_COST
                continue
            cost += (KEEP_COST if t & 3 == expected else REROLE_COST) + (CUT_OFF_COST if t & CUT_OFF else 0)
            expected = ASSISTANT if expected == USER else USER
        return cost

    def left(self, i: int) -> np.ndarray:
        """How many turns the repair has from turn ``i`` on, for each diagonal."""
        return np.arange(len(self.steps)) + (self.n - i - self.back)

    def _insert(self, i: int) -> None:
        row = self.costs[i]
        np.minimum(row, np.minimum.accumulate(row - self.steps, axis=1) + self.steps, out=row)
        row[:, self.left(i) < 0] = NEVER

    def wants_user(self, i: int) -> np.ndarray:
        """Whether the next turn of the repair is the user's, for each state at the end and diagonal."""
        even = self.left(i) % 2 == 0
        return np.stack([even, ~even])

    def taken(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Costs from turn ``i`` on if it is kept, and if it gets the other role."""
        turn, then = self.turns[i], self.costs[i + 1] + (CUT_OFF_COST if self.turns[i] & CUT_OFF else 0)
        if turn & DELETE:
            return np.full_like(then, NEVER), np.full_like(then, NEVER)
        possible = self.left(i) > 0
        role = turn & 3
        fits = self.wants_user(i) if role == USER else ~self.wants_user(i) if role == ASSISTANT else np.zeros_like(then, bool)
        return np.where(fits & possible, then + KEEP_COST, NEVER), np.where(possible, then + REROLE_COST, NEVER)

    def deleted(self, i: int) -> np.ndarray:
        return np.append(self.costs[i + 1][:, 1:], np.full((2, 1), NEVER), axis=1) + DELETE_COST

    def _fill(self, i: int) -> None:
        self.costs[i] = np.minimum(self.deleted(i), np.minimum(*self.taken(i)))
        self._insert(i)
        self.empty[i], self.system[i] = self.empty[i + 1] + DELETE_COST, self.system[i + 1] + DELETE_COST
        self.waiting[i] = min(self.waiting[i + 1] + DELETE_COST, self._kept_system(i))

    def _kept_system(self, i: int) -> int:
        turn = self.turns[i]
        if turn & 3 != SYSTEM or turn & DELETE:
            return NEVER
        return self.cost(i + 1, AFTER_SYSTEM) + (CUT_OFF_COST if turn & CUT_OFF else 0)

    def open(self, i: int, state: int) -> np.ndarray:
        """Cells of row ``i`` that a repair in ``state`` can go on with."""
        cells = ~self.wants_user(i) if state == AFTER_USER else self.wants_user(i)
        return cells & (self.left(i) >= (1 if state in (EMPTY, AFTER_SYSTEM) else 0))

    def cost(self, i: int, state: int) -> int:
        cells = int(np.where(self.open(i, state), self.costs[i], NEVER).min())
        if state == EMPTY:
            return min(cells, int(self.empty[i]), int(self.waiting[i]))
        return min(cells, int(self.system[i])) if state == AFTER_SYSTEM else cells

    def walk(self, states: set[int]) -> tuple[str, set[int]]:
        """Edits of the least of the cheapest repairs from ``states`` on, and where it can stand after them."""
        best = min(self.cost(0, s) for s in states)
        cells = np.zeros_like(self.costs[0], bool)
        for s in states:
            cells |= self.open(0, s)
        cells &= self.costs[0] == best
        empty, waiting = EMPTY in states and self.empty[0] == best, EMPTY in states and self.waiting[0] == best
        system = AFTER_SYSTEM in states and self.system[0] == best
        edits, i = [], 0
        while i < self.n or (cells & (self.left(i) > 0)).any():
            now = self.costs[i]
            if i < self.n:
                gone = cells & (self.deleted(i) == now)
                wait = waiting and self.waiting[i + 1] + DELETE_COST == self.waiting[i]
                if gone.any() or empty or system or wait:
                    edits.append("D")
                    cells = np.roll(gone, 1, axis=1)
                    waiting, i = wait, i + 1
                    continue
            before = np.append(np.full((2, 1), NEVER), now[:, :-1], axis=1) + INSERT_COST
            more = cells & (before == now) & (self.left(i) > 0)
            if more.any():
                edits.append("I")
                cells, waiting = np.roll(more, -1, axis=1), False
                continue
            kept, renamed = self.taken(i)
            keep = cells & (kept == now)
            if keep.any() or waiting:
                edits.append("K")
                if waiting:
                    rest = self.cost(i + 1, AFTER_SYSTEM)
                    keep |= self.open(i + 1, AFTER_SYSTEM) & (self.costs[i + 1] == rest)
                    system = bool(self.system[i + 1] == rest)
                cells = keep
            else:
                edits.append("R")
                cells = cells & (renamed == now)
            waiting, i = False, i + 1
        done = {EMPTY} if empty else set()
        done |= {AFTER_SYSTEM} if system else set()
        return "".join(edits), done | {s for s, on in zip((AFTER_PAIR, AFTER_USER), cells[:, self.back], strict=True) if on}


def _align(turns: bytes) -> tuple[int, str]:
    ends = (0, NEVER, 0, NEVER)
    cuts = list(range(0, len(turns), STRETCH)) or [0]
    after = [ends]
    for lo in reversed(cuts[1:]):
        table = _Table(turns[lo : lo + STRETCH], after[-1], after[-1] is ends)
        after.append(tuple(table.cost(0, s) for s in range(4)))
    states, edits, total = {EMPTY}, [], None
    for lo, costs in zip(cuts, reversed(after), strict=True):
        table = _Table(turns[lo : lo + STRETCH], costs, costs is ends)
        total = table.cost(0, EMPTY) if total is None else total
        part, states = table.walk(states)
        edits.append(part)
    return total, "".join(edits)


_remembered = lru_cache(maxsize=100_000)(_align)


def align(turns: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: (K)eep, (R)ename, (D)elete and (I)nsert, in order.

    ``turns`` has a byte for each turn: its role, plus ``DELETE`` if it must go or
    ``CUT_OFF`` if it costs more to leave it in. Short conversations, which recur, are remembered.
    """
    return _remembered(turns) if len(turns) <= 16 else _align(turns)
