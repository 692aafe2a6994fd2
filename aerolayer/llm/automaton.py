"""One minimal deterministic automaton for several byte regexes."""

from __future__ import annotations

import re._constants as kind
import re._parser
from collections.abc import Iterator
from functools import cached_property

import numpy as np


class _Positions:
    """States of a nondeterministic automaton, with moves on byte sets and free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[set[int]] = []

    def new(self) -> int:
        self.moves.append([])
        self.free.append(set())
        return len(self.moves) - 1

    def add(self, node: tuple, at: int) -> int:
        """Append one parsed regex node after state ``at``; returns the state behind it."""
        what, value = node
        if what in (kind.LITERAL, kind.IN):
            end = self.new()
            self.moves[at].append((_bytes_of(what, value), end))
            return end
        if what is kind.SUBPATTERN:
            return self.sequence(value[-1], at)
        if what is kind.BRANCH:
            end = self.new()
            for option in value[1]:
                self.free[self.sequence(option, at)].add(end)
            return end
        if what is kind.MAX_REPEAT:
            least, most, inner = value
            for _ in range(least):
                at = self.sequence(inner, at)
            if most is kind.MAXREPEAT:
                loop = self.new()
                self.free[at].add(loop)
                self.free[self.sequence(inner, loop)].add(loop)
                return loop
            end = self.new()
            for _ in range(most - least):
                self.free[at].add(end)
                at = self.sequence(inner, at)
            self.free[at].add(end)
            return end
        raise ValueError(f"this part of a regex has no automaton here: {what}")

    def sequence(self, nodes, at: int) -> int:
        for node in nodes:
            at = self.add(node, at)
        return at

    def closed(self, states: set[int]) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for s in self.free[open_.pop()] - found:
                found.add(s)
                open_.append(s)
        return frozenset(found)


def _bytes_of(what, value) -> frozenset[int]:
    if what is kind.LITERAL:
        return frozenset([value])
    found: set[int] = set()
    for part, x in value:
        if part not in (kind.LITERAL, kind.RANGE):
            raise ValueError(f"this part of a byte set has no automaton here: {part}")
        found |= {x} if part is kind.LITERAL else set(range(x[0], x[1] + 1))
    return frozenset(found)


class Automaton:
    """Finds, in one pass over the bytes, the regions where some of the rules match.

    ``table`` has one row per state: the next state for each byte, then the
    rules that match up to here as a bit mask.  State 0 is idle: no match of
    any rule can reach across a place where the automaton is idle.
    """

    def __init__(self, rules: list[bytes]):
        nfa = _Positions()
        start = nfa.new()
        ends = {nfa.sequence(re._parser.parse(rule), start): k for k, rule in enumerate(rules)}
        begin = nfa.closed({start})
        order, rows = {begin: 0}, []
        todo = [begin]
        for states in todo:  # subset construction; every byte may also begin a new match
            moves = [m for s in states | begin for m in nfa.moves[s]]
            row = []
            seen: dict[frozenset[int], int] = {}
            reached: list[set[int]] = [set() for _ in range(256)]
            for chars, target in moves:
                for b in chars:
                    reached[b].add(target)
            for targets in reached:
                key = frozenset(targets)
                if key not in seen:
                    after = nfa.closed(set(targets)) | begin
                    if after not in order:
                        order[after] = len(order)
                        todo.append(after)
                    seen[key] = order[after]
                row.append(seen[key])
            rows.append([*row, sum(1 << ends[s] for s in states if s in ends)])
        self.table = _minimal(np.array(rows, np.int32))

    @cached_property
    def _rows(self) -> list[list]:
        """Each state as a list of the states that follow it, then its rules."""
        rows: list[list] = [[] for _ in self.table]
        for row, (*following, rules) in zip(rows, self.table.tolist()):
            row.extend([rows[k] for k in following])
            row.append(rules)
        return rows

    def __getstate__(self) -> dict:
        return {"table": self.table}

    def regions(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and matching rules of each region between idle places."""
        idle = state = self._rows[0]
        begin = rules = 0
        at = -1
        for at, byte in enumerate(data):
            state = state[byte]
            if state is idle:
                if rules:
                    yield begin, at + 1, rules
                    rules = 0
                begin = at + 1
            elif state[256]:
                rules |= state[256]
        if rules:
            yield begin, at + 1, rules


def _minimal(table: np.ndarray) -> np.ndarray:
    """Merge states that no input can tell apart; the first state stays the first."""
    block = np.unique(table[:, 256], return_inverse=True)[1]
    while True:
        told = np.column_stack([block, block[table[:, :256]]])
        new = np.unique(told, axis=0, return_inverse=True)[1].reshape(-1)
        if new.max() == block.max():
            break
        block = new
    first = np.sort(np.unique(block, return_index=True)[1])
    number = np.empty(len(first), np.int64)
    number[block[first]] = np.arange(len(first))
    return np.column_stack([number[block[table[first, :256]]], table[first, 256]])
