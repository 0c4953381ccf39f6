"""Regular expressions over bytes compiled to minimal deterministic automata.

Supported syntax: characters, ``\\`` escapes with ``\\xNN``, ``[...]`` sets, ``(...)`` groups, ``(?i:...)``
for either case of ASCII letters, ``|``, ``?``, ``*``, ``+``, ``{n,}`` and ``{n,m}``.
"""

from __future__ import annotations

import re
from operator import length_hint

import numpy as np

TOKEN = re.compile(r"\\x[0-9a-fA-F]{2}|\\.|\(\?i:|\{\d+,\d*\}|\[(?:\\.|[^\]\\])+\]|.", re.S)


def _byte(token: str) -> int:
    return int(token[2:], 16) if token.startswith("\\x") else ord(token[-1])


def _byte_set(token: str, fold: bool) -> frozenset[int]:
    if token[0] != "[" or len(token) == 1:
        found = {_byte(token)}
    else:
        items, found, k = re.findall(r"\\x[0-9a-fA-F]{2}|\\.|.", token[1:-1], re.S), set(), 0
        while k < len(items):
            ranged = k + 2 < len(items) and items[k + 1] == "-"
            found.update(range(_byte(items[k]), _byte(items[k + 2 if ranged else k]) + 1))
            k += 3 if ranged else 1
    if fold:
        found |= {ord(chr(b).swapcase()) for b in found if chr(b).isascii()}
    return frozenset(found)


def parse(pattern: str) -> tuple:
    """The pattern as nested ("set", bytes), ("seq", parts), ("or", parts) and ("many", part, low, high)."""
    tokens = TOKEN.findall(pattern)[::-1]

    def either(fold: bool) -> tuple:
        choices = [[]]
        while tokens and tokens[-1] != ")":
            token = tokens.pop()
            if token == "|":
                choices.append([])
                continue
            if token in ("(", "(?i:"):
                part = either(fold or token != "(")
                tokens.pop()
            else:
                part = ("set", _byte_set(token, fold))
            if tokens and tokens[-1][0] in "?*+{":
                times = tokens.pop()
                low, high = {"?": ("0", "1"), "*": ("0", ""), "+": ("1", "")}.get(times) or times[1:-1].split(",")
                part = ("many", part, int(low), int(high) if high else None)
            choices[-1].append(part)
        return ("or", [("seq", parts) for parts in choices])

    return either(False)


class Automaton:
    """One transition array for all patterns. ``backwards`` reads their bytes from last to first;
    ``search`` lets a match begin at any byte instead of the first only."""

    def __init__(self, patterns: list[str], backwards: bool = False, search: bool = False) -> None:
        self._reads: list[tuple[frozenset[int], int] | None] = []
        self._free: list[list[int]] = []
        ends = [self._state() for _ in patterns]
        begins = [self._add(parse(p), end, backwards) for p, end in zip(patterns, ends)]
        self._determinise(begins, ends, search)

    def _state(self, reads: tuple | None = None, free: list[int] | None = None) -> int:
        self._reads.append(reads)
        self._free.append(free or [])
        return len(self._reads) - 1

    def _add(self, part: tuple, then: int, backwards: bool) -> int:
        """A state from which the part's matches lead to ``then``."""
        kind, what = part[:2]
        if kind == "set":
            return self._state((what, then))
        if kind == "or":
            return self._state(None, [self._add(p, then, backwards) for p in what])
        if kind == "seq":
            for p in what if backwards else reversed(what):
                then = self._add(p, then, backwards)
            return then
        low, high = part[2:]
        if high is None:
            again = self._state()
            self._free[again] = [self._add(what, again, backwards), then]
            then = again
        else:
            out = then
            for _ in range(high - low):
                then = self._state(None, [self._add(what, then, backwards), out])
        for _ in range(low):
            then = self._add(what, then, backwards)
        return then

    def _closed(self, states: list[int]) -> frozenset[int]:
        """What is reached from the states without reading: those that read a byte, and the ends."""
        seen, left = set(states), list(states)
        while left:
            for s in self._free[left.pop()]:
                if s not in seen:
                    seen.add(s)
                    left.append(s)
        return frozenset(s for s in seen if self._reads[s] or not self._free[s])

    def _determinise(self, begins: list[int], ends: list[int], search: bool) -> None:
        """Subset construction over classes of bytes that no pattern tells apart, then minimisation."""
        sets = {r[0] for r in self._reads if r}
        signatures = [tuple(b in s for s in sets) for b in range(256)]
        kinds = {s: k for k, s in enumerate(dict.fromkeys(signatures))}
        kind_of = np.array([kinds[s] for s in signatures])
        first = [int(np.argmax(kind_of == k)) for k in range(len(kinds))]
        start = self._closed(begins)
        again = start if search else frozenset()
        leads = {s: self._closed([r[1]]) for s, r in enumerate(self._reads) if r}
        subsets, table = {start: 0}, []
        for subset in (order := [start]):
            row = []
            for byte in first:
                target = again.union(*(leads[s] for s in subset if s in leads and byte in self._reads[s][0]))
                if target not in subsets:
                    subsets[target] = len(order)
                    order.append(target)
                row.append(subsets[target])
            table.append(row)
        table = np.array(table)
        accepts = [tuple(k for k, e in enumerate(ends) if e in s) for s in order]
        # Blocks of states are split until all states of a block lead to the same blocks.
        block, count = np.unique([sum(1 << k for k in a) for a in accepts], return_inverse=True)[1].ravel(), 0
        while count < (count := int(block.max()) + 1):
            block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        member = np.unique(block, return_index=True)[1]
        # Accepting states come last, so one comparison finds them.
        member = member[np.argsort([bool(accepts[m]) for m in member], kind="stable")]
        place = np.empty(count, np.int64)
        place[block[member]] = np.arange(count)
        moves = place[block[table[member]]]
        # A state's number is where its row begins. Equal numbers share one object, which keeps the
        # array in the processor's cache.
        rows = range(0, count * len(kinds), len(kinds))
        number = list(rows)
        self.kinds = bytes(kind_of.tolist())
        self.table = [number[m] for m in moves.ravel()]
        self.start = number[place[block[0]]]
        self.accepts = {number[k]: accepts[m] for k, m in enumerate(member) if accepts[m]}
        self.accepting_from = min(self.accepts, default=rows.stop)
        self.dead = next((number[k] for k in range(count) if not accepts[member[k]] and (moves[k] == k).all()), -1)

    def hits_backwards(self, data: bytes) -> list[tuple[int, int]]:
        """Reads the bytes from last to first; the (position, state) of each accepting step, first position first."""
        table, state, accepting, found = self.table, self.start, self.accepting_from, []
        left = iter(data.translate(self.kinds)[::-1])
        for kind in left:
            state = table[state + kind]
            if state >= accepting:
                found.append((length_hint(left), state))  # as many bytes are left as stand before this one
        return found[::-1]

    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that starts at ``at``; -1 if there is none."""
        table, kinds, state, end = self.table, self.kinds, self.start, -1
        for k in range(at, len(data)):
            state = table[state + kinds[data[k]]]
            if state >= self.accepting_from:
                end = k + 1
            elif state == self.dead:
                break
        return end
