"""Regular expressions compiled to minimal deterministic automata over bytes.

Supported: literals, ``[...]`` classes, groups, ``(?:...)``, ``(?i:...)`` for ASCII letters in
either case, ``|`` and the repetitions ``? * + {m} {m,} {m,n}``.  Each expression is also
valid for Python's ``re``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Parser:
    """Reads an expression into ('byte', set), ('all', parts), ('any', parts) and ('repeat', part, least, most)."""

    def __init__(self, pattern: str):
        self.rest, self.fold = list(pattern), False

    def peek(self) -> str:
        return self.rest[0] if self.rest else ""

    def take(self) -> str:
        return self.rest.pop(0)

    def choice(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return ("any", options)

    def sequence(self):
        parts = []
        while self.peek() and self.peek() not in "|)":
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                part = ("repeat", part, *self.bounds())
            parts.append(part)
        return ("all", parts)

    def bounds(self) -> tuple[int, int | None]:
        sign = self.take()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        text = ""
        while self.peek() != "}":
            text += self.take()
        self.take()
        least, comma, most = text.partition(",")
        return int(least), (int(most) if most else None) if comma else int(least)

    def atom(self):
        char = self.take()
        if char == "(":
            outer = self.fold
            if self.peek() == "?":
                self.take()
                while (flag := self.take()) != ":":
                    self.fold |= flag == "i"
            inner = self.choice()
            self.take()
            self.fold = outer
            return inner
        if char == "[":
            return self.members()
        return self.byte({self.take() if char == "\\" else char})

    def members(self):
        chars: set[str] = set()
        while (char := self.take()) != "]":
            char = self.take() if char == "\\" else char
            if self.peek() == "-" and self.rest[1] != "]":
                self.take()
                chars |= {chr(c) for c in range(ord(char), ord(self.take()) + 1)}
            else:
                chars.add(char)
        return self.byte(chars)

    def byte(self, chars: set[str]):
        if self.fold:
            chars = {c for char in chars for c in (char.lower(), char.upper())}
        return ("byte", frozenset(map(ord, chars)))


def _reversed(node):
    kind, inner, *rest = node
    if kind == "byte":
        return node
    if kind == "repeat":
        return (kind, _reversed(inner), *rest)
    return (kind, [_reversed(x) for x in (inner[::-1] if kind == "all" else inner)])


class _Steps:
    """A non-deterministic automaton: free moves and moves on a byte."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, node, start: int) -> int:
        """Attach ``node`` after ``start`` and return the state in which it has been read."""
        kind, inner, *rest = node
        if kind == "byte":
            end = self.state()
            at = self.state()
            self.free[start].append(at)
            self.on[at] = (inner, end)
            return end
        if kind == "all":
            for part in inner:
                start = self.add(part, start)
            return start
        if kind == "any":
            end = self.state()
            for part in inner:
                at = self.state()
                self.free[start].append(at)
                self.free[self.add(part, at)].append(end)
            return end
        least, most = rest
        for _ in range(least):
            start = self.add(inner, start)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(inner, loop)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            start = self.add(inner, start)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return frozenset(seen)


@dataclass
class Automaton:
    """``moves[256 * state + byte]`` is the next state times 256; the start is 0.

    States from ``accepting`` on (times 256) end a match of the rules in ``rules``; ``dead``
    is the state that nothing leaves, -1 if there is none.
    """

    moves: np.ndarray
    accepting: int
    rules: dict[int, tuple[int, ...]]
    dead: int

    def table(self) -> list[int]:
        """``moves`` as a list that shares one number object per state."""
        states = list(range(0, len(self.moves), 256))
        return [states[k] for k in (self.moves >> 8).tolist()]


def compile_rules(patterns: list[str], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """One automaton for all ``patterns``, by subset construction and minimisation.

    With ``anywhere`` a match may start at any byte, else at the first one only; with
    ``backwards`` it reads matches from their end to their start.
    """
    steps, starts, ends = _Steps(), [], {}
    for rule, pattern in enumerate(patterns):
        node = _Parser(pattern).choice()
        starts.append(steps.state())
        ends[steps.add(_reversed(node) if backwards else node, starts[-1])] = rule
    used = sorted({edge[0] for edge in steps.on if edge}, key=sorted)
    kinds: dict[tuple, int] = {}
    kind_of = np.array([kinds.setdefault(tuple(b in chars for chars in used), len(kinds)) for b in range(256)])
    sample = [int(np.flatnonzero(kind_of == k)[0]) for k in range(len(kinds))]

    first = steps.closure(starts)
    number, order, rows = {first: 0}, [first], []
    for states in order:
        edges = [steps.on[s] for s in states if steps.on[s]]
        row = []
        for byte in sample:
            reached = steps.closure({end for chars, end in edges if byte in chars} | (set(starts) if anywhere else set()))
            if reached not in number:
                number[reached] = len(order)
                order.append(reached)
            row.append(number[reached])
        rows.append(row)
    moves = np.array(rows)
    matched = [tuple(sorted(ends[s] for s in states if s in ends)) for states in order]

    labels = {label: k for k, label in enumerate(sorted(set(matched)))}
    block, count = np.array([labels[m] for m in matched]), len(labels)
    while True:
        _, block = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)
        block = block.ravel()
        if block.max() + 1 == count:
            break
        count = int(block.max()) + 1
    first_of = np.unique(block, return_index=True)[1]
    by_use = sorted(range(count), key=lambda b: (bool(matched[first_of[b]]), b != block[0], b))
    place = np.empty(count, int)
    place[by_use] = np.arange(count)
    small = place[block[moves[first_of[by_use]]]]
    accepts = [matched[first_of[b]] for b in by_use]
    dead = [k for k in range(count) if not accepts[k] and (small[k] == k).all()]
    return Automaton((small[:, kind_of] * 256).astype(np.int32).ravel(), 256 * sum(not a for a in accepts),
                     {256 * k: a for k, a in enumerate(accepts) if a}, 256 * dead[0] if dead and not anywhere else -1)
