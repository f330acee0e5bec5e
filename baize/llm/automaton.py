"""Minimal acyclic automata that map sequences of numbers to weights."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

Phrase = tuple[int, ...]


@dataclass
class CountAutomaton:
    """A set of phrases, each with a weight.

    State 0 accepts and has no arcs; other states are lists of arcs, as labels and targets from
    ``starts[state]`` on, and accept if they are in ``accepts``.  Phrases with equal ends share states.
    ``weights`` belong to the phrases in ascending order; ``root`` is the state that phrases begin in.
    """

    labels: list[int]
    targets: list[int]
    starts: list[int]
    accepts: list[bool]
    weights: list[int]

    @classmethod
    def build(cls, phrases: Iterable[tuple[Phrase, int]]) -> CountAutomaton:
        """Build the smallest automaton from ascending, different and non-empty phrases.

        Only the states along the last phrase are open.  The ones that the next phrase does not pass
        through are closed, each merged with an equal one if there is one.
        """
        known: dict[tuple, int] = {(True,): 0}
        states: list[tuple] = [(True,)]
        weights: list[int] = []
        # An open state is whether it accepts, then its arcs as label, target, label, target ...
        path: list[list] = [[False]]
        last: Phrase = ()

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = tuple(path.pop())
                if (number := known.get(state)) is None:
                    number = known[state] = len(states)
                    states.append(state)
                path[-1][-1] = number

        for phrase, weight in phrases:
            shared = 0
            for a, b in zip(phrase, last, strict=False):
                if a != b:
                    break
                shared += 1
            close(shared)
            for label in phrase[shared:]:
                path[-1] += (label, 0)
                path.append([False])
            path[-1][0] = True
            weights.append(weight)
            last = phrase
        close(0)
        states.append(tuple(path[0]))
        starts = [0]
        for state in states:
            starts.append(starts[-1] + len(state) // 2)
        return cls(
            [label for s in states for label in s[1::2]], [t for s in states for t in s[2::2]], starts, [s[0] for s in states], weights
        )

    @property
    def root(self) -> int:
        return len(self.accepts) - 1

    def __iter__(self) -> Iterator[tuple[Phrase, int]]:
        """The phrases in ascending order, with their weights."""
        weights = iter(self.weights)
        stack: list[tuple[int, Phrase]] = [(self.root, ())]
        while stack:
            state, phrase = stack.pop()
            if self.accepts[state]:
                yield phrase, next(weights)
            for arc in range(self.starts[state + 1] - 1, self.starts[state] - 1, -1):
                stack.append((self.targets[arc], (*phrase, self.labels[arc])))

    def _sizes(self) -> list[int]:
        """How many phrases each state leads to.  Arcs lead to earlier states only."""
        sizes: list[int] = []
        for state, accepts in enumerate(self.accepts):
            sizes.append(accepts + sum(sizes[t] for t in self.targets[self.starts[state] : self.starts[state + 1]]))
        return sizes

    def compose(self, asked: CountAutomaton) -> Iterator[tuple[Phrase, int]]:
        """The phrases of ``asked`` that are here too, with their weights here.

        Both automata are walked together, so that what the phrases share is looked up once.  The
        number of phrases passed on the way gives the place of a phrase among the weights.
        """
        sizes = self._sizes()
        stack = [(self.root, asked.root, 0, ())]
        while stack:
            state, other, place, phrase = stack.pop()
            if self.accepts[state]:
                if asked.accepts[other]:
                    yield phrase, self.weights[place]
                place += 1
            arcs = {}
            for arc in range(self.starts[state], self.starts[state + 1]):
                arcs[self.labels[arc]] = self.targets[arc], place
                place += sizes[self.targets[arc]]
            for arc in range(asked.starts[other], asked.starts[other + 1]):
                if found := arcs.get(asked.labels[arc]):
                    stack.append((found[0], asked.targets[arc], found[1], (*phrase, asked.labels[arc])))


def union(automata: Iterable[CountAutomaton]) -> Iterator[tuple[Phrase, int]]:
    """All phrases of some automata in ascending order, with their weights added up."""
    for phrase, same in groupby(heapq.merge(*automata, key=itemgetter(0)), key=itemgetter(0)):
        yield phrase, sum(weight for _, weight in same)


def prefix_sums(phrases: Iterable[tuple[Phrase, int]], least: int, shortest: int = 2) -> list[tuple[Phrase, int]]:
    """The prefixes of ascending phrases whose ranges weigh ``least`` or more together, ascending.

    Prefixes of fewer than ``shortest`` labels are left out.
    """
    found: list[tuple[Phrase, int]] = []
    last: Phrase = ()
    sums: list[int] = []
    for phrase, weight in [*phrases, ((), 0)]:
        shared = 0
        for a, b in zip(phrase, last, strict=False):
            if a != b:
                break
            shared += 1
        while len(sums) > shared:
            total = sums.pop()
            if total >= least and len(sums) + 1 >= shortest:
                found.append((last[: len(sums) + 1], total))
        sums = [s + weight for s in sums] + [weight] * (len(phrase) - shared)
        last = phrase
    return sorted(found)
