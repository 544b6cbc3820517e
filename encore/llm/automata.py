"""Generalised suffix automata: every substring of some sequences, as a graph."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Accepts exactly the substrings of the added sequences; linear in their length.

    ``places[state]`` maps each sequence's name to the end of one occurrence of the
    state's strings in it, once :meth:`locate` has run.
    """

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.places: list[dict[Hashable, int]] = [{}]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, state: int, symbol, target: int) -> int:
        """A copy of ``target`` for its strings that are one longer than those of ``state``."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, name: Hashable, sequence: Sequence) -> None:
        last = 0
        for end, symbol in enumerate(sequence, 1):
            target = self.next[last].get(symbol)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, symbol, target)
            else:
                state, last = last, self._state(self.length[last] + 1, {}, 0)
                while state >= 0 and symbol not in self.next[state]:
                    self.next[state][symbol] = last
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][symbol]
                    same = self.length[target] == self.length[state] + 1
                    self.link[last] = target if same else self._split(state, symbol, target)
            self.places[last].setdefault(name, end)

    def locate(self) -> None:
        """Hand every occurrence on to the shorter strings that end there too."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            above = self.places[self.link[state]]
            for name, end in self.places[state].items():
                above.setdefault(name, end)

    def matches(self, sequence: Iterable, least: int) -> list[tuple[int, int, int]]:
        """Longest matches that end at each position and can't be extended to the right.

        Returns (end, length, state) of those with ``least`` symbols or more.
        """
        found, state, length, end = [], 0, 0, 0
        for end, symbol in enumerate(sequence, 1):
            if symbol not in self.next[state]:
                if length >= least:
                    found.append((end - 1, length, state))
                while state and symbol not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                length += 1
        if length >= least:
            found.append((end, length, state))
        return found
