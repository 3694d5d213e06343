"""A generalised suffix automaton: the minimal automaton that recognises every substring of several sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Finds the n-grams of the given items in a stream of symbols, in constant time per symbol.

    Each item is (name, symbols, ngram_size), and all its substrings of length `ngram_size` are indexed. A state
    represents the substrings that share the same end positions. `_depth` is the length of the longest one, and
    `_link` is the suffix link to the shorter suffixes.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int], int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._depth = [0]
        for _, symbols, _ in items:
            state = _ROOT
            for symbol in symbols:
                state = self._extend(state, symbol)

        self._windows: dict[int, dict[int, set]] = {}
        for name, symbols, ngram_size in items:
            self._mark_windows(name, symbols, ngram_size)

        # Output links: for each state, the nearest state on its suffix link chain (itself included) with an n-gram.
        self._nearest = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._depth.__getitem__):
            self._nearest[state] = (
                state if state in self._windows else self._nearest[self._link[state]]
            )

    def _add_state(
        self, depth: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._depth.append(depth)
        return len(self._link) - 1

    def _extend(self, last: int, symbol: int) -> int:
        """Extend the sequence represented by state `last` with `symbol` and return the resulting state."""
        if symbol in self._moves[last]:
            return self._exact_target(last, symbol)
        new_state = self._add_state(self._depth[last] + 1, _ROOT, {})
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer substrings."""
        target = self._moves[state][symbol]
        if self._depth[target] == self._depth[state] + 1:
            return target
        clone = self._add_state(
            self._depth[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self, name: Hashable, symbols: Sequence[int], ngram_size: int
    ) -> None:
        state = _ROOT
        for prefix_length, symbol in enumerate(symbols, 1):
            state = self._moves[state][symbol]
            while self._depth[self._link[state]] >= ngram_size:
                state = self._link[state]
            if prefix_length >= ngram_size:
                self._windows.setdefault(state, {}).setdefault(ngram_size, set()).add(
                    name
                )

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each position, yield (state, length) of the longest substring that ends there and occurs in an item."""
        transitions = self._moves
        suffix_links = self._link
        depths = self._depth
        state, length = _ROOT, 0
        for symbol in symbols:
            while state != _ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = depths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def windows_in(self, symbols: Iterable[int]) -> Iterator[tuple[int, int, set]]:
        """Yield (start, end, item names) for every occurrence of an indexed n-gram."""
        for end, (state, length) in enumerate(self.longest_matches(symbols), 1):
            while (state := self._nearest[state]) != _ROOT:
                for ngram_size, names in self._windows[state].items():
                    if ngram_size <= length:
                        yield end - ngram_size, end, names
                state = self._link[state]
