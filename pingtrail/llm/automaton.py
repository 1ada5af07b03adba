"""A generalised suffix automaton: the smallest automaton that accepts every substring of several sequences."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A position in the scanned sequence where at least one matching item window ends."""

    end: int
    # Length of the longest suffix ending here that occurs in any item.
    longest: int
    # (length, index into ``items_of_window``) for each window ending here, longest first.
    windows: list[tuple[int, int]]


class SuffixAutomaton:
    """Finds where a sequence of tokens shares at least ``window_lengths[i]`` consecutive tokens with item ``i``.

    Construction is linear in the total length of the items, and scanning is linear in the sequence length.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for item in items:
            state = 0
            for token in item:
                state = self._extend(state, token)

        items_by_window: dict[tuple[int, int], set[int]] = defaultdict(set)
        for item_id, (item, length) in enumerate(zip(items, window_lengths)):
            for state in self._window_states(item, length):
                items_by_window[state, length].add(item_id)
        self.items_of_window = list(items_by_window.values())
        self._windows: list[tuple[tuple[int, int], ...]] = [()] * len(self._moves)
        for window_id, (state, length) in enumerate(items_by_window):
            self._windows[state] += ((length, window_id),)
        # Each state inherits the windows of its suffix link, whose strings are suffixes of its own.
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self._windows[state] = (
                *sorted(self._windows[state], reverse=True),
                *self._windows[self._links[state]],
            )
        self._shortest_window = [
            windows[-1][0] if windows else math.inf for windows in self._windows
        ]

    def scan(self, tokens: Sequence[int]) -> Iterator[Match]:
        """Scan the tokens, tracking the longest match, and yield each position where it covers a window."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        shortest_window = self._shortest_window
        state = match_len = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = links[state]
                match_len = lengths[state]
            state = transitions[state].get(token, 0)
            match_len = match_len + 1 if state else 0
            if match_len >= shortest_window[state]:
                yield Match(
                    end,
                    match_len,
                    [
                        window
                        for window in self._windows[state]
                        if window[0] <= match_len
                    ],
                )

    def _extend(self, last: int, token: int) -> int:
        """Extend the item prefix at state ``last`` by one token and return the resulting state."""
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._lengths[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _window_states(self, item: Sequence[int], length: int) -> Iterator[int]:
        state = 0
        for end, token in enumerate(item, 1):
            state = self._moves[state][token]
            while self._lengths[self._links[state]] >= length:
                state = self._links[state]
            if end >= length:
                yield state
