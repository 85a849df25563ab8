"""A generalised suffix automaton over words, as flat arrays that are cheap to broadcast."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from airlattice.llm.batches import sizes_to_offsets

_NO_WINDOW = np.iinfo(np.int32).max


class SuffixAutomaton(NamedTuple):
    """Matches any token substring of the indexed items, and records which substrings are windows.

    The windows that end in a state or in one of its suffixes form a linked list, longest first,
    from ``first_window`` through ``next_window``. ``shortest_window`` is the length of the last.
    """

    edge_offsets: np.ndarray
    edge_tokens: np.ndarray
    edge_targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    shortest_window: np.ndarray
    first_window: np.ndarray
    next_window: np.ndarray
    window_lengths: np.ndarray
    item_offsets: np.ndarray
    window_items: np.ndarray

    @classmethod
    def of(
        cls, items: Sequence[Sequence[int]], widths: Sequence[int]
    ) -> "SuffixAutomaton":
        """Build from tokenised items. A window is any ``width`` consecutive tokens of an item."""
        builder = _AutomatonBuilder()
        for tokens in items:
            state = 0
            for token in tokens:
                state = builder.extend(state, token)

        windows_by_state = defaultdict(lambda: defaultdict(set))
        for item_id, (tokens, width) in enumerate(zip(items, widths, strict=True)):
            for state in builder.window_states(tokens, width):
                windows_by_state[state][width].add(item_id)

        first = [-1] * len(builder.links)
        shortest = [_NO_WINDOW] * len(builder.links)
        next_window = []
        window_lengths = []
        window_items = []
        for state in np.argsort(builder.lengths)[1:].tolist():
            link = builder.links[state]
            first[state], shortest[state] = first[link], shortest[link]
            for width, item_ids in sorted(windows_by_state.get(state, {}).items()):
                next_window.append(first[state])
                first[state], shortest[state] = len(window_items), min(
                    shortest[state], width
                )
                window_lengths.append(width)
                window_items.append(item_ids)

        columns = (
            sizes_to_offsets([len(edges) for edges in builder.edges]),
            (token for edges in builder.edges for token in sorted(edges)),
            (edges[token] for edges in builder.edges for token in sorted(edges)),
            builder.links,
            builder.lengths,
            shortest,
            first,
            next_window,
            window_lengths,
            sizes_to_offsets([len(item_ids) for item_ids in window_items]),
            chain.from_iterable(window_items),
        )
        return cls(*(np.fromiter(column, np.int32) for column in columns))

    def longest_matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        offsets, edge_tokens, targets, links, lengths = map(memoryview, self[:5])
        state = length = 0
        for token in tokens:
            while True:
                edges_end = offsets[state + 1]
                edge = bisect_left(edge_tokens, token, offsets[state], edges_end)
                if edge < edges_end and edge_tokens[edge] == token:
                    state, length = targets[edge], length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield state, length

    def windows_in(self, tokens: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and id of every window found in ``tokens``, ordered by end."""
        shortest = memoryview(self.shortest_window)
        for end, (state, length) in enumerate(self.longest_matches(tokens), 1):
            window = self.first_window[state] if length >= shortest[state] else -1
            while window >= 0:
                if self.window_lengths[window] <= length:
                    yield end - int(self.window_lengths[window]), end, int(window)
                window = self.next_window[window]

    def items_of(self, window: int) -> list[int]:
        return self.window_items[
            self.item_offsets[window] : self.item_offsets[window + 1]
        ].tolist()


class _AutomatonBuilder:
    """Builds a suffix automaton online. State 0 is the root and represents the empty string."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def extend(self, last: int, token: int) -> int:
        """Get or create the state for the longest substring of ``last`` followed by ``token``."""
        if token in self.edges[last]:
            return self._exact_target(last, token)
        new_state = self._add({}, 0, self.lengths[last] + 1)
        while last >= 0 and token not in self.edges[last]:
            self.edges[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_target(last, token)
        return new_state

    def window_states(self, tokens: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state of each ``width``-token window of a previously added item."""
        state = 0
        for count, token in enumerate(tokens, 1):
            state = self.edges[state][token]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if count >= width:
                yield state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the edge's target state, cloning it if it also represents longer substrings."""
        target = self.edges[source][token]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._add(
            dict(self.edges[target]), self.links[target], self.lengths[source] + 1
        )
        while source >= 0 and self.edges[source].get(token) == target:
            self.edges[source][token] = clone
            source = self.links[source]
        self.links[target] = clone
        return clone

    def _add(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1
