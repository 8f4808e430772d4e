"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Construction starts from one state with a self-loop for each base symbol. Each merge `u v -> uv`
then adds a transition `uv` parallel to every path `u`, `v`, and redirects the `u` transitions to a
new state that has all transitions of their old target except `v`. After the last merge, every word
matches exactly one path, whose labels are its tokens (Berglund, Martens and van der Merwe,
"Constructing a BPE tokenization DFA", 2024).

A dense transition table would have 50,000 x 50,000 entries. Two properties compress it to 10 MB.
First, all transitions with the same label share a target state, so a row only needs to store which
transitions are missing. Second, a state without `v` also lacks every later token that begins with
`v`. Columns are ordered to keep those tokens adjacent, so each merge removes one column range.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

Merge = tuple[int, int, int]

_NONE = -1
_SMALL_BATCH_WORDS = 16


class TokenAutomaton:
    """DFA for token ids 0 to `size` - 1, built from (left, right, merged) rules in priority order.

    A token that no merge produces is a base symbol. Every other token must be produced by exactly
    one merge before it is used, which holds for any trained vocabulary.
    """

    def __init__(self, size: int, merges: Sequence[Merge]):
        merged_tokens = {merged for _, _, merged in merges}
        expansions = {
            token: (token,) for token in range(size) if token not in merged_tokens
        }
        for left, right, merged in merges:
            if (
                merged in expansions
                or left not in expansions
                or right not in expansions
            ):
                raise ValueError(f"token {merged} is made twice, or before its parts")
            expansions[merged] = expansions[left] + expansions[right]

        columns, targets = _add_gadgets(size, merges)
        self.width = size + 1
        self.columns = np.array(columns)
        self.lengths = np.array([len(expansions[token]) for token in range(size)])
        self._tabulate_arcs(targets)
        self._tabulate_labels({token: expansions[token] for token in targets})

    def _tabulate_arcs(self, targets: dict[int, array]) -> None:
        """Store the ranges of missing transitions as row-major offsets into the dense table."""
        states = {id(bounds): bounds for bounds in targets.values()}
        row_offsets = {state: row * self.width for row, state in enumerate(states)}
        self.rows = np.zeros(self.width, np.int64)
        self.rows[list(targets)] = [
            row_offsets[id(bounds)] for bounds in targets.values()
        ]
        self.gaps = np.concatenate(
            [
                np.array(bounds, np.int64) + row_offsets[state]
                for state, bounds in states.items()
            ]
        )

    def _tabulate_labels(self, expansions: dict[int, tuple[int, ...]]) -> None:
        """Build the trie used to find the tokens that are prefixes of the remaining input."""
        edges = {}
        longest = [_NONE]
        shorter = [_NONE] * self.width
        for token, expansion in sorted(
            expansions.items(), key=lambda item: len(item[1])
        ):
            node = 0
            for symbol in expansion:
                edge_key = node * self.width + symbol
                if edge_key not in edges:
                    edges[edge_key] = len(longest)
                    longest.append(longest[node])
                node = edges[edge_key]
            shorter[token], longest[node] = longest[node], token
        edges[len(longest) * self.width] = 0
        self.steps, self.step_targets = map(np.array, zip(*sorted(edges.items())))
        self.longest, self.shorter = np.array(longest), np.array(shorter)

    def has_arcs(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether the state after each previous token has a transition for the next one."""
        return (
            self.gaps.searchsorted(
                self.rows[prev_tokens] + self.columns[tokens], "right"
            )
            & 1
            == 0
        )

    def paths(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words, returning the flattened token ids and per-word offsets.

        The traversal takes the longest matching transition and backtracks to the next shorter one
        on failure. Each prefix of a word also has a unique path, so no position is entered twice
        and the run time is linear. All words advance in one vectorised loop until so few remain
        that processing them individually is faster.
        """
        backptrs = np.full(len(symbols) + 1, _NONE)
        start, pos, stop = offsets[:-1], offsets[:-1].copy(), offsets[1:]
        token = self._longest_labels(symbols, pos, stop)
        while len(pos) > _SMALL_BATCH_WORDS:
            valid = (pos == start) | self.has_arcs(backptrs[pos], token)
            pos += self.lengths[token] * valid
            backptrs[pos[valid]] = token[valid]
            token = np.where(valid, token, self.shorter[token])
            exhausted = np.flatnonzero(token == _NONE)
            while len(exhausted):
                prev_token, backptrs[pos[exhausted]] = backptrs[pos[exhausted]], _NONE
                pos[exhausted] -= self.lengths[prev_token]
                token[exhausted] = self.shorter[prev_token]
                exhausted = exhausted[token[exhausted] == _NONE]
            active = np.flatnonzero(pos < stop)
            start, pos, stop, token, valid = (
                x[active] for x in (start, pos, stop, token, valid)
            )
            token[valid] = self._longest_labels(symbols, pos[valid], stop[valid])
        for cursor in np.column_stack([start, pos, stop, token]).tolist():
            self._finish(symbols.data, backptrs.data, cursor)
        token_ends = np.flatnonzero(backptrs != _NONE)
        return backptrs[token_ends], np.searchsorted(token_ends, offsets, "right")

    def _longest_labels(
        self, symbols: np.ndarray, pos: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        nodes = np.zeros(len(pos), np.int64)
        active = np.arange(len(pos))
        depth = 0
        while len(active):
            edge_keys = nodes[active] * self.width + symbols[pos[active] + depth]
            edge_indices = self.steps.searchsorted(edge_keys)
            matched = np.flatnonzero(self.steps[edge_indices] == edge_keys)
            active, depth = active[matched], depth + 1
            nodes[active] = self.step_targets[edge_indices[matched]]
            active = active[pos[active] + depth < stop[active]]
        return self.longest[nodes]

    def _finish(
        self, symbols: memoryview, backptrs: memoryview, cursor: list[int]
    ) -> None:
        """Resume one word's traversal from `cursor`, using a scalar version of `paths`."""
        start, pos, stop, token = cursor
        gaps = self.gaps.data
        rows = self.rows.data
        columns = self.columns.data
        lengths = self.lengths.data
        shorter = self.shorter.data
        edge_keys = self.steps.data
        while pos < stop:
            while (
                pos > start
                and bisect_right(gaps, rows[backptrs[pos]] + columns[token]) & 1
            ):
                token = shorter[token]
                while token == _NONE:
                    prev_token, backptrs[pos] = backptrs[pos], _NONE
                    pos = pos - lengths[prev_token]
                    token = shorter[prev_token]
            pos += lengths[token]
            backptrs[pos], node = token, 0
            for symbol in symbols[pos:stop]:
                edge_index = bisect_left(edge_keys, node * self.width + symbol)
                if edge_keys[edge_index] != node * self.width + symbol:
                    break
                node = self.step_targets.item(edge_index)
            token = self.longest.item(node)


def _add_gadgets(
    size: int, merges: Sequence[Merge]
) -> tuple[list[int], dict[int, array]]:
    """Return each token's column index, and the missing ranges of each transition's target."""
    # A token's column is followed by those of all tokens that extend it, latest merge first.
    widths = [1] * size
    merged_tokens = {merged for _, _, merged in merges}
    for left, _, merged in reversed(merges):
        widths[left] += widths[merged]
    columns = [0] * size
    next_column = 0
    start_state = array("i")
    targets = {}
    for symbol in sorted(set(range(size)) - merged_tokens):
        columns[symbol], targets[symbol] = next_column, start_state
        next_column += widths[symbol]

    for left, right, merged in merges:
        start = columns[right]
        stop = columns[right] + widths[right]
        if (
            left in targets
            and right in targets
            and bisect_right(targets[left], start) % 2 == 0
        ):
            targets[merged] = targets[right]
            targets[left] = _union_range(targets[left], start, stop)
        widths[left] -= widths[merged]
        columns[merged] = columns[left] + widths[left]
    return columns, targets


def _union_range(bounds: array, start: int, stop: int) -> array:
    """Return a copy of the sorted, disjoint range bounds with [start, stop) merged in."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, stop)
    new_bounds = [start] * (lo % 2 == 0) + [stop] * (hi % 2 == 0)
    return bounds[:lo] + array("i", new_bounds) + bounds[hi:]
