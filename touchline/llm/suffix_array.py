"""Find maximal repeats by traversing the longest common prefix (LCP) interval tree of suffixes.

Sorted suffixes and the LCP lengths of adjacent pairs form an enhanced suffix array. A single
stack-based pass visits every node of the suffix tree as an interval of that array (Abouelhoda,
Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004). Each interval
represents a right-maximal repeat and all of its occurrences.

The suffix array is sparse: it only contains suffixes that start at anchors, and a repeat may begin
before its anchor. Each interval is therefore extended to the left until the preceding bytes differ.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Repeat(NamedTuple):
    """A repeated substring of `length` bytes, starting `before` bytes before each member's anchor."""

    before: int
    length: int
    members: Sequence[int]


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length], "big") ^ int.from_bytes(
        second[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(
    strings: Sequence[bytes], has_duplicates: Sequence[bool]
) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP intervals of sorted strings in post-order, as (LCP length, start, stop).

    A string flagged in `has_duplicates` represents several identical strings, so it can form an
    interval on its own.
    """
    stack = [(-1, 0)]
    for i, string in enumerate(strings):
        if has_duplicates[i] and len(string) > stack[-1][0]:
            stack.append((len(string), i))
        stop = i + 1
        next_lcp = (
            common_prefix_length(string, strings[stop]) if stop < len(strings) else -1
        )
        start = i
        while next_lcp < stack[-1][0]:
            length, start = stack.pop()
            yield length, start, stop
        if next_lcp > stack[-1][0]:
            stack.append((next_lcp, start))


def find_maximal_repeats(
    suffixes: Sequence[bytes],
    left_contexts: Sequence[bytes],
    has_duplicates: Sequence[bool],
    min_length: int,
) -> Iterator[Repeat]:
    """Yield every repeat of at least `min_length` bytes that is both left- and right-maximal.

    `suffixes` must be sorted. `left_contexts` holds the bytes preceding each suffix, reversed.
    """
    for right_length, start, stop in iter_lcp_intervals(suffixes, has_duplicates):
        min_left_length = min_length - right_length
        members = [
            i for i in range(start, stop) if len(left_contexts[i]) >= min_left_length
        ]
        members.sort(key=left_contexts.__getitem__)
        extensions = iter_lcp_intervals(
            [left_contexts[i] for i in members], [has_duplicates[i] for i in members]
        )
        for left_length, group_start, group_stop in extensions:
            if left_length >= min_left_length:
                group = members[group_start:group_stop]
                # A group within one child interval extends further right and was reported there.
                if (
                    common_prefix_length(suffixes[min(group)], suffixes[max(group)])
                    == right_length
                ):
                    yield Repeat(left_length, left_length + right_length, group)
