"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def find_common_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks in order, as (start in `a`, start in `b`, length)."""
    matches = []
    regions = [(0, len(a), 0, len(b))]
    while regions:
        i, i_stop, j, j_stop = regions.pop()
        while i < i_stop and j < j_stop and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_stop and j < j_stop and a[i_stop - 1] == b[j_stop - 1]:
            i_stop, j_stop = i_stop - 1, j_stop - 1
            matches.append((i_stop, j_stop))
        if i == i_stop or j == j_stop:
            continue
        anchors = [
            (i + x, j + y)
            for x, y in _longest_increasing_subsequence(
                _find_anchors(a[i:i_stop], b[j:j_stop])
            )
        ]
        if anchors:
            matches += anchors
            for x, y in [*anchors, (i_stop, j_stop)]:
                regions.append((i, x, j, y))
                i, j = x + 1, y + 1

    blocks = []
    for i, j in sorted(matches):
        if blocks and (i - blocks[-1][0], j - blocks[-1][1]) == (blocks[-1][2],) * 2:
            blocks[-1][2] += 1
        else:
            blocks.append([i, j, 1])
    return [tuple(block) for block in blocks]


def _find_anchors(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs of items unique in both inputs, or else of the rarest common items."""
    common = set(a).intersection(b)
    if not common:
        return []
    counts = Counter(filter(common.__contains__, [*a, *b]))
    first_in_a, first_in_b = (
        dict(zip(s[::-1], reversed(range(len(s))))) for s in (a, b)
    )
    min_count = min(counts.values())
    return sorted(
        (first_in_a[item], first_in_b[item])
        for item in common
        if counts[item] == min_count
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs with increasing second index, by patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
