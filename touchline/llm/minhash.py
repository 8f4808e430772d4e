"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity."""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from touchline.llm.hashing import mix64, odd_constants, pattern_hashes, word_hashes

# Sets of bands are stored as a bitmask in a single long.
MAX_BANDS = 63

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding of a `bands` x `rows` MinHash signature. Sets collide if a full band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> "Banding":
        """Return the most selective banding that achieves `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, MAX_BANDS) + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at {threshold}"
        )

    def chance(self, similarity: float) -> float:
        """Return the collision probability of two sets with the given Jaccard similarity."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per set. Different bands never share a hash."""
        hashes32 = (ngrams >> 32).astype(np.uint32)
        permutations = odd_constants(self.bands * self.rows).astype(np.uint32)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes32 * factor, offsets[:-1])
                for factor in permutations
            ]
        )
        weighted = (minhashes.T + np.uint64(1)) * odd_constants(
            len(permutations), family=1
        )
        return mix64(weighted.reshape(-1, self.bands, self.rows).sum(axis=2)).view(
            np.int64
        )


def ngram_hashes(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram and the offsets delimiting each text's hashes.

    A text with fewer than `n` words yields a single n-gram of all its words. If it has no words,
    the raw text is hashed instead.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    padding = np.maximum(n - counts, 0)
    pad_values = np.zeros(len(texts), np.uint64)
    for i in np.flatnonzero(counts == 0):
        pad_values[i] = xxhash.xxh3_64_intdigest(texts[i].encode())
    words = np.insert(
        words, np.repeat(offsets[1:], padding), np.repeat(pad_values, padding)
    )
    cross_boundary_indices = np.cumsum(counts + padding)[:-1, None] - np.arange(1, n)
    ngrams = np.delete(pattern_hashes(words, range(n)), cross_boundary_indices.ravel())
    return ngrams, np.cumsum([0, *(counts + padding - n + 1)])


def pairwise_jaccard(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the sets indexed by `left` and by `right`.

    Intersection sizes are computed by multiplying incidence matrices over the shared elements.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    equals_next = np.append(np.diff(elements[order]) == 0, False)
    equals_previous = np.roll(equals_next, 1)
    is_shared = equals_next | equals_previous
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    for offset in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        start, stop = np.searchsorted(columns, [offset, offset + _COLUMN_BATCH_SIZE])
        incidence = np.zeros((len(sets), columns[stop - 1] - offset + 1), np.float32)
        incidence[set_indices[start:stop], columns[start:stop] - offset] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
