"""Detect benchmark contamination in training documents using spaced seeds for approximate matching.

A seed is a hash of the words at a mask's 1 positions, so substitutions at the 0 positions do not
affect it. Document seeds are joined to benchmark seeds, and each hit is verified by comparing the
surrounding words. Nearly all corpus seeds have no match, so a size-bounded Bloom filter drops them
before the shuffle. The filter has no false negatives, so its size affects only performance.

Benchmark items generated from the same template share seeds, and a document containing that
template would be compared with every one of them. These hot (`crowded`) seeds are instead widened,
on both sides of the join, to every combination of words that counts as an overlap. This bounds the
join fan-out per hit without changing the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import matrix_to_lists, strings, split_text_batches
from touchline.llm.corpus import doc_key, join_texts, pack_rows, checkpoint_rows
from touchline.llm.hashing import mix64, odd_constants, pattern_hashes, word_hashes
from touchline.operators.joins import lookup

# The Bloom filter uses one 64-bit word per seed, up to this limit (32 MiB). Each seed sets four
# bits in a single word.
_MAX_FILTER_WORDS = 1 << 22
_BIT_SHIFTS = (40, 46, 52, 58)
# A seed is a hot key if it occurs in more than this many distinct contexts in the benchmark.
_CROWD = 256
_HIT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: `window` consecutive words match, with at most `substitutions` mismatches.

    The `masks` must be lossless: for any placement of the substitutions, some mask must fit in the
    window with all its 1s on unchanged words. This guarantees that no overlap is missed. Lossy
    masks raise a ValueError.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if self.reach + self.window > 63:
            raise ValueError("the window is too long for masks this short")
        if max(map(len, self.masks)) > self.window:
            raise ValueError("a mask is longer than the window")
        placements = [
            {start + pos for pos in positions}
            for positions in self.places
            for start in range(self.window - positions[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with words {changed} changed"
                )

    @property
    def places(self) -> list[list[int]]:
        """The positions of the 1s in each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(positions[-1] for positions in self.places)

    def widenings(self, positions: list[int]) -> np.ndarray:
        """Return a context mask for each word set that contains the seed and can be an overlap."""
        position_sets = set()
        for length in (*range(self.window - self.substitutions), self.window):
            n_gaps = (
                min(self.substitutions, length - len(positions))
                if length == self.window
                else 0
            )
            for offset in range(length - positions[-1]):
                span = frozenset(range(-offset, length - offset))
                position_sets.update(
                    map(
                        span.difference,
                        combinations(span.difference(positions), n_gaps),
                    )
                )
        context_offsets = range(-self.reach, self.window)
        return np.array(
            [
                [pos in selected for pos in context_offsets]
                for selected in position_sets
            ],
            bool,
        )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and match details for each row of `documents`.

    The details are the minimum overlapping `item_id`, the number of verified seed hits `n_hits`,
    and the zero-based `first_word` and `last_word` those hits cover. Matching ignores case and
    punctuation. An item shorter than the required number of matching words must occur in full, and
    an item shorter than every mask is ignored. Null and empty texts never match. Duplicate items
    count once, items with a null `item_id` still count, and duplicate documents each get the same
    details.
    """
    overlaps = _find_overlaps(documents, benchmark, tolerance)
    return (
        documents.select(doc_key())
        .join(overlaps, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("n_hits").isNotNull().alias("contaminated"),
            "item_id",
            F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
            "first_word",
            "last_word",
        )
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    contaminated = checkpoint_rows(
        _find_overlaps(documents, benchmark, tolerance).select("doc")
    )
    return join_texts(pack_rows(documents), contaminated, "left_anti").select("row.*")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, tolerance: OverlapConfig
) -> DataFrame:
    """Return one row per `doc` with at least one verified hit."""
    benchmark_seeds = base_seeds = _build_benchmark_seeds(benchmark, tolerance)
    crowded = _build_bloom_filter(
        base_seeds.groupBy("seed").count().filter(F.col("count") > _CROWD)
    )
    if crowded.any():
        benchmark_seeds = _build_benchmark_seeds(benchmark, tolerance, crowded)
    bloom = _build_bloom_filter(base_seeds.union(benchmark_seeds))
    texts = documents.select(doc_key(), "text")
    training_seeds = _extract_seeds(
        texts, tolerance, padding=1, crowded=crowded, bloom=bloom
    )

    hits = lookup(training_seeds, benchmark_seeds, "seed")
    verified = hits.filter(_max_matching_words(tolerance) >= F.col("needed"))
    return verified.groupBy("doc").agg(
        F.min("item_id").alias("item_id"),
        F.count_distinct("first_word", "last_word").alias("n_hits"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )


def _build_benchmark_seeds(
    benchmark: DataFrame, tolerance: OverlapConfig, crowded: np.ndarray | None = None
) -> DataFrame:
    """Return the distinct benchmark seeds and contexts, with the number of matches `needed`."""
    min_matches = F.least("n_words", F.lit(tolerance.window - tolerance.substitutions))
    return checkpoint_rows(
        _extract_seeds(
            benchmark.select("item_id", "text"), tolerance, padding=0, crowded=crowded
        )
        .groupBy(
            "seed", F.col("context").alias("item_context"), min_matches.alias("needed")
        )
        .agg(F.min("item_id").alias("item_id"))
    )


def _max_matching_words(tolerance: OverlapConfig) -> Column:
    """Count aligned word matches between document and item in the best window containing a hit."""
    max_shift = tolerance.window - 1 - (F.col("last_word") - F.col("first_word"))

    def max_window_matches(bits: Column) -> Column:
        starts = range(tolerance.reach + 1)
        window_mask = (1 << tolerance.window) - 1
        counts = [
            F.bit_count(F.shiftright(bits, start).bitwiseAND(window_mask))
            for start in starts
        ]
        return F.array_max(F.slice(F.array(*counts), 1, max_shift.cast("int") + 1))

    matches = F.zip_with("context", "item_context", lambda x, y: (x == y).cast("long"))
    return F.aggregate(
        matches,
        F.lit(0).cast("long"),
        lambda acc, bit: acc * 2 + bit,
        max_window_matches,
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    size = min(1 << seeds.count().bit_length(), _MAX_FILTER_WORDS)
    bits = F.expr(
        " | ".join(f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BIT_SHIFTS)
    )
    words = (
        seeds.groupBy(F.col("seed").bitwiseAND(size - 1)).agg(F.bit_or(bits)).toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray | None) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    if bloom is not None:
        for shift in _BIT_SHIFTS:
            matched = np.flatnonzero(
                bloom[seeds & (len(bloom) - 1)] >> (seeds >> shift & 63) & 1 == 1
            )
            indices, seeds = indices[matched], seeds[matched]
    return indices


def _extract_seeds(
    texts: DataFrame,
    tolerance: OverlapConfig,
    padding: int,
    crowded: np.ndarray | None,
    bloom: np.ndarray | None = None,
) -> DataFrame:
    """Extract the seeds of each `text` that pass `bloom`, with context, keyed by the first column.

    Context positions outside the text are filled with `padding`. The two sides of the join must use
    different padding values, or missing words would compare equal. Seeds that pass the `crowded`
    filter are widened.
    """
    key_field = texts.schema.fields[0]
    return texts.mapInArrow(
        partial(
            _hash_seeds,
            tolerance=tolerance,
            padding=padding,
            crowded=crowded,
            bloom=bloom,
        ),
        f"{key_field.name} {key_field.dataType.simpleString()}, first_word long, last_word long, n_words long,"
        " seed long, context array<int>",
    )


def _hash_seeds(
    batches: Iterator[pa.RecordBatch],
    tolerance: OverlapConfig,
    padding: int,
    crowded: np.ndarray | None,
    bloom: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-tolerance.reach, tolerance.window)
    widenings = [tolerance.widenings(positions) for positions in tolerance.places]
    for batch in split_text_batches(batches):
        words, offsets = word_hashes(strings(batch["text"]))
        for family, (positions, widened_masks) in enumerate(
            zip(tolerance.places, widenings)
        ):
            seeds = pattern_hashes(words, positions, family).view(np.int64)
            for starts, rows in _locate_seeds(
                _probe_bloom_filter(seeds, bloom), offsets, positions[-1]
            ):
                indices = starts[:, None] + context_offsets
                in_bounds = (indices >= offsets[rows, None]) & (
                    indices < offsets[rows + 1, None]
                )
                context = np.where(
                    in_bounds,
                    words.take(indices, mode="clip").astype(np.int32),
                    padding,
                )
                hits = pa.record_batch(
                    {
                        batch.schema.names[0]: batch.column(0).take(rows),
                        "first_word": starts - offsets[rows],
                        "last_word": starts - offsets[rows] + positions[-1],
                        "n_words": np.diff(offsets)[rows],
                    }
                )
                keys = seeds[starts]
                if crowded is not None and len(
                    hot_idx := _probe_bloom_filter(keys, crowded)
                ):
                    yield _widen_seeds(
                        hits.take(hot_idx),
                        context[hot_idx],
                        widened_masks,
                        padding,
                        bloom,
                    )
                    cold_idx = np.delete(np.arange(len(keys)), hot_idx)
                    hits = hits.take(cold_idx)
                    keys = keys[cold_idx]
                    context = context[cold_idx]
                yield _attach_seed_and_context(hits, keys, context)


def _locate_seeds(
    starts: np.ndarray, offsets: np.ndarray, last_position: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start positions and row indices for seeds that lie within a single text."""
    rows = np.searchsorted(offsets, starts, side="right") - 1
    within_text = np.flatnonzero(starts + last_position < offsets[rows + 1])
    for batch_start in range(0, len(within_text), _HIT_BATCH_SIZE):
        indices = within_text[batch_start : batch_start + _HIT_BATCH_SIZE]
        yield starts[indices], rows[indices]


def _widen_seeds(
    hits: pa.RecordBatch,
    context: np.ndarray,
    widened_masks: np.ndarray,
    padding: int,
    bloom: np.ndarray | None,
) -> pa.RecordBatch:
    """Expand each hit into the widened seeds that pass `bloom`, masking out other context words."""
    weighted = context.astype(np.uint64) * odd_constants(context.shape[1])
    seeds = mix64(weighted @ widened_masks.T).view(np.int64).ravel()
    candidate_idx = _probe_bloom_filter(seeds, bloom)
    rows, mask_idx = np.divmod(candidate_idx, len(widened_masks))
    masked = np.where(widened_masks[mask_idx], context[rows], padding)
    return _attach_seed_and_context(hits.take(rows), seeds[candidate_idx], masked)


def _attach_seed_and_context(
    hits: pa.RecordBatch, seeds: np.ndarray, context: np.ndarray
) -> pa.RecordBatch:
    with_seed = hits.append_column("seed", pa.array(seeds))
    return with_seed.append_column("context", matrix_to_lists(context))
