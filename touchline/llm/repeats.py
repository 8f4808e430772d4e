"""Exact substring deduplication with a distributed suffix array.

A *window* is any `min_length` consecutive bytes of a document. Its *anchor* is its minimizer: the
position of the shorter substring with the smallest hash, so identical windows have identical
anchors. Windows that share an anchor form a *segment* of less than twice the window length.

1. Shuffle segments as hashes, without their bytes. Drop those with a unique anchor, which cannot
   contain a repeat, and deduplicate the rest by two 64-bit hashes.
2. Fetch bytes only for the remaining segments. Sort them by anchor and by the suffix starting at
   the anchor, which gives a sparse suffix array partitioned into independent buckets.
3. Scan each bucket for its maximal repeats (see `suffix_array`).
4. Join the repeats back to every occurrence of their segments.

A bucket with more than `bucket_rows` distinct segments is too large for a single scan. Its windows
are exploded and aggregated across the cluster instead, which finds the same repeated bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import spans
from touchline.llm.batches import split_text_batches, to_utf8_buffer, rebatch_by_group
from touchline.llm.corpus import DOC_KEY_DDL, doc_key, checkpoint_rows
from touchline.llm.hashing import RollingHash
from touchline.llm.suffix_array import Repeat, find_maximal_repeats
from touchline.operators.joins import lookup

MIN_LENGTH = 200
BUCKET_ROWS = 20_000

_SEGMENT_KEYS = ["anchor", "digest"]
_PIECE_COLUMNS = ["anchor", "digest", "piece", "offset", "length"]
_WINDOWS_PER_CHUNK = 1 << 16

Pieces = Iterator[tuple[int, int, int, int]]


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least `min_length` bytes.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans as half-open
    offsets into the UTF-8 text, and the `kept` bytes, which are binary because a span can split a
    character. All occurrences are removed, including overlapping ones within a document, and none
    crosses a document boundary. Null text is treated as empty, duplicate rows count as repeats, and
    null ids are allowed.
    """
    pieces = _find_occurrences(documents, min_length, bucket_rows, _iter_merged_pieces)
    merged_spans = checkpoint_rows(
        spans.merge_spans(pieces.select("doc", "start", "stop"))
    )
    with_spans = spans.attach(_cast_text_to_binary(documents), merged_spans)
    size = F.octet_length("text")
    retained_parts = F.transform(
        spans.gaps(F.col("spans"), size),
        lambda gap: F.substring("text", gap.start + 1, gap.length).cast("string"),
    )
    return with_spans.select(
        "doc.doc_id",
        size.cast("long").alias("n_bytes"),
        F.col("spans").alias("removed"),
        F.array_join(retained_parts, "").cast("binary").alias("kept"),
    )


def find_repeat_groups(
    documents: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return the repeats that `remove_repeats` removes, as `group_id`, `doc_id`, `start`, `length`.

    A group holds all occurrences of one substring of at least `min_length` bytes. Pieces from
    adjacent anchors are merged as long as they have the same occurrences. A passage therefore forms
    one group, unless a long part of it also occurs elsewhere, which yields overlapping groups.
    """
    pieces = checkpoint_rows(
        _find_occurrences(documents, min_length, bucket_rows, _iter_all_pieces)
    )
    piece_keys = ["anchor", "piece"]
    first_occurrences = pieces.groupBy(piece_keys).agg(
        F.min(F.struct("doc", "start", "stop")).alias("first")
    )
    # Pieces can be merged only if their occurrences have the same relative offsets.
    position_hash = F.xxhash64("doc", F.col("start") - F.col("first.start")).cast(
        "decimal(38, 0)"
    )
    layout_hash = F.sum(position_hash).alias("layout")
    layouts = (
        lookup(pieces, first_occurrences, piece_keys)
        .groupBy(*piece_keys, "first")
        .agg(layout_hash)
    )

    window_spec = Window.partitionBy("layout").orderBy("first")
    prev_max_stop = F.max("first.stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_group = F.coalesce(F.col("first.start") > prev_max_stop, F.lit(True))
    group_start = F.max(F.when(F.col("opens"), F.col("first.start"))).over(window_spec)
    groups = layouts.withColumn("opens", is_new_group).select(
        *piece_keys,
        F.xxhash64("layout", group_start).alias("group_id"),
        F.col("first.start").alias("origin"),
    )
    return (
        lookup(pieces, groups, piece_keys)
        .groupBy("group_id", "doc", F.col("start") - F.col("origin"))
        .agg(
            F.min("start").alias("start"),
            (F.max("stop") - F.min("start")).alias("length"),
        )
        .select("group_id", "doc.doc_id", "start", "length")
    )


def _cast_text_to_binary(documents: DataFrame) -> DataFrame:
    return documents.select(
        doc_key(), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )


def _find_occurrences(
    documents: DataFrame,
    min_length: int,
    bucket_rows: int,
    pieces_of: Callable[[Iterable[Repeat]], Pieces],
) -> DataFrame:
    """Return `doc`, `start` and `stop` for every occurrence of each (`anchor`, `piece`)."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = _cast_text_to_binary(documents)
    segments = checkpoint_rows(
        texts.mapInArrow(
            partial(_split_into_segments, window=min_length),
            f"{DOC_KEY_DDL}, start int, lead int, size int, anchor long, digest long",
        )
    )
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    segments = checkpoint_rows(lookup(segments, shared_anchors, "anchor", "left_semi"))

    distinct = _deduplicate_segments(segments, texts)
    is_oversized = F.col("bucket_size") > bucket_rows
    suffix_array = (
        distinct.filter(~is_oversized)
        .select(*_SEGMENT_KEYS, "repeated", "left", "suffix")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "suffix")
    )
    scanned = suffix_array.mapInArrow(
        partial(_scan_anchor_buckets, min_length=min_length, pieces_of=pieces_of),
        "anchor long, digest long, piece long, offset long, length long",
    )
    pieces = checkpoint_rows(
        scanned.unionByName(
            _find_repeated_windows(distinct.filter(is_oversized), min_length)
        )
    )

    start = F.col("start") + F.col("offset")
    return lookup(segments, pieces, _SEGMENT_KEYS).select(
        "anchor",
        "piece",
        "doc",
        start.cast("int").alias("start"),
        (start + F.col("length")).cast("int").alias("stop"),
    )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate segments and fetch their bytes, split at the anchor into `left` and `suffix`."""
    distinct = segments.groupBy(_SEGMENT_KEYS).agg(
        (F.count("*") > 1).alias("repeated"),
        F.min(F.struct("doc", "start", "lead", "size")).alias("first"),
    )
    bucket_sizes = distinct.groupBy("anchor").agg(F.count("first").alias("bucket_size"))
    position_cols = ["first.start", "first.lead", "first.size"]
    segment_struct = F.struct(*_SEGMENT_KEYS, "repeated", "bucket_size", *position_cols)
    by_document = lookup(distinct, bucket_sizes, "anchor").groupBy("first.doc")
    by_document = by_document.agg(F.collect_list(segment_struct).alias("wanted"))

    def slice_segment(offset: Column, length: Column) -> Column:
        return F.substring("text", F.col("start") + offset + 1, length)

    anchor_offset = F.col("lead")
    return checkpoint_rows(
        texts.join(by_document, "doc")
        .select("text", F.inline("wanted"))
        .select(
            *_SEGMENT_KEYS,
            "repeated",
            "bucket_size",
            slice_segment(F.lit(0), anchor_offset).alias("left"),
            slice_segment(anchor_offset, F.col("size") - anchor_offset).alias("suffix"),
        )
    )


def _find_repeated_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return a piece for each window that occurs more than once in `segments`."""
    content = segments.withColumn("content", F.concat("left", "suffix"))
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("content") - window))
    window_hash = F.xxhash64(F.substring("content", F.col("offset") + 1, window))
    windows = content.withColumn("offset", offset).withColumn("piece", window_hash)
    counts = windows.groupBy("anchor", "piece").agg(
        F.sum(F.col("repeated").cast("int") + 1).alias("at_least")
    )
    duplicates = lookup(
        windows, counts.filter("at_least > 1"), ["anchor", "piece"], "left_semi"
    )
    return duplicates.withColumn("length", F.lit(window)).select(_PIECE_COLUMNS)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_width = -(-window // 3)
    for batch in split_text_batches(batches):
        data, offsets = to_utf8_buffer(batch["text"])
        chunk_start, segments = 0, []
        while chunk_start + window <= len(data):
            chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + 2 * window]
            hashes = RollingHash(chunk)
            anchors = _find_minimizers(
                hashes.of(slice(-anchor_width), slice(anchor_width, None)),
                window - anchor_width + 1,
            )

            # Split segments where the anchor changes and at document boundaries.
            doc_bounds = np.concatenate([offsets, offsets - window + 1]) - chunk_start
            is_boundary = np.diff(anchors, prepend=-1, append=-1) != 0
            is_boundary[doc_bounds[(doc_bounds >= 0) & (doc_bounds < len(anchors))]] = (
                True
            )
            boundaries = np.flatnonzero(is_boundary)
            boundaries = boundaries[
                : np.searchsorted(boundaries, _WINDOWS_PER_CHUNK) + 1
            ]
            starts = boundaries[:-1]
            stops = boundaries[1:] + window - 1

            rows = np.searchsorted(offsets, starts + chunk_start, side="right") - 1
            within_doc = stops + chunk_start <= offsets[rows + 1]
            starts = starts[within_doc]
            stops = stops[within_doc]
            rows = rows[within_doc]
            anchor_starts = anchors[starts]
            sizes = stops - starts
            keys = hashes.of(anchor_starts, anchor_starts + anchor_width), hashes.of(
                starts, stops
            ) + sizes.view(np.uint64)
            positions = (
                rows,
                starts + chunk_start - offsets[rows],
                anchor_starts - starts,
                sizes,
            )
            segments.append([*positions, *(key.view(np.int64) for key in keys)])
            chunk_start += boundaries[-1]
        if segments:
            rows, *positions, anchor, digest = np.hstack(segments)
            columns = [batch["doc"].take(rows), *np.int32(positions), anchor, digest]
            yield pa.record_batch(
                columns, names=["doc", "start", "lead", "size", *_SEGMENT_KEYS]
            )


def _find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    keys = hashes & np.uint64(0xFFFFFFFF_00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.view(np.int64) & 0xFFFFFFFF


def _scan_anchor_buckets(
    batches: Iterator[pa.RecordBatch],
    min_length: int,
    pieces_of: Callable[[Iterable[Repeat]], Pieces],
) -> Iterator[pa.RecordBatch]:
    for batch, buckets in rebatch_by_group(batches, "anchor"):
        suffixes = batch["suffix"].to_pylist()
        repeated = batch["repeated"].to_pylist()
        reversed_prefixes = [prefix[::-1] for prefix in batch["left"].to_pylist()]
        pieces = []
        for bucket in buckets:
            repeats = find_maximal_repeats(
                suffixes[bucket],
                reversed_prefixes[bucket],
                repeated[bucket],
                min_length,
            )
            for member, piece, left_length, length in pieces_of(repeats):
                row = bucket.start + member
                pieces.append(
                    (row, piece, len(reversed_prefixes[row]) - left_length, length)
                )
        if pieces:
            rows, *columns = np.array(pieces).T
            key_columns = [batch[name].take(rows) for name in _SEGMENT_KEYS]
            yield pa.record_batch([*key_columns, *columns], names=_PIECE_COLUMNS)


def _iter_all_pieces(repeats: Iterable[Repeat]) -> Pieces:
    """Yield (member, piece, left_length, length) for every member of every repeat."""
    for piece, (left_length, length, members) in enumerate(repeats):
        yield from ((member, piece, left_length, length) for member in members)


def _iter_merged_pieces(repeats: Iterable[Repeat]) -> Pieces:
    """Yield one piece per member: the union of its repeats, which all overlap at the anchor."""
    max_left, max_right = {}, {}
    for left_length, length, members in repeats:
        for member in members:
            max_left[member] = max(max_left.get(member, 0), left_length)
            max_right[member] = max(max_right.get(member, 0), length - left_length)
    return (
        (member, 0, left_length, left_length + max_right[member])
        for member, left_length in max_left.items()
    )
