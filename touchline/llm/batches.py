"""Helpers for processing Arrow batches in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Array operations use tens of bytes per byte of text, and are fastest when they fit in CPU cache.
MAX_BATCH_BYTES = 1 << 18


def slice_by_size(
    sizes: pa.Array, target_size: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of rows whose sizes sum to roughly `target_size`. Rows are never split."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_sizes // target_size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the total byte size of `column` in each one."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch[column])):
            yield batch[row_slice]


def strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows sorted by `keys` on group boundaries, yielding each batch and its group slices.

    For millions of small groups, this is much cheaper than one UDF call per group.
    """

    def find_group_starts(batch: pa.RecordBatch) -> list[int]:
        key_columns = [batch[key].to_numpy() for key in keys]
        key_changed = np.any(
            [column[1:] != column[:-1] for column in key_columns], axis=0
        )
        return [0, *(np.flatnonzero(key_changed) + 1).tolist()]

    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_group_starts(batch)
        if len(starts) > 1:
            yield batch[: starts[-1]], [
                slice(start, stop) for start, stop in pairwise(starts)
            ]
        pending = batch[starts[-1] :]
    if pending:
        yield pending, [slice(0, len(pending))]
