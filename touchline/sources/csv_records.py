"""Parallel record parsing for CSV files of any size, including multiline values.

A task that reads a block from the middle of a file cannot know whether it starts inside quotes. It
parses the block speculatively from both initial quote states until they converge, usually at the
first quote. A few boundary rows per block are then used to resolve the actual state and reassemble
records that span blocks. No other text is shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from touchline.functions.csv_text import ends_in_quotes, split_fields
from touchline.sources.files import decode_file_uri, literal
from touchline.sources.scratch import materialize

RECORDS_PER_CHUNK = 1000

# Fail the read if a quote is still open after this many bytes, before a task runs out of memory.
MAX_QUOTED_BYTES = 32 << 20

_BYTES = pa.binary()
_BLOCK_KEY_FIELDS = {
    "path": pa.string(),
    "block": pa.int64(),
    "starts_quoted": pa.bool_(),
}
# Each row is either a chunk of `records` (valid for both initial quote states if `starts_quoted` is
# null) or the block's boundary data for one initial quote state.
_BLOCK_PARSE_SCHEMA = pa.schema(
    _BLOCK_KEY_FIELDS
    | {"records": pa.list_(_BYTES), "head": _BYTES, "first": _BYTES, "tail": _BYTES}
    | {"overflows": pa.bool_(), "inner_records": pa.int64()}
)
# The `records` at a block's boundaries. The last row of each file also holds file-level metadata.
_RESOLVED_BLOCK_SCHEMA = pa.schema(
    _BLOCK_KEY_FIELDS
    | {"records": pa.list_(_BYTES), "header": _BYTES, "unclosed": pa.bool_()}
    | {"file_records": pa.int64()}
)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each `line` of a file or folder, with its file `path` and `block` offset."""
    return reader.text(literal(path), lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def assemble_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse `read_lines` output into file metadata and chunks of `records`, excluding headers.

    The metadata has one row per file: its `path`, its `header` (null if all lines are empty), and
    whether its last record is `unclosed`. Each file has at least one chunk, which may be empty.
    Exactly one chunk per file has a non-null `file_records`, the file's total record count.
    """
    line = F.col("line")
    flagged_df = lines_df.select(
        "path",
        "block",
        line.cast("binary"),
        ends_in_quotes(line).alias("opens"),
        ends_in_quotes(line, starts_in_quotes=True).alias("stays_open"),
    )
    parsed_df = materialize(
        flagged_df.mapInArrow(_parse_blocks, from_arrow_schema(_BLOCK_PARSE_SCHEMA))
    )
    is_boundary = F.col("overflows").isNotNull()
    boundaries_df = parsed_df.where(is_boundary).drop("records").repartition("path")
    resolved_df = materialize(
        boundaries_df.sortWithinPartitions("path", "block").mapInArrow(
            _resolve_block_boundaries, from_arrow_schema(_RESOLVED_BLOCK_SCHEMA)
        )
    )

    # Safe to broadcast: at most one row per input split, and Spark already holds the split list.
    quoted_blocks_df = F.broadcast(
        resolved_df.where("starts_quoted").selectExpr("path", "block", "1 AS quoted")
    )
    is_valid_parse = F.coalesce(
        F.col("starts_quoted") == F.col("quoted").isNotNull(), F.lit(True)
    )
    inner_chunks_df = (
        parsed_df.where(~is_boundary)
        .join(quoted_blocks_df, ["path", "block"], "left")
        .where(is_valid_parse)
    )
    chunk_columns = [
        decode_file_uri("path").alias("path"),
        F.col("records").cast("array<string>"),
    ]
    files_df = resolved_df.where(F.col("file_records").isNotNull()).select(
        decode_file_uri("path").alias("path"),
        split_fields(F.col("header").cast("string")).alias("header"),
        "unclosed",
    )
    boundary_chunks_df = resolved_df.select(*chunk_columns, "file_records")
    return files_df, inner_chunks_df.select(*chunk_columns).unionByName(
        boundary_chunks_df, allowMissingColumns=True
    )


class _BlockParseState:
    """Parser state for one block, assuming one initial quote state.

    `head` is the end of a record from an earlier block, and `tail` is the start of an incomplete
    record. The `first` complete record is also buffered, as it may be the file's header. All other
    records are emitted and counted in `inner_records`.
    """

    def __init__(self, starts_quoted: bool):
        self.starts_quoted = starts_quoted
        self.overflows = False
        self.head = self.first = None
        self.tail = b"" if starts_quoted else None
        self.inner_records = 0

    @property
    def state(self) -> tuple:
        """The state that fully determines how subsequent lines are parsed."""
        return (
            self.tail,
            self.first is None,
            self.overflows,
            self.starts_quoted and not self.head,
        )

    def take(self, lines: pa.RecordBatch) -> pa.Array:
        """Consume a batch of lines and return the inner records it completes."""
        line_bytes = lines["line"].cast(_BYTES)
        if self.overflows:
            return line_bytes[:0]
        record_ends = (
            np.flatnonzero(~_compute_quote_states(lines, self.tail is not None)) + 1
        )
        if self.tail is not None:
            line_bytes = pa.concat_arrays([pa.array([self.tail]), line_bytes])
            record_ends = record_ends + 1
        offsets = np.int32([0, *record_ends.tolist(), len(line_bytes)])
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, line_bytes), b"\n")
        records, self.tail = joined[:-1], (
            joined[-1].as_py() if offsets[-2] < len(line_bytes) else None
        )
        if len(self.tail or b"") > MAX_QUOTED_BYTES:
            self.overflows, self.tail = True, None

        if len(records) and self.starts_quoted and self.head is None:
            self.head, records = records[0].as_py(), records[1:]
        records = pc.if_else(
            pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
        )
        records = records.filter(pc.greater(pc.binary_length(records), 0))
        if len(records) and self.first is None:
            self.first, records = records[0].as_py(), records[1:]
        self.inner_records += len(records)
        return records


def _compute_quote_states(lines: pa.RecordBatch, starts_quoted: bool) -> np.ndarray:
    """Return whether a quote is open after each line. A line sets, toggles or keeps that state."""
    opens, stays_open = (
        np.append(starts_quoted, lines[name].to_numpy(zero_copy_only=False))
        for name in ("opens", "stays_open")
    )
    toggles = np.cumsum(opens)
    toggles_before_reset = np.maximum.accumulate(
        np.where(opens == stays_open, toggles - opens, 0)
    )
    return (toggles - toggles_before_reset)[1:] % 2 == 1


def _split_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]) for key in ("path", "block")
        ]
        block_starts = (
            np.flatnonzero(pc.or_(*key_changes).to_numpy(zero_copy_only=False)) + 1
        )
        for start, stop in pairwise([0, *block_starts.tolist(), len(batch)]):
            yield {key: batch[key][start].as_py() for key in ("path", "block")}, batch[
                start:stop
            ]


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_key, block_batches in groupby(_split_by_block(batches), itemgetter(0)):
        parsers = (
            [_BlockParseState(False), _BlockParseState(True)]
            if block_key["block"]
            else [_BlockParseState(False)]
        )
        for _, batch in block_batches:
            for start in range(0, len(batch), RECORDS_PER_CHUNK):
                has_converged = parsers[0].state == parsers[-1].state
                lines = batch[start : start + RECORDS_PER_CHUNK]
                records_by_state = {
                    parser.starts_quoted: parser.take(lines) for parser in parsers
                }
                for starts_quoted, records in (
                    {None: records_by_state[False]}
                    if has_converged
                    else records_by_state
                ).items():
                    row = pa.RecordBatch.from_pylist(
                        [block_key | {"starts_quoted": starts_quoted}],
                        _BLOCK_PARSE_SCHEMA,
                    )
                    chunk = pa.ListArray.from_arrays([0, len(records)], records)
                    yield row.set_column(
                        _BLOCK_PARSE_SCHEMA.get_field_index("records"), "records", chunk
                    )
        yield pa.RecordBatch.from_pylist(
            [block_key | vars(parser) for parser in parsers], _BLOCK_PARSE_SCHEMA
        )


def _resolve_block_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    boundaries = (boundary for batch in batches for boundary in batch.to_pylist())
    for path, file_boundaries in groupby(boundaries, itemgetter("path")):
        header, record_count = None, 0
        for block, next_block in pairwise(
            chain(_resolve_file_blocks(path, file_boundaries), [None])
        ):
            if block["records"] and header is None:
                header = block["records"].pop(0)
            record_count += block["inner_records"] + len(block["records"])
            if next_block is None:
                block |= {"header": header, "file_records": record_count}
            yield pa.RecordBatch.from_pylist([block], _RESOLVED_BLOCK_SCHEMA)


def _resolve_file_blocks(path: str, boundaries: Iterable[dict]) -> Iterator[dict]:
    """Yield the correct parse of each block in order, with its reassembled boundary `records`."""
    partial_record = None
    for _, candidates in groupby(boundaries, itemgetter("block")):
        block = next(
            candidate
            for candidate in candidates
            if candidate["starts_quoted"] == (partial_record is not None)
        )
        records = []
        if block["head"] is not None:
            records, partial_record = [
                (partial_record + block["head"]).removesuffix(b"\r")
            ], None
        if block["first"] is not None:
            records.append(block["first"])
        if block["tail"] is not None:
            partial_record = (partial_record or b"") + block["tail"]
        if block["overflows"] or len(partial_record or b"") > MAX_QUOTED_BYTES:
            raise ValueError(
                f"a quote in {path} is not closed within {MAX_QUOTED_BYTES} bytes"
            )
        yield block | {"records": records, "unclosed": False}
    if partial_record is not None:
        yield {
            "path": path,
            "records": [partial_record],
            "inner_records": 0,
            "unclosed": True,
        }
