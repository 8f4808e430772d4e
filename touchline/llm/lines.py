"""Line-level deduplication: remove blocks of lines that a document shares with an earlier one.

A seed is the shortest run of lines, starting or ending at a given line, that is long enough to be
removed. A long line is a seed by itself, and every qualifying block is covered by its seeds.

Each seed is linked only to the first document that contains it, so the number of candidate pairs
is linear rather than quadratic in the number of documents sharing a seed. Each candidate pair is
aligned by patience diff on its line hashes, and the common blocks are removed from the later
document. Alignment only finds blocks that appear in the same order in both documents, so the
remaining seeds are searched for anywhere in the earlier document.

A very long document can be in as many pairs as it has lines. It is split into overlapping sections
to bound the number of its lines that are shuffled and aligned for each pair.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import spans
from touchline.llm.corpus import DOC_KEY_DDL, doc_key, pack_rows, checkpoint_rows
from touchline.llm.patience import find_common_blocks
from touchline.operators.joins import lookup

SECTION_LINES = 512
# Consecutive sections overlap by this many lines, so a short block fits entirely in one of them.
_OVERLAP_LINES = 64
_PER_LINE_COLUMNS = ("hashes", "lengths")
_SECTION_BATCH_SIZE = 256


def remove_common_blocks(documents: DataFrame, block_chars: int = 50) -> DataFrame:
    """Remove blocks that appear in an earlier document from `text`, keeping all rows and columns.

    Documents are ordered by `doc_id`. Text is split on line feeds, and lines are compared after
    trimming spaces, tabs and carriage returns. A block found anywhere in an earlier document is
    removed if it has at least `block_chars` characters or is the full text of both. Short lines
    that match by chance are therefore kept, and adding documents never restores a removed block.

    Adds or replaces `removed_lines`, the number of lines removed. An exact duplicate ends up with
    empty text. Null and blank texts and rows with a null id are unchanged. Rows with the same id
    are not compared with each other. For a text longer than `SECTION_LINES`, each section is
    compared as if it were a separate row.
    """
    blocks = find_duplicate_blocks(documents, block_chars)
    with_spans = spans.attach(
        pack_rows(documents), checkpoint_rows(spans.merge_spans(blocks))
    )
    is_unchanged = F.size("spans") == 0
    with_lines = with_spans.withColumn(
        "lines", F.when(~is_unchanged, F.split("row.text", "\n"))
    )
    retained_lines = F.transform(
        spans.gaps(F.col("spans"), F.size("lines")),
        lambda gap: F.slice("lines", gap.start + 1, gap.length),
    )
    text = F.when(is_unchanged, F.col("row.text")).otherwise(
        F.array_join(F.flatten(retained_lines), "\n")
    )
    removed_count = spans.total_span_length(F.col("spans"))
    row = F.col("row").withField("text", text).withField("removed_lines", removed_count)
    return with_lines.select(row.alias("row")).select("row.*")


def find_duplicate_blocks(documents: DataFrame, block_chars: int = 50) -> DataFrame:
    """Return the blocks to remove as `doc`, `earlier_id` and the line range [`start`, `stop`)."""
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    hashed_docs = (
        documents.dropna(subset=["doc_id", "text"])
        .select(doc_key(), lines.alias("lines"))
        .select(
            "doc",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("lengths"),
        )
        .distinct()
    )
    sections = checkpoint_rows(_split_sections(hashed_docs))
    earlier_sections = sections.select("section", "hashes").toDF(
        "earlier", "earlier_hashes"
    )
    pairs = _find_candidate_pairs(sections, block_chars)
    joined = lookup(pairs, earlier_sections, "earlier").join(sections, "section")
    alignment_input = joined.select(
        F.struct("section.doc_id", "section.checksum").alias("doc"),
        F.col("earlier.doc_id").alias("earlier_id"),
        *("section.offset", "earlier_hashes", "hashes", "lengths"),
    )
    align = partial(_align_sections, block_chars=block_chars)
    return alignment_input.mapInArrow(
        align, f"{DOC_KEY_DDL}, earlier_id long, start int, stop int"
    )


def _split_sections(hashed_docs: DataFrame) -> DataFrame:
    """Split documents into overlapping sections, keyed by document and line `offset`."""
    max_offset = F.greatest(F.size("hashes") - _OVERLAP_LINES - 1, F.lit(0))
    offsets = F.sequence(F.lit(0), max_offset, F.lit(SECTION_LINES - _OVERLAP_LINES))

    def build_section(offset: Column) -> Column:
        key = F.col("doc").withField("offset", offset).alias("section")
        slices = [
            F.slice(name, offset + 1, SECTION_LINES).alias(name)
            for name in _PER_LINE_COLUMNS
        ]
        return F.struct(key, *slices)

    return hashed_docs.select(F.inline(F.transform(offsets, build_section)))


def _find_candidate_pairs(sections: DataFrame, block_chars: int) -> DataFrame:
    """Return the distinct (`section`, `earlier`) pairs to align."""
    schema = f"section {sections.schema['section'].dataType.simpleString()}, seeds array<long>"
    hash_seeds = partial(_hash_seeds, block_chars=block_chars)
    section_seeds = sections.filter(F.array_max("lengths") > 0).mapInArrow(
        hash_seeds, schema
    )
    seeds = section_seeds.select("section", F.explode("seeds").alias("seed"))

    seed_stats = seeds.groupBy("seed").agg(
        F.min("section").alias("earlier"), F.count("*").alias("documents")
    )
    # Avoid a broadcast join: the number of shared seeds grows with the corpus.
    shared = lookup(
        seeds, seed_stats.filter("documents > 1").hint("shuffle_hash"), "seed"
    )
    return (
        shared.filter("earlier.doc_id < section.doc_id")
        .select("section", "earlier")
        .distinct()
    )


def _find_seed_spans(lengths: list[int], block_chars: int) -> set[tuple[int, int]]:
    """Return the shortest (start, stop) spans reaching `block_chars` from and up to each line."""
    prefix_sums = [0, *accumulate(lengths)]
    seed_spans = set()
    for i in range(len(lengths)):
        seed_spans.add(
            (i, bisect_left(prefix_sums, prefix_sums[i] + block_chars, i + 1))
        )
        seed_spans.add(
            (
                bisect_right(prefix_sums, prefix_sums[i + 1] - block_chars, 0, i + 1)
                - 1,
                i + 1,
            )
        )
    return {
        (start, stop)
        for start, stop in seed_spans
        if start >= 0 and stop <= len(lengths)
    }


def _hash_seeds(
    batches: Iterator[pa.RecordBatch], block_chars: int
) -> Iterator[pa.RecordBatch]:
    def hash_section_seeds(hashes: pa.ListScalar, lengths: pa.ListScalar) -> list[int]:
        data = hashes.values.to_numpy().tobytes()
        # Add the full text as a seed so that exact duplicates match however short they are.
        seed_spans = _find_seed_spans(
            lengths.values.to_numpy().tolist(), block_chars
        ) | {(0, len(lengths))}
        return list(
            {
                xxhash.xxh64_intdigest(data[8 * a : 8 * b]) - (1 << 63)
                for a, b in seed_spans
            }
        )

    for batch in batches:
        for offset in range(0, len(batch), _SECTION_BATCH_SIZE):
            chunk = batch.slice(offset, _SECTION_BATCH_SIZE)
            seeds = pa.array(
                map(hash_section_seeds, chunk["hashes"], chunk["lengths"]),
                pa.list_(pa.int64()),
            )
            yield chunk.select(["section"]).append_column("seeds", seeds)


def _find_shared_blocks(
    earlier: list[int], later: list[int], lengths: list[int], block_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of `later` covering all blocks shared with `earlier`, aligned blocks first."""
    unmatched = set(range(len(later)))
    for _, start, count in find_common_blocks(earlier, later):
        if earlier == later or sum(lengths[start : start + count]) >= block_chars:
            unmatched.difference_update(range(start, start + count))
            yield start, start + count
    if set(earlier).isdisjoint(later[i] for i in unmatched):
        return
    # Encode each line as one character, so matching a run of lines becomes a substring search.
    line_to_char = {line: chr(code) for code, line in enumerate({*earlier, *later})}
    earlier_text, later_text = (
        "".join(map(line_to_char.get, lines)) for lines in (earlier, later)
    )
    for start, stop in sorted(_find_seed_spans(lengths, block_chars)):
        if (
            not unmatched.isdisjoint(range(start, stop))
            and later_text[start:stop] in earlier_text
        ):
            unmatched.difference_update(range(start, stop))
            yield start, stop


def _align_sections(
    batches: Iterator[pa.RecordBatch], block_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, stops = [], [], []
        offsets = batch["offset"].to_pylist()
        columns = zip(batch["earlier_hashes"], batch["hashes"], batch["lengths"])
        for row, lists in enumerate(columns):
            earlier, later, lengths = (
                values.values.to_numpy().tolist() for values in lists
            )
            for start, stop in _find_shared_blocks(
                earlier, later, lengths, block_chars
            ):
                rows.append(row)
                starts.append(offsets[row] + start)
                stops.append(offsets[row] + stop)
        pairs = batch.select(["doc", "earlier_id"]).take(pa.array(rows, pa.int32()))
        pairs = pairs.append_column("start", pa.array(starts, pa.int32()))
        yield pairs.append_column("stop", pa.array(stops, pa.int32()))
