"""Bitmap-based membership flags that avoid shuffling a wide table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import union_all
from touchline.sources.scratch import materialize_with_metric

# Bitmaps above this total size use a shuffle join instead of a broadcast.
MAX_BROADCAST_BYTES = 64 << 20

_BITMAP_BITS = 32_768
# A join copies the bitmap for every row, so Spark's bitmaps are split into small chunks.
_CHUNK_BYTES = 64
_CHUNK_BITS = 8 * _CHUNK_BYTES


def with_membership_flags(
    rows: DataFrame, id_col: str, *scope_cols: str, **subsets: DataFrame
) -> DataFrame:
    """Add a boolean column for each of `subsets`, true if it contains the row's `id_col` value.

    Subsets are encoded as one bit per ID, so IDs should form long consecutive runs, like those of
    `monotonically_increasing_id`, and must not be negative or null. If IDs restart for each file or
    other group, `scope_cols` names the columns that identify the group.
    """
    bit_position = F.col(id_col) % _BITMAP_BITS
    bucket = F.expr(f"{id_col} div {_BITMAP_BITS}").alias("_bitmap")
    positions = union_all(
        subset.select(*scope_cols, bucket, bit_position.alias(name))
        for name, subset in subsets.items()
    )
    bitmaps = positions.groupBy(*scope_cols, "_bitmap").agg(
        *[F.bitmap_construct_agg(name).alias(name) for name in subsets]
    )
    chunk_offsets = F.sequence(F.lit(0), F.lit(_BITMAP_BITS - 1), F.lit(_CHUNK_BITS))
    all_chunks = bitmaps.withColumn("_start", F.explode(chunk_offsets)).selectExpr(
        *scope_cols,
        f"(_bitmap * {_BITMAP_BITS} + _start) div {_CHUNK_BITS} AS _piece",
        *[
            f"substring({name}, int(_start div 8) + 1, {_CHUNK_BYTES}) {name}"
            for name in subsets
        ],
    )
    non_empty = all_chunks.filter(
        " OR ".join(f"bitmap_count({name}) > 0" for name in subsets)
    )
    chunks, chunk_count = materialize_with_metric(non_empty, F.count("*"))
    can_broadcast = chunk_count * len(subsets) * _CHUNK_BYTES <= MAX_BROADCAST_BYTES
    return (
        rows.withColumn("_piece", F.expr(f"{id_col} div {_CHUNK_BITS}"))
        .join(
            chunks.hint("broadcast" if can_broadcast else "shuffle_hash"),
            [*scope_cols, "_piece"],
            "left",
        )
        .withColumns({name: _is_bit_set(name, id_col) for name in subsets})
        .drop("_piece")
    )


def _is_bit_set(chunk_col: str, id_col: str) -> Column:
    byte = f"substring({chunk_col}, int({id_col} % {_CHUNK_BITS} div 8) + 1, 1)"
    return F.expr(f"getbit(int(conv(hex({byte}), 16, 10)), int({id_col} % 8)) <=> 1")
