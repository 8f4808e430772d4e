"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup

_DIGEST_LENGTH = 64


def filter_fuzzy_match_candidates(
    df: DataFrame, blocking_keys: Sequence[str], column: str
) -> DataFrame:
    """Prefilter distinct rows to those that may be within one edit of another in the same block.

    Keeps every true match, but may include false positives. One edit leaves either the first or the
    second half of the shorter string intact. Filtering on that takes four keys per row, and lets
    most rows skip the larger expansion in `explode_edit_keys`.
    """
    half_hashes = []
    for shorter_length in (F.length(column), F.length(column) - 1):
        midpoint = F.shiftright(shorter_length, 1)
        half_hashes.append(
            F.xxhash64(*blocking_keys, 2 * shorter_length, F.left(column, midpoint))
        )
        half_hashes.append(
            F.xxhash64(
                *blocking_keys,
                2 * shorter_length + 1,
                F.right(column, shorter_length - midpoint)
            )
        )
    keyed = df.withColumn("_half", F.explode(F.array(*half_hashes)))
    shared_keys = keyed.groupBy("_half").count().filter(F.col("count") > 1)
    return lookup(keyed, shared_keys, "_half", "left_semi").drop("_half").distinct()


def explode_edit_keys(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one row per `edit_key` of the string in `column`.

    Two strings share a key exactly when they are equal or differ by one inserted, deleted or
    replaced code point. A key combines a position with the string, with the code point at that
    position either deleted or kept, so all strings sharing a key are within one edit of each other.
    Long keys are hashed, which keeps the shuffle size linear in the string length.
    """
    text = F.col(column)
    position = F.shiftright("_variant", 1)
    num_deleted = F.col("_variant").bitwiseAND(1)
    variant = F.concat(
        F.left(text, position), F.substr(text, position + num_deleted + 1)
    )
    compact_variant = F.when(
        F.length(text) - num_deleted < _DIGEST_LENGTH, variant
    ).otherwise(F.sha2(variant, 256))
    return (
        df.withColumn("_variant", F.explode(F.sequence(F.lit(0), 2 * F.length(text))))
        .withColumn("edit_key", F.concat_ws(":", position, compact_variant))
        .drop("_variant")
    )
