"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    Spark broadcasts `lookup_df` if it is small enough, and otherwise splits the skewed partitions
    of `df`. However, it only splits when both sides come directly from a shuffle and nothing
    downstream depends on the join's partitioning. That excludes the common case where `lookup_df`
    or the result is grouped by the join key, so the partitioning of both is hidden from the
    planner.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return hide_partitioning(
        df.join(hide_partitioning(lookup_df, join_keys[0]), join_keys, how),
        join_keys[0],
    )


def hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Hide the partitioning by `key` from the planner without changing any rows."""
    return df.withColumn(key, F.expr(f"greatest({key}, {key})"))


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key occurs in `other`, once each regardless of how often it occurs."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_semi").select(
        *df.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
