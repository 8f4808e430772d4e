"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import top_n_per_group


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = ("key_id",)
) -> DataFrame:
    """Return the latest row by `version_cols` for each non-null key. Ties must be exact duplicates.

    Each task shuffles one row per key, regardless of how many versions or duplicates it holds.
    """
    latest_first = [F.desc(column) for column in version_cols]
    return top_n_per_group(filter_not_null(df, *keys), keys, latest_first, 1).drop(
        "standing"
    )
