"""Top-N selection, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `standing`.

    Spark plans this filter as a group limit before the shuffle, so even a skewed group shuffles at
    most `n` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    top_rows = df.withColumn("standing", row_number).filter(F.col("standing") <= n)
    return top_rows.withColumn("standing", F.col("standing").cast("long"))


def top_n_with_rank(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows, with a 1-based `standing` and the result's row count in `places`."""
    window = Window.orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("standing", F.row_number().over(window).cast("long"))
        .withColumn("places", F.count("*").over(unbounded_window))
    )
