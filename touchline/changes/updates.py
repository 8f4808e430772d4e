"""Validation and deduplication of match updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.versions import get_latest_records
from touchline.schemas import MATCH_COLUMNS

# A match's updates are ordered by event time, never by arrival time.
VERSION_COLUMNS = ("changed_at", "last_update_id")


def _rejection_reason() -> Column:
    is_valid_type = F.coalesce(
        F.col("change_type").isin("upsert", "delete"), F.lit(False)
    )
    return (
        F.when(F.col("match_id").isNull(), "missing_match_id")
        .when(F.col("changed_at").isNull(), "missing_changed_at")
        .when(~is_valid_type, "bad_change_type")
    )


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return invalid updates with all their original columns and the rejection `reason`."""
    return updates.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return valid updates as match rows with `last_update_id`, `changed_at` and `deleted`."""
    return updates.filter(_rejection_reason().isNull()).select(
        *MATCH_COLUMNS,
        F.col("update_id").alias("last_update_id"),
        "changed_at",
        (F.col("change_type") == "delete").alias("deleted"),
    )


def winning(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each match."""
    return get_latest_records(get_valid_updates(updates), ["match_id"], VERSION_COLUMNS)


def snapshot_to_updates(matches: DataFrame) -> DataFrame:
    """Convert the latest snapshot row of each match to the `get_valid_updates` schema.

    The version columns are null, so these rows sort before all other updates.
    """
    return get_latest_records(matches, ["match_id"]).select(
        *MATCH_COLUMNS,
        F.lit(None).cast("long").alias("last_update_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(False).alias("deleted"),
    )
