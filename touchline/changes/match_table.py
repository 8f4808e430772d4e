"""The stored match table that updates are merged into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.changes.updates import (
    VERSION_COLUMNS,
    snapshot_to_updates,
    get_invalid_updates,
    winning,
)
from touchline.sources.commits import CommitFolder, UpsertTable


class MatchTable:
    """A file-backed table with one row per match and atomic merges.

    Deleted matches are kept as tombstones so that an older, late-arriving upsert cannot restore
    them. Merges are therefore idempotent and independent of update order and batching.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = UpsertTable(spark, f"{path}/matches", ["match_id"])
        self.quarantine = CommitFolder(spark, f"{path}/quarantine")

    def start(self, matches: DataFrame) -> None:
        """Write the latest snapshot row of each match as commit 0, unless the table exists."""
        if self.rows.bases.newest() is None:
            self.rows.replace(snapshot_to_updates(matches), 0)

    def merge(
        self, updates: DataFrame, commit_number: int | None = None, label: str = "merge"
    ) -> None:
        """Upsert updates that are newer than the stored version, and quarantine invalid ones.

        Only changed matches are written. `commit_number` defaults to the next in sequence.
        """
        if commit_number is None:
            latest_commit = self.rows.changes.newest()
            commit_number = latest_commit.number + 1 if latest_commit else 1
        existing_rows = self.rows.read(before=commit_number, only=updates).filter(
            "changed_at IS NOT NULL"
        )
        version = F.struct(*VERSION_COLUMNS)
        newer_updates = (
            winning(updates)
            .join(
                existing_rows.select("match_id", version.alias("stored")),
                "match_id",
                "left",
            )
            .filter(F.col("stored").isNull() | (version > F.col("stored")))
            .select(*existing_rows.columns)
        )
        self.quarantine.write(get_invalid_updates(updates), commit_number, label)
        self.rows.upsert(newer_updates, commit_number, label)

    def read(self) -> DataFrame:
        """Return the non-deleted matches. `last_update_id` is null for those never updated."""
        return self.rows.read().filter(~F.col("deleted")).drop("changed_at", "deleted")

    def read_quarantine(self) -> DataFrame:
        """Return the distinct quarantined updates with their rejection reasons."""
        return self.quarantine.read_all().distinct()
