"""Apply match updates to the team mart incrementally, or preview their impact."""

from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.changes.match_table import MatchTable
from touchline.changes.updates import snapshot_to_updates, winning
from touchline.models.sides import (
    RECORD_COLUMNS,
    record_aggregates,
    unpivot_sides,
    weighted_count,
    weighted_sum,
    with_goal_difference,
)
from touchline.models.staging import conform_matches, in_scope
from touchline.operators.joins import union_all
from touchline.sources.commits import Commit, UpsertTable

# Non-null score count for each goal total. When the count drops to zero, the total reverts to null.
_SCORE_COUNT_COLUMNS = {"goals_for": "known_for", "goals_against": "known_against"}


class IncrementalTeamMart:
    """An incrementally maintained team mart and its source match table, stored under one path.

    Each batch is first merged into the match table. The mart then retracts the superseded versions
    and adds the new ones. It reads from the committed changes, so if a run fails between the two
    steps, the next run completes the update.
    """

    def __init__(self, path: str, tournaments: DataFrame):
        self.tournaments = tournaments
        self.matches = MatchTable(tournaments.sparkSession, path)
        self.teams = UpsertTable(
            tournaments.sparkSession, f"{path}/team_performance", ["team_name"]
        )

    def start(self, matches: DataFrame) -> None:
        """Initialise the match table and the mart from a snapshot, unless they already exist."""
        self.matches.start(matches)
        if self.teams.bases.newest() is None:
            self.teams.replace(self._counters(self.matches.rows.read(before=1)), 0)

    def applied_batches(self) -> set[str]:
        """Return the names of the batches that have been merged."""
        return {commit.label for commit in self.matches.rows.changes.commits()}

    def apply(self, batch_name: str, updates: DataFrame) -> None:
        """Apply a named batch. Replayed updates are a no-op, even under a different batch name."""
        self.matches.merge(updates, label=batch_name)
        last_applied = (self.teams.changes.newest() or self.teams.bases.newest()).number
        match_commits = self.matches.rows.changes.commits()
        for commit in sorted(
            takewhile(lambda commit: commit.number > last_applied, match_commits)
        ):
            self._catch_up(commit)

    def apply_by_month(self, updates: DataFrame) -> None:
        """Apply one batch for each calendar month in which updates were received."""
        month = F.substring(F.col("received_at").cast("string"), 1, len("yyyy-MM"))
        for (year_month,) in sorted(updates.select(month).distinct().collect()):
            start = F.lit(year_month).cast("timestamp_ntz")
            end = start + F.expr("INTERVAL 1 MONTH")
            received_at = F.col("received_at")
            self.apply(
                year_month, updates.filter((received_at >= start) & (received_at < end))
            )

    def read(self) -> DataFrame:
        """Return the mart, equivalent to a full rebuild from the stored matches."""
        totals = {
            goals_col: F.when(F.col(count_col) > 0, F.col(goals_col))
            for goals_col, count_col in _SCORE_COUNT_COLUMNS.items()
        }
        team_stats = self.teams.read().filter("matches_played > 0").withColumns(totals)
        return with_goal_difference(team_stats.select("team_name", *RECORD_COLUMNS))

    def _catch_up(self, commit: Commit) -> None:
        new_rows = self.matches.rows.read_change(commit)
        old_rows = self.matches.rows.read(before=commit.number, only=new_rows)
        delta_rows = new_rows.withColumn("copies", F.lit(1)).unionByName(
            old_rows.withColumn("copies", F.lit(-1))
        )
        self.teams.add(self._counters(delta_rows), commit.number)

    def _counters(self, matches: DataFrame) -> DataFrame:
        non_null_counts = [
            weighted_count(F.col(goals_col).isNotNull()).alias(count_col)
            for goals_col, count_col in _SCORE_COUNT_COLUMNS.items()
        ]
        scoped_matches = conform_matches(
            in_scope(matches.filter(~F.col("deleted")), self.tournaments)
        )
        return (
            unpivot_sides(scoped_matches)
            .groupBy("team_name")
            .agg(*record_aggregates(), *non_null_counts)
        )


def build_change_report(
    matches: DataFrame, match_updates: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return metric deltas for each team the updates would change, without writing anything."""
    latest_updates = winning(match_updates)
    updated_ids = latest_updates.select("match_id", F.lit(True).alias("touched"))
    snapshot = snapshot_to_updates(matches).join(updated_ids, "match_id", "left")
    flagged_versions = [
        snapshot.selectExpr("*", "true AS before", "touched IS NULL AS after"),
        latest_updates.filter(~F.col("deleted")).selectExpr(
            "*", "false AS before", "true AS after"
        ),
    ]
    delta_rows = union_all(flagged_versions).withColumn(
        "copies", F.expr("int(after) - int(before)")
    )

    change_kind = F.when(~F.bool_or("before"), "added").when(
        ~F.bool_or("after"), "removed"
    )
    deltas = {
        "matches_delta": F.sum("copies"),
        "wins_delta": weighted_count(F.col("won")),
        "goals_for_delta": weighted_sum(F.zeroifnull("goals_for")),
        "goals_against_delta": weighted_sum(F.zeroifnull("goals_against")),
    }
    return (
        unpivot_sides(conform_matches(in_scope(delta_rows, tournaments)))
        .groupBy("team_name")
        .agg(
            change_kind.otherwise("changed").alias("change_kind"),
            *[delta.alias(name) for name, delta in deltas.items()],
        )
        .filter(" OR ".join(f"{name} != 0" for name in deltas))
    )
