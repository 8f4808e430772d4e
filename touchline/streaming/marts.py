"""Streaming jobs that incrementally update the marts and the match table.

Each micro-batch is joined and aggregated as a batch query. A streaming aggregation would disable
adaptive query execution, so one task would join all rows of a skewed tournament or match key.
Static tables and totals are sorted by key, so a batch reads only the relevant key ranges.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.changes.match_table import MatchTable
from touchline.models import marts
from touchline.models.sides import with_goal_difference
from touchline.models.staging import stage_weighted_matches
from touchline.operators.pruning import build_key_range_filter
from touchline.sources.commits import CommitFolder, UpsertTable
from touchline.sources.scratch import materialize
from touchline.streaming.job import StreamJob


class TeamPerformanceStream(StreamJob):
    """Maintains the team mart from a match stream. Each batch writes only the teams that played."""

    def __init__(self, spark: SparkSession, folder: str, tournaments: DataFrame):
        super().__init__(spark, folder)
        self.tournaments = materialize(tournaments.orderBy("tournament_id"))
        self.teams = UpsertTable(spark, f"{folder}/teams", ["team_name"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        tournaments = self.tournaments.filter(
            build_key_range_filter(batch_df, ["tournament_id"])
        )
        team_stats = marts.team_performance(
            stage_weighted_matches(batch_df, tournaments)
        )
        self.teams.add(team_stats.drop("goal_difference"), batch_id)

    def read(self) -> DataFrame:
        return with_goal_difference(self.teams.read())


class TopScorersStream(StreamJob):
    """Maintains the top scorers mart from a goal stream.

    Every scorer's total is stored. Totals only increase, so the new leaders are always among the
    previous leaders and the scorers in the current batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        matches: DataFrame,
        tournaments: DataFrame,
    ):
        super().__init__(spark, folder)
        match_counts = marts.count_match_copies(
            stage_weighted_matches(matches, tournaments)
        )
        self.matches = materialize(match_counts.orderBy("match_id"))
        self.totals = UpsertTable(spark, f"{folder}/totals", marts.SCORER_KEY_COLUMNS)
        self.leaders = CommitFolder(spark, f"{folder}/leaders")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        matches = self.matches.filter(build_key_range_filter(batch_df, ["match_id"]))
        candidates = _get_top_scorers(
            self.totals.add(marts.aggregate_scorer_totals(batch_df, matches), batch_id)
        )
        if self.leaders.newest(before=batch_id):
            combined = candidates.unionByName(self.leaders.read_newest(before=batch_id))
            candidates = (
                combined.groupBy(*marts.SCORER_KEY_COLUMNS)
                .max("goals_scored")
                .toDF(*combined.columns)
            )
        self.leaders.write(_get_top_scorers(candidates), batch_id)

    def read(self) -> DataFrame:
        return _get_top_scorers(self.leaders.read_newest())


def _get_top_scorers(scorers: DataFrame) -> DataFrame:
    return marts.sort_for_display(marts.SCORERS_MART, scorers).limit(
        marts.TOP_SCORERS_LIMIT
    )


class MatchUpdateStream(StreamJob):
    """Initializes the match table from its export and merges updates that may be out of order."""

    def __init__(self, spark: SparkSession, folder: str, matches: DataFrame):
        super().__init__(spark, folder)
        self.table = MatchTable(spark, folder)
        self.table.start(matches)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id + 1)

    def read(self) -> DataFrame:
        return self.table.read()
