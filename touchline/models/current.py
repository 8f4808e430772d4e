"""The latest version of each record, for analyses that need deduplicated matches and goals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.teams import canonical_team
from touchline.models.staging import conform_matches, in_scope
from touchline.operators.joins import lookup
from touchline.operators.versions import get_latest_records


def latest_matches(matches: DataFrame) -> DataFrame:
    """Return the latest record of every match, with a parsed date and canonical team names."""
    return conform_matches(get_latest_records(matches, ["match_id"]).drop("key_id"))


def current_matches(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return the latest match records, filtered to men's tournaments.

    An updated record can move a match into or out of scope.
    """
    return conform_matches(
        in_scope(get_latest_records(matches, ["match_id"]).drop("key_id"), tournaments)
    )


def scored_goals(
    goals: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return the latest goal records for current matches, excluding own goals.

    Adds the match's `tournament_id` and `match_date`, and the scorer's canonical `team_name`.
    """
    non_own_goals = get_latest_records(goals, ["goal_id"]).filter(
        F.col("own_goal") == 0
    )
    match_details = current_matches(matches, tournaments).select(
        "match_id", "tournament_id", "match_date"
    )
    team_name = canonical_team("player_team_name")
    return lookup(non_own_goals, match_details, "match_id").withColumn(
        "team_name", team_name
    )


def get_credited_goals(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Join the latest goal records to `matches` and add the `side` credited with each goal.

    `side` is the scorer's side, or the opposing side for an own goal. It is null if the scorer's
    team did not play in the match or the own-goal flag is null or invalid.
    """
    scorer_team_id = F.col("player_team_id")
    own_goal = F.col("own_goal")
    is_home_scorer = F.when(scorer_team_id == F.col("home_team_id"), True).when(
        scorer_team_id == F.col("away_team_id"), False
    )
    is_home_goal = F.when(own_goal == 0, is_home_scorer).when(
        own_goal == 1, ~is_home_scorer
    )
    side = F.when(is_home_goal, "home").when(~is_home_goal, "away")
    return lookup(
        get_latest_records(goals, ["goal_id"]), matches, "match_id"
    ).withColumn("side", side)
