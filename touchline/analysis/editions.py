"""Standings and summary metrics for men's tournament editions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import decade
from touchline.functions.teams import AWAY_WIN, DRAW, HOME_WIN
from touchline.models.current import current_matches
from touchline.models.sides import (
    unpivot_sides,
    sum_columns,
    weighted_count,
    weighted_sum,
)
from touchline.models.staging import (
    conform_matches,
    stage_tournaments,
    stage_weighted_matches,
)
from touchline.operators import running

ROUND_ROBIN_STAGES = ("group stage", "second group stage", "final round", "league")


def group_standings(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Rank teams in each group and league by points, goal difference and then goals scored.

    A win gives three points and a draw one. Teams tied on all three criteria share a `standing`.
    """
    group_keys = ["tournament_id", "stage_name", "group_name"]
    group_matches = current_matches(matches, tournaments).filter(
        F.col("stage_name").isin(*ROUND_ROBIN_STAGES)
    )
    team_totals = (
        unpivot_sides(group_matches)
        .filter(F.col("team_name").isNotNull())
        .groupBy(*group_keys, "team_name")
        .agg(
            F.count("*").alias("matches_played"),
            (3 * F.count_if("won") + F.count_if("drew")).alias("points"),
            F.zeroifnull(F.sum("goals_for")).alias("goals_for"),
            F.zeroifnull(F.sum("goals_against")).alias("goals_against"),
        )
    )
    goal_difference = F.col("goals_for") - F.col("goals_against")
    order_by = [F.desc("points"), goal_difference.desc(), F.desc("goals_for")]
    standing = running.rank("points", "goals_for", "goals_against")
    return running.over(team_totals, group_keys, order_by, standing=standing)


def edition_summary(tournaments: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarise each edition's matches, teams, goals, extra time and shoot-outs.

    Editions with no matches yet are included.
    """
    is_home = F.col("is_home")
    match_goals = F.when(is_home, F.col("goals_for") + F.col("goals_against"))
    # Group by team first to count teams in the same pass. Count each match on its home row only.
    per_team = (
        unpivot_sides(conform_matches(matches))
        .groupBy("tournament_id", "team_name")
        .agg(
            F.count_if(is_home).alias("matches"),
            F.sum("goals_for").alias("goals"),
            F.count_if(is_home & (F.col("extra_time") == 1)).alias(
                "extra_time_matches"
            ),
            F.count_if(is_home & (F.col("penalty_shootout") == 1)).alias("shootouts"),
            F.sum(match_goals).alias("scored_goals"),
            F.count(match_goals).alias("scored_matches"),
            F.max(F.col("goals_for") - F.col("goals_against")).alias("margin"),
        )
    )
    metrics = per_team.groupBy("tournament_id").agg(
        *sum_columns("matches"),
        F.count("team_name").alias("teams"),
        *sum_columns("goals", "extra_time_matches", "shootouts"),
        F.try_divide(F.sum("scored_goals"), F.sum("scored_matches")).alias(
            "goals_per_match"
        ),
        F.max("margin").alias("biggest_margin"),
    )
    editions = (
        stage_tournaments(tournaments).select("tournament_id").dropna().distinct()
    )
    count_columns = ["matches", "teams", "goals", "extra_time_matches", "shootouts"]
    return editions.join(metrics, "tournament_id", "left").fillna(
        0, subset=count_columns
    )


def scoring_cube(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Aggregate outcomes and goals by decade and stage, with all subtotals.

    `grain` distinguishes subtotal rows from rows whose dimension values are null.
    """
    result = F.col("result")
    goals = F.col("home_team_score") + F.col("away_team_score")
    # Pre-aggregate because the cube expands each input row into four grouping sets.
    pre_aggregated = (
        stage_weighted_matches(matches, tournaments, with_year=True)
        .groupBy(decade(F.col("year")).alias("decade"), "stage_name")
        .agg(
            F.sum("copies").alias("matches"),
            weighted_count(result == HOME_WIN).alias("home_wins"),
            weighted_count(result == DRAW).alias("draws"),
            weighted_count(result == AWAY_WIN).alias("away_wins"),
            weighted_count(F.col("penalty_shootout") == 1).alias("shootouts"),
            weighted_sum(goals).alias("goals"),
            weighted_count(goals.isNotNull()).alias("scored_matches"),
        )
    )
    grains = F.lit(["decade_stage", "decade", "stage", "total"])
    cube = pre_aggregated.cube("decade", "stage_name").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        *sum_columns("matches", "home_wins", "draws", "away_wins", "shootouts"),
        F.try_divide(F.sum("goals"), F.sum("scored_matches")).alias("goals_per_match"),
    )
    return cube.select("grain", *cube.drop("grain").columns)
