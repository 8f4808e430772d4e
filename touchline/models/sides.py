"""Unpivot matches into one row per side and aggregate team results.

A matches DataFrame may include a `copies` weight: the number of identical rows each row represents.
A negative weight retracts a match. If the column is absent, every row has a weight of 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.teams import AWAY_WIN, DRAW, HOME_WIN

RECORD_COLUMNS = (
    "matches_played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
)


def ensure_copies_column(matches: DataFrame) -> DataFrame:
    """Add the `copies` column with a default of 1 if it is missing."""
    return (
        matches
        if "copies" in matches.columns
        else matches.withColumn("copies", F.lit(1))
    )


def value_for_side(home_value: Column, away_value: Column) -> Column:
    """Select the home or away value for each row produced by `unpivot_sides`."""
    return F.when(F.col("is_home"), home_value).otherwise(away_value)


def own(suffix: str) -> Column:
    """Select the row's own team's value from `home_<suffix>` or `away_<suffix>`."""
    return value_for_side(F.col(f"home_{suffix}"), F.col(f"away_{suffix}"))


def opponent_column(suffix: str) -> Column:
    """Select the opponent's value from `home_<suffix>` or `away_<suffix>`."""
    return value_for_side(F.col(f"away_{suffix}"), F.col(f"home_{suffix}"))


def unpivot_sides(matches: DataFrame, named_by: str = "team_canonical") -> DataFrame:
    """Unpivot each match into two rows, one per team, in a single scan.

    `won`, `drew` and `lost` are derived from `result` rather than the scores, because a shoot-out
    can decide a tied match. All three are false if `result` is null or unrecognized.
    """
    is_home_win, is_draw, is_away_win = (
        F.col("result").eqNullSafe(r) for r in (HOME_WIN, DRAW, AWAY_WIN)
    )
    team_matches = ensure_copies_column(matches).withColumn(
        "is_home", F.explode(F.lit([True, False]))
    )
    return team_matches.withColumns(
        {
            "team_name": own(named_by),
            "opponent": opponent_column(named_by),
            "goals_for": own("team_score"),
            "goals_against": opponent_column("team_score"),
            "won": value_for_side(is_home_win, is_away_win),
            "drew": is_draw,
            "lost": value_for_side(is_away_win, is_home_win),
        }
    )


def filter_valid_team_pairs(matches: DataFrame) -> DataFrame:
    """Keep matches whose canonical team names are both non-null and different."""
    return matches.filter(F.col("home_team_canonical") != F.col("away_team_canonical"))


def filter_complete_scores(matches: DataFrame) -> DataFrame:
    """Keep matches where both scores are non-null."""
    return matches.filter("home_team_score IS NOT NULL AND away_team_score IS NOT NULL")


def weighted_count(condition: Column) -> Column:
    """Count the rows matching `condition`, weighted by `copies`."""
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def weighted_sum(value: Column) -> Column:
    """Sum `value` weighted by `copies`. The result is null if all values are null."""
    return F.sum(value * F.col("copies"))


def record_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute `RECORD_COLUMNS` from `unpivot_sides` rows."""
    return [
        F.sum("copies").alias("matches_played"),
        weighted_count(F.col("won")).alias("wins"),
        weighted_count(F.col("drew")).alias("draws"),
        weighted_count(F.col("lost")).alias("losses"),
        weighted_sum(F.col("goals_for")).alias("goals_for"),
        weighted_sum(F.col("goals_against")).alias("goals_against"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def with_goal_difference(team_stats: DataFrame) -> DataFrame:
    """Add `goal_difference` from the goal totals, so a match with one null score still counts."""
    return team_stats.withColumn(
        "goal_difference", F.col("goals_for") - F.col("goals_against")
    )
