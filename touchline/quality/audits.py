"""Cross-table consistency audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.teams import AWAY_WIN, HOME_WIN, canonical_team
from touchline.models.current import get_credited_goals, latest_matches
from touchline.models.marts import count_match_copies, aggregate_scorer_totals
from touchline.models.staging import MENS_RULES, stage_weighted_matches
from touchline.operators.joins import lookup, union_all
from touchline.operators.versions import get_latest_records, filter_not_null


def reconcile_row_counts(
    matches: DataFrame, goals: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Count the raw and output rows of matches and goals by staging outcome (`fate`).

    Staging joins silently drop orphans and fan out on duplicate ids. This report shows both.
    """
    in_scope_count = F.count_if(F.expr(MENS_RULES.in_scope)).alias("copies")
    editions = tournaments.groupBy("tournament_id").agg(in_scope_count)
    staged = lookup(
        matches.select("match_id", "tournament_id"), editions, "tournament_id", "left"
    )
    match_copies = staged.groupBy("match_id").agg(
        F.zeroifnull(F.sum("copies")).alias("copies")
    )

    own_goal = F.col("own_goal")
    goal_outcome = (
        F.when(own_goal == 0, "kept")
        .when(own_goal == 1, "own_goal")
        .otherwise("bad_flag")
    )
    return union_all(
        [
            _count_staging_outcomes(
                "matches", matches, editions, "tournament_id", F.lit("kept")
            ),
            _count_staging_outcomes(
                "goals", goals, match_copies, "match_id", goal_outcome
            ),
        ]
    )


def _count_staging_outcomes(
    table: str,
    df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    staged_outcome: Column,
) -> DataFrame:
    copies, outcome = F.col("copies"), F.col("fate")
    raw_counts = df.groupBy(join_key, staged_outcome.alias("fate")).agg(
        F.count("*").alias("raw_rows")
    )
    drop_reason = F.when(copies.isNull(), "orphan").when(copies == 0, "out_of_scope")
    output_rows = F.when(outcome == "kept", copies * F.col("raw_rows")).otherwise(0)
    return (
        raw_counts.join(parent_df, join_key, "left")
        .withColumn("fate", drop_reason.otherwise(outcome))
        .groupBy(F.lit(table).alias("table_name"), "fate")
        .agg(
            F.sum("raw_rows").alias("raw_rows"), F.sum(output_rows).alias("output_rows")
        )
    )


def find_score_mismatches(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Return matches whose goal counts differ from the score, or that have unassigned goals."""
    current_matches = latest_matches(matches)
    side = F.col("side")
    goal_counts = (
        get_credited_goals(goals, current_matches)
        .groupBy("match_id")
        .agg(
            F.count_if(side == "home").alias("home_goals"),
            F.count_if(side == "away").alias("away_goals"),
            F.count_if(side.isNull()).alias("unassigned_goals"),
        )
    )
    is_consistent = (
        F.col("home_team_score").eqNullSafe(F.col("home_goals"))
        & F.col("away_team_score").eqNullSafe(F.col("away_goals"))
        & (F.col("unassigned_goals") == 0)
    )
    return (
        current_matches.select("match_id", "home_team_score", "away_team_score")
        .join(goal_counts, "match_id", "left")
        .fillna(0, subset=goal_counts.columns[1:])
        .filter(~is_consistent)
    )


def audit_winners(tournaments: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each edition's declared winner with its final's winner, given exactly one final."""
    result = F.col("result")
    final_count = F.count("*")
    winner = F.when(result == HOME_WIN, F.col("home_team_canonical"))
    winner = winner.when(result == AWAY_WIN, F.col("away_team_canonical"))
    final_winners = (
        latest_matches(matches)
        .filter(F.col("stage_name") == "final")
        .groupBy("tournament_id")
        .agg(
            final_count.alias("finals"),
            F.when(final_count == 1, F.max(winner)).alias("final_winner"),
        )
    )
    is_same = F.col("declared_winner") == F.col("final_winner")
    status = (
        F.when(F.col("finals") == 0, "no_final")
        .when(is_same, "agrees")
        .when(~is_same, "differs")
    )
    return (
        get_latest_records(tournaments, ["tournament_id"])
        .select("tournament_id", canonical_team("winner").alias("declared_winner"))
        .join(final_winners, "tournament_id", "left")
        .fillna({"finals": 0})
        .withColumn("status", status.otherwise("unknown"))
    )


def find_split_scorers(
    goals: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return players whose goals are split across multiple names or teams in the scorer mart.

    `goals_elsewhere` is the player's total minus the goals in their highest-scoring row.
    """
    totals = aggregate_scorer_totals(
        goals, count_match_copies(stage_weighted_matches(matches, tournaments))
    )
    return (
        filter_not_null(totals, "player_id")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("scorer_rows"),
            F.sum("goals_scored").alias("goals_scored"),
            (F.sum("goals_scored") - F.max("goals_scored")).alias("goals_elsewhere"),
        )
        .filter(F.col("scorer_rows") > 1)
    )
