"""Team ratings from men's matches, adjusted for opponent strength.

Matches are first aggregated per team pair. Ratings are then propagated along those pairs with joins
and aggregations, so neither the set of teams nor one team's opponents must fit on a single node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models.sides import (
    filter_valid_team_pairs,
    unpivot_sides,
    weighted_count,
    weighted_sum,
    filter_complete_scores,
)
from touchline.models.staging import stage_weighted_matches
from touchline.operators.iteration import iterate
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 8
_MAX_ITERATIONS = 5000


def _aggregate_pairs_with_self_loops(sides: DataFrame) -> DataFrame:
    """Aggregate sides by `team_name` and `opponent`, and add a self-loop for each team.

    The self-loop holds the team's totals and supplies its previous rating in each iteration.
    """
    margin = F.col("goals_for") - F.col("goals_against")
    return (
        sides.groupingSets(
            [["team_name", "opponent"], ["team_name"]], "team_name", "opponent"
        )
        .agg(
            F.sum("copies").alias("matches_played"),
            weighted_count(F.col("won")).alias("wins"),
            weighted_count(F.col("lost")).alias("losses"),
            weighted_sum(margin).alias("goal_difference"),
        )
        .withColumns(
            {
                "is_self": F.isnull("opponent"),
                "opponent": F.coalesce("opponent", "team_name"),
            }
        )
    )


def _self_loop_value(column: str) -> Column:
    return F.max(F.when(F.col("is_self"), F.col(column)))


def compute_win_rank(
    matches: DataFrame,
    tournaments: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.0009,
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, with each `score` accurate to `tolerance`.

    Unbeaten teams (dangling nodes) distribute their score evenly, which scales all scores equally.
    It is therefore enough to solve `x = 1 + damping * inflow(x)` and normalise at the end, with no
    global sum per iteration.
    """
    sides = unpivot_sides(
        filter_valid_team_pairs(stage_weighted_matches(matches, tournaments))
    )
    teams, edges = _build_indexed_graph(sides)
    score = 1 + damping * F.sum(F.col("share") * F.col("score"))
    previous_score = F.max(F.when(F.col("team") == F.col("loser"), F.col("score")))
    agg_exprs = [score.alias("score"), (score - previous_score).alias("change")]

    def update_scores(state: DataFrame) -> DataFrame:
        # A shuffle hash join avoids sorting the edges or broadcasting all scores in each iteration.
        loser_scores = state.selectExpr("team AS loser", "score").hint("shuffle_hash")
        return lookup(edges, loser_scores, "loser").groupBy("team").agg(*agg_exprs)

    initial_state = teams.select("team", F.lit(1 / (1 - damping)).alias("score"))
    # If every change lies in [a, b], every score lies between 1 - b and 1 - a times its true value.
    low, high = F.min("change"), F.max("change")
    state = iterate(
        initial_state,
        update_scores,
        high - low > tolerance * (1 - high),
        _CHECKPOINT_INTERVAL,
        _MAX_ITERATIONS,
    )
    normalised_score = F.col("score") / state.agg(F.sum("score")).scalar()
    return teams.join(state, "team").select(
        "team_name", "wins", normalised_score.alias("score")
    )


def _build_indexed_graph(sides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return teams with a numeric `team` ID, and edges weighted by `share` of the `loser`'s score.

    Names and totals stay in the teams table, so iterations shuffle only IDs and scores. Each team
    also has a zero-weight self-loop, which keeps it in every iteration.
    """
    pairs = materialize(
        _aggregate_pairs_with_self_loops(sides)
        .filter("is_self OR wins > 0")
        .select("team_name", "opponent", "is_self", "wins", "losses")
    )
    totals = pairs.filter("is_self").select("team_name", "wins", "losses")
    teams = materialize(totals.withColumn("team", F.monotonically_increasing_id()))
    losers = teams.selectExpr("team_name AS opponent", "team AS loser", "losses")
    wins = pairs.filter("NOT is_self").select("team_name", "opponent", "wins")
    wins = lookup(
        lookup(wins, teams.select("team_name", "team"), "team_name"), losers, "opponent"
    )
    edges = wins.selectExpr("team", "loser", "wins / losses AS share")
    edges = materialize(
        edges.union(teams.selectExpr("team", "team AS loser", "0D AS share"))
    )
    # Spark would filter a nullable `team` in all steps but the last, and shuffle the edges twice.
    return teams, edges.fillna(0, "team")


def compute_adjusted_margins(
    matches: DataFrame,
    tournaments: DataFrame,
    prior_matches: int = 5,
    tolerance: float = 0.0009,
) -> DataFrame:
    """Rate each team by its goal difference per match plus the mean rating of its opponents.

    Every team is given `prior_matches` draws against an average team, which shrinks small-sample
    ratings towards 0. The equations are solved by Jacobi iteration with momentum, until the
    returned ratings satisfy each one within `tolerance`.
    """
    sides = unpivot_sides(
        filter_valid_team_pairs(
            filter_complete_scores(stage_weighted_matches(matches, tournaments))
        )
    )
    pairs = materialize(_aggregate_pairs_with_self_loops(sides).drop("wins", "losses"))
    # The iteration converges for any schedule, since step_size < 1 + momentum.
    step_size, momentum = 1.35, 0.45
    opponent_sum = F.sum(
        F.when(~F.col("is_self"), F.col("matches_played") * F.col("proposed"))
    )
    rating = _self_loop_value("proposed")
    residual = (_self_loop_value("goal_difference") + opponent_sum) / (
        _self_loop_value("matches_played") + prior_matches
    ) - rating
    agg_exprs = [
        _self_loop_value("matches_played").alias("matches_played"),
        _self_loop_value("goal_difference").alias("goal_difference"),
        rating.alias("rating"),
        residual.alias("residual"),
        (
            rating
            + step_size * residual
            + momentum * (rating - _self_loop_value("rating"))
        ).alias("proposed"),
    ]

    def update_ratings(state: DataFrame) -> DataFrame:
        opponent_ratings = state.selectExpr(
            "team_name AS opponent", "rating", "proposed"
        )
        return (
            lookup(pairs, opponent_ratings, "opponent")
            .groupBy("team_name")
            .agg(*agg_exprs)
        )

    initial_state = pairs.filter("is_self").selectExpr(
        "team_name", "0D AS rating", "0D AS proposed"
    )
    not_converged = F.max(F.abs("residual")) > tolerance
    state = iterate(
        initial_state,
        update_ratings,
        not_converged,
        _CHECKPOINT_INTERVAL,
        _MAX_ITERATIONS,
    )
    return state.drop("residual", "proposed")
