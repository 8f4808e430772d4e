"""Pre-tournament probabilities of each entrant reaching each stage.

Qualification is modelled as order sampling: each entrant draws an exponential variable with rate
equal to its strength, and the `k` smallest draws qualify. The inclusion probability is approximately
`1 - exp(-strength * threshold)`, with the threshold chosen so that the probabilities sum to `k`
(Rosén, "Asymptotic theory for order sampling", 1997). This requires neither the tournament bracket
nor pairwise comparisons of entrants.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.forecasts.fixtures import editions, is_host
from touchline.functions.dates import parse_iso_date
from touchline.models.current import current_matches
from touchline.models.sides import own, unpivot_sides, sum_columns
from touchline.operators.iteration import iterate
from touchline.operators.joins import lookup, union_all
from touchline.sources.scratch import materialize

# Standard team count per stage. Each key except `title` names the tournament's flag for that stage.
TEAMS_PER_STAGE = {
    "round_of_16": 16,
    "second_group_stage": 8,
    "quarter_finals": 8,
    "final_round": 4,
    "semi_finals": 4,
    "final": 2,
    "title": 1,
}

# Strength is ((goals for + prior) / (goals against + prior)) ** exponent, scaled up for hosts.
# The exponent and host factor were tuned by log loss on titles won before 2021.
_PRIOR_GOALS = 12.0
_EXPONENT = 3.0
_HOST_FACTOR = 2.5


def compute_title_probabilities(
    matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return one row per men's tournament and entrant, with `strength` and `p_<stage>` columns.

    Strength uses only tournaments that ended before the year in which this one began. The
    probability is null for stages that the tournament does not have.
    """
    entrants_df = materialize(_compute_entrant_strengths(matches, tournaments))
    thresholds_df = _solve_stage_thresholds(entrants_df)

    def stage_probability(stage: str) -> Column:
        inclusion_prob = F.coalesce(
            -F.expm1(-F.col("strength") * F.col(f"by_{stage}")), F.lit(1.0)
        )
        return F.when(F.col(stage) == 1, inclusion_prob).alias(f"p_{stage}")

    output_columns = [
        "tournament_id",
        "year",
        "team_id",
        "team_name",
        "is_host",
        "strength",
    ]
    return lookup(entrants_df, thresholds_df, "tournament_id").select(
        *output_columns, *map(stage_probability, TEAMS_PER_STAGE)
    )


def _aggregate_team_editions(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Aggregate goals and year range per tournament and `team`, merging name variants by ID."""
    has_valid_score = (F.col("goals_for") >= 0) & (F.col("goals_against") >= 0)
    name_variants_df = (
        unpivot_sides(current_matches(matches, tournaments))
        .filter(F.col("team_name").isNotNull())
        .groupBy("tournament_id", "team_name")
        .agg(
            F.min(own("team_id")).alias("team_id"),
            F.count("*").alias("appearances"),
            *[
                F.sum(F.when(has_valid_score, F.col(c))).alias(c)
                for c in ("goals_for", "goals_against")
            ],
            F.year(F.min("match_date")).alias("first_year"),
            F.year(F.max("match_date")).alias("last_year"),
        )
    )
    return name_variants_df.groupBy(
        "tournament_id", F.coalesce("team_id", "team_name").alias("team")
    ).agg(
        F.min("team_id").alias("team_id"),
        F.max(F.struct("appearances", "team_name"))["team_name"].alias("team_name"),
        *sum_columns("goals_for", "goals_against"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def _compute_entrant_strengths(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return each entrant with its tournament's stage flags and its pre-tournament `strength`."""
    start_year = F.least("year", F.year(parse_iso_date("start_date")), "first_year")
    editions_df = editions(tournaments).withColumn("title", F.lit(1))
    formats_df = editions_df.select(
        "tournament_id", "year", "start_date", "hosts", *TEAMS_PER_STAGE
    )
    entrants_df = materialize(
        lookup(
            _aggregate_team_editions(matches, tournaments), formats_df, "tournament_id"
        )
        .withColumns({"as_of": start_year, "is_host": is_host("team_name")})
        .drop("start_date", "hosts")
    )
    # The window runs over one row per team and year, covering both result and forecast years.
    results_df = entrants_df.selectExpr(
        "team", "last_year AS as_of", "goals_for", "goals_against"
    )
    history_window = (
        Window.partitionBy("team")
        .orderBy("as_of")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scored, conceded = (
        F.zeroifnull(F.sum(column).over(history_window)) + _PRIOR_GOALS
        for column in ("goals_for", "goals_against")
    )
    ratios_df = (
        union_all([results_df.dropna(), entrants_df.select("team", "as_of")])
        .groupBy("team", "as_of")
        .agg(*sum_columns("goals_for", "goals_against"))
        .select("team", "as_of", (scored / conceded).alias("goal_ratio"))
    )
    host_factor = F.when(F.col("is_host"), _HOST_FACTOR).otherwise(1.0)
    strength = F.coalesce("goal_ratio", F.lit(1.0)) ** _EXPONENT * host_factor
    return lookup(entrants_df, ratios_df, ["team", "as_of"], "left").withColumn(
        "strength", strength
    )


def _solve_stage_thresholds(entrants_df: DataFrame) -> DataFrame:
    """Solve for each tournament's `by_<stage>` thresholds using Newton's method.

    A threshold is null if every entrant qualifies for the stage.
    """
    strength = F.col("strength")
    updates = []
    errors = []
    for stage, num_slots in TEAMS_PER_STAGE.items():
        threshold = F.col(f"by_{stage}")
        inclusion_prob = -F.expm1(-strength * threshold)
        residual = F.when(F.count("*") > num_slots, num_slots - F.sum(inclusion_prob))
        # Take the step on the log of the expected number of eliminations, which is nearly linear.
        slope = F.sum(strength * (1 - inclusion_prob)) / F.sum(1 - inclusion_prob)
        correction = F.log1p(F.try_divide(residual, F.count("*") - num_slots)) / slope
        updates.append((F.max(threshold) + correction).alias(f"by_{stage}"))
        errors.append(F.abs(residual))

    def update_thresholds(thresholds_df: DataFrame) -> DataFrame:
        joined_df = lookup(
            entrants_df.select("tournament_id", "strength"),
            thresholds_df,
            "tournament_id",
        )
        return joined_df.groupBy("tournament_id").agg(
            *updates, F.greatest(*errors).alias("error")
        )

    initial_df = entrants_df.select(
        "tournament_id", *[F.lit(0.0).alias(f"by_{stage}") for stage in TEAMS_PER_STAGE]
    )
    return iterate(
        initial_df.distinct(),
        update_thresholds,
        F.max("error") > 1e-4,
        steps_per_write=6,
        max_steps=120,
    )
