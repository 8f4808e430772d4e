"""A Poisson model of goals (Maher, "Modelling association football scores", 1982).

A team's expected goals are the product of the base rate for its venue context, its attack rating
and the opponent's defensive weakness (`leakiness`). The model has two parameters per team, so they
are stored in a DataFrame rather than a vector.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.sides import value_for_side, unpivot_sides, sum_columns
from touchline.operators.iteration import iterate
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize

# Pseudo-count of goals that shrinks each team's ratings towards the average.
_PRIOR_GOALS = 12.0
# The fit converges when every rating is within this relative error of the value its goals imply.
TOLERANCE = 1e-3
# Fraction of the previous update added to each step. This damps oscillations caused by attack and
# defence ratings correcting for the same error, and speeds up slow convergence.
_MOMENTUM = 0.45
_NUM_VENUE_CONTEXTS = 8


def _encode_venue_context(side: str) -> Column:
    """Encode the home, host and opponent-is-host flags as an index below `_NUM_VENUE_CONTEXTS`."""
    opponent = "away" if side == "home" else "home"
    return F.expr(
        f"{int(side == 'home')} + 2 * int({side}_hosts) + 4 * int({opponent}_hosts)"
    )


def _self_pair_value(column: str) -> Column:
    """Return an aggregate that selects `column` from the row pairing a team with itself."""
    return F.max(F.when(F.col("is_own"), F.col(column)))


def _filter_valid_scores(fixtures_df: DataFrame) -> DataFrame:
    return fixtures_df.filter("home_team_score >= 0 AND away_team_score >= 0")


@dataclass(frozen=True)
class GoalModel:
    """Base goal rates per venue context, and `attack` and `leakiness` ratings per `team`."""

    usual_goals: list[float]
    teams: DataFrame

    @classmethod
    def fit(cls, fixtures_df: DataFrame, tolerance: float = TOLERANCE) -> "GoalModel":
        """Fit attack and defence ratings to goals scored and conceded by iterative scaling."""
        home = _encode_venue_context("home")
        away = _encode_venue_context("away")
        sides_df = unpivot_sides(
            _filter_valid_scores(fixtures_df), named_by="team"
        ).withColumns(
            {
                "setting": value_for_side(home, away),
                "opposing_setting": value_for_side(away, home),
            }
        )
        smoothed_mean = (F.sum("goals_for") + 1) / (F.count("*") + 1)
        observed_rates = dict(sides_df.groupBy("setting").agg(smoothed_mean).collect())
        base_rates = [
            observed_rates.get(context, 1.0) for context in range(_NUM_VENUE_CONTEXTS)
        ]

        base_rates_col = F.lit(base_rates)
        # Add a self-pair row per team to carry its previous ratings. Its goals are ignored.
        pairs_df = materialize(
            sides_df.withColumn("is_own", F.explode(F.lit([False, True])))
            .groupBy(
                F.col("team_name").alias("team"),
                F.expr("IF(is_own, team_name, opponent)").alias("opponent"),
                "is_own",
            )
            .agg(
                *sum_columns("goals_for", "goals_against"),
                F.sum(F.get(base_rates_col, F.col("setting"))).alias("usual_for"),
                F.sum(F.get(base_rates_col, F.col("opposing_setting"))).alias(
                    "usual_against"
                ),
            )
        )

        def estimate_rating(direction: str, opponent_rating: str) -> Column:
            observed = F.sum(F.expr(f"IF(is_own, 0, goals_{direction})"))
            expected = F.sum(
                F.expr(f"IF(is_own, 0, usual_{direction} * {opponent_rating})")
            )
            return (observed + _PRIOR_GOALS) / (expected + _PRIOR_GOALS)

        targets = {
            "attack": estimate_rating("for", "leakiness"),
            "leakiness": estimate_rating("against", "attack"),
        }
        errors = {
            name: F.log(targets[name] / _self_pair_value(name)) for name in targets
        }
        deltas = {
            name: errors[name] + _MOMENTUM * _self_pair_value(f"{name}_move")
            for name in targets
        }
        updates = [
            (_self_pair_value(name) * F.exp(deltas[name])).alias(name)
            for name in targets
        ]
        updates += [deltas[name].alias(f"{name}_move") for name in targets]
        max_error = F.greatest(*map(F.abs, errors.values())).alias("error")

        def update_ratings(ratings_df: DataFrame) -> DataFrame:
            joined_df = lookup(
                pairs_df, ratings_df.withColumnRenamed("team", "opponent"), "opponent"
            )
            return joined_df.groupBy("team").agg(*updates, max_error)

        initial_df = pairs_df.filter("is_own").selectExpr(
            "team",
            "1D AS attack",
            "1D AS leakiness",
            "0D AS attack_move",
            "0D AS leakiness_move",
        )
        ratings_df = iterate(
            initial_df,
            update_ratings,
            F.max("error") > tolerance,
            steps_per_write=6,
            max_steps=600,
        )
        return cls(base_rates, ratings_df.select("team", *targets))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.teams.write.parquet(f"{path}/teams")
        base_rates_df = self.teams.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.usual_goals).alias("usual_goals")
        )
        base_rates_df.write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GoalModel":
        """Read a saved model."""
        base_rates = spark.read.parquet(f"{path}/settings").first().usual_goals
        return cls(base_rates, spark.read.parquet(f"{path}/teams"))

    def predict(self, fixtures_df: DataFrame) -> DataFrame:
        """Add `expected_home_goals` and `expected_away_goals`. Unseen teams get average ratings."""
        rated_df = fixtures_df
        for side in ("home", "away"):
            ratings_df = self.teams.toDF(
                f"{side}_team", f"{side}_attack", f"{side}_leakiness"
            )
            rated_df = lookup(rated_df, ratings_df, f"{side}_team", "left").fillna(
                1.0, ratings_df.columns[1:]
            )

        def predict_goals(side: str, opponent: str) -> Column:
            base_rate = F.get(F.lit(self.usual_goals), _encode_venue_context(side))
            goals = base_rate * F.col(f"{side}_attack") * F.col(f"{opponent}_leakiness")
            return goals.alias(f"expected_{side}_goals")

        return rated_df.select(
            *fixtures_df.columns,
            predict_goals("home", "away"),
            predict_goals("away", "home"),
        )


def evaluate(predicted: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of a training-mean baseline."""

    def compute_mse(home: Column, away: Column) -> Column:
        squared_error = (F.col("home_team_score") - home) ** 2 + (
            F.col("away_team_score") - away
        ) ** 2
        return F.avg(squared_error / 2)

    means = (
        _filter_valid_scores(training)
        .agg(F.avg("home_team_score"), F.avg("away_team_score"))
        .first()
    )
    return _filter_valid_scores(predicted).agg(
        F.lit("mean_squared_error").alias("metric"),
        F.count("*").alias("cases"),
        compute_mse(F.col("expected_home_goals"), F.col("expected_away_goals")).alias(
            "model"
        ),
        compute_mse(*map(F.lit, means)).alias("baseline"),
    )
