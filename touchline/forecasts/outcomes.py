"""Win, draw and loss probabilities: a multinomial logistic regression on expected goals."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.forecasts.goals import GoalModel
from touchline.functions.teams import AWAY_WIN, DRAW, HOME_WIN
from touchline.sources.scratch import materialize

OUTCOMES = {"p_home": HOME_WIN, "p_draw": DRAW, "p_away": AWAY_WIN}

# Lower bound that keeps every outcome's probability above zero.
_MIN_PROBABILITY = 1e-6


def _label() -> Column:
    """Encode `result` as its index in `OUTCOMES`, or null for any other result."""
    return (
        F.nullifzero(F.array_position(F.lit(list(OUTCOMES.values())), F.col("result")))
        - 1
    )


def _features() -> list[Column]:
    """Return the features: the difference and sum of log expected goals, and the knockout flag."""
    home = F.log("expected_home_goals")
    away = F.log("expected_away_goals")
    return [home - away, home + away, F.col("knockout").cast("double")]


@dataclass(frozen=True)
class OutcomeModel:
    """A goal model and a logistic regression that maps expected goals to outcome probabilities."""

    goals: GoalModel
    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, fixtures_df: DataFrame) -> "OutcomeModel":
        """Fit the goal model on match scores, then fit the regression on the result labels."""
        goal_model = GoalModel.fit(fixtures_df)
        examples_df = goal_model.predict(fixtures_df).select(
            _label().alias("label"), F.array(*_features())
        )
        # One all-zero example per class smooths the fit and keeps all three when data is scarce.
        zero_features = F.lit([0.0] * len(_features()))
        smoothing_df = fixtures_df.sparkSession.range(
            len(OUTCOMES), numPartitions=1
        ).select("id", zero_features)
        train_df = materialize(
            examples_df.dropna().union(smoothing_df).toDF("label", "features")
        )
        estimator = LogisticRegression(family="multinomial", regParam=1e-4, tol=1e-5)
        return cls(
            goal_model,
            estimator.fit(train_df.withColumn("features", array_to_vector("features"))),
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.goals.save(f"{path}/goals")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutcomeModel":
        """Read a saved model."""
        regression = LogisticRegressionModel.load(f"{path}/regression")
        return cls(GoalModel.load(spark, f"{path}/goals"), regression)

    def predict(self, fixtures_df: DataFrame) -> DataFrame:
        """Add `p_home`, `p_draw` and `p_away`, which are positive and sum to 1."""
        features = array_to_vector(F.array(*_features()))
        features_df = self.goals.predict(fixtures_df).withColumn("features", features)
        raw_probs = vector_to_array("probability")
        scale = 1 - len(OUTCOMES) * _MIN_PROBABILITY
        probs = {
            name: _MIN_PROBABILITY + scale * raw_probs[i]
            for i, name in enumerate(OUTCOMES)
        }
        predictions_df = self.regression.transform(features_df).withColumns(probs)
        return predictions_df.select(*fixtures_df.columns, *OUTCOMES)


def evaluate(predicted: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the log loss of the model and of a training class-frequency baseline."""
    label = _label().cast("int")

    def compute_log_loss(probs: Column) -> Column:
        return F.avg(-F.log(F.get(probs, label)))

    frequency_exprs = [F.avg((label == i).cast("double")) for i in range(len(OUTCOMES))]
    class_priors = F.lit(list(training.agg(*frequency_exprs).first())).cast(
        "array<double>"
    )
    return predicted.agg(
        F.lit("log_loss").alias("metric"),
        F.count(label).alias("cases"),
        compute_log_loss(F.array(*OUTCOMES)).alias("model"),
        compute_log_loss(class_priors).alias("baseline"),
    )
