"""Train a match model on earlier years, save it, and evaluate its predictions on later years."""

import logging

from pyspark.sql import DataFrame

from touchline.forecasts import goals, outcomes
from touchline.forecasts.fixtures import (
    HOLDOUT_START_YEAR,
    build_fixtures,
    split_train_test,
)

log = logging.getLogger(__name__)

MODELS = {
    "goals": (goals.GoalModel, goals.evaluate),
    "outcomes": (outcomes.OutcomeModel, outcomes.evaluate),
}


def run_backtest(
    name: str,
    matches: DataFrame,
    tournaments: DataFrame,
    folder: str,
    from_year: int = HOLDOUT_START_YEAR,
) -> DataFrame:
    """Write the fitted `model`, its `predictions` and their `accuracy` metrics to a new folder.

    Returns the predictions, which are generated by reloading the saved model. Metrics are reported
    alongside those of a baseline that uses no team information.
    """
    spark = matches.sparkSession
    model_cls, evaluate = MODELS[name]
    train_df, test_df = split_train_test(
        build_fixtures(matches, tournaments), from_year
    )
    model_cls.fit(train_df).save(f"{folder}/model")
    model_cls.load(spark, f"{folder}/model").predict(test_df).write.parquet(
        f"{folder}/predictions"
    )

    predictions_df = spark.read.parquet(f"{folder}/predictions")
    evaluate(predictions_df, train_df).write.parquet(f"{folder}/accuracy")
    log.info("%s: %s", name, spark.read.parquet(f"{folder}/accuracy").first().asDict())
    return predictions_df.select(
        "match_id", "match_date", *predictions_df.drop(*test_df.columns).columns
    )
