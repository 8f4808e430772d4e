"""Forecasting and clustering jobs for the matches in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from touchline.forecasts.backtest import run_backtest
from touchline.forecasts.styles import cluster_team_styles
from touchline.forecasts.titles import compute_title_probabilities
from touchline.sources.scratch import scratch_path
from touchline.sources.tables import read_tables

_TABLES = ("matches", "tournaments")


def predict_match_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each side's expected goals for matches from 2021 on, training on earlier years."""
    tables = read_tables(spark, data_dir, *_TABLES)
    return run_backtest("goals", **tables, folder=scratch_path(spark, "model"))


def predict_match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win/draw/loss probabilities for matches from 2021 on, training on earlier years."""
    tables = read_tables(spark, data_dir, *_TABLES)
    return run_backtest("outcomes", **tables, folder=scratch_path(spark, "model"))


def forecast_title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each entrant's pre-tournament probability of reaching each stage and of winning."""
    return compute_title_probabilities(**read_tables(spark, data_dir, *_TABLES))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the teams in the attack-and-defence chart into four playing styles."""
    return cluster_team_styles(**read_tables(spark, data_dir, *_TABLES))
