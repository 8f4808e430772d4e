"""Sketch-based queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from touchline.estimates import sketches
from touchline.sources.tables import read_tables
from touchline.sources.warehouse import GOLD, Warehouse


def approx_distinct_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct scorers per year, per decade and overall from stored yearly sketches."""
    tables = read_tables(spark, data_dir, "goals", "matches", "tournaments")
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        GOLD, "scorer_summaries", sketches.build_yearly_scorer_sketches(**tables)
    )
    return sketches.estimate_distinct_scorers(warehouse.read(GOLD, "scorer_summaries"))


def approx_scorer_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the scorer's age at each goal, by decade."""
    return sketches.estimate_scorer_age_percentiles(
        **read_tables(spark, data_dir, "goals", "matches", "players")
    )


def approx_frequent_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team pairs that account for at least 0.1% of all men's matches."""
    return sketches.find_frequent_fixtures(
        **read_tables(spark, data_dir, "matches", "tournaments")
    )
