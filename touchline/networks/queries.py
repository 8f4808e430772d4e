"""Entry points for network analyses of the matches in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.networks import connections, elo, ratings
from touchline.sources.tables import read_tables

_TABLES = ("matches", "tournaments")


def team_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of teams linked by matches."""
    return connections.find_circuits(**read_tables(spark, data_dir, *_TABLES))


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's shortest chain of wins to the team with the most titles."""
    return connections.find_shortest_win_chains(
        **read_tables(spark, data_dir, *_TABLES)
    )


def team_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams by the strength of the opponents they have beaten."""
    return ratings.compute_win_rank(**read_tables(spark, data_dir, *_TABLES))


def schedule_adjusted_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's goal difference per match, adjusted for opponent strength."""
    return ratings.compute_adjusted_margins(**read_tables(spark, data_dir, *_TABLES))


def team_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo-style ratings, carried forward from year to year."""
    return elo.compute_ratings_by_year(**read_tables(spark, data_dir, *_TABLES))
