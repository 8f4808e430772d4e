"""Query the staging views, marts and reports for a data directory.

Views and marts are published to a temporary warehouse and read back as a consumer would see them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.models import marts, variants
from touchline.models.marts import (
    HOSTS_MART,
    MARTS,
    SCORERS_MART,
    TEAMS_MART,
    WINNERS_MART,
)
from touchline.plans.build import build
from touchline.plans.load import attach_raw_tables
from touchline.sources.tables import read_table, read_tables
from touchline.sources.warehouse import GOLD, SILVER, Warehouse


def _query_view(
    spark: SparkSession, data_dir: str, name: str, *raw_tables: str
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    attach_raw_tables(warehouse, data_dir, raw_tables)
    build(warehouse, [name])
    return warehouse.read(SILVER, name)


def _query_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return marts.build_from_raw(name, partial(read_table, spark, data_dir))


def _query_stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(GOLD, name, _query_mart(spark, data_dir, name))
    return marts.sort_for_display(name, warehouse.read(GOLD, name))


def stg_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return men's tournaments, with original and canonical host and winner names."""
    return _query_view(spark, data_dir, "stg_tournaments", "tournaments")


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return men's tournament matches, with parsed dates and canonical team names."""
    return _query_view(spark, data_dir, "stg_matches", "tournaments", "matches")


def stg_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return men's tournament goals, with canonical team names and placeholder names nulled."""
    return _query_view(spark, data_dir, "stg_goals", "tournaments", "matches", "goals")


def stg_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per player."""
    return _query_view(spark, data_dir, "stg_players", "players")


def mart_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host and winner of each men's tournament, sorted by year."""
    return _query_stored_mart(spark, data_dir, WINNERS_MART)


def mart_host_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sole host's results at its own tournament, sorted by year."""
    return _query_stored_mart(spark, data_dir, HOSTS_MART)


def mart_team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time results in men's tournaments, by goals scored descending."""
    return _query_stored_mart(spark, data_dir, TEAMS_MART)


def mart_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 scorers in men's tournaments, excluding own goals."""
    return _query_stored_mart(spark, data_dir, SCORERS_MART)


def top_scorers_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 scorers, combining goals scored under a team's former and current names."""
    tables = read_tables(spark, data_dir, "goals", "matches", "tournaments", "players")
    return variants.top_scorers_canonical(**tables)


def team_performance_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time team results, with names resolved transitively through the alias table."""
    tables = read_tables(spark, data_dir, "matches", "tournaments", "team_aliases")
    return variants.team_performance_aliased(**tables)


def host_performance_cohosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's results at its own tournament, with co-hosts counted separately."""
    tables = read_tables(spark, data_dir, "tournaments", "matches")
    return variants.host_performance_with_cohosts(**tables)


def team_performance_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time team results for men's tournaments, women's tournaments and both combined."""
    tables = read_tables(spark, data_dir, "matches", "tournaments")
    return variants.team_performance_by_scope(**tables)
