"""CDC queries over a data folder's `matches` and `match_updates`, backed by scratch storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.changes.history import get_team_performance_as_of, build_version_history
from touchline.changes.match_table import MatchTable
from touchline.changes.team_mart import IncrementalTeamMart, build_change_report
from touchline.sources.scratch import scratch_path
from touchline.sources.tables import read_table, read_tables
from touchline.sources.warehouse import SILVER, Warehouse


def merge_match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving matches, corrections and deletes into the match table and return it."""
    table = MatchTable(spark, scratch_path(spark, "merge"))
    table.start(read_table(spark, data_dir, "matches"))
    table.merge(read_table(spark, data_dir, "match_updates"))
    return table.read()


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each match with its validity interval."""
    history = build_version_history(
        **read_tables(spark, data_dir, "matches", "match_updates")
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(SILVER, "match_history", history)
    return warehouse.read(SILVER, "match_history")


def team_performance_as_of(
    spark: SparkSession, data_dir: str, timestamp: datetime = datetime(2026, 2, 1)
) -> DataFrame:
    """Rebuild the team mart as of the given UTC timestamp from the stored version history."""
    tournaments = read_table(spark, data_dir, "tournaments")
    return get_team_performance_as_of(
        match_version_history(spark, data_dir), tournaments, timestamp
    )


def incremental_team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team mart after incrementally applying updates in monthly batches."""
    tournaments = read_table(spark, data_dir, "tournaments")
    mart = IncrementalTeamMart(scratch_path(spark, "incremental"), tournaments)
    mart.start(read_table(spark, data_dir, "matches"))
    mart.apply_by_month(read_table(spark, data_dir, "match_updates"))
    return mart.read()


def mart_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the teams whose statistics the pending updates would change."""
    return build_change_report(
        **read_tables(spark, data_dir, "matches", "match_updates", "tournaments")
    )
