"""Query entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analysis import editions, form, match_flow, scorers, teams
from touchline.sources.tables import read_table, read_tables

_MATCH_TABLES = ("matches", "tournaments")
_GOAL_TABLES = ("goals", "matches", "tournaments")


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record against every opponent it has played."""
    return teams.head_to_head(**read_tables(spark, data_dir, *_MATCH_TABLES))


def host_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's results as host with its results as a visitor."""
    return teams.host_advantage(**read_tables(spark, data_dir, *_MATCH_TABLES))


def all_time_table_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by cumulative goals at the end of each year."""
    return teams.all_time_table_by_year(**read_tables(spark, data_dir, *_MATCH_TABLES))


def title_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's first and last title years and longest gap between titles."""
    return teams.title_gaps(read_table(spark, data_dir, "tournaments"))


def stage_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's editions by the furthest stage reached."""
    return teams.stage_reached(**read_tables(spark, data_dir, *_MATCH_TABLES))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks."""
    return form.compute_streaks(**read_tables(spark, data_dir, *_MATCH_TABLES))


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling form before every match."""
    return form.compute_rolling_form(**read_tables(spark, data_dir, *_MATCH_TABLES))


def group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each group and league."""
    return editions.group_standings(**read_tables(spark, data_dir, *_MATCH_TABLES))


def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each men's edition."""
    return editions.edition_summary(**read_tables(spark, data_dir, *_MATCH_TABLES))


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes and goals by decade and stage, with all subtotals."""
    return editions.scoring_cube(**read_tables(spark, data_dir, *_MATCH_TABLES))


def edition_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top scorer of each men's edition, including ties."""
    return scorers.edition_top_scorers(**read_tables(spark, data_dir, *_GOAL_TABLES))


def team_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top three scorers and their share of its goals."""
    return scorers.team_top_scorers(**read_tables(spark, data_dir, *_GOAL_TABLES))


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career scoring statistics for every registered player."""
    return scorers.player_careers(
        **read_tables(spark, data_dir, "players", "goals", "matches")
    )


def scoring_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new all-time scoring record and the players who set it."""
    return scorers.scoring_record_progression(
        **read_tables(spark, data_dir, *_GOAL_TABLES)
    )


def team_milestone_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's first goal and every hundredth goal, with their scorers."""
    return scorers.team_milestone_goals(**read_tables(spark, data_dir, *_GOAL_TABLES))


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score after each goal in every match."""
    return match_flow.running_score(**read_tables(spark, data_dir, "goals", "matches"))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches in which the winner came from behind."""
    return match_flow.comeback_wins(**read_tables(spark, data_dir, "goals", "matches"))


def goal_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals by decade and 15-minute bucket."""
    return match_flow.goal_timing(**read_tables(spark, data_dir, "goals", "matches"))


def team_close_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record in extra time and shoot-outs."""
    return teams.summarise_extra_time_results(
        **read_tables(spark, data_dir, *_MATCH_TABLES)
    )
