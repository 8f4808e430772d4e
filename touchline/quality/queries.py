"""Data quality jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.quality import audits, constraints, names, profile, validation
from touchline.schemas import RAW_TABLES
from touchline.sources.tables import read_table, read_tables
from touchline.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the raw tables."""
    return constraints.count_nulls(read_tables(spark, data_dir, *RAW_TABLES))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys and report whether their rows conflict."""
    return constraints.find_duplicate_ids(read_tables(spark, data_dir, *RAW_TABLES))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in matches and goals."""
    return constraints.find_orphan_keys(read_tables(spark, data_dir, *RAW_TABLES))


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed not-null, uniqueness or foreign-key check."""
    return constraints.find_constraint_violations(
        read_tables(spark, data_dir, *RAW_TABLES)
    )


def validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split matches into clean and quarantine tables, and return each record's `verdict`."""
    tables = read_tables(spark, data_dir, "matches", "tournaments")
    return validation.validate(**tables, warehouse=Warehouse.temporary(spark))


def staging_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where staging drops or duplicates raw matches and goals."""
    return audits.reconcile_row_counts(
        **read_tables(spark, data_dir, "matches", "goals", "tournaments")
    )


def score_goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose goal records do not reconcile with the score."""
    return audits.find_score_mismatches(
        **read_tables(spark, data_dir, "matches", "goals")
    )


def winner_final_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each edition's declared winner with the winner of its final."""
    return audits.audit_winners(
        **read_tables(spark, data_dir, "tournaments", "matches")
    )


def split_scorer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose goals are split across multiple rows of the scorer mart."""
    return audits.find_split_scorers(
        **read_tables(spark, data_dir, "goals", "matches", "tournaments")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every column in the raw tables."""
    return profile.profile_tables(read_tables(spark, data_dir, *RAW_TABLES))


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team id's names with their date ranges."""
    return names.build_team_name_history(read_table(spark, data_dir, "matches"))


def team_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare team names that are likely misspellings of a frequent name."""
    return names.suggest_team_names(read_table(spark, data_dir, "matches"))


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all player ids that belong to the same person to one canonical id."""
    return names.resolve_player_identities(read_table(spark, data_dir, "players"))
