"""Prepare match data for model training and prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.teams import KNOCKOUT_STAGES, parse_hosts, stages_from_final
from touchline.models.current import latest_matches
from touchline.models.staging import MENS_RULES
from touchline.operators.joins import lookup
from touchline.operators.versions import get_latest_records, filter_not_null
from touchline.sources.scratch import materialize

HOLDOUT_START_YEAR = 2021


def editions(tournaments: DataFrame) -> DataFrame:
    """Return the latest men's record for each tournament, with its `hosts` as an array."""
    latest_df = get_latest_records(
        tournaments.filter(MENS_RULES.in_scope), ["tournament_id"]
    )
    return latest_df.withColumn("hosts", parse_hosts("host_country"))


def is_host(team_column: str) -> Column:
    """Check whether the team named in `team_column` is one of the tournament's `hosts`."""
    return F.array_contains("hosts", F.col(team_column)).eqNullSafe(True)


def build_fixtures(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return the current men's matches that have a date and both team names.

    Teams are keyed by ID, which is stable across renames and misspellings, falling back to name.
    All columns except the scores and `result` are known before kick-off.
    """
    hosts_df = editions(tournaments).select("tournament_id", "hosts")
    team_columns = []
    for side in ("home", "away"):
        name_column = f"{side}_team_canonical"
        team_columns.append(
            F.coalesce(f"{side}_team_id", name_column).alias(f"{side}_team")
        )
        team_columns.append(is_host(name_column).alias(f"{side}_hosts"))
    valid_df = filter_not_null(
        latest_matches(matches), "match_date", "home_team_name", "away_team_name"
    )
    return lookup(valid_df, hosts_df, "tournament_id").select(
        "match_id",
        "match_date",
        (stages_from_final() < len(KNOCKOUT_STAGES)).alias("knockout"),
        *team_columns,
        "home_team_score",
        "away_team_score",
        "result",
    )


def split_train_test(
    fixtures_df: DataFrame, cutoff_year: int = HOLDOUT_START_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split fixtures into a training set before `cutoff_year` and a test set from that year on."""
    materialized_df = materialize(fixtures_df)
    is_train = F.year("match_date") < cutoff_year
    return materialized_df.filter(is_train), materialized_df.filter(~is_train)
