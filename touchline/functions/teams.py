"""Helpers for team names, match results and tournament scopes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import sql_string

# Maps historical team names to the canonical name their records are aggregated under.
TEAM_ALIASES = {"West Germany": "Germany", "East Germany": "Germany"}

# Valid values of a match's `result` column.
HOME_WIN = "home team win"
AWAY_WIN = "away team win"
DRAW = "draw"
RESULTS = (HOME_WIN, AWAY_WIN, DRAW)

# Knockout stages, final first, mapped to the stage names that indicate a team reached them.
KNOCKOUT_STAGES = {
    "finals": ("final",),
    "semi_finals": ("semi-finals", "third-place match"),
    "quarter_finals": ("quarter-finals",),
    "round_of_16": ("round of 16",),
}

# SQL filter predicate for each scope. A tournament with a null name matches no scope.
SCOPES = {
    "men": "tournament_name NOT RLIKE '(?i)women'",
    "women": "tournament_name RLIKE '(?i)women'",
    "all": "tournament_name IS NOT NULL",
}


def canonical_team_sql(column: str, aliases: Mapping[str, str] = TEAM_ALIASES) -> str:
    """Build the SQL expression for `canonical_team`."""
    cases = [
        f"WHEN {sql_string(old)} THEN {sql_string(new)}" for old, new in aliases.items()
    ]
    return f"CASE {column} {' '.join(cases)} ELSE {column} END" if cases else column


def canonical_team(column: str, aliases: Mapping[str, str] = TEAM_ALIASES) -> Column:
    """Map a historical team name to its canonical name. Only exact matches are replaced."""
    return F.expr(canonical_team_sql(column, aliases))


def parse_hosts(column: str) -> Column:
    """Parse a comma-separated list of co-hosts into an array of distinct canonical names."""
    host_sql = canonical_team_sql("trim(piece)")
    return F.array_distinct(
        F.expr(f"transform(split({column}, ','), piece -> {host_sql})")
    )


def host_won_label() -> Column:
    """Return `YES` if `host_country` equals `winner`, else `no` (including for a null winner)."""
    return F.when(F.col("host_country") == F.col("winner"), "YES").otherwise("no")


def stages_from_final() -> Column:
    """Return the index of `stage_name` in `KNOCKOUT_STAGES`. All other stages rank last."""
    stage = F.col("stage_name")
    cases = [
        F.when(stage.isin(*names), i)
        for i, names in enumerate(KNOCKOUT_STAGES.values())
    ]
    return F.coalesce(*cases, F.lit(len(KNOCKOUT_STAGES)))
