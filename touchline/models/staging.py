"""Silver layer: raw tables filtered to in-scope tournaments, with canonical team names.

Each model is available as a DataFrame function and as SQL for a catalog view, both built from the
same select list. Staging preserves duplicate rows; `touchline.quality` reports them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import parse_iso_date_sql
from touchline.functions.teams import SCOPES, TEAM_ALIASES, canonical_team_sql
from touchline.functions.text import NO_GIVEN_NAME, sql_string, strip_sql
from touchline.operators.joins import lookup, semi_join
from touchline.operators.versions import get_latest_records


@dataclass(frozen=True)
class Rules:
    """Staging configuration: the tournament scope (`men`, `women` or `all`) and team aliases."""

    scope: str = "men"
    aliases: Mapping[str, str] = field(default_factory=TEAM_ALIASES.copy)

    def __post_init__(self):
        if self.scope not in SCOPES:
            raise ValueError(
                f"scope must be one of {', '.join(SCOPES)}, not {self.scope!r}"
            )

    @property
    def in_scope(self) -> str:
        """The SQL predicate that filters raw tournaments to this scope."""
        return SCOPES[self.scope]

    def team(self, column: str) -> str:
        """Return a SQL expression for the canonical name of the team in `column`."""
        return canonical_team_sql(column, self.aliases)


MENS_RULES = Rules()

_TOURNAMENT_AGGREGATES = (
    "count(*) AS copies",
    "min(host_country) AS first_host",
    "max(host_country) AS last_host",
)
_GIVEN_NAME_SQL = f"nullif(given_name, {sql_string(NO_GIVEN_NAME)})"


def _tournament_columns(rules: Rules) -> list[str]:
    columns = ["tournament_id", "year"]
    for name in ("host_country", "winner"):
        columns += [f"{name} AS {name}_original", f"{rules.team(name)} AS {name}"]
    return [*columns, "count_teams"]


def stage_tournaments(tournaments: DataFrame, rules: Rules = MENS_RULES) -> DataFrame:
    """Return in-scope tournaments, with original and canonical host and winner names."""
    return tournaments.filter(rules.in_scope).selectExpr(*_tournament_columns(rules))


def tournaments_view(tournaments: str, rules: Rules = MENS_RULES) -> str:
    """Return the SQL equivalent of `stage_tournaments` for the given table."""
    columns = ", ".join(_tournament_columns(rules))
    return f"SELECT {columns} FROM {tournaments} WHERE {rules.in_scope}"


def _derived_match_columns(rules: Rules) -> dict[str, str]:
    return {
        "match_date": parse_iso_date_sql("match_date"),
        "home_team_canonical": rules.team("home_team_name"),
        "away_team_canonical": rules.team("away_team_name"),
    }


def _match_columns(rules: Rules) -> list[str]:
    names = ["tournament_id", "match_id", "match_date", "stage_name"]
    for side in ("home", "away"):
        names += [
            f"{side}_team_{suffix}" for suffix in ("id", "name", "code", "canonical")
        ]
    names += [
        "home_team_score",
        "away_team_score",
        "result",
        "extra_time",
        "penalty_shootout",
    ]
    derived = _derived_match_columns(rules)
    return [f"{derived[name]} AS {name}" if name in derived else name for name in names]


def conform_matches(matches: DataFrame, rules: Rules = MENS_RULES) -> DataFrame:
    """Parse `match_date` and add canonical team names, preserving all rows and other columns."""
    derived = _derived_match_columns(rules)
    return matches.withColumns({name: F.expr(sql) for name, sql in derived.items()})


def stage_matches(
    matches: DataFrame,
    tournaments: DataFrame,
    with_year: bool = False,
    rules: Rules = MENS_RULES,
) -> DataFrame:
    """Return matches from in-scope tournaments, repeated once per matching tournament row.

    `with_year` adds the `year` from that tournament row.
    """
    extra_columns = ["year"] if with_year else []
    staged_tournaments = stage_tournaments(tournaments, rules).select(
        "tournament_id", *extra_columns
    )
    return matches.join(staged_tournaments, "tournament_id").selectExpr(
        *_match_columns(rules), *extra_columns
    )


def matches_view(
    matches: str, staged_tournaments: str, rules: Rules = MENS_RULES
) -> str:
    """Return the SQL equivalent of `stage_matches` for the given table and view."""
    columns = ", ".join(_match_columns(rules))
    tournament_ids_sql = f"(SELECT tournament_id FROM {staged_tournaments})"
    return f"SELECT {columns} FROM {matches} JOIN {tournament_ids_sql} USING (tournament_id)"


def stage_weighted_matches(
    matches: DataFrame,
    tournaments: DataFrame,
    with_year: bool = False,
    rules: Rules = MENS_RULES,
) -> DataFrame:
    """Stage matches with a `copies` weight to avoid join fan-out from duplicate tournament rows.

    Weighted sums equal the sums over `stage_matches`, but a tournament with a million duplicates
    costs no more to join than one with none. `first_host` and `last_host` are the minimum and
    maximum host across those duplicates, and are usually equal.
    """
    group_keys = ["tournament_id", "year"] if with_year else ["tournament_id"]
    grouped_tournaments = stage_tournaments(tournaments, rules).groupBy(*group_keys)
    weighted_matches = lookup(
        matches,
        grouped_tournaments.agg(*map(F.expr, _TOURNAMENT_AGGREGATES)),
        "tournament_id",
    )
    return conform_matches(weighted_matches, rules)


def weighted_matches_view(
    matches: str, staged_tournaments: str, rules: Rules = MENS_RULES
) -> str:
    """Return the SQL equivalent of `stage_weighted_matches` for the given table and view."""
    key = "tournament_id"
    columns = ", ".join(_match_columns(rules))
    weights_sql = f"SELECT max({key}) AS {key}, {', '.join(_TOURNAMENT_AGGREGATES)} FROM {staged_tournaments}"
    join_sql = f"{matches} JOIN ({weights_sql} GROUP BY {key}) USING ({key})"
    return f"SELECT {columns}, copies, first_host, last_host FROM {join_sql}"


def in_scope(
    matches: DataFrame, tournaments: DataFrame, rules: Rules = MENS_RULES
) -> DataFrame:
    """Filter `matches` to in-scope tournaments without modifying or duplicating rows."""
    return semi_join(matches, tournaments.filter(rules.in_scope), "tournament_id")


def _goal_columns(rules: Rules) -> list[str]:
    return [
        "goal_id",
        "match_id",
        "player_id",
        f"{_GIVEN_NAME_SQL} AS given_name",
        "family_name",
        "player_team_name",
        f"{rules.team('player_team_name')} AS player_team_canonical",
        "minute_regulation",
        "minute_stoppage",
        "own_goal",
        "penalty",
    ]


def stage_goals(
    goals: DataFrame,
    matches: DataFrame,
    tournaments: DataFrame,
    rules: Rules = MENS_RULES,
) -> DataFrame:
    """Return goals from in-scope matches, with canonical team names and placeholder names nulled."""
    scoped_goals = semi_join(goals, in_scope(matches, tournaments, rules), "match_id")
    return scoped_goals.selectExpr(*_goal_columns(rules))


def goals_view(
    goals: str, matches: str, staged_tournaments: str, rules: Rules = MENS_RULES
) -> str:
    """Return the SQL equivalent of `stage_goals` for the given tables and view."""
    scoped_matches_sql = _semi_join_sql(matches, staged_tournaments, "tournament_id")
    columns = ", ".join(_goal_columns(rules))
    return (
        f"SELECT {columns} FROM {_semi_join_sql(goals, scoped_matches_sql, 'match_id')}"
    )


def _semi_join_sql(left: str, right: str, key: str) -> str:
    """Return SQL for `semi_join`. Selecting `max(key)` hides the grouping from the query planner."""
    return f"{left} JOIN (SELECT max({key}) AS {key} FROM {right} GROUP BY {key}) USING ({key})"


def _player_columns() -> list[str]:
    given, family = (
        f"nullif({strip_sql(name)}, '')" for name in (_GIVEN_NAME_SQL, "family_name")
    )
    return [
        "player_id",
        f"{given} AS given_name",
        f"{family} AS family_name",
        f"nullif(concat_ws(' ', {given}, {family}), '') AS display_name",
        f"{parse_iso_date_sql('birth_date')} AS birth_date",
    ]


def stage_players(players: DataFrame) -> DataFrame:
    """Return the latest record for each player, with trimmed names and a parsed birth date."""
    return get_latest_records(players, ["player_id"]).selectExpr(*_player_columns())


def players_view(players: str) -> str:
    """Return the SQL equivalent of `stage_players` for the given table."""
    row_number_sql = (
        "row_number() OVER (PARTITION BY player_id ORDER BY key_id DESC) AS age"
    )
    ranked_players_sql = (
        f"(SELECT *, {row_number_sql} FROM {players} WHERE player_id IS NOT NULL)"
    )
    return (
        f"SELECT {', '.join(_player_columns())} FROM {ranked_players_sql} WHERE age = 1"
    )
