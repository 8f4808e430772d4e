"""Gold layer: the four marts that feed the dashboard.

The marts are built from staged tournaments and staged matches. Matches may be plain rows or
weighted by `copies`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.teams import host_won_label
from touchline.models.sides import (
    record_aggregates,
    unpivot_sides,
    weighted_sum,
    ensure_copies_column,
    with_goal_difference,
)
from touchline.models.staging import (
    MENS_RULES,
    Rules,
    stage_tournaments,
    stage_weighted_matches,
)
from touchline.operators.joins import hide_partitioning, lookup

WINNERS_MART = "mart_winners"
HOSTS_MART = "mart_host_performance"
TEAMS_MART = "mart_team_performance"
SCORERS_MART = "mart_top_scorers"
MARTS = (WINNERS_MART, HOSTS_MART, TEAMS_MART, SCORERS_MART)

TOP_SCORERS_LIMIT = 20
SCORER_KEY_COLUMNS = ("player_id", "given_name", "family_name", "country")


@dataclass(frozen=True)
class Listing:
    """Display settings for a mart, which is sorted by `value`, `subject`, then `tie_breakers`."""

    title: str
    value: str
    descending: bool
    subject: str
    tie_breakers: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        """Return the sort keys. Nulls sort as the largest value, unlike Spark's default."""
        primary_sort = F.desc_nulls_first if self.descending else F.asc_nulls_last
        return [
            primary_sort(self.value),
            *map(F.asc_nulls_last, (self.subject, *self.tie_breakers)),
        ]


LISTINGS = {
    WINNERS_MART: Listing("winners", "year", descending=False, subject="winner"),
    HOSTS_MART: Listing("hosts", "year", descending=False, subject="host_country"),
    TEAMS_MART: Listing("teams", "goals_for", descending=True, subject="team_name"),
    SCORERS_MART: Listing(
        "scorers",
        "goals_scored",
        descending=True,
        subject="player_id",
        tie_breakers=("country", "family_name", "given_name"),
    ),
}


def sort_for_display(mart: str, df: DataFrame) -> DataFrame:
    """Sort a mart's rows for display. Stored tables do not preserve row order."""
    return df.orderBy(*LISTINGS[mart].order())


def winners(staged_tournaments: DataFrame) -> DataFrame:
    """Return the host and winner of each tournament."""
    return staged_tournaments.select("year", "host_country", "winner", "count_teams")


def aggregate_edition_records(
    staged_matches: DataFrame, team_filter: str = "true"
) -> DataFrame:
    """Aggregate results per tournament for each team matching the SQL predicate `team_filter`.

    Canonicalizing names can put a team on both sides of a match. That counts as one home match.
    """
    is_distinct_side = F.col("is_home") | ~F.col("team_name").eqNullSafe(
        F.col("opponent")
    )
    team_matches = (
        unpivot_sides(hide_partitioning(staged_matches, "tournament_id"))
        .filter(is_distinct_side)
        .filter(team_filter)
    )
    return team_matches.groupBy("tournament_id", "team_name").agg(*record_aggregates())


def host_performance(
    staged_tournaments: DataFrame, staged_matches: DataFrame
) -> DataFrame:
    """Aggregate each host's results at its own tournament, grouped by year, host and winner.

    Co-hosts are stored as one string that matches no team, so co-hosted tournaments are omitted; see
    `variants.host_performance_with_cohosts`.
    """
    tournament_counts = staged_tournaments.groupBy(
        "tournament_id", "host_country", "year", "winner"
    ).agg(F.count("*").alias("copies"))
    # Weighted matches carry the min and max host, so other teams can be pruned before aggregating.
    has_host_bounds = "first_host" in staged_matches.columns
    host_filter = (
        "team_name BETWEEN first_host AND last_host" if has_host_bounds else "true"
    )
    team_stats = aggregate_edition_records(
        staged_matches, host_filter
    ).withColumnRenamed("team_name", "host_country")
    return (
        tournament_counts.join(team_stats, ["tournament_id", "host_country"])
        .groupBy("year", "host_country", "winner")
        .agg(
            host_won_label().alias("host_won_their_wc"),
            weighted_sum(F.col("matches_played")).alias("host_matches"),
            weighted_sum(F.col("goals_for")).alias("goals_scored"),
            weighted_sum(F.col("goals_against")).alias("goals_conceded"),
        )
        .drop("winner")
    )


def team_performance(staged_matches: DataFrame) -> DataFrame:
    """Aggregate each team's all-time results. Null team names are grouped into a single row."""
    return with_goal_difference(
        unpivot_sides(staged_matches).groupBy("team_name").agg(*record_aggregates())
    )


def count_match_copies(staged_matches: DataFrame) -> DataFrame:
    """Count staged matches per `match_id`, weighted by `copies`."""
    return (
        ensure_copies_column(staged_matches)
        .groupBy("match_id")
        .agg(F.sum("copies").alias("copies"))
    )


def aggregate_scorer_totals(goals: DataFrame, copies_per_match: DataFrame) -> DataFrame:
    """Count goals per scorer, excluding own goals. Each name or team spelling counts separately."""
    return (
        lookup(goals.filter(F.col("own_goal") == 0), copies_per_match, "match_id")
        .withColumnRenamed("player_team_name", "country")
        .groupBy(*SCORER_KEY_COLUMNS)
        .agg(F.sum("copies").alias("goals_scored"))
    )


def top_scorers(
    goals: DataFrame, staged_matches: DataFrame, count: int = TOP_SCORERS_LIMIT
) -> DataFrame:
    """Return the top `count` scorers, breaking ties by ID and name for deterministic results."""
    return sort_for_display(
        SCORERS_MART, aggregate_scorer_totals(goals, count_match_copies(staged_matches))
    ).limit(count)


def build_from_raw(
    mart: str, read_table: Callable[[str], DataFrame], rules: Rules = MENS_RULES
) -> DataFrame:
    """Build a mart without a catalog, using `read_table` to load raw tables by name."""
    if mart not in MARTS:
        raise ValueError(f"unknown mart: {mart}")
    tournaments = read_table("tournaments")
    if mart == WINNERS_MART:
        return winners(stage_tournaments(tournaments, rules))
    matches = stage_weighted_matches(read_table("matches"), tournaments, rules=rules)
    if mart == HOSTS_MART:
        return host_performance(stage_tournaments(tournaments, rules), matches)
    return (
        team_performance(matches)
        if mart == TEAMS_MART
        else top_scorers(read_table("goals"), matches)
    )
