"""Variants of the standard marts that handle team renames, co-hosts and multiple scopes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.teams import SCOPES, host_won_label, parse_hosts
from touchline.functions.text import NO_GIVEN_NAME
from touchline.models import staging
from touchline.models.marts import TOP_SCORERS_LIMIT, aggregate_edition_records
from touchline.models.sides import (
    RECORD_COLUMNS,
    record_aggregates,
    unpivot_sides,
    sum_columns,
    with_goal_difference,
)
from touchline.operators.joins import lookup
from touchline.operators.versions import get_latest_records
from touchline.sources.scratch import materialize, materialize_with_metric


def top_scorers_canonical(
    goals: DataFrame,
    matches: DataFrame,
    tournaments: DataFrame,
    players: DataFrame,
    limit: int = TOP_SCORERS_LIMIT,
) -> DataFrame:
    """Return the top scorers by player ID and canonical team, with names taken from `players`."""
    sort_keys = [F.desc("goals_scored"), "player_id", F.asc_nulls_last("country")]
    top_scorers = materialize(
        staging.stage_goals(goals, matches, tournaments)
        .filter((F.col("own_goal") == 0) & F.col("player_id").isNotNull())
        .groupBy("player_id", F.col("player_team_canonical").alias("country"))
        .agg(F.count("*").alias("goals_scored"))
        .orderBy(*sort_keys)
        .limit(limit)
    )
    # Broadcast to avoid shuffling the players table. Each broadcast has at most `limit` rows.
    matched_players = players.join(F.broadcast(top_scorers), "player_id", "left_semi")
    enriched_scorers = top_scorers.join(
        F.broadcast(get_latest_records(matched_players, ["player_id"])),
        "player_id",
        "left",
    )
    given_name = F.nullif("given_name", F.lit(NO_GIVEN_NAME)).alias("given_name")
    columns = ["player_id", given_name, "family_name", "country", "goals_scored"]
    return enriched_scorers.select(*columns).orderBy(*sort_keys)


def resolve_team_aliases(team_aliases: DataFrame) -> DataFrame:
    """Resolve each `former_name` transitively to its `present_name` using pointer jumping.

    Only the latest record for each name is used. Names whose chain leads to a cycle are omitted.
    Each iteration doubles the chain length that can be resolved, so once an iteration resolves
    nothing new, only cycles remain.
    """
    renames = team_aliases.filter(F.col("former_name") != F.col("successor_name"))
    chains = get_latest_records(renames, ["former_name"], ["alias_id"]).select(
        "former_name",
        F.col("successor_name").alias("present_name"),
        F.lit(False).alias("ended"),
    )
    resolved_count, prev_resolved_count = 0, None
    while resolved_count != prev_resolved_count:
        next_hops = chains.toDF("present_name", "next_name", "next_ended")
        extended_chains = lookup(chains, next_hops, "present_name", "left").select(
            "former_name",
            F.coalesce("next_name", "present_name").alias("present_name"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        prev_resolved_count = resolved_count
        chains, resolved_count = materialize_with_metric(
            extended_chains, F.count_if("ended")
        )
    return chains.filter("ended").drop("ended")


def team_performance_aliased(
    matches: DataFrame, tournaments: DataFrame, team_aliases: DataFrame
) -> DataFrame:
    """Aggregate all-time results by resolved team name, counting source names in `names_merged`."""
    team_matches = unpivot_sides(
        staging.stage_weighted_matches(matches, tournaments), named_by="team_name"
    )
    stats_by_raw_name = team_matches.groupBy(
        F.col("team_name").alias("former_name")
    ).agg(*record_aggregates())
    team_stats = (
        stats_by_raw_name.join(
            resolve_team_aliases(team_aliases), "former_name", "left"
        )
        .groupBy(F.coalesce("present_name", "former_name").alias("team_name"))
        .agg(
            *sum_columns(*RECORD_COLUMNS), F.count("former_name").alias("names_merged")
        )
    )
    return with_goal_difference(team_stats).select(
        "team_name", *RECORD_COLUMNS, "goal_difference", "names_merged"
    )


def host_performance_with_cohosts(
    tournaments: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate each host's results at its own tournament, with one row per co-host that played."""
    hosts = staging.stage_tournaments(
        get_latest_records(tournaments, ["tournament_id"])
    ).withColumn("host_country", F.explode(parse_hosts("host_country_original")))
    team_stats = aggregate_edition_records(staging.conform_matches(matches))
    join_keys = ["tournament_id", "host_country"]
    return hosts.join(
        team_stats.withColumnRenamed("team_name", "host_country"), join_keys
    ).select(
        *join_keys,
        "year",
        F.col("host_country_original").contains(",").alias("co_hosted"),
        host_won_label().alias("host_won_their_wc"),
        F.col("matches_played").alias("host_matches"),
        F.col("goals_for").alias("goals_scored"),
        F.col("goals_against").alias("goals_conceded"),
    )


def team_performance_by_scope(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Aggregate all-time results for the `men`, `women` and `all` scopes in one scan of `matches`."""
    scope = F.when(F.expr(SCOPES["women"]), "women").otherwise("men").alias("scope")
    grouped_tournaments = tournaments.filter(SCOPES["all"]).groupBy(
        "tournament_id", scope
    )
    weighted_matches = lookup(
        matches, grouped_tournaments.agg(F.count("*").alias("copies")), "tournament_id"
    )
    team_stats = (
        unpivot_sides(staging.conform_matches(weighted_matches))
        .groupBy("scope", "team_name")
        .agg(*record_aggregates())
        .withColumn("scope", F.explode(F.array("scope", F.lit("all"))))
        .groupBy("scope", "team_name")
        .agg(*sum_columns(*RECORD_COLUMNS))
    )
    return with_goal_difference(team_stats)
