"""Team statistics in men's editions: head-to-head results, host advantage and historical trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.teams import KNOCKOUT_STAGES, stages_from_final
from touchline.models.current import current_matches
from touchline.models.sides import (
    filter_valid_team_pairs,
    record_aggregates,
    unpivot_sides,
    filter_complete_scores,
)
from touchline.models.staging import (
    conform_matches,
    stage_tournaments,
    stage_weighted_matches,
)
from touchline.operators.joins import lookup
from touchline.operators.ranking import top_n_per_group
from touchline.sources.scratch import materialize


def head_to_head(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Aggregate each team's results against every opponent it has played."""
    team_matches = unpivot_sides(
        filter_valid_team_pairs(stage_weighted_matches(matches, tournaments))
    )
    return (
        team_matches.groupBy("team_name", "opponent")
        .agg(*record_aggregates())
        .fillna(0)
    )


def host_advantage(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Compare each team's win rate and mean goal margin as sole host and as a visitor."""
    team_stats = (
        unpivot_sides(conform_matches(filter_complete_scores(matches)))
        .groupBy("tournament_id", "team_name")
        .agg(*record_aggregates())
    )
    editions = stage_tournaments(tournaments).withColumnRenamed(
        "host_country", "team_name"
    )
    edition_counts = editions.groupBy("tournament_id").agg(F.count("*").alias("listed"))
    host_counts = editions.groupBy("tournament_id", "team_name").agg(
        F.count("*").alias("hosted")
    )
    stats_with_hosts = team_stats.join(
        host_counts, ["tournament_id", "team_name"], "left"
    )

    host_weight = F.zeroifnull("hosted")
    role_weights = {"host": host_weight, "visitor": F.col("listed") - host_weight}
    match_counts = {
        role: F.sum(weight * F.col("matches_played"))
        for role, weight in role_weights.items()
    }
    numerators = {
        "win_rate": F.col("wins"),
        "margin": F.col("goals_for") - F.col("goals_against"),
    }
    return (
        lookup(stats_with_hosts, edition_counts, "tournament_id")
        .groupBy("team_name")
        .agg(
            *[match_counts[role].alias(f"{role}_matches") for role in role_weights],
            *[
                F.try_divide(F.sum(weight * numerator), match_counts[role]).alias(
                    f"{role}_{metric}"
                )
                for metric, numerator in numerators.items()
                for role, weight in role_weights.items()
            ],
        )
        .filter("host_matches > 0 AND visitor_matches > 0")
    )


def all_time_table_by_year(
    matches: DataFrame, tournaments: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top `size` teams by cumulative goals at each year end, including inactive teams.

    A team's running totals are valid from a year it played until the next year it plays. Rows with
    the same validity interval are ranked in the same years, so only the top `size` rows of each
    interval are exploded by year.
    """
    team_window = Window.partitionBy("team_name").orderBy("year")
    running_totals = (
        unpivot_sides(stage_weighted_matches(matches, tournaments, with_year=True))
        .filter("team_name IS NOT NULL AND year IS NOT NULL")
        .groupBy("team_name", "year")
        .agg(*record_aggregates())
        .select(
            "team_name",
            F.col("year").alias("since"),
            F.lead("year").over(team_window).alias("until"),
            F.sum("matches_played").over(team_window).alias("matches_played"),
            F.sum(F.zeroifnull("goals_for")).over(team_window).alias("goals_for"),
        )
    )
    order_by = [F.desc("goals_for"), "team_name"]
    candidates = materialize(
        top_n_per_group(running_totals, ["since", "until"], order_by, size)
    )
    years = candidates.agg(F.collect_set("since")).scalar()
    yearly_totals = (
        candidates.withColumn("years", years)
        .withColumn("year", F.explode("years"))
        .filter("year >= since AND (year < until OR until IS NULL)")
    )
    top_teams = top_n_per_group(yearly_totals, ["year"], order_by, size)
    return top_teams.select(
        "year", "standing", "team_name", "matches_played", "goals_for"
    )


def title_gaps(tournaments: DataFrame) -> DataFrame:
    """Return each champion's first and last title years and its longest gap between titles."""
    previous_year = F.lag("year").over(Window.partitionBy("country").orderBy("year"))
    longest_gap = F.max(
        F.when(F.col("gap") > 0, F.struct("gap", (-F.col("year")).alias("earliest")))
    )
    return (
        stage_tournaments(tournaments)
        .filter("winner IS NOT NULL AND year IS NOT NULL")
        .groupBy(F.col("winner").alias("country"), "year")
        .agg(F.count("*").alias("titles"))
        .withColumn("gap", F.col("year") - previous_year)
        .groupBy("country")
        .agg(
            F.sum("titles").alias("titles"),
            F.count("*").alias("title_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            longest_gap["gap"].alias("longest_gap"),
            (-longest_gap["earliest"]).alias("gap_ended"),
        )
    )


def stage_reached(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Count each team's editions by the furthest stage it reached."""
    stage_counts = [
        F.count_if(F.col("furthest") == index).alias(stage)
        for index, stage in enumerate([*KNOCKOUT_STAGES, "earlier"])
    ]
    return (
        unpivot_sides(stage_weighted_matches(matches, tournaments))
        .filter(F.col("team_name").isNotNull())
        .groupBy("tournament_id", "team_name")
        .agg(F.min(stages_from_final()).alias("furthest"))
        .groupBy("team_name")
        .agg(F.count("*").alias("editions"), *stage_counts)
    )


def summarise_extra_time_results(
    matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Summarise each team's results in matches that ended in extra time or a shoot-out.

    The team mart counts shoot-outs as ordinary wins or losses; this reports them separately.
    """
    is_shootout = F.col("penalty_shootout").eqNullSafe(1)
    ended_in_extra_time = (F.col("extra_time") == 1) & ~is_shootout
    return (
        unpivot_sides(
            current_matches(matches, tournaments).filter(
                is_shootout | ended_in_extra_time
            )
        )
        .filter(F.col("team_name").isNotNull())
        .groupBy("team_name")
        .agg(
            F.count_if(ended_in_extra_time).alias("ended_in_extra_time"),
            F.count_if(ended_in_extra_time & F.col("won")).alias("won_in_extra_time"),
            F.count_if(is_shootout).alias("shootouts"),
            F.count_if(is_shootout & F.col("won")).alias("shootouts_won"),
        )
    )
