"""Approximate aggregations using sketches of a fixed size, regardless of the input row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import decade
from touchline.models.current import latest_matches
from touchline.models.sides import filter_valid_team_pairs
from touchline.models.staging import stage_players, stage_weighted_matches
from touchline.operators.joins import lookup

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A rare team pair hashes to the same bucket as a frequent one at most about once in this many times.
_COUNTERS_PER_HEAVY_HITTER = 64


def build_yearly_scorer_sketches(
    goals: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Compute the exact `goals` count and an HLL `sketch` of scorers per men's tournament year."""
    match_years_df = (
        stage_weighted_matches(matches, tournaments, with_year=True)
        .filter(F.col("year").isNotNull())
        .groupBy("match_id", "year")
        .agg(F.sum("copies").alias("copies"))
    )
    player_goals_df = goals.filter(
        (F.col("own_goal") == 0) & F.col("player_id").isNotNull()
    )
    scorers_df = player_goals_df.select(
        "match_id", F.xxhash64("player_id").alias("scorer")
    )
    return (
        lookup(scorers_df, match_years_df, "match_id")
        .groupBy("year")
        .agg(
            F.sum("copies").alias("goals"),
            F.hll_sketch_agg("scorer", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_scorers(sketches_df: DataFrame) -> DataFrame:
    """Roll up goal counts and estimated distinct `scorers` by year, by decade and overall."""
    grains = {
        "year": F.col("year"),
        "decade": decade(F.col("year")),
        "total": F.lit(None),
    }
    periods_df = sketches_df.withColumns(grains).unpivot(
        ["goals", "sketch"], list(grains), "grain", "period"
    )
    return periods_df.groupBy("grain", "period").agg(
        F.sum("goals").alias("goals"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("scorers"),
    )


def estimate_scorer_age_percentiles(
    goals: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of scorer age in days, by match decade."""
    match_dates_df = latest_matches(matches).select("match_id", "match_date").dropna()
    birth_dates_df = stage_players(players).select("player_id", "birth_date").dropna()
    dated_goals_df = lookup(
        goals.filter(F.col("own_goal") == 0), match_dates_df, "match_id"
    )
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        F.datediff("match_date", "birth_date").cast("long"),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        lookup(dated_goals_df, birth_dates_df, "player_id")
        .groupBy(decade(F.year("match_date")).alias("decade"))
        .agg(
            F.count("*").alias("goals"),
            *[
                quantiles[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_frequent_fixtures(
    matches: DataFrame, tournaments: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return the team pairs that account for at least `1 / inverse_support` of men's matches.

    The first pass counts matches in a fixed number of hash buckets, as in a count-min sketch.
    A bucket never undercounts a pair, so the second pass computes exact counts only for pairs in
    buckets that meet the threshold. This avoids shuffling the long tail of rare pairs.
    """
    team_columns = ("home_team_canonical", "away_team_canonical")
    pair = [
        F.least(*team_columns).alias("team_a"),
        F.greatest(*team_columns).alias("team_b"),
    ]
    bucket = F.pmod(
        F.xxhash64(*pair), F.lit(_COUNTERS_PER_HEAVY_HITTER * inverse_support)
    ).alias("counter")
    fixtures_df = filter_valid_team_pairs(stage_weighted_matches(matches, tournaments))
    fixtures_df = fixtures_df.select(*pair, bucket, "copies")

    match_count = F.sum("copies").alias("meetings")
    total = F.sum("meetings").over(Window.partitionBy(F.lit(0)))
    sketch_df = (
        fixtures_df.groupBy("counter")
        .agg(match_count)
        .withColumn("total_matches", total)
    )
    is_frequent = F.col("meetings") >= F.col("total_matches") / inverse_support
    # Safe to broadcast: at most `inverse_support` buckets can meet the threshold.
    candidates_df = fixtures_df.join(
        F.broadcast(sketch_df.filter(is_frequent).drop("meetings")), "counter"
    )
    counts_df = candidates_df.groupBy("team_a", "team_b", "total_matches").agg(
        match_count
    )
    return counts_df.filter(is_frequent).select(
        "team_a", "team_b", "meetings", "total_matches"
    )
