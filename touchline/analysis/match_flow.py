"""Running scores, comebacks and goal timing across all editions, not just men's."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import decade
from touchline.models.current import get_credited_goals, latest_matches
from touchline.operators import running
from touchline.operators.joins import lookup
from touchline.operators.versions import get_latest_records, filter_not_null
from touchline.sources.scratch import materialize

GOAL_ORDER_COLUMNS = ("minute_regulation", "minute_stoppage", "goal_id")


def goal_order() -> list[Column]:
    """Return the sort expressions for goals within a match, with null minutes last."""
    stoppage = F.coalesce("minute_stoppage", F.lit(0))
    return [F.asc_nulls_last("minute_regulation"), stoppage, F.col("goal_id")]


def _compute_running_scores(goals: DataFrame, matches: DataFrame) -> DataFrame:
    credited_goals = filter_not_null(get_credited_goals(goals, matches), "side")
    goal_events = credited_goals.select("match_id", "side", *GOAL_ORDER_COLUMNS)
    # A real match has few goals, but a default match ID can have any number and cause skew.
    scores = {
        f"{side}_goals": running.running_count_if(F.col("side") == side)
        for side in ("home", "away")
    }
    return running.over(goal_events, ["match_id"], goal_order(), **scores)


def running_score(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the score after each goal that can be credited to a side."""
    goal_no = (F.col("home_goals") + F.col("away_goals")).alias("goal_no")
    scores = _compute_running_scores(goals, latest_matches(matches))
    return scores.select(
        "goal_id", "match_id", goal_no, "side", "home_goals", "away_goals"
    )


def comeback_wins(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Return matches won from behind whose goal records reconcile with the final score."""
    home_score = F.col("home_team_score")
    away_score = F.col("away_team_score")
    # A comeback requires the loser to have scored, so filter matches before sorting their goals.
    candidates = materialize(
        latest_matches(matches)
        .filter((home_score != away_score) & (F.least(home_score, away_score) > 0))
        .select(
            "match_id",
            "home_team_id",
            "away_team_id",
            (home_score > away_score).alias("home_won"),
            F.when(home_score > away_score, F.col("home_team_canonical"))
            .otherwise(F.col("away_team_canonical"))
            .alias("winner"),
            home_score.alias("home_goals"),
            away_score.alias("away_goals"),
        )
    )
    home_lead = F.col("home_goals") - F.col("away_goals")
    match_stats = (
        _compute_running_scores(goals, candidates)
        .groupBy("match_id")
        .agg(
            F.max("home_goals").alias("home_goals"),
            F.max("away_goals").alias("away_goals"),
            F.max(home_lead).alias("home_lead"),
            F.max(-home_lead).alias("away_lead"),
        )
    )
    deficit = F.when(F.col("home_won"), F.col("away_lead")).otherwise(
        F.col("home_lead")
    )
    return (
        candidates.join(match_stats, ["match_id", "home_goals", "away_goals"])
        .filter(deficit > 0)
        .select(
            "match_id",
            "winner",
            deficit.alias("max_deficit"),
            F.greatest("home_goals", "away_goals").alias("winner_score"),
            F.least("home_goals", "away_goals").alias("loser_score"),
        )
    )


def goal_timing(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Count goals by match decade and 15-minute bucket, including extra time.

    Stoppage-time goals are assigned to the bucket of their regulation minute.
    """
    minute = F.col("minute_regulation")
    timed_goals = get_latest_records(goals, ["goal_id"]).filter(minute.between(1, 120))
    dates = filter_not_null(latest_matches(matches), "match_date").select(
        "match_id", "match_date"
    )
    bucket_counts = (
        lookup(timed_goals, dates, "match_id")
        .groupBy(
            decade(F.year("match_date")).alias("decade"),
            (F.ceil(minute / 15) * 15).alias("up_to_minute"),
        )
        .agg(
            F.count("*").alias("goals"),
            F.count_if(F.col("minute_stoppage") > 0).alias("in_stoppage_time"),
            F.count_if(F.col("penalty") == 1).alias("penalties"),
            F.count_if(F.col("own_goal") == 1).alias("own_goals"),
        )
    )
    share = F.col("goals") / F.sum("goals").over(Window.partitionBy("decade"))
    return bucket_counts.withColumn("share_of_decade", share)
