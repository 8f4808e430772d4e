"""Top scorer rankings and career statistics, based on the latest version of each goal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.analysis.match_flow import GOAL_ORDER_COLUMNS, goal_order
from touchline.models.current import latest_matches, scored_goals
from touchline.models.sides import sum_columns
from touchline.operators import running
from touchline.operators.joins import lookup
from touchline.operators.ranking import top_n_per_group
from touchline.operators.versions import get_latest_records, filter_not_null
from touchline.sources.scratch import materialize


def edition_top_scorers(
    goals: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return the top scorer of each men's edition, including ties."""
    player_totals = materialize(
        scored_goals(goals, matches, tournaments)
        .filter(F.col("player_id").isNotNull())
        .groupBy("tournament_id", "player_id")
        .agg(
            F.count("*").alias("goals_scored"),
            F.count_if(F.col("penalty") == 1).alias("penalties"),
        )
    )
    edition_max_goals = (
        player_totals.groupBy("tournament_id", "goals_scored")
        .count()
        .groupBy("tournament_id")
        .agg(
            F.max("goals_scored").alias("goals_scored"),
            F.max_by("count", "goals_scored").alias("shared_by"),
        )
    )
    top_scorers = lookup(
        player_totals, edition_max_goals, ["tournament_id", "goals_scored"]
    )
    return top_scorers.select(*player_totals.columns, "shared_by")


def team_top_scorers(
    goals: DataFrame, matches: DataFrame, tournaments: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each team's top scorers in men's editions, with their share of the team's goals."""
    goal_counts = (
        scored_goals(goals, matches, tournaments)
        .filter(F.col("team_name").isNotNull())
        .groupingSets(
            [["team_name", "player_id"], ["team_name"]], "team_name", "player_id"
        )
        .agg(
            F.count("*").alias("goals_scored"),
            (F.grouping("player_id") == 1).alias("is_total"),
        )
        .filter(F.col("is_total") | F.col("player_id").isNotNull())
    )
    # Rank the team subtotal first so it passes the top-N filter and need not be joined back.
    order_by = [F.desc("is_total"), F.desc("goals_scored"), "player_id"]
    return (
        top_n_per_group(goal_counts, ["team_name"], order_by, top_n + 1)
        .withColumn(
            "team_goals", F.max("goals_scored").over(Window.partitionBy("team_name"))
        )
        .filter(~F.col("is_total"))
        .select(
            "team_name",
            (F.col("standing") - 1).alias("standing"),
            "player_id",
            "goals_scored",
            "team_goals",
            (F.col("goals_scored") / F.col("team_goals")).alias("goal_share"),
        )
    )


def player_careers(
    players: DataFrame, goals: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate goals across all editions for every registered player, including non-scorers."""
    count_columns = ["goals_scored", "penalties", "own_goals"]
    not_own_goal = F.col("own_goal") == 0
    has_scored = F.col("goals_scored") > 0
    per_match = (
        get_latest_records(goals, ["goal_id"])
        .groupBy("player_id", "match_id")
        .agg(
            F.count_if(not_own_goal).alias("goals_scored"),
            F.count_if(not_own_goal & (F.col("penalty") == 1)).alias("penalties"),
            F.count_if(F.col("own_goal") == 1).alias("own_goals"),
        )
    )
    goal_date = F.when(has_scored, F.col("match_date"))
    careers = (
        lookup(per_match, latest_matches(matches), "match_id")
        .groupBy("player_id")
        .agg(
            *sum_columns(*count_columns),
            F.count_distinct(F.when(has_scored, F.col("tournament_id"))).alias(
                "scoring_editions"
            ),
            F.count_if(F.col("goals_scored") >= 3).alias("hat_tricks"),
            F.min(goal_date).alias("first_goal_date"),
            F.max(goal_date).alias("last_goal_date"),
        )
    )
    return (
        get_latest_records(players, ["player_id"])
        .select("player_id", "family_name")
        .join(careers, "player_id", "left")
        .fillna(0)
    )


def scoring_record_progression(
    goals: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return each date the all-time scoring record in men's editions was broken, and by whom."""
    # There is one row per player per day, so the number of dates bounds the partition size.
    player_window = Window.partitionBy("player_id").orderBy("record_date")
    running_totals = materialize(
        scored_goals(goals, matches, tournaments)
        .filter("player_id IS NOT NULL AND match_date IS NOT NULL")
        .groupBy(F.col("match_date").alias("record_date"), "player_id")
        .count()
        .select(
            "record_date",
            "player_id",
            F.sum("count").over(player_window).alias("record_goals"),
        )
    )
    daily_max = running_totals.groupBy("record_date").agg(
        F.max("record_goals").alias("record_goals")
    )
    previous_record = running.preceding_max("record_goals")
    record_breaking_days = (
        running.over(daily_max, [], ["record_date"], previous_record=previous_record)
        .fillna({"previous_record": 0})
        .filter(F.col("record_goals") > F.col("previous_record"))
    )
    # Safe to broadcast: there is at most one row per day.
    record_holders = running_totals.join(
        F.broadcast(record_breaking_days), ["record_date", "record_goals"]
    )
    return record_holders.select(*running_totals.columns, "previous_record")


def team_milestone_goals(
    goals: DataFrame, matches: DataFrame, tournaments: DataFrame, interval: int = 100
) -> DataFrame:
    """Return each team's first and every `interval`-th goal in men's editions, with the scorer."""
    dated_goals = filter_not_null(
        scored_goals(goals, matches, tournaments), "team_name", "match_date"
    )
    numbered_goals = running.over(
        dated_goals.select(
            "team_name", "match_date", "match_id", *GOAL_ORDER_COLUMNS, "player_id"
        ),
        ["team_name"],
        ["match_date", "match_id", *goal_order()],
        goal_no=running.row_number(),
    )
    return numbered_goals.filter(
        (F.col("goal_no") == 1) | (F.col("goal_no") % interval == 0)
    ).select("team_name", "goal_no", "goal_id", "match_id", "match_date", "player_id")
