"""Team streaks and rolling form, computed chronologically across men's editions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.teams import RESULTS
from touchline.models.current import current_matches
from touchline.models.sides import filter_valid_team_pairs, unpivot_sides
from touchline.operators import running

_MATCH_ORDER = ["match_date", "match_id"]


def _get_dated_team_matches(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    valid_matches = filter_valid_team_pairs(current_matches(matches, tournaments))
    return unpivot_sides(valid_matches.filter(F.col("match_date").isNotNull()))


def compute_streaks(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks and current unbeaten streak.

    Uses gaps and islands: matches in a streak share the same running count of streak-breaking
    matches. A match without a valid date or result neither extends nor breaks a streak.
    """
    won, lost = F.col("won"), F.col("lost")
    conditions = {"winning": won, "unbeaten": ~lost, "losing": lost}
    completed = _get_dated_team_matches(matches, tournaments).filter(
        F.col("result").isin(*RESULTS)
    )
    numbered = running.over(
        completed.select("team_name", *_MATCH_ORDER, "won", "lost"),
        ["team_name"],
        _MATCH_ORDER,
        match_no=running.row_number(),
        **{kind: running.running_count_if(~cond) for kind, cond in conditions.items()},
    )
    streak_ids = F.array(
        *[F.when(cond, F.col(kind)) for kind, cond in conditions.items()]
    )
    streaks = (
        numbered.select(
            "team_name", "match_no", F.posexplode(streak_ids).alias("kind", "breaks")
        )
        .filter(F.col("breaks").isNotNull())
        .groupBy("team_name", "kind", "breaks")
        .agg(F.count("*").alias("length"), F.max("match_no").alias("last_match"))
    )

    def max_for_kind(column: str, kind: str) -> Column:
        is_kind = F.col("kind") == list(conditions).index(kind)
        return F.max(F.when(is_kind, F.col(column)).otherwise(0))

    return streaks.groupBy("team_name").agg(
        F.max("last_match").alias("matches_played"),
        *[max_for_kind("length", kind).alias(f"longest_{kind}") for kind in conditions],
        (F.max("last_match") - max_for_kind("last_match", "losing")).alias(
            "current_unbeaten"
        ),
    )


def compute_rolling_form(
    matches: DataFrame, tournaments: DataFrame, span: int = 5
) -> DataFrame:
    """Compute each team's pre-match form over its last `span` matches, prior wins and rest days.

    Each row uses only earlier results, so these can be forecast features without target leakage.
    """
    win_flag = F.col("won").cast("long")
    goals = F.zeroifnull("goals_for")
    outcome = F.struct(win_flag.alias("wins"), goals.alias("goals"), "match_date")
    numbered = running.over(
        _get_dated_team_matches(matches, tournaments).select(
            "team_name", *_MATCH_ORDER, "won", "goals_for"
        ),
        ["team_name"],
        _MATCH_ORDER,
        match_no=running.row_number(),
        wins=running.running_count_if(F.col("won")),
        recent=running.recent(outcome, span + 1),
    )
    prior_matches = [
        F.try_element_at("recent", F.lit(-2 - offset)) for offset in range(span)
    ]
    return numbered.select(
        "team_name",
        "match_id",
        "match_date",
        "match_no",
        sum(F.zeroifnull(match["wins"]) for match in prior_matches).alias("form_wins"),
        sum(F.zeroifnull(match["goals"]) for match in prior_matches).alias(
            "form_goals"
        ),
        (F.col("wins") - win_flag).alias("wins_before"),
        F.datediff("match_date", prior_matches[0]["match_date"])
        .cast("long")
        .alias("rest_days"),
    )
